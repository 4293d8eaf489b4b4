"""Turn raw documents into token ids for training, one stage after another.

Every stage takes the documents that the one before it kept.  The last one gives the
token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyrank.llm import decontaminate, pieces, quality, secrets, simhash
from storyrank.llm.rows import documents, whole_rows
from storyrank.session import Scratch


def with_key(docs: DataFrame) -> DataFrame:
    """Rows with a ``key`` of their id and text, so that rows without an id, or with a repeated one, have their own.

    Keys are ordered by id, those without one last.
    """
    key = F.struct(F.col("row.doc_id").isNull().alias("nameless"), F.col("row.doc_id").alias("doc_id"),
                   F.xxhash64("text").alias("body"))
    return whole_rows(docs).withColumn("key", key)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; a null text is judged as an empty one."""
    model = quality.fitted(spark, sf_dir)
    scored = quality.score_quality(whole_rows(docs), model, keep=("row",))
    return scored.where(F.col("score") >= quality.ACCEPTED).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    keyed = with_key(docs)
    groups = simhash.near_duplicates(keyed, key="key")
    first = groups.where("key = component_id").select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = with_key(docs)
    leaks = decontaminate.find_items(keyed.select(F.col("key").alias("doc_id"), "text"), decontaminate.benchmark(spark, sf_dir))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential by a mark."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with an end id, and whether decoding them gives the text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_pieces(whole_rows(docs), model, keep=("row",))
    return encoded.select("row.doc_id", "row.lang", "row.source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          (F.col("decoded") == F.coalesce("row.text", F.lit(""))).alias("lossless"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir`` and return the last one's result."""
    scratch = Scratch(spark, "corpus")
    docs, written = documents(spark, sf_dir), None
    for _, stage in STAGES[:-1]:
        docs = scratch.table(stage(spark, docs, sf_dir))
        if written is not None:
            scratch.drop(written)
        written = docs
    return STAGES[-1][1](spark, docs, sf_dir)

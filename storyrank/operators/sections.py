"""News categories for headlines of feeds that have none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyrank.config import CARD_CATEGORIES, HEADLINE_THRESHOLD
from storyrank.operators.cleaning import clean_rows, with_seed_score
from storyrank.operators.features import text_key
from storyrank.operators.nearness import similar_rows, vectors
from storyrank.session import Scratch


def headline_sections(cards: DataFrame, headlines: DataFrame, categories: Sequence[str] = CARD_CATEGORIES,
                      threshold: tuple[int, int] = HEADLINE_THRESHOLD) -> DataFrame:
    """Each distinct headline with the category that most of the cards telling its story have.

    ``cards`` hold category, _id, text and source, ``headlines`` _id, text and source.  A card
    and a headline tell one story when any of their segments are alike.  Of categories with
    equally many cards, the first in ``categories`` counts.  A headline without such a card has
    a null category.  Repeated records change nothing; records without a usable segment are
    left out.

    Texts are compared once, however many records share them: cards are counted per text and
    category beforehand, and added up where a headline meets them.
    """
    scratch = Scratch(cards.sparkSession, "sections")

    def segments(records: DataFrame, keys: list[str]) -> DataFrame:
        rows = clean_rows(with_seed_score(records.distinct()), keys)
        return scratch.table(rows.select(*keys, "_id", "original_text", "text", "source", text_key("original_text").alias("whole"),
                                         text_key().alias("key")))

    def wholes(rows: DataFrame) -> DataFrame:
        """The different segments of each whole text, and whether it has several."""
        parts = rows.select("whole", "key", "text").distinct()
        return parts.join(parts.groupBy("whole").agg((F.count("*") > 1).alias("several")), "whole")

    left, right = segments(cards, ["category"]), segments(headlines, [])
    counts = left.select("category", "_id", "whole").distinct().groupBy("category", "whole").agg(F.count("*").alias("cards"))
    told = wholes(left).join(counts, "whole").withColumn("told", F.when(F.col("several"), F.col("whole")).otherwise(F.col("key")))
    told = told.groupBy("key", "category", "several", "told").agg(F.first("text").alias("text"), F.sum("cards").alias("cards"))
    alike = similar_rows(vectors(wholes(right).select(F.struct("whole", "several").alias("left"), "text"), ["left"]),
                         vectors(told.select(F.struct("category", "several", "told", "cards").alias("right"), "text"), ["right"]), threshold)
    # Only texts of several segments can meet twice; their cards count once.
    twice = F.when(F.col("left.several") | F.col("right.several"), F.struct("right.several", "right.told"))
    met = alike.groupBy(F.col("left.whole").alias("whole_r"), F.col("right.category").alias("category"), twice.alias("twice")).agg(
        F.sum("right.cards").alias("all"), F.max("right.cards").alias("once"))
    sums = met.groupBy("whole_r", "category").agg(F.sum(F.when(F.col("twice").isNull(), F.col("all")).otherwise(F.col("once"))).alias("cards"))
    place = F.array_position(F.lit(list(categories)), F.col("category"))
    best = sums.groupBy(F.col("whole_r").alias("whole")).agg(
        F.min(F.struct((-F.col("cards")).alias("fewest"), place.alias("place"), "category", "cards")).alias("best"))
    heads = right.select("source", "_id", F.col("original_text").alias("text"), "whole").distinct()
    return heads.join(best, "whole", "left").select(
        "source", "_id", "text", "best.category", F.coalesce("best.cards", F.lit(0)).cast("long").alias("cards"))

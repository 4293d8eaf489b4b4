"""Name the language of texts, word by word, so that texts that switch languages are understood.

A conditional random field labels every word by its affixes, its character n-grams and a
lexicon learned from the training texts, with learned transitions between neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyrank.llm import crf
from storyrank.llm.rows import documents, map_texts
from storyrank.llm.samples import held_out, labelled_texts

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
SIZES = (2, 3, 4)
#: N-grams share this many slots; the slot behind them stands for none.
SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
#: Distinct words whose scores a process keeps at once.
WORDS_KEPT = 500_000


def words_of(text: str) -> list[str]:
    """The words of ``text`` in lower case; none if it has no letter."""
    words = WORD.findall(text.lower())
    return words if any(c.isalpha() for w in words for c in w) else []


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: dict[str, int]
    learned: crf.Field
    kept: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The main language of each text and its share of the text's words."""
        words = [words_of(t) for t in texts]
        names, shares = [UNKNOWN] * len(texts), [0.0] * len(texts)
        sizes = np.array([len(w) for w in words])
        if not sizes.any():
            return names, shares
        full = np.flatnonzero(sizes)
        starts = np.cumsum(sizes[full]) - sizes[full]
        first = np.zeros(sizes.sum(), bool)
        first[starts] = True
        found = np.add.reduceat(self.learned.marginals(self._scores(words), first), starts, axis=0)
        found /= sizes[full, None]
        for i, share in zip(full.tolist(), found, strict=True):
            best = int(share.argmax())
            names[i], shares[i] = self.languages[best], min(1.0, float(share[best]))
        return names, shares

    def _scores(self, words: list[list[str]]) -> np.ndarray:
        if len(self.kept) > WORDS_KEPT:
            self.kept, self.scores = {}, []
        if new := list(set(chain.from_iterable(words)) - self.kept.keys()):
            self.kept.update(zip(new, range(len(self.kept), len(self.kept) + len(new)), strict=True))
            self.scores.append(features(new, self.lexicon).scores(self.learned.weights))
            self.scores = [np.concatenate(self.scores)]
        return self.scores[0][list(map(self.kept.__getitem__, chain.from_iterable(words)))]


def features(words: list[str], lexicon: dict[str, int]) -> crf.Items:
    """The n-grams of 2, 3 and 4 bytes of each word between marks, and its place in the lexicon.

    N-grams that hold a mark are the word's affixes.
    """
    data = np.frombuffer("".join(f"^{w}$" for w in words).encode(), np.uint8).astype(np.uint64)
    ends = np.flatnonzero(data == ord("$"))
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(data))  # bytes before the word's end
    found = np.full((len(data), len(SIZES)), SLOTS, np.int64)
    code = data
    for n in range(2, max(SIZES) + 1):
        code = code[:-1] * np.uint64(257) + data[n - 1:] if n <= len(data) else code[:0]
        slots = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        found[:len(code), n - SIZES[0]] = np.where(left[:len(code)] >= n - 1, slots, SLOTS)
    found[ends, 0] = [lexicon.get(w, SLOTS) for w in words]  # no n-gram begins at a word's end
    return crf.Items(found.reshape(-1), np.append(0, ends + 1) * len(SIZES))


def learn(samples: list[tuple[str, str]], rounds: int = 6, batch: int = 200) -> LanguageModel:
    """Fit a model to texts with known languages.

    Each training sequence joins the first half of a text to the second half of another,
    so that transitions between languages are seen too.
    """
    languages = sorted({name for _, name in samples})
    known = [(words_of(t), languages.index(name)) for t, name in samples]
    known = [(w, k) for w, k in known if w]
    if len(languages) < 2 or not known:
        flat = crf.Field(np.zeros((SLOTS + 1, max(1, len(languages)))), np.zeros((len(languages),) * 2), np.zeros(len(languages)))
        return LanguageModel(languages or [UNKNOWN], {}, flat)
    np.random.default_rng(0).shuffle(order := np.arange(len(known)))
    known = [known[i] for i in order]
    counts = Counter(chain.from_iterable(set(w) for w, _ in known))
    lexicon = {w: SLOTS + 1 + i for i, w in enumerate(sorted(w for w, n in counts.items() if n > 2))}
    batches = []
    for at in range(0, len(known), batch):
        words, truth, first = [], [], []
        part = known[at:at + batch]
        for (a, k), (b, m) in zip(part, part[1:] + part[:1], strict=True):
            head, tail = a[:(len(a) + 1) // 2], b[(len(b) + 1) // 2:]
            words += head + tail
            truth += [k] * len(head) + [m] * len(tail)
            first += [True] + [False] * (len(head) + len(tail) - 1)
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        batches.append((features(list(distinct), lexicon), np.array([distinct[w] for w in words]),
                        np.array(truth), np.array(first)))
    return LanguageModel(languages, lexicon, crf.fit(batches, SLOTS + 1 + len(lexicon), len(languages), rounds))


def name_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with the main language of each whole text, ``lang_pred``, and its ``score``.

    The score is the share of the text's words in that language.  Texts that are null or
    have no letter get ``und`` with 0; repeated rows each get their language.
    """
    return map_texts(docs, model.predict, "lang_pred string, score double", text, keep)


def document_languages(spark: SparkSession, folder: str, sample: int = 2_000) -> DataFrame:
    """Predict every document's language with a model fitted on at most ``sample`` labelled
    documents, none of them held out."""
    docs = documents(spark, folder)
    known = docs.where(~held_out()).select("doc_id", F.col("lang").alias("label"))
    found = name_languages(docs, learn(labelled_texts(docs, known, sample)))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

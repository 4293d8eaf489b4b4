"""Column expressions that clean headline and post text for matching.

Each step is a plain built-in expression, so a whole cleaning chain compiles
into one projection inside whole-stage code generation.  Every replacement is
global and case-sensitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storyrank.config import SEGMENT_DELIMITER, STOP_WORDS


def _lit(s: str) -> Column:
    return F.lit(s)


def strip_urls(c: Column) -> Column:
    """Delete ``http`` and every non-whitespace character after it."""
    return F.regexp_replace(c, r"http\S+", "")


def strip_mentions(c: Column) -> Column:
    """Delete ``@`` followed by at least one ASCII letter, digit or underscore."""
    return F.regexp_replace(c, r"@\w+", "")


def strip_hash(c: Column) -> Column:
    """Delete every ``#``, keeping the tagged word."""
    return F.replace(c, _lit("#"), _lit(""))


def strip_rt(c: Column) -> Column:
    """Delete every ``RT``, also inside words."""
    return F.replace(c, _lit("RT"), _lit(""))


def strip_newlines(c: Column) -> Column:
    """Delete line feeds, joining the words on either side."""
    return F.replace(c, _lit("\n"), _lit(""))


def punct_to_space(c: Column) -> Column:
    """Turn each ``.``, ``!``, ``?`` and ``-`` into a space."""
    return F.translate(c, ".!?-", "    ")


def ascii_only(c: Column) -> Column:
    """Delete everything but ASCII letters, digits, space and apostrophe."""
    return F.regexp_replace(c, "[^ 'a-zA-Z0-9]", "")


def _let(x: Column, f) -> Column:
    """Evaluate ``x`` once and pass it to ``f`` as a lambda variable."""
    return F.transform(F.array(x), f)[0]


def remove_stopwords(c: Column, words: Sequence[str] = STOP_WORDS) -> Column:
    """Replace `` w `` by one space for each listed word, in list order.

    ``replace`` scans left to right without overlaps, so in ``go to to town``
    one ``to`` survives, and a stop word at either end or capitalised stays.

    Removing a word never creates a new token, so only listed words that are
    already tokens of the text can ever match.  The list is first narrowed to
    those (a hash-set intersection), keeping list order and repeats, and the
    replacements run only for them.
    """
    ordered = F.array(*[F.lit(w) for w in words])
    distinct = F.array(*[F.lit(w) for w in dict.fromkeys(words)])

    def strip(text: Column) -> Column:
        def run(present: Column) -> Column:
            todo = F.filter(ordered, lambda w: F.array_contains(present, w))
            return F.aggregate(todo, text,
                               lambda acc, w: F.replace(acc, F.concat(F.lit(" "), w, F.lit(" ")), F.lit(" ")))
        return F.transform(F.array(F.array_intersect(distinct, F.split(text, " ", -1))), run)[0]

    return _let(c, strip)


def collapse_spaces(c: Column) -> Column:
    """Replace runs of spaces by one space; no trimming."""
    return F.regexp_replace(c, " +", " ")


def clean_segment(c: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """The full cleaning chain applied to one segment, in order."""
    c = strip_urls(c)
    c = strip_mentions(c)
    c = strip_hash(c)
    c = strip_rt(c)
    c = strip_newlines(c)
    c = punct_to_space(c)
    c = ascii_only(c)
    c = remove_stopwords(c, stop_words)
    return collapse_spaces(c)


def split_segments(c: Column, delimiter: str = SEGMENT_DELIMITER) -> Column:
    """Split at every literal delimiter, keeping empty segments."""
    return F.split(c, _regex_quote(delimiter), -1)


def tokenize(c: Column) -> Column:
    """Split at every single space; edge spaces give empty tokens."""
    return F.split(c, " ", -1)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in s)

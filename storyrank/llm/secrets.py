"""Find credentials in documents with one automaton for all rules.

All rules are compiled into a single minimal transition table, which reads each byte
of a text once.  Where a rule's first possible end shows up, the rule read backwards
gives the start and the rule read forwards the longest end, so every rule has its
leftmost matches, none overlapping another of the same rule.  Behind a match, ends are
confirmed by the rule's own table, which began there and never reads a byte twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyrank.llm.automaton import Dfa, compile_patterns, parse
from storyrank.llm.rows import documents, map_texts, whole_rows


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match shorter than ``shortest``, or whose part from the first
    possible end on is shorter than ``tail``, is passed over; the search goes on behind it.
    A match runs on over the longest of the patterns in ``rest`` that follows it."""

    kind: str
    pattern: str
    shortest: int = 1
    tail: int = 1
    ignore_case: bool = False
    rest: tuple[str, ...] = ()


# A key runs over its headers and base64 lines, of which the last one may be short, and over its END line
# if it has one.  Line breaks may be escaped, quoted or lost; prose between the two lines isn't a key.
GAP = r"""([\x00-\x20"'>#*,]|["'][\x00-\x20]*[+]|\\+[nrt])*"""
KEY_HEADER = "(Proc-Type: 4,ENCRYPTED|DEK-Info: [A-Z0-9-]+,[0-9A-Fa-f]+)"
KEY_LINES = (f"({GAP}{KEY_HEADER})*({GAP}[A-Za-z0-9+/=]{{16,}})+({GAP}[A-Za-z0-9+/=]+)?"
             f"({GAP}-----END [A-Z ]*PRIVATE KEY-----)?")

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
         tail=6, ignore_case=True),
    Rule("access", "AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", "[0-9a-f]{8,}", shortest=24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=(KEY_LINES,)),
    Rule("code_host", "gh[opsu]_[A-Za-z0-9]+", shortest=40),
    Rule("chat_bot", "xox[abprs]-[A-Za-z0-9-]+", shortest=15),
    Rule("web_token", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner:
    """The rules' common automaton, and each rule's own in both directions."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        trees = [parse(r.pattern, r.ignore_case) for r in rules]
        every = compile_patterns(trees, anywhere=True)
        self.first = linked(every)
        self.alone = [linked(compile_patterns([t], anywhere=True)) for t in trees]
        self.forwards = [compile_patterns([t], anywhere=False) for t in trees]
        self.backwards = [compile_patterns([t], anywhere=False, backwards=True) for t in trees]
        self.rests = [[compile_patterns([parse(p, r.ignore_case)], anywhere=False) for p in r.rest] for r in rules]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) of each match in characters, by start, then by the order of the rules."""
        data = text.encode()
        behind = [0] * len(self.rules)  # where each rule's last match ended
        read = [(0, row) for row in self.alone]  # how far each rule's own table has read since then
        found = []
        row = self.first
        for at, byte in enumerate(data, 1):
            row = row[byte]
            if row[256]:
                for k, rule in enumerate(self.rules):
                    if row[256] >> k & 1 and at > behind[k]:
                        if behind[k]:
                            done, own = read[k]
                            for one in memoryview(data)[done:at]:
                                own = own[one]
                            read[k] = at, own
                            if not own[256]:
                                continue  # it begins inside the match before
                        start = at - longest(self.backwards[k], data[behind[k]:at][::-1])
                        end = start + longest(self.forwards[k], memoryview(data)[start:])
                        end += max((longest(rest, memoryview(data)[end:]) for rest in self.rests[k]), default=0)
                        behind[k], read[k] = end, (end, self.alone[k])
                        if end - start >= rule.shortest and end - at + 1 >= rule.tail:
                            found.append((start, k, end))
        found.sort()
        if len(data) == len(text):
            return [(self.rules[k].kind, a, b) for a, k, b in found]
        return [(self.rules[k].kind, len(data[:a].decode()), len(data[:b].decode())) for a, k, b in found]


def linked(dfa: Dfa) -> list:
    """The first row of ``dfa``: rows refer to each other, which spares a look-up for each byte, and their last item tells which patterns end."""
    rows: list[list] = [[] for _ in dfa.table]
    for row, to, ends in zip(rows, dfa.table.tolist(), dfa.accepts.tolist(), strict=True):
        row[:] = [*(rows[t] for t in to), ends]
    return rows[0]


def longest(dfa: Dfa, data: bytes | memoryview) -> int:
    """The length of the longest match at the beginning of ``data``, 0 if there is none."""
    table, accepts = dfa.table, dfa.accepts
    state = best = 0
    for i, byte in enumerate(data, 1):
        state = table[state, byte]
        if state == dfa.dead:
            break
        if accepts[state]:
            best = i
    return best


@lru_cache(maxsize=4)
def load_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


SPANS = "secrets array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with the ``secrets`` of each whole text: kind, start and
    end in characters, by start, then by the order of the rules.

    A null or empty text has none; repeated rows each get theirs.  Matches of different
    rules may overlap.
    """
    def work(texts: list[str]):
        scanner = load_scanner(rules)
        return [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scanner.spans(t)] for t in texts]]

    return map_texts(docs, work, SPANS, text, keep)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                   mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, overlapping ones by one mark.

    Null texts stay null; all other columns stay as they are.
    """
    found = find_secrets(whole_rows(docs, text), rules, keep=("row",))
    whole = F.col("row").getField(text)
    # Walk the spans from the left: what is written so far, and where the last secret ended.
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(so_far: Column, s: Column) -> Column:
        gap = F.concat(whole.substr(so_far["at"] + 1, s["start"] - so_far["at"]), F.lit(mark))
        return F.struct(F.concat(so_far["done"], F.when(s["start"] >= so_far["at"], gap).otherwise(F.lit(""))).alias("done"),
                        F.greatest(so_far["at"], s["end"]).alias("at"))

    walked = found.select("row", "secrets", F.aggregate("secrets", start, step).alias("walked"))
    clean = F.when(F.size("secrets") == 0, whole).otherwise(
        F.concat("walked.done", whole.substr(F.col("walked.at") + 1, F.length(whole))))
    return walked.select(*[clean.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns])


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the credentials in every document, with all their spans and a digest of the base kinds' spans."""
    found = find_secrets(documents(spark, folder))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))

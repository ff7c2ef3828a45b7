"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy (the set of rules that reject a
document) can be changed, compared or taken apart later without reading the
texts again.

Words are runs of characters other than ASCII white space.  A null or empty
text has no words, measures zero everywhere and fails ``few_words``.  Repeated
rows are measured one by one; null ids and extra columns do no harm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_BLANKS = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

MEASUREMENTS = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_capitals long"
)


def _count(data: bytes, of: bytes) -> int:
    return len(data) - len(data.translate(None, of))


def repeated_words(words: Sequence[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of consecutive words that occurs at least twice."""
    n = len(words) - window + 1
    if n < 2 or len(set(zip(*(words[i:] for i in range(window))))) == n:
        return 0
    windows = list(zip(*(words[i:] for i in range(window))))
    seen = Counter(windows)
    covered = end = 0
    for start, key in enumerate(windows):
        if seen[key] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def measure(data: bytes | None) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of ``MEASUREMENTS``."""
    data = data or b""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(_BLANKS)]
    return (
        len(words),
        len(data.translate(None, _BLANKS + _CONTINUATION)),
        _count(data, _SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        _count(data, _CAPITALS),
    )


def measurements(text: Column) -> Column:
    """A struct with the measurements of a text column."""
    names = [field.split()[0] for field in MEASUREMENTS.split(", ")]

    @F.pandas_udf(MEASUREMENTS)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return measured(text.cast("binary"))


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document fails, over the measurements."""

    name: str
    fails: str


#: A rule's place in this list is its bit, so new rules go to the end.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "100 * n_symbols > 30 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("capitals", "100 * n_capitals > 50 * word_chars"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the choice which rules reject a document."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
        return sum(bits[name] for name in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("standard", tuple(rule.name for rule in RULES))


def failure_bits(rules: Sequence[Rule] = RULES) -> Column:
    """One bit per failed rule, over columns named as the measurements."""
    bits = [F.expr(f"if({rule.fails}, {1 << i}L, 0L)") for i, rule in enumerate(rules)]
    return sum(bits[1:], bits[0])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its id, the measurements and ``failed``, the bits of the rules it fails."""
    measured = docs.select(F.col(id_col), measurements(F.col(text_col)).alias("measured"))
    return measured.select(id_col, "measured.*").withColumn("failed", failure_bits(rules))


def passes(failed: Column, policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """True where a document fails none of the policy's rules."""
    return failed.bitwiseAND(F.lit(policy.mask(rules))) == 0


def keep_passing(docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text") -> DataFrame:
    """The documents that a policy accepts, with their own columns only."""
    measured = F.struct(F.col(text_col).alias("text"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), measured.alias("measured"))
    rows = rows.select("row", measurements(F.col("measured.text")).alias("measured")).select("row", "measured.*")
    return rows.where(passes(failure_bits(), policy)).select("row.*")


def ablation(entries: DataFrame, policies: Iterable[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of each policy adds.

    Returns per policy version and rule: ``documents``, ``rejected`` by the
    policy, ``failing`` the rule, and ``rejected_alone``: those that the
    policy would accept without that rule.  The ledger is first counted by
    bit pattern, so the comparison itself runs over a few rows.
    """
    patterns = entries.groupBy("failed").agg(F.count("*").alias("n"))
    bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
    trials = [(p.version, name, p.mask(rules), bits[name]) for p in policies for name in p.rules]
    tried = patterns.withColumn(
        "trial",
        F.explode(F.array(*[
            F.struct(F.lit(v).alias("version"), F.lit(r).alias("rule"), F.lit(m).alias("mask"), F.lit(b).alias("bit"))
            for v, r, m, b in trials
        ])),
    ).select("trial.*", "n", "failed")
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return tried.groupBy("version", "rule").agg(
        F.sum("n").alias("documents"),
        count(hit != 0).alias("rejected"),
        count(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("failing"),
        count(hit == F.col("bit")).alias("rejected_alone"),
    )

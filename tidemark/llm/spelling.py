"""Grouping spelling variants: frequent words and their rarer near misses.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Each word is closed with a terminator and rotated to every
place.  Rotated so that the edited character stands last, two near words agree
in all that comes before it, so replacements and deletions become one equal
prefix.  Spark sorts all rotations, and near words stand side by side.

A group of equal prefixes holds words that differ in one character at one
place: never more than the alphabet has characters, however many words there
are.  Each word takes its count of neighbours and its best one from the group;
pairs are not listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
HELD_WORDS = 1 << 19  # distinct words that a task counts before it hands them on
END = "\0"


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` for each run of letters with enough characters and occurrences.

    Only A-Z is lower-cased.  Null and empty texts have no words; repeated rows
    all count.
    """
    run_of_letters = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        hand_on = lambda: pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})
        for batch in batches:
            for text in batch.column(0):
                seen.update(run_of_letters.findall((text.as_py() or b"").lower().decode()))  # bytes lower-case A-Z alone
                if len(seen) > HELD_WORDS:
                    yield hand_on()
                    seen.clear()
        yield hand_on()

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word (``whole``), and each with its last character taken off.

    ``first`` marks the first of equal characters in a row.  Taking off any of
    them gives the same word, which must count once.
    """
    word, at = F.col("word"), F.col("at")
    every = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    before = F.substr(word, F.lit(1), at)
    rotated = lambda skipped: F.concat(F.substr(word, at + 1 + skipped), F.lit(END), before)
    first = (at == 0) | (F.substr(word, at, F.lit(1)) != F.substr(word, at + 1, F.lit(1)))
    entry = lambda prefix, whole, first: F.struct(prefix.alias("prefix"), F.lit(whole).alias("whole"), first.alias("first"))
    entries = F.array(entry(rotated(0), True, F.lit(False)), entry(rotated(1), False, first))
    # There is no character to take off behind the last one.
    return every.select("word", "n", F.inline(F.slice(entries, 1, F.when(at < F.length("word"), 2).otherwise(1))))


def near_words(words: DataFrame) -> DataFrame:
    """For each word its number of near words, ``n_near``, and the most frequent of them, ``near`` (``n`` and ``word``).

    Of equally frequent near words the first in code-point order counts.
    """
    group = Window.partitionBy("prefix").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    me = F.struct((-F.col("n")).alias("minus_n"), "word")
    cut, once = ~F.col("whole"), ~F.col("whole") & F.col("first")
    top = lambda which, place=1: F.nth_value(F.when(which, me), place, True).over(group)
    count = lambda which: F.count_if(which).over(group)
    scanned = rotations(words).select(
        "word", "n", "whole", "first", me.alias("me"),
        top(F.col("whole")).alias("shorter"),
        top(once).alias("longer"), count(once).alias("n_longer"),
        top(cut).alias("replaced"), top(cut, 2).alias("second"), count(cut).alias("n_cut"),
    )
    shorter = F.when(F.col("first"), F.col("shorter"))
    other: Column = F.when(F.col("replaced") == F.col("me"), F.col("second")).otherwise(F.col("replaced"))
    found = scanned.select(
        "word",
        "n",
        F.when(F.col("whole"), F.col("n_longer")).otherwise(F.col("n_cut") - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
        F.when(F.col("whole"), F.col("longer")).otherwise(F.least(shorter, other)).alias("near"),
    ).where("n_near > 0")
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["near"].dataType).alias("near"))
    best = found.union(alone).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    return best.select("word", "n", "n_near", F.struct((-F.col("near.minus_n")).alias("n"), F.col("near.word").alias("word")).alias("near"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual form of each word: its most frequent near word, if that is ``ratio`` times as frequent.

    ``words`` has each ``word`` once, with its count ``n``.  Returns ``word``,
    ``form`` (null if it has none), ``root`` (where following the forms ends),
    ``n``, ``n_near`` and ``form_n``.
    """
    is_form = F.col("near.n") >= ratio * F.col("n")
    found = cut_lineage(near_words(words).select(
        "word", "n", "n_near", F.when(is_form, F.col("near.word")).alias("form"), F.when(is_form, F.col("near.n")).alias("form_n")
    ))
    # Each form is `ratio` times as frequent as its word, so chains are short; every round doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = steps.drop("moved")
        if steps.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Finding secrets such as access tokens and keys, and masking them.

A wide pattern proposes candidates: whatever is assigned to a name like
"password", and long runs of key-like characters with a digit.  Most are
harmless (plain words, host names, card numbers, paths), so a random forest
judges each by its length, the changes between kinds of characters, how much
of it common words cover, path signs, and the words around it.

The forest learns from labelled findings.  Where nobody has reviewed any,
``weak_labels`` takes them from the corpus: what is assigned to a name like
"token" is a secret unless it reads like prose or code, plain numbers and host
names are not, and the rest stays unlabelled for the forest to decide.  Invented
assignments are added, as a corpus may hold secrets of one kind only.

The fitted trees run as column expressions inside the scan, so texts are never
moved or joined.  Null and empty texts have no findings; repeated rows are
scanned one by one.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.sampling import sample_per_class
from tidemark.sources import cut_lineage

_KEY = "A-Za-z0-9+/=_.-"
NAMES = r"(?i:token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|bearer)"
_ASSIGNMENT = NAMES + r"[\w-]{0,40}[\"']?\s{0,9}[:=]\s{0,9}"
ASSIGNED = _ASSIGNMENT + r"[\"']?$"
_VALUE = r"""(?:"[^"\r\n]+(?=")|'[^'\r\n]+(?=')|["']?[^\s"']+)"""
_RUN = rf"(?<![{_KEY}])(?=[A-Za-z+/=_.-]*[0-9])(?=[{_KEY}]{{16}})(?![{_KEY}]*?{NAMES}[\w-]{{0,40}}=[{_KEY}])[{_KEY}]+"
CANDIDATE = rf"(?=[a-cpstA-CPST]){_ASSIGNMENT}{_VALUE}|{_RUN}"
_NAMED = "^" + _ASSIGNMENT + r"[\"']?"
#: Assigned values that are words, short numbers, sentences, or references and calls in code.
PLAIN = r"^[A-Za-z]?[a-z]{0,14}[.,;:!?)]*$|^[0-9.,;]{1,8}$|^[a-zA-Z]?[a-z]*[,.]? |^[$<{%(\[]|[(\[{]"
HARMLESS = r"^[0-9.+/=_-]+$|\.[a-z]{2,6}\.?$"
MASK = "[SECRET]"

SIGNS = ("length", "transitions", "digits", "word_cover", "path_signs", "named_before", "assigned", "quoted")



def _examples() -> list[str]:
    """Invented assignments: made-up passwords and keys of many kinds, and values that are none."""
    rng = random.Random(7)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    kinds = lower + upper + digits + "!#$%&*+-?@", lower + upper + digits, lower + upper, lower + digits
    names = "password", "db_passwd", "api_key", "secret", "access-token", "PWD"
    prose = "please", "none", "never tell it", "the smallest unit", "os.getenv(name)", "${value}", "4096", "required", "changed today"
    texts = []
    for i in range(600):
        value = "".join(rng.choices(kinds[i % 4], k=rng.randint(8, 40))) if i % 2 else rng.choice(prose)
        quote = rng.choice(["", '"', "'"])
        texts.append(f"{rng.choice(names)}{rng.choice([': ', ' = ', '='])}{quote}{value}{quote}")
    return texts


#: A fitted tree: a verdict, or (sign, limit, tree up to the limit, tree beyond it).
Tree = float | tuple[int, float, "Tree", "Tree"]


def common_words(docs: DataFrame, text_col: str = "text", n: int = 300) -> list[str]:
    """The ``n`` most frequent words of three or more ASCII letters, over all texts."""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\b[a-z]{3,}\b"), F.lit(0))).alias("word"))
    counts = found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n)
    return [row.word for row in counts.collect()]


def _signs(candidate: Column, before: Column, after: Column, words: list[str]) -> Column:
    length = F.length(candidate).cast("double")
    kinds = F.regexp_replace(candidate, "[a-z]+", "a")
    for run, kind in (("[B-Z]+|A+", "A"), ("[0-9]+", "0"), (r"[^aA0]+", "-")):
        kinds = F.regexp_replace(kinds, run, kind)
    known = "|".join(sorted(map(re.escape, words), key=lambda w: (-len(w), w))) or "(?!)"
    share_without = lambda pattern: 1 - F.length(F.regexp_replace(F.lower(candidate), pattern, "")) / length
    return F.array(
        length,
        F.length(kinds) / length,
        share_without("[0-9]"),
        share_without(known),
        F.length(F.regexp_replace(candidate, r"[^/\\.]", "")) + before.rlike(r"[/\\@]$").cast("double"),
        before.rlike(NAMES).cast("double"),
        before.rlike(r"[:=]\s*[\"']?$").cast("double"),
        (before.rlike(r"[\"']$") & after.rlike(r"^[\"']")).cast("double"),
    )


def findings(text: Column, words: list[str]) -> Column:
    """The candidates of a text in order: structs of ``name`` (what it is assigned to, if that was matched), ``candidate``, ``before``, ``after`` and ``signs``."""
    between = F.split(text, CANDIDATE, -1)
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    placed = F.transform(
        found,
        lambda c, i: F.struct(
            F.regexp_extract(c, _NAMED, 0).alias("name"),
            F.regexp_replace(c, _NAMED, "").alias("candidate"),
            F.right(F.concat(F.get(between, i), F.regexp_extract(c, _NAMED, 0)), F.lit(40)).alias("before"),
            F.left(F.get(between, i + 1), F.lit(20)).alias("after"),
        ),
    )
    return F.transform(
        placed, lambda f: f.withField("signs", _signs(f["candidate"], f["before"], f["after"], words))
    )


def weak_labels(candidate: Column, before: Column) -> Column:
    """1 for what is assigned to a secret's name, 0 for plain values, numbers and host names, else null."""
    assigned = before.rlike(ASSIGNED)
    return F.when(assigned & candidate.rlike(PLAIN), 0).when(assigned, 1).when(candidate.rlike(HARMLESS), 0).cast("double")


def labelled_findings(docs: DataFrame, words: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The weakly labelled findings of all documents: ``label``, ``signs`` and ``finding``, a hash of where it stands.

    If there is any document, invented examples come with them; their ``finding`` is null.
    """
    examples = docs.limit(1).select(
        F.lit(None).cast("long").alias("document"), F.explode(F.array(*map(F.lit, _examples()))).alias("text")
    )
    texts = docs.select(F.xxhash64(id_col, text_col).alias("document"), F.col(text_col).alias("text")).union(examples)
    found = texts.select("document", F.posexplode(findings(F.col("text"), words)).alias("place", "f"))
    rows = found.select(
        weak_labels(F.col("f.candidate"), F.col("f.before")).alias("label"),
        "f.signs",
        F.when(F.col("document").isNotNull(), F.xxhash64("document", "place")).alias("finding"),
    )
    return rows.where("label is not null")


def _read_trees(description: str) -> Iterator[Tree]:
    """The trees in Spark's description of a forest."""
    lines = iter([line.strip() for line in description.splitlines()])

    def read(line: str) -> Tree:
        if line.startswith("Predict: "):
            return float(line.removeprefix("Predict: "))
        sign, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = read(next(lines))
        next(lines)  # the matching Else
        return int(sign), float(limit), low, read(next(lines))

    for line in lines:
        if line.startswith("Tree "):
            yield read(next(lines))


def train(labelled: DataFrame, per_class: int = 5000, trees: int = 20, depth: int = 5) -> list[Tree]:
    """Fit the forest to about ``per_class`` findings of each label (1: secret, 0: harmless).

    Findings are drawn one by one, as many share the same signs.  Those without
    ``finding`` are all taken.
    With labels of one kind only there is nothing to tell apart: that label is
    everyone's verdict.  Without any, nothing counts as a secret.
    """
    rows = cut_lineage(labelled.select("label", "signs", "finding"))
    drawn = sample_per_class(rows.where("finding is not null"), "label", F.col("finding"), per_class)
    sample = drawn.select("label", "signs").union(rows.where("finding is null").select("label", "signs"))
    labels = [row.label for row in sample.select("label").distinct().collect()]
    if len(labels) < 2:
        return labels or [0.0]
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="vector", labelCol="label")
    fitted = forest.fit(sample.select("label", array_to_vector("signs").alias("vector")))
    return list(_read_trees(fitted.toDebugString))


def vote(trees: list[Tree], signs: Column) -> Column:
    """The share of trees that take a finding for a secret."""

    def verdict(tree: Tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        sign, limit, low, high = tree
        return F.when(signs[sign] <= limit, verdict(low)).otherwise(verdict(high))

    return sum(map(verdict, trees[1:]), verdict(trees[0])) / len(trees)


def scan(docs: DataFrame, trees: list[Tree], words: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per candidate: the document's id, ``place`` (its number in the text), ``candidate``, ``before``, ``after``, ``score`` and ``is_secret``."""
    found = docs.select(F.col(id_col), F.posexplode(findings(F.col(text_col), words)).alias("place", "f"))
    scored = found.select(id_col, "place", "f.*").withColumn("score", vote(trees, F.col("signs"))).drop("signs", "name")
    return scored.withColumn("is_secret", F.col("score") >= 0.5)


def mask(text: Column, trees: list[Tree], words: list[str]) -> Column:
    """The text with every secret replaced by ``MASK``; all else stays as it is."""
    shown = lambda f: F.concat(f["name"], F.when(vote(trees, f["signs"]) >= 0.5, MASK).otherwise(f["candidate"]))
    pieces = F.zip_with(
        F.split(text, CANDIDATE, -1),
        F.transform(findings(text, words), shown),
        lambda between, found: F.concat(between, F.coalesce(found, F.lit(""))),
    )
    return F.when(text.rlike(CANDIDATE), F.array_join(pieces, "")).otherwise(text)

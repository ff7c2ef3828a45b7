"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint's 64 bits are cut into blocks, three more than the bits that may
differ, so two close fingerprints agree in at least three blocks.  Distinct
fingerprints are joined on every choice of three blocks (about 38 bits) and
verified by their Hamming distance.

A crowded bucket, such as thousands of edited copies of one page, is not
paired up.  Its members are linked through the fingerprints halfway between
them: two fingerprints differ in at most two bits exactly when flipping at
most one bit of each leads to a common value.  That takes 65 rows for each
member, however large the bucket is, and loses no link.

A null or empty text has fingerprint zero and links like any other.  Repeated
rows and null ids are kept; a component's id is its smallest non-null id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.graph import components
from tidemark.sources import cut_lineage

SEED = 42
BITS = 64
CROWDED = 32  # members of a bucket beyond which they are linked without pairing them up


def simhash(data: bytes | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a UTF-8 text's word shingles, ASCII letters lower-cased."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def block_masks(max_distance: int) -> list[int]:
    """Masks that keep three of ``max_distance + 3`` blocks; close fingerprints agree under at least one."""
    n = max_distance + 3
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(blocks, 3)]


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (``a`` > ``b``) between distinct fingerprints ``print`` that connect all close ones."""
    if max_distance != 2:
        raise ValueError("crowded buckets are linked exactly for a distance of two bits only")
    choices = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(_signed(m)).cast("long")).alias("value"))
        for i, m in enumerate(block_masks(max_distance))
    ])
    keyed = prints.select("print", F.explode(choices).alias("key")).select("print", "key.*")
    sizes = keyed.groupBy("choice", "value").agg(F.count("*").alias("size")).where("size > 1")
    met = cut_lineage(keyed.join(sizes, ["choice", "value"]))

    few = met.where(F.col("size") <= CROWDED)
    pairs = few.select("choice", "value", F.col("print").alias("a")).join(
        few.select("choice", "value", F.col("print").alias("b")), ["choice", "value"]
    )
    close = pairs.where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))

    crowded = met.where(F.col("size") > CROWDED).select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)).cast("long") for i in range(BITS)])
    halfway = crowded.select("print", F.explode(flips).alias("flip")).withColumn(
        "between", F.col("print").bitwiseXOR(F.col("flip"))
    )
    first = halfway.groupBy("between").agg(F.min("print").alias("b"), F.count("*").alias("n")).where("n > 1")
    meeting = halfway.join(first, "between").where(F.col("print") > F.col("b")).select(F.col("print").alias("a"), "b")
    return close.select("a", "b").union(meeting).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: its id, ``print`` (signed fingerprint), ``component_id`` and ``root``.

    The component id is the smallest id among all documents that a chain of
    close fingerprints connects, and the root is one of these fingerprints.
    """
    marked = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")))
    prints = marked.groupBy("print").agg(F.min("id").alias("least"))
    roots = components(links(prints.select("print"), max_distance))
    rooted = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id", "root")
    return marked.join(named, "print").select(F.col("id").alias(id_col), "print", "component_id", "root")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """The documents without near-duplicates: of each component the smallest id stays.

    Rows with a null id have no name to drop them by and stay.  Rows that share
    an id are told apart by their fingerprints, so a text never goes for the
    sake of an unrelated one; repeated rows are reduced to one.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    row = F.struct(F.col(id_col).alias("id"), F.col("print").alias("print"))
    marks = found.where(found[id_col].isNotNull()).select("root", row.alias("row"))
    first = marks.groupBy("root").agg(F.min("row").alias("first"))
    fates = marks.join(first, "root").groupBy("row").agg(F.max(F.col("row") == F.col("first")).alias("stays"), F.count("*").alias("n"))
    fates = cut_lineage(fates.select("row.*", "stays", "n"))
    ids = fates.groupBy("id").agg(F.min("stays").alias("stays"), F.sum("n").alias("n"))
    gone, shared = ids.where("NOT stays OR n > 1"), ids.where("n > 1")
    kept = docs.join(gone, docs[id_col] == gone["id"], "left_anti")
    if shared.isEmpty():
        return kept
    several = docs.join(shared, docs[id_col] == shared["id"], "left_semi")
    name = max(docs.columns, key=len) + "_print"
    several = several.withColumn(name, fingerprint(several[text_col], shingle_words)).dropDuplicates([id_col, name])
    first = fates.where("stays")
    once = several.join(first, (several[id_col] == first["id"]) & (several[name] == first["print"]), "left_semi")
    return kept.unionByName(once.drop(name))

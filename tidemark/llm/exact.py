"""Exact deduplication that exchanges compressed fingerprints instead of texts.

1. Each task hashes its texts and sends every owner of a hash range the sorted
   fingerprints in that range, as Golomb-Rice coded gaps.
2. Owners answer each block with a bitmap of the fingerprints that another
   block holds too.
3. Only documents marked there (or repeated inside their own block) are
   suspects.  Their texts are compared byte for byte, and their groups formed.

Unique documents therefore never enter a comparison.  Texts are equal when
their bytes are; a null text counts as empty.  Of equal texts the row with the
largest id stays; among repeated rows with the same id exactly one stays, and
a null id is smaller than any other.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType, ArrayType

from tidemark.sources import cut_lineage

FINGERPRINT_BITS = 48
BLOCK_ROWS = 1 << 17  # rows of a task whose fingerprints are sorted and sent together


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted unsigned integers as Rice-coded gaps: all unary quotients, then all remainders."""
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    width = max(0, int(gaps.mean()).bit_length() - 1) if len(gaps) else 0
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return struct.pack("<IBI", len(gaps), width, len(unary)) + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    n, width, bits = struct.unpack_from("<IBI", data)
    body = np.frombuffer(data, np.uint8, offset=9)
    unary = np.unpackbits(body[: -(-bits // 8)], count=bits)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    rest = np.unpackbits(body[-(-bits // 8) :], count=n * width).reshape(n, width).astype(np.uint64)
    remainders = (rest << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + remainders, dtype=np.uint64)


def _send(owners: int):
    """Blocks of a task's documents: for each owner the coded fingerprints and, kept beside them, the rows."""

    def block(number: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        digests = np.frombuffer(b"".join(table["digest"].to_pylist()), ">u8").reshape(-1, 4)
        prints = digests[:, 0].astype(np.uint64) >> np.uint64(64 - FINGERPRINT_BITS)
        order = np.argsort(prints, kind="stable")
        table, prints = table.take(pa.array(order)), prints[order]
        sender = TaskContext.get().partitionId() << 16 | number
        owner = (prints * np.uint64(owners)) >> np.uint64(FINGERPRINT_BITS)
        cuts = [0, *(np.flatnonzero(np.diff(owner.astype(np.int64))) + 1).tolist(), len(prints)]
        for a, b in zip(cuts, cuts[1:]):
            distinct, copies = np.unique(prints[a:b], return_counts=True)
            ids, own = (table[c].slice(a, b - a).combine_chunks() for c in ("id", "digest"))
            wrap = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([sender], pa.int64()),
                    pa.array([int(owner[a])], pa.int32()),
                    pa.array([golomb_encode(distinct)], pa.binary()),
                    wrap(pa.array(copies, pa.int32())),
                    pa.array([sender << 17 | a], pa.int64()),
                    wrap(ids),
                    wrap(own),
                ],
                names=["sender", "owner", "prints", "copies", "first_row", "ids", "digests"],
            )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number = rows = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                if rows + part.num_rows > BLOCK_ROWS:
                    yield from block(number, pa.Table.from_batches(held))
                    held, rows, number = [], 0, number + 1
                held.append(part)
                rows += part.num_rows
        if rows:
            yield from block(number, pa.Table.from_batches(held))

    return run


def _answer(blocks: pd.DataFrame) -> pd.DataFrame:
    """For the blocks sent to one owner: which of their fingerprints another block holds too."""
    sent = [golomb_decode(p) for p in blocks["prints"]]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = values[counts > 1]
    marks = [np.packbits(np.isin(p, shared, assume_unique=True)).tobytes() for p in sent]
    return pd.DataFrame({"sender": blocks["sender"], "owner": blocks["owner"], "marks": marks})


def _receive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Back to one row per document, with the owner's mark."""
    for batch in batches:
        for i in range(batch.num_rows):
            copies = np.array(batch["copies"][i].as_py())
            marks = np.unpackbits(np.frombuffer(batch["marks"][i].as_py(), np.uint8), count=len(copies))
            suspect = np.repeat((marks > 0) | (copies > 1), copies)
            first = batch["first_row"][i].as_py()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(first, first + len(suspect))),
                    batch["ids"][i].values,
                    batch["digests"][i].values,
                    pa.array(suspect),
                ],
                names=["row", "id", "digest", "suspect"],
            )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def fingerprint_marks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``row``, ``id``, ``digest`` (SHA-256) and whether it is a ``suspect``."""
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), _digest(F.col(text_col)).alias("digest"))
    id_field = StructField("id", rows.schema["id"].dataType)
    blocks = cut_lineage(rows.mapInArrow(_send(owners), StructType([
        StructField("sender", LongType()),
        StructField("owner", IntegerType()),
        StructField("prints", BinaryType()),
        StructField("copies", ArrayType(IntegerType())),
        StructField("first_row", LongType()),
        StructField("ids", ArrayType(id_field.dataType)),
        StructField("digests", ArrayType(BinaryType())),
    ])))
    marks = blocks.select("sender", "owner", "prints").groupBy("owner").applyInPandas(
        _answer, "sender long, owner int, marks binary"
    )
    answered = blocks.drop("prints").join(marks, ["sender", "owner"])
    return answered.select("copies", "marks", "first_row", "ids", "digests").mapInArrow(
        _receive, StructType([StructField("row", LongType()), id_field, StructField("digest", BinaryType()), *StructType.fromDDL("suspect boolean")])
    )


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, kept or not.

    Returns the id, ``keep_id`` (the id of the row that stays), ``group_size``,
    ``kept`` and ``digest``, the SHA-256 of the text.
    """
    marks = cut_lineage(fingerprint_marks(docs, id_col, text_col))
    suspects = marks.where("suspect")
    groups = suspects.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("keep")
    )
    groups = groups.where("group_size > 1")
    # The byte comparison: grouping by the text itself collapses copies in each task before they move.
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("digest", _digest(F.col("text")))
    texts = texts.join(groups.select("digest"), "digest", "left_semi").select("text").distinct()
    compared = texts.groupBy(_digest(F.col("text")).alias("digest")).agg(F.count("*").alias("n_texts"))
    groups = groups.join(compared, "digest").select(
        "digest",
        F.when(F.col("n_texts") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.lit("two different texts share a SHA-256 digest")))
        .alias("group_size"),
        "keep",
    )
    grouped = suspects.join(groups, "digest", "left")
    alone = marks.where("not suspect").select("*", F.lit(None).cast("long").alias("group_size"), F.lit(None).cast(groups.schema["keep"].dataType).alias("keep"))
    return grouped.select(alone.columns).union(alone).select(
        F.col("id").alias(id_col),
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "digest",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their own columns."""
    marks = cut_lineage(mark_duplicates(docs, id_col, text_col).where("group_size > 1"))
    fates = marks.groupBy(F.col(id_col).alias("id"), "digest").agg(F.max("kept").alias("stays"), F.count("*").alias("n"))
    same = lambda fates: docs[id_col].eqNullSafe(fates["id"]) & (_digest(docs[text_col]) == fates["digest"])
    gone, repeated = fates.where("NOT stays OR n > 1"), fates.where("stays AND n > 1")
    kept = docs.join(gone, same(gone), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col]))

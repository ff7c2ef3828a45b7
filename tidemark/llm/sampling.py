"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, class_col: str, key: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, or all of a smaller one; rows without a class are left out.

    Rows are chosen by a hash of ``key``, so a rerun chooses the same ones.  The
    key must tell rows apart: those that share it are taken or left out together.
    ``weight`` is added: how many rows of its class each one stands for.
    """
    rows = rows.where(F.col(class_col).isNotNull())
    counts = rows.groupBy(class_col).count().collect()
    if not counts:
        return rows.withColumn("weight", F.lit(1.0))
    shares = F.create_map(*[F.lit(x) for value, n in counts for x in (value, min(1.0, per_class / n))])
    share = shares[F.col(class_col)]
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000).withColumn("weight", 1 / share)

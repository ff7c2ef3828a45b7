"""Looking back along ordered rows of a key without gathering the whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_so_far(
    rows: DataFrame, by: Sequence[str], block: str, order: Sequence[str], values: dict[str, Column], before: bool = False
) -> DataFrame:
    """Add for each name the latest value that is not null among the rows up to this one (``before``: without it).

    Rows are ordered by ``order`` within ``by``.  ``block`` is a column that
    rises with the order, such as the day of a time.  Rows are only sorted
    inside their block; what earlier blocks leave comes from one row per
    block.  A key with most of the rows is thus shared out like any other.
    """
    in_block = Window.partitionBy(*by, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    earlier_blocks = Window.partitionBy(*by).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    last_of_block = [F.max_by(v, F.when(v.isNotNull(), F.struct(*order))).alias(name) for name, v in values.items()]
    blocks = rows.groupBy(*by, block).agg(*last_of_block)
    blocks = blocks.select(*by, block, *[F.last(name, ignorenulls=True).over(earlier_blocks).alias(f"_{name}") for name in values])
    found = {name: F.coalesce(F.last(v, ignorenulls=True).over(in_block), F.col(f"_{name}")) for name, v in values.items()}
    return rows.join(blocks, [*by, block]).withColumns(found).drop(*[f"_{name}" for name in values])

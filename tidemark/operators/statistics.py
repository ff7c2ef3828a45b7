"""Descriptive statistics that stay exact without collecting a group into one task.

``percentile``-style aggregates buffer every value of a group; a job or a
currency holding a third of the rows would then sit in one task's memory.
Here the median is read off a value histogram instead: one row per
(group, distinct value) with its count (map-side combined), a running count
in value order, and the values at the middle positions.  The histogram is
bounded by the number of distinct values, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, value: str, by: Sequence[str], name: str = "median", count_name: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group; the mean of the two middle values for an even count."""
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(w))
    n = F.sum("_c").over(Window.partitionBy(*by))
    hist = hist.withColumn("_n", n)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    g = hist.groupBy(*by).agg(
        F.first("_n").alias("_n"),
        F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"),
    )
    out = g.withColumn(name, (F.col("_lo") + F.col("_hi")) / 2)
    if count_name:
        out = out.withColumnRenamed("_n", count_name)
    return out.drop("_lo", "_hi", "_n")


def mode(df: DataFrame, value: str, by: Sequence[str], name: str = "mode", count_name: str = "mode_count") -> DataFrame:
    """Most frequent value per group, the smallest on ties, with its count."""
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    key = F.struct((-F.col("_c")).alias("a"), F.col(value).alias("b"))
    return counts.groupBy(*by).agg(F.min_by(value, key).alias(name), F.max("_c").alias(count_name))


def dispersion(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Count, sample and population variance and standard deviation per group (as doubles)."""
    v = F.col(value).cast("double")
    return df.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.var_samp(v).alias("var_samp"),
        F.var_pop(v).alias("var_pop"),
        F.stddev_samp(v).alias("stddev_samp"),
        F.stddev_pop(v).alias("stddev_pop"),
    )


def distinct_attribute_count(fact: DataFrame, dim: DataFrame, key: str, attribute: str, by: Sequence[str], name: str) -> DataFrame:
    """Distinct dimension values reached by the facts; a blank (NULL or unmatched) counts as one value."""
    joined = fact.join(dim.select(key, attribute), key, "left")
    return joined.groupBy(*by).agg(
        (F.countDistinct(attribute) + F.max(F.col(attribute).isNull().cast("int"))).alias(name)
    )

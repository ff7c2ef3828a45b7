"""Whitening embeddings along their leading principal components.

The covariance matrix is never formed.  One pass over the distributed vectors
gives its product with a block of directions, XᵀXQ / n with X centred first.
A Chebyshev polynomial in the covariance, evaluated by its recurrence with one
pass per degree, damps the unwanted end of the spectrum.  QR makes the block
orthogonal again, and a Rayleigh-Ritz step turns it into estimates of
eigenvectors.  This repeats until the residuals certify every component.

The vectors are whole numbers (see ``on_grid``), so that counts, sums and
deviations are exact and equal vectors are recognised as equal.  Each distinct
vector counts once in the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.sources import cut_lineage

LARGEST = 1 << 40  # entries from here on count as not finite
DEGREE = 8
GUARD = 3  # directions carried for each component asked for
ANGLE = 1e-10  # an eigenvector counts as found when it is turned by no more than this
ROUNDING = 1e-13  # residuals below this share of the largest eigenvalue are rounding
GROUPS = 256  # partial sums that reach the driver at most
TASK_BYTES = 64 << 20


def on_grid(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """The entries in steps of 1/``steps``, rounded down, plus ``offset``.

    Null if the vector is null or has an entry that is null or not finite.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


@dataclass
class Centre:
    """Mean of the fitted vectors as sums / n, split into whole and fractional parts."""

    n: int
    sums: list[int]

    def __post_init__(self):
        self.whole = np.array([s // self.n for s in self.sums], np.int64)
        self.rest = np.array([s % self.n for s in self.sums], np.int64)

    def subtract(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / self.n

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """For each vector the sum of (n * x - sum)² over its entries, exactly; null beyond 38 digits."""
        steps = vectors - self.whole
        largest = self.n * (int(np.abs(steps).max(initial=0)) + 1)
        exact = np.int64 if largest**2 * len(self.sums) < 1 << 63 else object
        found = ((steps.astype(exact) * self.n - self.rest.astype(exact)) ** 2).sum(axis=1)
        if exact is np.int64:
            return pa.array(found).cast(pa.decimal128(38))
        return pa.array([pa.scalar(str(v)).cast(pa.decimal128(38)).as_py() if v < 10**38 else None for v in found], pa.decimal128(38))


@dataclass
class Whitening:
    """A fitted whitening: ``axes`` has one column for each component, divided by its standard deviation."""

    centre: Centre
    axes: np.ndarray
    explained: list[float]
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all blocks of vectors: in each task, in groups of tasks if there are many, and on the driver."""

    def in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [part(_matrix(b.column(0))) for b in batches if b.num_rows]
        if sums:
            yield pa.RecordBatch.from_pydict({"part": [np.sum(sums, axis=0).tobytes()]})

    def in_group(parts: pa.Table) -> pa.Table:
        ordered = parts.sort_by("task")["part"].to_pylist()
        return pa.table({"part": pa.array([np.sum([np.frombuffer(p) for p in ordered], axis=0).tobytes()], pa.binary())})

    parts = vectors.mapInArrow(in_task, "part binary")
    if vectors.rdd.getNumPartitions() > GROUPS:
        parts = parts.withColumn("task", F.spark_partition_id())
        parts = parts.groupBy(F.col("task") % GROUPS).applyInArrow(in_group, "part binary")
    return np.sum([np.frombuffer(p) for p in sorted(p["part"] for p in parts.collect())], axis=0)  # in an order that reruns share


def _centre(vectors: DataFrame) -> Centre | None:
    def in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for block in (_matrix(b.column(0)) for b in batches if b.num_rows):
            n, sums = n + len(block), sums + block.sum(axis=0).astype(object)
        if n:
            exact = pa.array([str(s) for s in sums]).cast(pa.decimal128(38))
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.ListArray.from_arrays([0, len(exact)], exact)], ["n", "sums"])

    parts = vectors.mapInArrow(in_task, "n long, sums array<decimal(38,0)>")
    totals = parts.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    found = totals.orderBy("pos").collect()
    return Centre(found[0]["n"], [int(t["total"]) for t in found]) if found else None


def leading_eigenvectors(
    apply: Callable[[np.ndarray], np.ndarray], dimensions: int, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their eigenvectors of a positive semidefinite matrix, known only by ``apply``."""
    random = np.random.default_rng(0)
    block = np.linalg.qr(random.normal(size=(dimensions, min(dimensions, GUARD * components))))[0]
    lowest = None
    for _ in range(100):
        image = apply(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        found = int((values[:components] > ROUNDING * dimensions * values[0]).sum())
        residuals = np.linalg.norm(image - block * values, axis=0)[:found]
        steps = np.abs(np.diff(values, append=-np.inf))
        gaps = np.minimum(steps, np.concatenate([[np.inf], steps[:-1]]))[:found]
        if np.all((residuals <= ANGLE * gaps) | (residuals <= ROUNDING * values[0])):
            return values[:found], block[:, :found]
        # The interval to damp ends below the wanted values; its lower end is known after the first polynomial.
        high = max(values[-1], values[found - 1] / 4)
        middle, half = (high + (lowest or 0.0)) / 2, (high - (lowest or 0.0)) / 2
        spread = np.log10((values[0] - middle) / (values[found - 1] - middle))
        degree = int(min(DEGREE, max(1, 10 / max(spread, 1e-9))))  # more would drown the smaller components
        krylov = [random.normal(size=dimensions)]
        krylov[0] /= np.linalg.norm(krylov[0])
        images = []
        before, block = block, (image - middle * block) / half
        for _ in range(degree - 1):
            image = apply(np.column_stack([block, krylov[-1]]))
            before, block = block, 2 * (image[:, :-1] - middle * block) / half - before
            images.append(image[:, -1])
            basis = np.column_stack(krylov)
            rest = images[-1] - basis @ (basis.T @ images[-1])
            rest -= basis @ (basis.T @ rest)
            krylov.append(rest / max(np.linalg.norm(rest), 1e-300))
        if lowest is None and images:
            basis = np.column_stack(krylov[:-1])
            lowest = max(0.0, np.linalg.eigvalsh(basis.T @ np.column_stack(images))[0])
            lowest = lowest if lowest < 0.99 * high else 0.0
        block = np.linalg.qr(block)[0]
    raise RuntimeError("the eigenvectors did not converge")


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit a whitening to the distinct vectors of a one-column table; None if there are none.

    Fewer components come back where the vectors vary in fewer directions.
    """
    spark = vectors.sparkSession
    distinct = cut_lineage(vectors.distinct())
    centre = _centre(distinct)
    if centre is None:
        return None
    n, dimensions = centre.n, len(centre.sums)
    # Each pass costs a task per partition, so there are no more than the cores or the bytes call for.
    distinct = distinct.coalesce(max(spark.sparkContext.defaultParallelism, 8 * n * dimensions // TASK_BYTES))

    def apply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = centre.subtract(x)
            return centred.T @ (centred @ block)

        return _total(distinct, part).reshape(block.shape) / n

    trace = _total(distinct, lambda x: np.array([(centre.subtract(x) ** 2).sum()]))[0] / n
    if trace == 0:
        return Whitening(centre, np.zeros((dimensions, 0)), [], 0.0)
    values, axes = leading_eigenvectors(apply, dimensions, components)
    axes = axes / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        whitened = centre.subtract(x) @ axes
        return whitened.T @ whitened

    covariance = _total(distinct, whitened_products).reshape(len(values), -1) / n
    return Whitening(centre, axes, (values / trace).tolist(), float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(rows: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The whitened vector of each row, with how far the row lies from the mean.

    Vectors are arrays of whole numbers without nulls.  Rows whose vector is
    null or empty, or has another length than most, are left out; repeated rows
    are all kept.  Returns the id, ``n`` (distinct vectors fitted), ``deviation``
    (sum of (n * x - sum)² over the entries), ``whitened`` and ``explained``
    (one entry for each component) and ``identity_error``, the largest deviation
    of the whitened vectors' covariance from the identity matrix.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector")).where(F.size("vector") > 0)
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (usual["length"] if usual else 0))
    model = fit(rows.select("vector"), components)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["vector"])
                whitened = (model.centre.subtract(vectors) @ model.axes).ravel()
                ends = np.arange(len(vectors) + 1, dtype=np.int32) * model.axes.shape[1]
                columns = [batch["id"], model.centre.deviations(vectors), pa.ListArray.from_arrays(ends, whitened)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

    schema = StructType([StructField("id", rows.schema["id"].dataType), *StructType.fromDDL("deviation decimal(38,0), whitened array<double>")])
    return rows.mapInArrow(project, schema).select(
        F.col("id").alias(id_col),
        F.lit(model.centre.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained if model else []).cast("array<double>").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )

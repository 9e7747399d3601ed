"""Whitened embeddings: uncorrelated components of unit variance, strongest first.

The covariance matrix is never formed, as that would halve the digits that
survive.  Each task reduces its centred rows to a small triangle by QR, triangles
are stacked and reduced again, and the last one has the same singular values
and directions as the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.singular import leading_directions
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import stable

COMPONENTS = 32
#: Entries are counted in steps of 1 / STEPS, which makes all sums exact.
STEPS, OFFSET = 64, 1_000_000
#: Triangles that one task stacks.
STACK = 16

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of vectors that are complete and finite; of several lengths only the commonest is kept."""
    entry = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entry.alias("v")).where(
        F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))) & (F.size("v") > 0)
    )
    sizes = rows.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("d")).first()
    return rows.where(F.size("v") == (sizes["d"] if sizes else 0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number vectors of each batch."""
    for batch in batches:
        if batch.num_rows:
            values = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
            yield np.asarray(batch.column(0)), np.floor(STEPS * values).astype(np.int64) + OFFSET


def _sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sum in each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array([len(x)]), pa.array([x.sum(axis=0)])], ["n", "s"])

    parts = rows.mapInArrow(run, "n long, s array<long>").select("n", F.posexplode("s").alias("i", "s"))
    found = parts.groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("i").collect()
    return (found[0]["n"] if found else 0), np.array([r["s"] for r in found], np.int64)


def _triangle(matrix: np.ndarray) -> list[float]:
    return np.linalg.qr(matrix, mode="r").ravel().tolist()


def reduced(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """A square matrix R for which R'R is the sum of outer products of the centred rows."""
    d = len(mean)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, d))
        for _, x in _blocks(batches):
            held = np.array(_triangle(np.vstack([held, x - mean]))).reshape(-1, d)
        yield pa.RecordBatch.from_arrays([pa.array([held.ravel()], pa.list_(pa.float64()))], ["r"])

    def stacked(key: tuple, table: pa.Table) -> pa.Table:
        parts = np.concatenate([np.asarray(r.values) for r in table["r"]]).reshape(-1, d)
        return pa.table({"at": pa.array([key[0].as_py()], pa.int32()), "r": pa.array([_triangle(parts) if len(parts) else []], pa.list_(pa.float64()))})

    triangles = stable(rows.mapInArrow(first, "r array<double>").withColumn("at", F.spark_partition_id()))
    last = triangles.agg(F.max("at")).first()[0] or 0
    while last:
        triangles = triangles.groupBy(F.floor(F.col("at") / STACK).cast("int").alias("group")).applyInArrow(stacked, "at int, r array<double>")
        last //= STACK
    r = np.array([x for row in triangles.collect() for x in row["r"]]).reshape(-1, d)
    return np.vstack([r, np.zeros((max(0, d - len(r)), d))])


class Whitening:
    """What a table of vectors needs to be whitened."""

    def __init__(self, n: int, total: np.ndarray, triangle: np.ndarray, components: int):
        self.n, self.total = n, total
        squares, directions = leading_directions(triangle, min(components, len(total)))
        e = squares / n
        self.explained = e[: directions.shape[1]] / (e.sum() or 1.0)
        # Whole numbers that vary at all have more variance than this.
        self.present = e[: directions.shape[1]] > max(1e-24 * e[0], 1e-20)
        self.scale = directions / np.sqrt(np.where(self.present, e[: directions.shape[1]], 1))

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.total / self.n) @ self.scale

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Exact sums of squared (n * x - total); null where one doesn't fit into 64 bits."""
        far = self.n * x - self.total
        if float(np.abs(far).max(initial=0)) ** 2 * far.shape[1] < 2**62:
            return (far * far).sum(axis=1).tolist()
        exact = (sum(v * v for v in row) for row in far.tolist())
        return [v if v < 2**63 else None for v in exact]


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all ``rows``; None without any."""
    n, total = _sums(rows)
    return Whitening(n, total, reduced(rows, total / n), components) if n else None


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the whitened rows' covariance is from the identity, as measured on all rows."""
    k = int(model.present.sum())
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A column of ones next to the components adds their sums to the products.
        products = np.zeros((k + 1, k + 1))
        for _, x in _blocks(batches):
            w = np.column_stack([sent.value.apply(x)[:, sent.value.present], np.ones(len(x))])
            products += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array([products.ravel()])], ["p"])

    parts = rows.mapInArrow(run, "p array<double>").select(F.posexplode("p").alias("i", "p"))
    p = np.array([r["p"] for r in parts.groupBy("i").agg(F.sum("p").alias("p")).orderBy("i").collect()]).reshape(k + 1, k + 1) / model.n
    return float(np.abs(p[:k, :k] - np.outer(p[k, :k], p[k, :k]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row (vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Vectors that
    are null, empty, or hold null or non-finite entries take no part.  Repeated
    rows count each time.  Components without variance have a null ``whitened``.
    """
    rows = usable(vectors)
    model = fit(rows, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    error = identity_error(rows, model)
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        k = m.scale.shape[1]
        for ids, x in _blocks(batches):
            columns = [
                pa.array(np.repeat(ids, k)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, m.n)),
                pa.array(m.deviation(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(m.apply(x).ravel(), mask=~np.tile(m.present, len(x))), pa.array(np.tile(m.explained, len(x))), pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in RESULT.split(", ")])

    return rows.mapInArrow(run, RESULT)


def whitening_report(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings' strongest components, whitened."""
    return whiten(read_table(spark, tables, "embeddings"))

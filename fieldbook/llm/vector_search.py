"""Nearest vectors by inner product, found from one byte per dimension.

Vectors are turned by a fixed random rotation, which evens out their
coordinates, and stored as signs with seven binary digits each.  With the
length of what rounding left out, the codes give an estimate of any inner
product and a sure bound on its error.  One matrix product estimates many
pairs; only vectors that may be among the k nearest are compared exactly.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.text import batches_of
from fieldbook.sources.tables import read_table

NEIGHBOURS = 20
#: Vectors and queries that one task compares.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 16_384
#: Queries in one matrix product.
TOGETHER = 64
RESULT_SCHEMA = "query_id long, vec_id long, score double"


@lru_cache(maxsize=1)
def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation wherever it is made."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((dimensions, dimensions)))[0]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of vectors that are neither null nor zero and hold finite numbers only."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col("embedding").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))


def _matrix(v: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one dimension as rows."""
    lists = v.combine_chunks() if isinstance(v, pa.ChunkedArray) else v
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def with_codes(vectors: DataFrame) -> DataFrame:
    """Index rows (vec_id, v, code, step, length, rest): a byte per dimension in units of ``step``, and the length of what it leaves out."""
    schema = pa.schema(
        [("vec_id", pa.int64()), ("v", pa.list_(pa.float64())), ("code", pa.binary())] + [(c, pa.float64()) for c in ("step", "length", "rest")]
    )

    def make(vec_id: pa.Array, v: pa.Array) -> dict:
        x = _matrix(v)
        turned = x @ rotation(x.shape[1])
        step = np.abs(turned).max(axis=1) / 127
        codes = np.rint(turned / step[:, None]).astype(np.int8)
        rest = np.linalg.norm(turned - codes * step[:, None], axis=1)
        return {"vec_id": vec_id, "v": v, "code": [c.tobytes() for c in codes], "step": step, "length": np.linalg.norm(x, axis=1), "rest": rest}

    return vectors.mapInArrow(
        batches_of(["vec_id", "v"], make, schema), "vec_id long, v array<double>, code binary, step double, length double, rest double"
    )


def _best(queries: pa.Table, block: pa.Table, k: int) -> tuple[list[int], list[int], list[float]]:
    """The k nearest vectors of one block for each query."""
    q_ids, ids = (t.column("vec_id").to_numpy() for t in (queries, block))
    q, x = (_matrix(t.column("v")) for t in (queries, block))
    d = x.shape[1]
    step, length, rest = (block.column(c).to_numpy() for c in ("step", "length", "rest"))
    longest = length.max()  # with lengths of at most 1, single precision is enough
    codes = np.frombuffer(b"".join(block.column("code").to_pylist()), np.int8).reshape(len(x), d)
    coded = (codes * (step / longest)[:, None]).astype(np.float32)
    error = ((rest + (d + 8) * 2.0**-23 * length) / longest + 1e-36).astype(np.float32)
    turned = (q / np.linalg.norm(q, axis=1, keepdims=True) @ rotation(d)).astype(np.float32)
    out: tuple[list[int], list[int], list[float]] = ([], [], [])
    for at in range(0, len(q), TOGETHER):
        estimate = turned[at : at + TOGETHER] @ coded.T
        for i, own in enumerate(estimate, at):
            sure = own - error
            sure[ids == q_ids[i]] = -np.inf
            least = np.partition(sure, -k)[-k] if len(x) > k else -np.inf
            near = np.flatnonzero(~(own + error < least) & (ids != q_ids[i]))
            score = (x[near] * q[i]).sum(axis=1)  # row by row, so that equal vectors score alike
            top = np.lexsort((ids[near], -score))[:k]
            out[0].extend([int(q_ids[i])] * len(top))
            out[1].extend(ids[near][top].tolist())
            out[2].extend(score[top].tolist())
    return out


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest other vectors, ties to the smaller id.

    Both inputs are index rows of one dimension.  Every block of queries
    meets every block of vectors once, each pair of blocks in a group of its
    own, and only the k best of a block leave it.
    """
    across = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    down = max(1, math.ceil(vectors.count() / BLOCK_VECTORS))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        placed = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _best(left, right, k) if len(left) and len(right) else ([], [], [])
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())], ["query_id", "vec_id", "score"])

    left = dealt(queries.select("vec_id", "v"), "a", across, "b", down).groupBy("a", "b")
    right = dealt(vectors, "b", down, "a", across).select("a", "b", *vectors.columns).groupBy("a", "b")
    found = left.cogroup(right).applyInArrow(search, RESULT_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    index = with_codes(usable(read_table(spark, tables, "embeddings"))).checkpoint()
    return nearest_vectors(index.where(F.col("vec_id") % 20 == 0), index)

"""Token ids of a corpus in compressed, searchable shard files.

Documents are laid out by ascending id and cut into shards.  A shard is one
Parquet file holding a wavelet matrix: a bit-plane for each binary digit of
the ids, with running counts that answer access, counting and occurrence
lookup from the packed bits alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.word_tokens import tokenizer_json, word_tokens
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir

#: A shard is closed at the first document end beyond this many tokens.
SHARD_TOKENS = 2**21
END_OF_DOCUMENT = 2
_BLOCK = 64  # bytes of a bit-plane between two running counts


class WaveletMatrix:
    """A sequence of ids as bit-planes, highest digit first.

    Each plane is the next digit of the ids after they were stably sorted by
    all higher digits.  ``zeros`` holds the number of 0 bits of each plane.
    """

    def __init__(self, length: int, planes: np.ndarray, zeros: np.ndarray):
        self.length, self.planes, self.zeros = length, planes, zeros
        ones = np.bitwise_count(planes).reshape(len(planes), -1, _BLOCK).sum(axis=2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), ones.cumsum(axis=1)], axis=1)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        planes = np.zeros((digits, (len(ids) // (8 * _BLOCK) + 1) * _BLOCK), np.uint8)
        zeros = np.zeros(digits, np.int64)
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for level in range(digits):
            bits = (ids & ids.dtype.type(1 << (digits - 1 - level))).astype(bool)
            packed = np.packbits(bits)
            planes[level, : len(packed)] = packed
            low = ids[~bits]
            zeros[level] = len(low)
            ids = np.concatenate([low, ids[bits]])
        return cls(len(ids), planes, zeros)

    def _bit(self, level: int, at: np.ndarray) -> np.ndarray:
        return (self.planes[level, at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        """1 bits of a plane in front of each position."""
        block = at // (8 * _BLOCK)
        rows = self.planes[level].reshape(-1, _BLOCK)[np.minimum(block, self.planes.shape[1] // _BLOCK - 1)]
        inside = np.unpackbits(rows, axis=1)
        keep = np.arange(8 * _BLOCK) < (at % (8 * _BLOCK))[:, None]
        return self.before[level, block] + (inside & keep).sum(axis=1, dtype=np.int64)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given positions."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, at), self._ones_before(level, at)
            out = (out << np.uint32(1)) | bit
            at = np.where(bit == 1, self.zeros[level] + ones, at - ones)
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences among the first ``end`` ids lie after the last plane."""
        lo, hi = 0, end
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, np.array([lo, hi])).tolist()
            one = token >> (len(self.planes) - 1 - level) & 1
            lo, hi = (int(self.zeros[level]) + a, int(self.zeros[level]) + b) if one else (lo - a, hi - b)
        return lo, hi

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token among the first ``end`` ids."""
        lo, hi = self._range(token, self.length if end is None else end)
        return hi - lo

    def positions(self, token: int) -> np.ndarray:
        """All positions of a token, ascending."""
        lo, hi = self._range(token, self.length)
        at = np.arange(lo, hi)
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            rank = at - int(self.zeros[level]) if one else at
            edges = np.arange(self.before.shape[1]) * 8 * _BLOCK
            count = self.before[level] if one else edges - self.before[level]
            block = np.searchsorted(count, rank, side="right") - 1
            bits = np.unpackbits(self.planes[level].reshape(-1, _BLOCK)[block], axis=1) == one
            at = block * 8 * _BLOCK + (bits.cumsum(axis=1) > (rank - count[block])[:, None]).argmax(axis=1)
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, restored from the last plane upwards."""
        out = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.length).view(bool)
            up = np.empty_like(out)
            up[~bits] = out[: self.zeros[level]]
            up[bits] = out[self.zeros[level] :] | out.dtype.type(1 << (len(self.planes) - 1 - level))
            out = up
        return out.astype(np.uint32)


SHARD_SCHEMA = "part int, shard int, part_start long, doc_ids array<long>, doc_tokens array<long>, zeros array<long>, planes binary"


def write_shards(docs: DataFrame, path: str, tokenizer: str, end: int = END_OF_DOCUMENT, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``text`` by ascending ``doc_id`` and write one file per shard under ``path``.

    ``tokenizer`` is the text of a tokenizer file.  Null text is one lone end
    id.  A shard ends with a document; ``part_start`` counts the ids of its
    part in front of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = pa.schema(
        [("part", pa.int32()), ("shard", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
        + [("doc_tokens", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())), ("planes", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(shared.value)
        part, shard, start, ids, found, tokens = 0, 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(found), "<u4"))
            row = [part, shard, start, ids, [len(x) // 4 for x in found], matrix.zeros, matrix.planes.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            doc_ids, texts, parts = batch.columns
            for doc_id, encoded, part in zip(doc_ids.to_pylist(), words.encode(texts, end), parts.to_pylist(), strict=True):
                ids.append(doc_id)
                found.append(encoded)
                tokens += len(found[-1]) // 4
                if tokens >= shard_tokens:
                    yield close()
                    shard, start, ids, found, tokens = shard + 1, start + tokens, [], [], 0
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, SHARD_SCHEMA)
    shards.write.partitionBy("part", "shard").option("compression", "zstd").parquet(path)


def read_matrix(length: int, zeros: list[int], planes: bytes) -> WaveletMatrix:
    return WaveletMatrix(length, np.frombuffer(planes, np.uint8).reshape(len(zeros), -1), np.array(zeros, np.int64))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document, read back from its shard.

    ``start`` counts the ids of all documents in front of it, ``ids`` are
    little-endian 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = shards.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    starts = totals.select(F.col("part").alias("p"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["doc_tokens"], np.int64)
                ends = n.cumsum()
                data = pa.py_buffer(read_matrix(int(n.sum()), row["zeros"], row["planes"]).ids())
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(np.append(0, ends) * 4), data])
                columns = [pa.array(np.full(len(n), row["part"], np.int32)), pa.array(row["doc_ids"], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ends - n + row["part_start"]), pa.array(n), ids.cast(pa.binary())], schema=schema)

    docs = shards.select("part", "part_start", "doc_ids", "doc_tokens", "zeros", "planes").mapInArrow(
        run, "part int, doc_id long, start long, n_tokens long, ids binary"
    )
    return docs.join(starts, F.col("part") == F.col("p")).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_store_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's ids to shard files and describe what they hold."""
    path = fresh_dir(spark, "token-shards")
    write_shards(read_table(spark, tables, "documents"), path, tokenizer_json("word_bpe_49k.json"))
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

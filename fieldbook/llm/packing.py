"""Training sequences of neighbouring documents, packed along a space-filling curve.

A document's token ids are hashed into a vector, which is projected to a few
dimensions.  Its cell's place on the Hilbert curve through that space becomes
the sort key, so documents of similar content end up side by side.  Each part
of the sorted corpus is cut into full sequences.  What is left at its end is
cut at powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.word_tokens import TEXTS, tokenizer_json, word_tokens
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DIMENSIONS = 3
#: Grid cells along each dimension: 2 to this power.
GRID_BITS = 10
HASH_BUCKETS = 65_536


def hilbert_keys(cells: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Places of grid cells (a row each) on the Hilbert curve, whose neighbours are neighbours in space.

    From the highest digit down, each orthant's own curve is a mirrored or
    turned copy; undoing that turn in the lower digits leaves Gray codes.
    """
    x = cells.T.astype(np.int64)
    for digit in range(bits - 1, 0, -1):
        low = (1 << digit) - 1
        for i in range(len(x)):
            upper = (x[i] >> digit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    keys, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for digit in range(bits - 1, -1, -1):
        for row in x:
            parity ^= row >> digit & 1
            keys = keys << 1 | parity
    return keys


def _directions() -> np.ndarray:
    """A fixed random direction in the small space for each hashed token."""
    return np.random.default_rng(7).standard_normal((HASH_BUCKETS, DIMENSIONS)).astype(np.float32)


def curve_keys(documents: list[bytes], directions: np.ndarray) -> np.ndarray:
    """Sort keys of documents, from the different tokens that each one holds."""
    points = np.array([directions[np.unique(np.frombuffer(ids, "<u4")) % HASH_BUCKETS].sum(axis=0) for ids in documents])
    unit = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(((unit + 1) / 2 * (2**GRID_BITS - 1)).astype(np.int64))


def encode_documents(docs: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT) -> DataFrame:
    """(doc_id, key, ids): little-endian 32-bit ids with the end id, and the place on the curve."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, directions = word_tokens(shared.value), _directions()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                doc_ids, texts = batch.slice(at, TEXTS).columns
                ids = words.encode(texts, end)
                keys = curve_keys(ids, directions)
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(keys, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "key", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, key long, ids binary")


PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _pieces(docs: Iterator[tuple[int, bytes]], first: int, size: int) -> Iterator[tuple]:
    """Rows of PIECE_SCHEMA: the stream of documents cut at sequence ends."""
    sequence, held, filled = first, [], 0

    def cut(doc_id: int, ids: bytes, start: int, room: int) -> tuple[int, int, bytes, int]:
        return doc_id, start, ids[4 * start : 4 * (start + room)], len(ids) // 4

    for doc_id, ids in docs:
        start = 0
        while start < len(ids) // 4:
            piece = cut(doc_id, ids, start, size - filled)
            held.append(piece)
            start += len(piece[2]) // 4
            filled += len(piece[2]) // 4
            if filled == size:
                yield from _placed(held, sequence)
                sequence, held, filled = sequence + 1, [], 0
    while filled:  # the rest, as sequences whose lengths are powers of two
        room = take = 1 << (filled.bit_length() - 1)
        now, later = [], []
        for doc_id, start, ids, total in held:
            k = min(take, len(ids) // 4)
            if k:
                now.append((doc_id, start, ids[: 4 * k], total))
            if k < len(ids) // 4:
                later.append((doc_id, start + k, ids[4 * k :], total))
            take -= k
        yield from _placed(now, sequence)
        sequence, held, filled = sequence + 1, later, filled - room


def _placed(pieces: list[tuple[int, int, bytes, int]], sequence: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, ids, total in pieces:
        yield doc_id, start, len(ids) // 4, total, sequence, offset, ids
        offset += len(ids) // 4


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``size`` tokens.

    Null text is one lone end id.  Equal documents lie side by side, ordered
    by id.  ``size`` is a power of two.
    """
    path = fresh_dir(docs.sparkSession, "encoded")
    encode_documents(docs, tokenizer).write.option("compression", "zstd").parquet(path)  # read twice by the sort
    ordered = docs.sparkSession.read.parquet(path).repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "ids")
    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        head = next(rows, None)
        if head is None:
            return
        # Sequence numbers start anew, far apart, in each part of the sorted corpus.
        pieces = _pieces(((doc_id, ids) for _, doc_id, ids in chain([head], rows)), head[0] << 40, size)
        while some := list(islice(pieces, 4096)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some, strict=True), kinds, strict=True)], names)

    return ordered.select(F.spark_partition_id().alias("part"), "doc_id", "ids").mapInArrow(run, PIECE_SCHEMA)


def packing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables, "documents"), tokenizer_json("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Removing passages that stand elsewhere in the corpus before, byte by byte.

Every string of ``length`` bytes that starts earlier in the corpus makes its
later occurrences removable.  Finding them is suffix sorting cut off at
``length`` bytes, by refining buckets: strings of 8 bytes are their own bucket
ids, and the id of a string twice as long comes from the ids of its halves, so
each round reuses the ids that the last one updated.  Ids are 64-bit
fingerprints instead of ranks, as ranks would need all suffixes in one order.

Neighbouring starts are handled together, in three levels of buckets:

1. Runs of starts whose strings have the same smallest shorter string in them.
   That string is the bucket; runs alone in their bucket hold nothing repeated.
2. Parts of runs, at most 8 starts that have nearly all of their bytes in common.
3. Single starts.

Among equal pieces of a bucket the earliest stays and the others go.  Only where
a bucket also holds different pieces are its earliest ones looked at on the next
level, as they may still have some starts in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import stable

LENGTH = 100
#: String starts that are refined at a time.
SLICE = 1 << 17

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

#: Starts in a piece of the second level.
PART = 8
#: Bits in the filter of buckets with several runs.  It has a fixed size and may let other runs pass, which costs time only.
FILTER_BITS = 1 << 26

# A place packs a 22-bit hash of the text, a start below 2**31, a number of neighbouring starts below 128,
# the level (0 to 2) and whether the piece's bucket holds different pieces.  The hash tells texts apart that share a doc_id.
_TEXT_BITS, _START_BITS, _RUN_BITS, _MARK_BITS = 22, 31, 7, 3


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Ids of strings from the ids of their first and last parts."""
    x = a * _M1
    x ^= x >> np.uint64(29)
    x += b
    x *= _M2
    x ^= x >> np.uint64(32)
    return x


def bucket_ids(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Ids of all strings of 8, 16, 32... bytes up to ``length``, and of ``length`` bytes."""
    ids = {8: np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), 0, (1,)).copy()}
    size = 8
    while 2 * size <= length:
        ids[2 * size] = _joined(ids[size][:-size], ids[size][size:])
        size *= 2
    if size < length:
        ids[length] = _joined(ids[size][: size - length], ids[size][length - size :])
    return ids


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: size - width], values[width - size :]) if size < width else values


def short_length(length: int) -> int:
    """Bytes of the strings that represent longer ones: about a third of ``length``."""
    if length < 16:
        raise ValueError("repeated strings must have 16 bytes or more")
    return 8 << max(0, (length // 24).bit_length() - 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one array of bytes, and where each one starts; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


class Pieces:
    """The buckets of one stretch of text on all three levels."""

    def __init__(self, data: np.ndarray, length: int):
        self.length, self.short = length, short_length(length)
        self.ids = bucket_ids(data, length)
        self.whole = self.ids[length]
        # What the starts of a second-level piece have in common, as two strings that overlap.
        self.common = max(size for size in self.ids if size <= length - PART + 1)

    def runs(self, edges: np.ndarray) -> tuple[np.ndarray, ...]:
        """(start, size, bucket, content) of the runs, which also end at ``edges``."""
        short = self.ids[self.short]
        low = smallest_within(short, self.length - self.short + 1)
        # A run ends where another shorter string takes over.
        change = np.flatnonzero((low[1:] != low[:-1]) | (short[: len(low) - 1] == low[:-1])) + 1
        start = np.unique(np.concatenate([[0], change, edges[(edges > 0) & (edges < len(low))]]))
        size = np.diff(np.append(start, len(low)))
        return start, size, low[start], self._content(start, size)

    def _content(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return _joined(_joined(self.whole[start], self.whole[start + size - 1]), size.astype(np.uint64))

    def parts(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """The runs in pieces of at most PART starts, counted from the shorter string that they share."""
        last = start + size - 1
        window = np.lib.stride_tricks.sliding_window_view(self.ids[self.short], self.length - self.short + 1)
        shared = last + np.array([window[i].argmin() for i in last.tolist()], np.int64)
        nearest, farthest = (shared - last) // PART, (shared - start) // PART
        count = farthest - nearest + 1
        run = np.repeat(np.arange(len(start)), count)
        step = nearest[run] + np.arange(len(run)) - np.repeat(count.cumsum() - count, count)
        latest = shared[run] - PART * step
        first, end = np.maximum(start[run], latest - PART + 1), np.minimum(last[run], latest) + 1
        ids = self.ids[self.common]
        bucket = _joined(ids[latest], ids[latest + self.length - PART + 1 - self.common])
        return first, end - first, bucket, self._content(first, end - first)

    def single(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every start of the given pieces by itself."""
        at = np.repeat(start - (size.cumsum() - size), size) + np.arange(size.sum())
        # Next to the string's own id, that of its first bytes makes chance matches still rarer.
        return at, np.ones(len(at), np.int64), self.ids[self.short][at], self.whole[at]


def stretches(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(start, end, edges) of stretches to handle at a time.

    They begin with a text, or SLICE after another cut in a longer one, so that
    a text is cut alike whatever stands around it.
    """
    sizes = np.diff(starts)
    extra = np.maximum(sizes - 1, 0) // SLICE
    inner = np.repeat(starts[:-1], extra) + SLICE * (1 + np.arange(extra.sum()) - np.repeat(extra.cumsum() - extra, extra))
    cuts = np.unique(np.concatenate([starts, inner]))
    edges = np.concatenate([cuts, starts[1:] - length + 1])
    at = 0
    while at + length <= len(data):
        end = int(cuts[min(np.searchsorted(cuts, at + SLICE), len(cuts) - 1)])
        yield at, end, edges - at
        at = end


def runs_of(data: np.ndarray, starts: np.ndarray, length: int, often: np.ndarray | None) -> Iterator[tuple]:
    """(stretch start, pieces, text number, start, size, bucket, content) of the runs that pass the filter ``often``."""
    for at, end, edges in stretches(data, starts, length):
        pieces = Pieces(data[at : end + length - 1], length)
        start, size, bucket, content = pieces.runs(edges)
        text = np.searchsorted(starts, start + at, side="right") - 1
        ok = (start + at + length <= starts[text + 1]) & (start + at < end)
        if often is not None:
            bit = (bucket & np.uint64(FILTER_BITS - 1)).astype(np.int64)
            ok &= (often[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
        yield at, pieces, text[ok], start[ok], size[ok], bucket[ok], content[ok]


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, id, part, text): ``id`` is never null, ``part`` tells texts of one id apart."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(-(2**63))).alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(2**_TEXT_BITS - 1).alias("part"),
        "text",
    )


def _place(part: np.ndarray, start: np.ndarray, size: np.ndarray, level: int) -> np.ndarray:
    return (((part << _START_BITS) | start) << _RUN_BITS | size) << _MARK_BITS | level << 1


def _unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, sizes and marks (twice the level, and 1 more in a mixed bucket)."""
    run = places >> _MARK_BITS
    return (run >> _RUN_BITS) & (2**_START_BITS - 1), run & (2**_RUN_BITS - 1), places & (2**_MARK_BITS - 1)


FOUND = "bucket long, content long, id long, place long"


def _batch(bucket: np.ndarray, content: np.ndarray, own: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (bucket.view(np.int64), content.view(np.int64), own, place)], ["bucket", "content", "id", "place"])


def _runs(texts: DataFrame, length: int, often: Broadcast | None = None) -> DataFrame:
    """The first level: all runs, or those that pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(2))
            own, part = (np.asarray(batch.column(i)) for i in (0, 1))
            for at, _, text, start, size, bucket, content in runs_of(data, starts, length, often and often.value):
                yield _batch(bucket, content, own[text], _place(part[text], start + at - starts[text], size, 0))

    return texts.select("id", "part", "text").mapInArrow(run, FOUND)


def _refined(texts: DataFrame, first: DataFrame, length: int, level: int) -> DataFrame:
    """The pieces, one level down, of earliest pieces whose bucket holds different ones."""
    open_places = first.where(F.col("place").bitwiseAND(1) == 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(3))
            for i, places in enumerate(batch.column(4)):
                start, size, _ = _unpacked(np.sort(np.asarray(places.values)))
                # Only the part of the text with such pieces is read.
                low = int(start[0])
                pieces = Pieces(data[starts[i] + low : starts[i] + int((start + size).max()) + length - 1], length)
                at, n, bucket, content = (pieces.parts if level == 1 else pieces.single)(start - low, size)
                own, part = (np.full(len(at), batch.column(c)[i].as_py()) for c in (1, 2))
                yield _batch(bucket, content, own, _place(part, at + low, n, level))

    # All columns of ``texts`` are kept, so that every use of them shares one shuffle.
    joined = texts.join(_by_text(open_places), ["id", "part"])
    return joined.select(*texts.columns, "places").mapInArrow(run, FOUND)


def _first_of_each(found: DataFrame) -> DataFrame:
    """(bucket, content, first): the earliest of equal pieces."""
    return found.where("bucket IS NOT NULL").groupBy("bucket", "content").agg(F.min(F.struct("id", "place")).alias("first"))


def _earliest(found: DataFrame) -> DataFrame:
    """(id, place) of the earliest of equal pieces, marked where their bucket also holds different pieces."""
    # Both uses of ``first`` need the same rows and columns, so that Spark computes it once:
    # hence the filter, which the join would add to one of them, and the count of ``first`` instead of rows.
    first = _first_of_each(found)
    mixed = first.groupBy("bucket").agg(F.count("first").alias("n")).where("n > 1")
    marked = first.join(mixed, "bucket", "left").select("first.id", "first.place", F.col("n").isNotNull().cast("long").alias("mixed"))
    return marked.select("id", F.col("place").bitwiseOR(F.col("mixed")).alias("place"))


def _by_text(places: DataFrame) -> DataFrame:
    part = F.shiftright("place", _START_BITS + _RUN_BITS + _MARK_BITS)
    return places.groupBy("id", part.alias("part")).agg(F.collect_list("place").alias("places"))


def _bits(buckets: DataFrame) -> np.ndarray:
    """The filter's bits for all ``buckets``."""
    at, width = F.col("bucket").bitwiseAND(FILTER_BITS - 1), 32_768
    rows = buckets.groupBy(F.floor(at / width).alias("row")).agg(F.bitmap_construct_agg(at % width).alias("bits"))
    out = np.zeros((FILTER_BITS // width, width // 8), np.uint8)
    for row in rows.collect():  # at most FILTER_BITS bits in all
        out[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def repeated_starts(data: np.ndarray, starts: np.ndarray, listed: np.ndarray, marks: np.ndarray, length: int, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending starts and sizes of all pieces that aren't the earliest of their kind.

    ``listed`` holds the earliest ones as start * 128 + size, ``marks`` their levels.
    """
    earliest = [np.sort(listed[marks >> 1 == level]) for level in range(3)]
    unsettled = [np.sort(listed[marks == 2 * level + 1]) for level in range(2)]

    def has(held: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        key = start << _RUN_BITS | size
        spot = np.searchsorted(held, key)
        return np.append(held, -1)[spot] == key

    out = []
    for at, pieces, _, start, size, *_ in runs_of(data, starts, length, often):
        for level in range(3):
            stays = has(earliest[level], start + at, size)
            out.append((start[~stays] + at, size[~stays]))
            if level == 2 or not len(start):
                break
            open_ = has(unsettled[level], start + at, size)
            start, size, *_ = (pieces.single if level else pieces.parts)(start[open_], size[open_])
    start, size = (np.concatenate([x[i] for x in out]) if out else np.empty(0, np.int64) for i in range(2))
    order = np.argsort(start, kind="stable")
    return start[order], size[order]


def merged_spans(start: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """Separate (start, end) rows that cover the strings of the given ascending pieces."""
    if not len(start):
        return np.empty((0, 2), np.int64)
    end = np.maximum.accumulate(start + size - 1 + length)
    new = np.append(True, start[1:] > end[:-1])
    return np.column_stack([start[new], end[np.append(new[1:], True)]])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, kept, removed): each text as UTF-8 bytes without what stands earlier in the corpus.

    A byte goes if a string of ``length`` bytes covering it also starts earlier:
    in a text of a smaller ``doc_id``, or earlier in the same text.  ``removed``
    lists the spans cut out as (start, end).  Null text counts as empty, and a
    null ``doc_id`` as the smallest.  Rows that repeat a ``doc_id`` and its text
    are one document; different texts of one ``doc_id`` are told apart and
    ordered by a hash.  Other columns are ignored.
    """
    texts = _keyed(docs)
    several = _runs(texts, length).groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    often = docs.sparkSession.sparkContext.broadcast(_bits(several))
    runs = stable(_earliest(_runs(texts, length, often)))
    # The last two levels and the cut below are one plan, in which texts are shuffled once.
    parts = _earliest(_refined(texts, runs, length, 1))
    single = _first_of_each(_refined(texts, parts, length, 2)).select("first.*")
    earliest = _by_text(runs.union(parts).union(single))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            data, starts = text_bytes(batch.column(3))
            lists = batch.column(4)
            places = np.asarray(lists.flatten())
            start, size, marks = _unpacked(places)
            start = start + np.repeat(starts[:-1], np.asarray(pc.fill_null(pc.list_value_length(lists), 0)))
            gone = merged_spans(*repeated_starts(data, starts, start << _RUN_BITS | size, marks, length, often.value), length)
            # Spans of neighbouring texts can touch, so they are cut at the texts' ends.
            kept, removed = [], []
            first = np.searchsorted(gone[:, 1], starts[:-1], side="right").tolist()
            last = np.searchsorted(gone[:, 0], starts[1:], side="left").tolist()
            for a, b, i, k in zip(starts[:-1].tolist(), starts[1:].tolist(), first, last, strict=True):
                own = [(max(a, x), min(b, y)) for x, y in gone[i:k].tolist() if a < b]
                ends = [a, *(y for _, y in own)]
                kept.append(b"".join(data[x:y].tobytes() for x, y in zip(ends, [*(x for x, _ in own), b], strict=True)))
                removed.append([{"start": x - a, "end": y - a} for x, y in own])
            columns = [batch.column(0), pa.array(np.diff(starts)), pa.array(kept, pa.binary()), pa.array(removed, spans)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "kept", "removed"])

    marked = texts.join(earliest, ["id", "part"], "left").select(*texts.columns, "places")
    return marked.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")


def repeated_text_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document was removed, and a digest of what stays."""
    found = remove_repeats(read_table(spark, tables, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )

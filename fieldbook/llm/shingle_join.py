"""Documents linked by the Jaccard similarity of their word shingles, found with parity sketches.

Every shingle flips one bit of a document's sketch, so two sketches differ in
no more bits than the sets in members.  Similar sets of similar size differ in
few members: cut by hash range into more slices than that number, they agree in
whole slices.  Equal slices within a size band are therefore joined, whole
sketches rule most candidates out, and the shingle sets themselves confirm the
rest.

Where sets may differ in more members, slices would hold too few shingles to
tell texts apart.  The corpus pipeline joins runs of neighbouring hashes instead.

Exact copies are one node throughout.  Within a group that shares a key only
a spanning forest of the likely links is confirmed.  Where a confirmation
fails, all likely links between the parts that stayed separate are checked, so
no link between separate components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.components import components
from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir

SHINGLE_WORDS = 3
#: By default documents link when PERCENT * union <= 100 * intersection.
PERCENT = 90
#: A band spans this many steps of the largest size ratio that similar sets can have.
BAND_STEPS = 3
#: Slices beyond those that may differ, as a share of them.
SPARE = 0.08
#: The chance that similar sets share no run among the hashes looked at is below 2 ** -MISS_BITS.
MISS_BITS = 40
SKETCH_BITS = 512
#: Members of a group that one task compares with each other.
TILE = 4096
REMEMBERED_WORDS = 600_000
#: Rows of 32,768 bits in the filter that tells which texts to read again: 4 MB at most.
FILTER_ROWS = 1024

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * _M1
    x = (x ^ (x >> np.uint64(29))) * _M2
    return x ^ (x >> np.uint64(32))


class Shingler(dict):
    """Hashed sets of shingles of ``size`` words; remembers the hashes of words."""

    def __init__(self, size: int):
        self.size = size

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes of the text's shingles; fewer words than a shingle count as one."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = (text or "").encode().lower().split()  # both treat ASCII only
        h = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        n = max(1, len(h) - self.size + 1) if len(h) else 0
        out = np.full(n, min(len(h), self.size), np.uint64)
        for i in range(min(len(h), self.size)):
            out = _mixed(out * _M1 + h[i : i + n])
        return np.unique(out)


def most_different(sizes: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Members in which two linked sets may differ, given the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def bands(n: int, percent: int) -> list[tuple[int, int, int]]:
    """(band, slices, slices that may differ) in which a set of ``n`` shingles can meet all similar ones.

    That is its own band, and the next where larger similar sets reach into it.
    """
    width = (100 / percent) ** BAND_STEPS
    own = int(math.log(n) / math.log(width) + 1e-9)
    found = [own] + [own + 1] * (n * 100 / percent >= width ** (own + 1) * (1 - 1e-9))
    differ = [(b, int(most_different(2 * math.ceil(width ** (b + 1) + 1), percent))) for b in found]
    return [(b, d + 1 + math.ceil(SPARE * d), d) for b, d in differ if d]  # none: only equal sets could link


def slice_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """A key for each slice of the set in each of its bands: the exclusive or of the hashes in a range.

    Linked sets agree in at least ``slices - differ`` slices.  A set with fewer
    empty slices than that shares one that isn't empty with each linked set, so
    it needs no keys for empty ones, which unrelated sets have in common too.
    """
    out = [np.empty(0, np.uint64)]
    for band, slices, differ in bands(len(hashes), percent) if len(hashes) else []:
        at = (((hashes >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        if len(first) > differ:
            number, bits = at[first], np.bitwise_xor.reduceat(hashes, first)
        else:
            number, bits = np.arange(slices), np.zeros(slices, np.uint64)
            bits[at[first]] = np.bitwise_xor.reduceat(hashes, first)
        out.append(_mixed(bits + _mixed(number.astype(np.uint64) + np.uint64(band << 32))))
    return np.concatenate(out).view(np.int64)


def run_length(percent: int) -> int:
    """Members of a run that any two linked, unequal sets have in common.

    Linked sets share at least q = percent / (100 - percent) members for each
    one in which they differ.  D such members leave D + 1 runs, the longest of
    which has (q + 1) / 2 members or more, rounded down.
    """
    return max(1, 50 // (100 - percent))


def run_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """A key for each run of neighbours among the smallest hashes.

    Small sets are looked at whole.  In larger ones each separate run is
    common to linked sets with a chance of (percent / 100) ** length at
    least, so a fixed number of them suffices.
    """
    length = run_length(percent)
    runs = math.ceil(MISS_BITS / -math.log2(1 - (percent / 100) ** length))
    first = hashes[: runs * length]
    n = max(0, len(first) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length if n else 0):
        out = _mixed(out * _M1 + first[i : i + n])
    return out.view(np.int64)


def sketch(hashes: np.ndarray) -> bytes:
    """The whole set's parity in SKETCH_BITS bits."""
    return np.packbits(np.bincount((hashes >> np.uint64(6)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1).tobytes()


#: Makes the keys under which a set of hashes meets those that overlap it by a percentage.
Keys = Callable[[np.ndarray, int], np.ndarray]


def describe(docs: DataFrame, words: int, percent: int, keys_of: Keys) -> DataFrame:
    """(doc_id, n, same, sketch, keys) of every document; ``same`` is equal for equal shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                h = shingler.shingles(text)
                rows.append((len(h), xxhash.xxh128_digest(h.tobytes()), sketch(h), keys_of(h, percent)))
            n, same, sketches, keys = zip(*rows, strict=True) if rows else [()] * 4
            columns = [pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "same", "sketch", "keys"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, "doc_id long, n long, same binary, sketch binary, keys array<long>")


def _forest(likely: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``likely`` (a lower triangle) connects, without circles."""
    part, out = np.arange(len(likely)), []
    for k in np.flatnonzero(likely.any(axis=1)).tolist():
        near = np.flatnonzero(likely[k])
        parts, first = np.unique(part[near], return_index=True)
        new = parts != part[k]
        out += [(int(i), k) for i in near[first[new]]]
        part[np.isin(part, parts)] = part[k]
    return out


def _likely_links(members: DataFrame, percent: int, forest: bool) -> DataFrame:
    """(u, v) of nodes that share a key and whose sketches allow a link.

    ``members`` has key, node, n, sketch and part.  Nodes of one part are
    known to be connected and aren't compared.  Large groups are cut into
    tiles, and every two tiles meet in a group of their own.
    """
    large = members.groupBy("key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 1")
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = members.join(F.broadcast(large), "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    placed = dealt.withColumn("tile", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = placed.select(
        F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("g"), "tile", (F.col("tile") != F.col("other")).alias("cross"),
        "node", "n", "sketch", "part",
    )

    def compare(rows: list[tuple]) -> list[tuple[int, int]]:
        _, tile, cross, node, n, sketches, part = zip(*rows, strict=True)
        tile, node, n, part = map(np.array, (tile, node, n, part))
        bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(rows), -1)
        likely = np.zeros((len(rows), len(rows)), bool)
        for i in range(1, len(rows)):
            apart = np.bitwise_count(bits[:i] ^ bits[i]).sum(axis=1)
            ok = (apart <= most_different(n[:i] + n[i], percent)) & (100 * np.minimum(n[:i], n[i]) >= percent * np.maximum(n[:i], n[i]))
            likely[i, :i] = ok & (part[:i] != part[i]) & ((tile[:i] != tile[i]) if cross[0] else True)
        pairs = _forest(likely) if forest else np.argwhere(likely).tolist()
        return [(int(min(node[i], node[k])), int(max(node[i], node[k]))) for i, k in pairs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        seen: set[tuple[int, int]] = set()

        def flush() -> pa.RecordBatch:
            u, v = zip(*seen, strict=True)
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and row[0] != group[0][0]:
                    seen.update(compare(group) if len(group) > 1 else ())
                    group = []
                group.append(row)
            if len(seen) > 100_000:
                yield flush()
        seen.update(compare(group) if len(group) > 1 else ())
        if seen:
            yield flush()

    return dealt.repartition("g").sortWithinPartitions("g", "node").mapInArrow(run, "u long, v long").distinct()


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``hit``: true for documents in ``wanted`` (by ``doc_id``), and perhaps for some others.

    The wanted ids set bits in a filter of fixed size, small enough to send
    to every task, so that no text is shuffled.  The more ids there are, the
    more other documents are marked.
    """
    h = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_ROWS * 32_768))
    bits = wanted.select(F.floor(h / 32_768).alias("filter_row"), (h % 32_768).alias("bit")).groupBy("filter_row")
    table = F.broadcast(bits.agg(F.bitmap_construct_agg(F.col("bit")).alias("filter_bits")))
    at = (h % 32_768).cast("int")
    byte = F.reverse(F.lpad(F.conv(F.hex(F.substring(F.col("filter_bits"), F.shiftright(at, 3) + 1, F.lit(1))), 16, 2), 8, "0"))
    hit = F.coalesce(F.substring(byte, at % 8 + 1, F.lit(1)) == "1", F.lit(False))
    return docs.join(table, F.floor(h / 32_768) == F.col("filter_row"), "left").withColumn("hit", hit).drop("filter_row", "filter_bits")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Add ``linked`` to (u, v): whether the shingle sets themselves are similar enough."""
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler.shingles(t).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "s"])

    texts = _marked(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), nodes).where("hit").drop("hit")
    path = fresh_dir(docs.sparkSession, "shingle-sets")
    texts.mapInArrow(run, "node long, s array<long>").write.parquet(path)
    sets = docs.sparkSession.read.parquet(path)
    shared = F.size(F.array_intersect("a", "b")).cast("long")
    return (
        pairs.join(sets.select(F.col("node").alias("u"), F.col("s").alias("a")), "u")
        .join(sets.select(F.col("node").alias("v"), F.col("s").alias("b")), "v")
        .select("u", "v", (100 * shared >= percent * (F.size("a") + F.size("b") - shared)).alias("linked"))
    )


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, keys_of: Keys = slice_keys) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents link when their sets of shingles of ``words`` words overlap by
    ``percent`` of the union or more.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    that are null or hold no words have no shingles and link with nothing.
    Rows that repeat a ``doc_id`` are expected to repeat its text.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "sketches")
    describe(docs, words, percent, keys_of).write.parquet(path)
    described = spark.read.parquet(path)
    classes = described.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("node")).checkpoint()
    first = described.select(F.col("doc_id").alias("node"), "keys").join(classes.select("node"), "node", "left_semi")
    keyed = first.select("node", F.explode("keys").alias("key"))
    several = keyed.groupBy("key").agg(F.count("*").alias("c")).where("c > 1")
    shared = keyed.join(several, "key", "left_semi").select("key", "node").checkpoint()
    sketches = described.select(F.col("doc_id").alias("node"), "n", "sketch").dropDuplicates(["node"])
    members = shared.join(sketches, "node")

    tried = _confirmed(_likely_links(members.withColumn("part", F.col("node")), percent, forest=True).checkpoint(), docs, words, percent).checkpoint()
    links = tried.where("linked").select("u", "v")
    parts = components(links).checkpoint()
    if not tried.where("NOT linked").isEmpty():
        part = F.coalesce("component", F.col("node")).alias("part")
        apart = members.join(parts, "node", "left").select("key", "node", "n", "sketch", part)
        more = _likely_links(apart, percent, forest=False).join(tried, ["u", "v"], "left_anti").checkpoint()
        links = links.union(_confirmed(more, docs, words, percent).where("linked").select("u", "v"))
        parts = components(links)
    found = classes.join(parts, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    return described.select("doc_id", "n", "same").join(found, "same", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, keys_of: Keys = slice_keys) -> DataFrame:
    """The document with the smallest ``doc_id`` of each component, columns unchanged.

    Null and blank texts are no copies of each other and stay.  Of rows that
    repeat a ``doc_id`` and its text one stays.
    """
    found = similar_documents(docs, words, percent, keys_of).checkpoint()
    copies = found.where("component_id != doc_id").select("doc_id")
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    marked = _marked(rows, copies.union(repeated).checkpoint())
    single = marked.where("hit").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return marked.where("NOT hit").select("row.*").union(single.select("row.*"))


def shingle_join_report(spark: SparkSession, tables: str) -> DataFrame:
    """Size of every document's shingle set and the component it belongs to."""
    return similar_documents(read_table(spark, tables, "documents").select("doc_id", "text"))

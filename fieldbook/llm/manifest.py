"""A Merkle manifest of a corpus: one digest for everything, and a proof for each document.

Each language has a tree over its documents by ascending id.  A document's
place in it is the number of smaller ids, found without sorting documents: ids
are bits in sparse bitmaps of 64, a directory counts the bits in front of each
bitmap, and the place is that count plus the bits in front of the id's own.

Trees are reduced several levels at a time.  Nodes are keyed by tree and place,
and a task fills the slots of one subtree, so its size never depends on the
data.  On the way back each subtree hands the digests beside its path down to
its nodes, until every leaf has its proof.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.sources.tables import read_table
from fieldbook.sources.workspace import fresh_dir, stable

#: Nodes under one parent.
FAN_OUT = 8
#: Levels that one task reduces; its subtree has at most FAN_OUT ** LEVELS nodes.
LEVELS = 4
#: A bitmap holds 2**6 ids; each level of the directory groups 2**15 entries of the one below.
BITMAP, GROUP, DIRECTORY_LEVELS = 6, 15, 4

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree whose leaves are the languages' roots.
TOP = "top"

NODES = "tree string, total long, rank long, digest string"
PATH = "array<struct<before:string,after:string>>"
_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of the values in order, each led by its length in bytes, or a dash if null."""
    texts = [value.cast("string") for value in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _tree(lang: Column) -> Column:
    """A name for each language that is never null and sorts null first."""
    return F.coalesce(F.concat(F.lit("="), lang), F.lit(""))


def _bits_before(counts: DataFrame, level: int = 1) -> DataFrame:
    """(tree, at, before): bits of the tree's bitmaps in front of each directory entry ``at``."""
    if level == DIRECTORY_LEVELS:
        inner = Window.partitionBy("tree").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        return counts.select("tree", "at", F.coalesce(F.sum("n").over(inner), F.lit(0)).alias("before"))
    group = F.shiftright("at", GROUP)
    above = _bits_before(counts.groupBy("tree", group.alias("at")).agg(F.sum("n").alias("n")), level + 1)
    inner = Window.partitionBy("tree", "group").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("group", group).withColumn("inside", F.coalesce(F.sum("n").over(inner), F.lit(0)))
    return inside.join(above.withColumnRenamed("at", "group"), ["tree", "group"]).select("tree", "at", (F.col("inside") + F.col("before")).alias("before"))


def with_places(leaves: DataFrame) -> DataFrame:
    """Append ``rank``, the number of smaller distinct ids in the same tree, and the tree's ``total``."""
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    placed = leaves.withColumns({"at": F.shiftright(key, BITMAP), "bit": key.bitwiseAND(2**BITMAP - 1).cast("int")})
    bitmaps = stable(placed.groupBy("tree", "at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    counts = bitmaps.select("tree", "at", F.bit_count("bits").cast("long").alias("n"))
    totals = counts.groupBy("tree").agg(F.sum("n").alias("total"))
    directory = stable(bitmaps.join(_bits_before(counts), ["tree", "at"]).join(totals, "tree"))
    smaller = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    return placed.join(directory, ["tree", "at"]).withColumn("rank", F.col("before") + smaller).drop("at", "bit", "bits", "before")


def levels_above(nodes: list[str], total: int) -> list[list[str]]:
    """A subtree's nodes level by level, lowest first, as far as the whole tree or LEVELS reach."""
    found = [nodes]
    while total > 1 and len(found) <= LEVELS:
        found.append([sha256("".join(found[-1][i : i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(found[-1]), FAN_OUT)])
        total = -(-total // FAN_OUT)
    return found


def path_of(levels: list[list[str]], at: int) -> list[dict[str, str]]:
    """The digests before and after a node among its siblings, then those of each node above it."""
    path = []
    for nodes in levels[:-1]:
        first = at - at % FAN_OUT
        path.append({"before": "".join(nodes[first:at]), "after": "".join(nodes[at + 1 : first + FAN_OUT])})
        at //= FAN_OUT
    return path


def folded(digest: str, path: list[dict[str, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for step in path:
        digest = sha256((step["before"] + digest + step["after"]).encode()).hexdigest()
    return digest


def _slots(table: pa.Table) -> list[str]:
    """Digests of a subtree's nodes by place; of rows that share one, the smallest digest takes it."""
    slots: dict[int, str] = {}
    for rank, digest in zip(table["rank"].to_pylist(), table["digest"].to_pylist(), strict=True):
        slots[rank] = min(digest, slots.get(rank, digest))
    return [slots[rank] for rank in sorted(slots)]


def _subtree() -> Column:
    return F.floor(F.col("rank") / FAN_OUT**LEVELS).alias("subtree")


def reduce_trees(nodes: DataFrame) -> DataFrame:
    """The nodes that stand LEVELS above ``nodes``, or each tree's root where that comes first."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        total = table["total"][0].as_py()
        top = levels_above(_slots(table), total)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "total": [-(-total // FAN_OUT**LEVELS)], "rank": [key[1].as_py()], "digest": [top]})

    return nodes.select("tree", "total", "rank", "digest").groupBy("tree", _subtree()).applyInArrow(run, NODES)


def _paths_below(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """(tree, rank, path) of ``nodes``, given the paths of the nodes above them."""

    def run(key: tuple, table: pa.Table, above: pa.Table) -> pa.Table:
        levels = levels_above(_slots(table), table["total"][0].as_py())
        rest, ranks = above["path"][0].as_py(), table["rank"].to_pylist()
        path = [path_of(levels, rank % FAN_OUT**LEVELS) + rest for rank in ranks]
        return pa.table({"tree": table["tree"], "rank": table["rank"], "path": pa.array(path, _PATH)})

    return nodes.groupBy("tree", _subtree()).cogroup(paths.groupBy("tree", "rank")).applyInArrow(run, f"tree string, rank long, path {PATH}")


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The trees' nodes at every LEVELS-th level, from the leaves to one root each."""
    grown, largest = [leaves], leaves.agg(F.max("total")).first()[0] or 0
    while True:
        grown.append(stable(reduce_trees(grown[-1])))
        largest = -(-largest // FAN_OUT**LEVELS)
        if largest <= 1:
            return grown


def prove(leaves: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root) for rows (lang, doc_id, leaf, claim).

    ``proof`` is the digest of all siblings on the way to the root, and
    ``folded_root`` what ``claim`` and these siblings lead to: the root, if the
    claim is the leaf.  A null id comes first.  Rows that repeat an id of their
    language share one place.  If their leaves differ, the smallest is in the
    tree, and the others can't be verified.  Languages are ordered in one
    task: they are expected to be few next to documents.
    """
    path = fresh_dir(leaves.sparkSession, "manifest-leaves")
    named = leaves.select(_tree(F.col("lang")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), "leaf", "claim")
    with_places(stable(named)).withColumnRenamed("leaf", "digest").write.parquet(path)
    grown = _grown(leaves.sparkSession.read.parquet(path))
    # The languages' roots are the leaves of one more tree.
    order, every = Window.orderBy("tree"), Window.partitionBy()
    roots = stable(grown[-1].select(F.col("tree").alias("lang_tree"), "digest", F.lit(TOP).alias("tree"),
                                    (F.row_number().over(order) - 1).cast("long").alias("rank"), F.count("*").over(every).alias("total")))
    top = _grown(roots)
    paths = top[-1].select("tree", "rank", F.array().cast(PATH).alias("path"))
    for nodes in reversed(top[:-1]):
        paths = stable(_paths_below(nodes.select("tree", "total", "rank", "digest"), paths))
    ends = roots.select(F.col("lang_tree").alias("tree"), F.col("rank").alias("place"), F.col("digest").alias("subroot"))
    root = top[-1].select(F.col("digest").alias("root"))
    paths = ends.join(paths.select(F.col("rank").alias("place"), "path"), "place").select("tree", F.lit(0).cast("long").alias("rank"), "path")
    for nodes in reversed(grown[1:-1]):
        paths = stable(_paths_below(nodes, paths))

    def run(key: tuple, table: pa.Table, above: pa.Table) -> pa.Table:
        levels = levels_above(_slots(table), table["total"][0].as_py())
        rest = above["path"][0].as_py()
        last = "".join(step["before"] + step["after"] for step in rest).encode()
        proofs, found = [], []
        for at, claim in zip((np.asarray(table["rank"]) % FAN_OUT**LEVELS).tolist(), table["claim"].to_pylist(), strict=True):
            own = path_of(levels, at)
            proofs.append(sha256("".join(step["before"] + step["after"] for step in own).encode() + last).hexdigest())
            found.append(folded(folded(claim, own), rest))
        return pa.table({"tree": table["tree"], "doc_id": table["doc_id"], "leaf": table["digest"], "proof": proofs, "folded_root": found})

    proved = grown[0].groupBy("tree", _subtree()).cogroup(paths.groupBy("tree", "rank")).applyInArrow(
        run, "tree string, doc_id long, leaf string, proof string, folded_root string"
    )
    with_roots = proved.join(F.broadcast(ends.select("tree", "subroot").join(root)), "tree")  # one row for each language
    return with_roots.select("doc_id", "leaf", "subroot", "root", "proof", "folded_root")


def manifest_report(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of the documents, checked against a copy in which a third of the texts lost their capitals."""
    docs = read_table(spark, tables, "documents")
    columns = {c: F.col(c) for c in COLUMNS}
    small = columns | {"text": F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")}
    altered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 0
    leaves = docs.select("lang", "doc_id", leaf_digest(columns).alias("leaf"), F.when(altered, leaf_digest(small)).alias("copy"))
    proved = prove(leaves.select("lang", "doc_id", "leaf", F.coalesce("copy", "leaf").alias("claim")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )

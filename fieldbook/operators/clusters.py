"""Clusters of records that describe the same observation.

Two records are linked when their folded names and event dates are equal
and their coordinates differ by at most ``tol`` degrees in latitude and in
longitude.  Clusters are the connected components of these links.

No pairs of records are formed.  Records of one (name, date) are placed on a
grid of ``tol``-sized cells: records sharing a cell are always linked, so a
cell is one node; records in cells two or more apart never are.  Whether two
neighbouring cells are linked is decided without pairs too: for side
neighbours from the cells' extreme coordinates, for diagonal neighbours with
one ordered running maximum over the two cells' points, and only for cells
whose extremes leave a link possible.  Components are
then found on the much smaller cell graph by iterative minimum-label
propagation, each node labelled by the smallest recordKey it reaches.

One cell of one (name, date) may hold a large share of all records.  Before
the ordered pass a cell's points are cut down to those that can decide a
diagonal link (its skyline), first within salted parts of the cell, then
over the survivors, so no task sorts a hot cell whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.sources.workspace import stable

TOLERANCE = 0.01
GROUP = ("name_key", "event_date")


def _cells(points: DataFrame) -> DataFrame:
    return points.groupBy(*GROUP, "ci", "cj").agg(
        F.min("recordKey").alias("node"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.count(F.lit(1)).alias("records"),
    )


def _with_company(cells: DataFrame) -> DataFrame:
    """Cells whose name and date have other cells too; no others can be linked."""
    several = cells.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return cells.join(several, list(GROUP), "left_semi")


def _corner_cells(cells: DataFrame, tol: float) -> DataFrame:
    """Keys of the cells that may be linked to a diagonal neighbour, judged by their extreme coordinates."""
    found = []
    for di in (1, -1):
        a, b = cells.alias("a"), cells.withColumns({"ci": F.col("ci") - di, "cj": F.col("cj") - 1}).alias("b")
        lat_gap = F.col("b.min_lat") - F.col("a.max_lat") if di > 0 else F.col("a.min_lat") - F.col("b.max_lat")
        pairs = a.join(b, [*GROUP, "ci", "cj"]).where((lat_gap <= tol) & (F.col("b.min_lon") - F.col("a.max_lon") <= tol))
        both = F.array(F.struct("ci", "cj"), F.struct((F.col("ci") + di).alias("ci"), (F.col("cj") + 1).alias("cj")))
        found.append(pairs.select(*GROUP, F.inline(both)))
    return found[0].unionByName(found[1]).distinct()


def _side_edges(cells: DataFrame, tol: float) -> DataFrame:
    a, b = cells.alias("a"), cells.alias("b")
    same_group = [F.col(f"a.{g}").eqNullSafe(F.col(f"b.{g}")) for g in GROUP]
    east = a.join(
        b,
        same_group + [F.col("b.ci") == F.col("a.ci"), F.col("b.cj") == F.col("a.cj") + 1],
    ).where(F.col("b.min_lon") - F.col("a.max_lon") <= tol)
    north = a.join(
        b,
        same_group + [F.col("b.ci") == F.col("a.ci") + 1, F.col("b.cj") == F.col("a.cj")],
    ).where(F.col("b.min_lat") - F.col("a.max_lat") <= tol)
    cols = [F.col("a.node").alias("src"), F.col("b.node").alias("dst")]
    return east.select(*cols).unionByName(north.select(*cols))


def _skyline(points: DataFrame, x, y) -> DataFrame:
    """Points of each cell that no other point of the cell dominates in (x, y).

    A point is dominated when another has both ``x`` and ``y`` at least as
    large.  The skyline of a union is the skyline of the parts' skylines, so
    it is taken first per salted part of each cell, spreading a hot cell over
    many tasks, and then per cell over the few points that survive.
    """
    keys = [*GROUP, "ci", "cj"]
    salts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keep_undominated(df: DataFrame, part_keys: list) -> DataFrame:
        w = Window.partitionBy(*part_keys).orderBy(F.desc("_x"), F.desc("_y")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        top = F.max("_y").over(w)
        return df.withColumn("_top", top).where(F.col("_top").isNull() | (F.col("_y") > F.col("_top"))).drop(
            "_top"
        )

    scored = points.withColumns({"_x": x, "_y": y, "_salt": F.pmod(F.xxhash64("lat", "lon"), F.lit(salts))})
    parts = keep_undominated(scored, [*keys, "_salt"])
    return keep_undominated(parts, keys).drop("_x", "_y", "_salt")


def _diagonal_edges(points: DataFrame, cells: DataFrame, tol: float, di: int) -> DataFrame:
    """Edges between each cell A and its diagonal neighbour B = A + (di, +1).

    A point b of B is linked to some a of A when a's latitude is on the right
    side of b's latitude shifted by ``tol`` and a's longitude is at least
    b's longitude minus ``tol``.  Ordering A's points and B's shifted queries
    by latitude and keeping a running maximum of A's longitudes answers
    every query in one pass.
    """
    # Only distinct coordinates matter for whether two cells link, so
    # repeated observations at one spot collapse before the ordered pass.
    points = points.select(*GROUP, "ci", "cj", "lat", "lon").distinct()
    # A point of A serves every query that a point of A with a latitude
    # further towards B and a longitude at least as large serves; a point of
    # B is linked whenever one nearer to A in both directions is.
    up = 1.0 if di > 0 else -1.0
    a_side = _skyline(points, F.col("lat") * F.lit(up), F.col("lon"))
    b_side = _skyline(points, F.col("lat") * F.lit(-up), -F.col("lon"))
    a_pts = a_side.select(
        *GROUP, "ci", "cj", F.col("lat").alias("key"), F.col("lon").alias("val"),
        F.lit(None).cast("double").alias("need"), F.lit(0).alias("kind"),
    )
    shift = -tol if di > 0 else tol
    b_pts = b_side.select(
        *GROUP,
        (F.col("ci") - di).alias("ci"),
        (F.col("cj") - 1).alias("cj"),
        (F.col("lat") + F.lit(shift)).alias("key"),
        F.lit(None).cast("double").alias("val"),
        (F.col("lon") - F.lit(tol)).alias("need"),
        F.lit(1).alias("kind"),
    )
    order = F.desc("key") if di > 0 else F.asc("key")
    w = Window.partitionBy(*GROUP, "ci", "cj").orderBy(order, F.asc("kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hits = (
        a_pts.unionByName(b_pts)
        .withColumn("best", F.max("val").over(w))
        .where((F.col("kind") == 1) & (F.col("best") >= F.col("need")))
        .select(*GROUP, "ci", "cj")
        .distinct()
    )
    a_cells = cells.select(*GROUP, "ci", "cj", F.col("node").alias("src"))
    b_cells = cells.select(
        *GROUP, (F.col("ci") - di).alias("ci"), (F.col("cj") - 1).alias("cj"), F.col("node").alias("dst")
    )
    keys = [*GROUP, "ci", "cj"]
    return hits.join(a_cells, keys).join(b_cells, keys).select("src", "dst")


def connected_labels(edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node that has an edge.

    Labels start as the node ids and repeatedly take the smallest label
    among neighbours until no label changes; the number of rounds is the
    largest component's diameter, small for near-duplicates.
    """
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = stable(edges.select(F.inline(ways)).distinct())
    labels = stable(both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        offered = both.join(labels, both.src == labels.node).select(
            F.col("dst").alias("node"), F.col("label")
        )
        merged = stable(labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")))
        changed = (
            merged.alias("m")
            .join(labels.alias("o"), "node")
            .where(F.col("m.label") < F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = merged
        if changed == 0:
            return labels


def duplicate_clusters(points: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """recordKey, cluster_id (smallest recordKey) and cluster_size for clusters of 2+.

    ``points`` has recordKey, name_key, event_date, lat and lon, one row per
    record.
    """
    # Whole units of 1e-7 degrees, so that cells and all distance tests agree on points exactly ``tol`` apart.
    tol = round(tol * 1e7)
    whole = points.withColumns({"lat": F.round(F.col("lat") * 1e7), "lon": F.round(F.col("lon") * 1e7)})
    pts = stable(whole.withColumns({"ci": F.floor(F.col("lat") / tol), "cj": F.floor(F.col("lon") / tol)}))
    cells = stable(_cells(pts))
    near = stable(_with_company(cells))
    corner_pts = stable(pts.join(_corner_cells(near, tol), [*GROUP, "ci", "cj"], "left_semi"))
    edges = (
        _side_edges(near, tol)
        .unionByName(_diagonal_edges(corner_pts, near, tol, +1))
        .unionByName(_diagonal_edges(corner_pts, near, tol, -1))
    )
    # A cell with a link or with several records belongs to a cluster of two or more; its records are looked up last.
    labelled = cells.join(connected_labels(edges), "node", "left").where("label IS NOT NULL OR records > 1")
    members = stable(labelled.select(*GROUP, "ci", "cj", "records", F.coalesce("label", "node").alias("cluster_id")))
    sizes = members.groupBy("cluster_id").agg(F.sum("records").alias("cluster_size"))
    return pts.join(members.join(sizes, "cluster_id"), [*GROUP, "ci", "cj"]).select("recordKey", "cluster_id", "cluster_size")

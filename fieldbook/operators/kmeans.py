"""k-means per group, as distributed Lloyd iterations.

Each group (a species) gets its own ``k`` centres.  Seeds are the group's
approximate quantiles along both axes, so they come from mergeable sketches.
Every iteration assigns each point to the nearest of its group's centres (a
join with at most ``k`` centres per group, never pairs of points) and moves
each centre to the mean of its points with one partial aggregate.  A hot
group is therefore spread over all tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.sources.workspace import stable


def seed_centres(points: DataFrame, key: str, k: int) -> DataFrame:
    """k starting centres per group at evenly spaced quantiles of each axis."""
    qs = [(j + 0.5) / k for j in range(k)]
    q = points.groupBy(key).agg(
        F.percentile_approx("x", qs, 1000).alias("qx"),
        F.percentile_approx("y", qs, 1000).alias("qy"),
    )
    seeds = q.select(key, F.posexplode(F.arrays_zip("qx", "qy")).alias("cluster", "c")).select(
        key, "cluster", F.col("c.qx").alias("cx"), F.col("c.qy").alias("cy")
    )
    # Groups with fewer distinct points than k repeat seeds; keep one of each.
    w = Window.partitionBy(key, "cx", "cy").orderBy("cluster")
    return seeds.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def assign(points: DataFrame, centres: DataFrame, key: str) -> DataFrame:
    """Each point with the id of its nearest centre (ties to the smaller id).

    A group's centres travel as one small array joined to its points, so
    choosing the nearest is a per-row expression with no shuffle of points.
    """
    per_group = centres.groupBy(key).agg(F.collect_list(F.struct("cluster", "cx", "cy")).alias("_cs"))
    joined = points.join(per_group, key, "inner")
    best = F.array_min(
        F.transform(
            "_cs",
            lambda c: F.struct(
                ((F.col("x") - c["cx"]) ** 2 + (F.col("y") - c["cy"]) ** 2).alias("d2"),
                c["cluster"].alias("cluster"),
            ),
        )
    )
    return joined.withColumn("_best", best).select(
        key, "x", "y", F.col("_best.cluster").alias("cluster"), F.sqrt("_best.d2").alias("dist")
    )


def kmeans_by_group(points: DataFrame, key: str, k: int = 3, tol: float = 1e-4) -> DataFrame:
    """Centres, member counts and mean distances per (group, cluster).

    ``points`` has the group ``key`` and coordinates ``x`` and ``y``.  A
    group stops iterating once no centre of it moves more than ``tol``; later
    rounds read only the points of groups still moving.
    """
    pts = stable(points.select(key, "x", "y"))
    centres = stable(seed_centres(pts, key, k))
    settled = []
    moving = centres
    while True:  # distances only ever shrink, so every group settles
        active = pts.join(moving.select(key).distinct(), key, "left_semi")
        moved = assign(active, moving, key).groupBy(key, "cluster").agg(
            F.avg("x").alias("cx"), F.avg("y").alias("cy")
        )
        shift = F.greatest(F.abs(F.col("n.cx") - F.col("o.cx")), F.abs(F.col("n.cy") - F.col("o.cy")))
        step = stable(
            moved.alias("n")
            .join(moving.alias("o"), [key, "cluster"], "left")
            .withColumn("_shift", F.coalesce(shift, F.lit(float("inf"))))
            .withColumn("_done", F.max("_shift").over(Window.partitionBy(key)) <= F.lit(tol))
            .select(key, "cluster", "n.cx", "n.cy", "_done")
        )
        settled.append(step.where("_done").drop("_done"))
        moving = step.where(~F.col("_done")).drop("_done")
        if moving.isEmpty():
            break
    final_centres = settled[0]
    for part in settled[1:]:
        final_centres = final_centres.unionByName(part)
    final = assign(pts, final_centres, key)
    return final.groupBy(key, "cluster").agg(
        F.avg("x").alias("centre_x"),
        F.avg("y").alias("centre_y"),
        F.count(F.lit(1)).alias("records"),
        F.avg("dist").alias("mean_distance"),
        F.max("dist").alias("max_distance"),
    )

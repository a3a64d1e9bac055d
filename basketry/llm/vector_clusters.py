"""Clusters of embedding vectors around centroids (k-means) in whole numbers.

Components become integers first, so distances and means are exact: every run
gives the same clusters, however the rows are spread over tasks.

A round is one pass over the vectors.  Each vector is compared with the
centroids, which are literals in the plan, and the components are summed per
cluster before anything is shuffled.  Only one row of sums per cluster
reaches the driver, where the next centroids are derived.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import ensure_checkpoint_dir

#: Integer components stay within this bound, so that no squared distance exceeds 64 bits.
BOUND = 1 << 27


def whole_components(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` for every component, as integers within ``BOUND``."""
    held = lambda x: F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), F.floor(x.cast("double") * scale)))
    return F.transform(vector, lambda x: held(x).cast("bigint"))


def product(a: Column, b: Column) -> Column:
    """Dot product of two arrays of integers."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("bigint"), lambda total, xy: total + xy)


def nearest(vector: str, square: str, centroids: list[list[int]]) -> Column:
    """Squared distance to the nearest centroid and its number; the smaller number wins ties.

    ``square`` is the vector's product with itself.
    """
    known = [{"cluster": i, "point": c, "square": sum(x * x for x in c)} for i, c in enumerate(centroids)]
    literals = F.from_json(F.lit(json.dumps(known)), "array<struct<cluster int, point array<bigint>, square bigint>>")
    # |v - c|^2 = |v|^2 + |c|^2 - 2vc needs one multiplication per component.
    distance = lambda c: F.col(square) + c["square"] - 2 * product(F.col(vector), c["point"])
    return F.array_min(F.transform(literals, lambda c: F.struct(distance(c).alias("distance"), c["cluster"].alias("cluster"))))


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster of every usable vector, with its squared distance to the centroid.

    A vector is usable if it has ``dimensions`` components, none of them null,
    infinite or NaN; the others are left out.  Each component x counts as
    ``floor(scale * x)``, held within 2^27 on both sides.  The first centroids
    are the vectors whose ids have the smallest SHA-256 of ``seed:id`` (null
    ids last, equal ids by components), fewer if there are fewer vectors.
    Then each of ``rounds`` rounds moves every centroid to the rounded-down
    mean of its vectors; a centroid without vectors stays.

    Returned per vector: ``id_col``, ``cluster``, ``distance``,
    ``cluster_inertia`` (sum of the distances in its cluster), ``inertia``
    (over all clusters) and ``centroid``.  Repeated rows keep a row each.
    Other columns are not read.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = (F.size("v") == dimensions) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).filter(F.coalesce(usable, F.lit(False)))
    points = points.select("id", whole_components("v", scale).alias("v"))
    points = points.withColumn("square", product(F.col("v"), F.col("v"))).checkpoint()

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.select(draw.alias("draw"), "v").orderBy(F.col("draw").asc_nulls_last(), "v").limit(n_clusters)
    centroids = [row.v for row in first.collect()]
    if not centroids:
        centroids = [[0] * dimensions]  # no vector will ask for it
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(dimensions)]
    for _ in range(rounds):
        members = points.select(nearest("v", "square", centroids)["cluster"].alias("cluster"), "v")
        for cluster, n, *total in members.groupBy("cluster").agg(F.count("*"), *sums).collect():
            centroids[cluster] = [s // n for s in total]

    found = points.select("id", nearest("v", "square", centroids).alias("nearest")).select("id", "nearest.*").checkpoint()
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    per_cluster = [(i, inertia.get(i, 0), sum(inertia.values()), c) for i, c in enumerate(centroids)]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    clusters = vectors.sparkSession.createDataFrame(per_cluster, schema)  # n_clusters rows
    columns = [F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    return found.join(F.broadcast(clusters), "cluster").select(*columns)

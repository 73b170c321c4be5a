"""VM size lineage, nearest alternatives and shape clusters.

* :func:`parent_size_roots` follows parent-size links to the top of each chain
  by pointer jumping: every round doubles the distance each pointer covers, so
  a chain of length L resolves in about log2(L) distributed joins.
* :func:`similar_sizes` finds each size's three nearest sizes exactly without
  comparing all pairs: identical specs are merged first, then candidates come
  from neighbouring grid cells whose width doubles until the third neighbour is
  provably closer than anything outside the searched cells.
* :func:`vm_size_clusters` groups sizes by shape with Spark ML's k-means.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint into the session's shared checkpoint folder to cut an iterative lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parent_edges(vms: DataFrame) -> DataFrame:
    """name -> parent edges; a name with several parents keeps the smallest in binary order."""
    linked = vms.where(
        F.col("name").isNotNull() & F.col("parentsize").isNotNull() & (F.col("name") != F.col("parentsize"))
    )
    return linked.groupBy("name").agg(F.min("parentsize").alias("parent"))


def parent_size_roots(vms: DataFrame) -> DataFrame:
    """Root and depth of every size on a parent-size link; NULL on or into a cycle."""
    edges = parent_edges(vms)
    nodes = edges.select("name").union(edges.select(F.col("parent").alias("name"))).distinct()
    # anc: the farthest ancestor reached so far; NULL for a root.  depth: edges covered.
    state = nodes.join(edges, "name", "left").select(
        "name", F.col("parent").alias("anc"), F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("depth")
    )
    state = _cut(state)
    parent_of = edges.select(F.col("name").alias("_child"))

    def unresolved(df: DataFrame) -> int:
        return df.join(parent_of, df["anc"] == parent_of["_child"], "left_semi").count()

    pending = unresolved(state)
    while pending:
        hop = state.select(
            F.col("name").alias("_via"), F.col("anc").alias("_next"), F.col("depth").alias("_more")
        )
        jumped = state.join(hop, state["anc"] == hop["_via"], "left").select(
            "name",
            F.when(F.col("_next").isNotNull(), F.col("_next")).otherwise(F.col("anc")).alias("anc"),
            F.when(F.col("_next").isNotNull(), F.col("depth") + F.col("_more")).otherwise(F.col("depth")).alias("depth"),
        )
        state = _cut(jumped)
        still = unresolved(state)
        if still == pending:
            break
        pending = still
    on_cycle = state.join(parent_of, state["anc"] == parent_of["_child"], "left_semi").select("name")
    resolved = state.join(on_cycle, "name", "left_anti").select(
        "name", F.coalesce(F.col("anc"), F.col("name")).alias("root"), F.col("depth").cast("int").alias("depth")
    )
    cyclic = on_cycle.select("name", F.lit(None).cast("string").alias("root"), F.lit(None).cast("int").alias("depth"))
    return resolved.unionByName(cyclic)


def size_points(vms: DataFrame) -> DataFrame:
    """One point per VM size name: its smallest (vcpus, memorygb, gpus) spec on a log scale."""
    sized = vms.where((F.col("vcpus") > 0) & (F.col("memorygb") > 0) & F.col("name").isNotNull())
    smallest = Window.partitionBy("name").orderBy(
        F.col("vcpus").asc_nulls_first(), F.col("memorygb").asc_nulls_first(), F.col("gpus").asc_nulls_first()
    )
    spec = sized.withColumn("_r", F.row_number().over(smallest)).where(F.col("_r") == 1)
    return spec.select(
        "name",
        "vcpus",
        "memorygb",
        "gpus",
        F.log2(F.col("vcpus").cast("double")).alias("x"),
        F.log2(F.col("memorygb").cast("double")).alias("y"),
        F.coalesce(F.col("gpus"), F.lit(0)).cast("double").alias("z"),
    )


def _distance(a: str, b: str) -> F.Column:
    return F.sqrt(
        F.pow(F.col(f"{a}x") - F.col(f"{b}x"), 2)
        + F.pow(F.col(f"{a}y") - F.col(f"{b}y"), 2)
        + F.pow(F.col(f"{a}z") - F.col(f"{b}z"), 2)
    )


def similar_sizes(vms: DataFrame, k: int = 3) -> DataFrame:
    """For each size, its k nearest other sizes by Euclidean distance; ties by neighbor name."""
    points = size_points(vms)
    # Merge identical specs: each distinct point keeps its k + 1 smallest names, enough for any member.
    by_name = Window.partitionBy("x", "y", "z").orderBy("name")
    firsts = points.withColumn("_r", F.row_number().over(by_name)).where(F.col("_r") <= k + 1)
    distinct_points = _cut(
        firsts.groupBy("x", "y", "z").agg(
            F.array_sort(F.collect_list("name")).alias("names"),
        ).join(points.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("members")), ["x", "y", "z"])
    )
    extent = distinct_points.agg(
        F.greatest(
            F.max("x") - F.min("x"), F.max("y") - F.min("y"), F.max("z") - F.min("z"), F.lit(1.0)
        ).alias("e")
    ).first()["e"]

    offsets = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
               for a, b, c in itertools.product((-1, 0, 1), repeat=3)]
    pending = distinct_points.where(F.col("members") <= k).select("x", "y", "z", "members")
    found: list[DataFrame] = []
    width = 0.5
    while True:
        last = width >= extent

        def cell(c: str, w: float = width) -> F.Column:
            return F.floor(F.col(c) / F.lit(w)).cast("long")

        probe = pending.select(
            F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("z").alias("qz"), "members",
            F.explode(F.array(*offsets)).alias("o"),
        ).select(
            "qx", "qy", "qz", "members",
            (cell("qx") + F.col("o.a")).alias("cx"),
            (cell("qy") + F.col("o.b")).alias("cy"),
            (cell("qz") + F.col("o.c")).alias("cz"),
        )
        keyed = distinct_points.select(
            F.col("x").alias("px"), F.col("y").alias("py"), F.col("z").alias("pz"),
            cell("x").alias("cx"), cell("y").alias("cy"), cell("z").alias("cz"),
            F.slice("names", 1, k).alias("pnames"),
        )
        pairs = probe.join(keyed, ["cx", "cy", "cz"]).where(
            (F.col("px") != F.col("qx")) | (F.col("py") != F.col("qy")) | (F.col("pz") != F.col("qz"))
        )
        named = pairs.select("qx", "qy", "qz", "members", _distance("q", "p").alias("distance"),
                             F.explode("pnames").alias("neighbor"))
        nearest = Window.partitionBy("qx", "qy", "qz").orderBy("distance", "neighbor")
        top = _cut(named.withColumn("_r", F.row_number().over(nearest)).where(F.col("_r") <= k))
        within = top.groupBy("qx", "qy", "qz", "members").agg(
            F.count_if(F.col("distance") <= F.lit(width)).alias("_close")
        )
        settled = within.where(F.lit(last) | (F.col("_close") >= F.lit(k + 1) - F.col("members"))).select(
            "qx", "qy", "qz"
        )
        found.append(top.join(settled, ["qx", "qy", "qz"], "left_semi"))
        pending = pending.join(
            settled.select(F.col("qx").alias("x"), F.col("qy").alias("y"), F.col("qz").alias("z")),
            ["x", "y", "z"],
            "left_anti",
        )
        if last or pending.limit(1).count() == 0:
            break
        width *= 2

    others = found[0]
    for f in found[1:]:
        others = others.unionByName(f)
    others = others.select(
        F.col("qx").alias("x"), F.col("qy").alias("y"), F.col("qz").alias("z"), "distance", "neighbor"
    )
    members = points.join(distinct_points.select("x", "y", "z", "names"), ["x", "y", "z"])
    own = members.select(
        "name", F.explode(F.filter("names", lambda n: n != F.col("name"))).alias("neighbor")
    ).withColumn("distance", F.lit(0.0))
    away = members.select("name", "x", "y", "z").join(others, ["x", "y", "z"]).select("name", "distance", "neighbor")
    candidates = own.unionByName(away)
    order = Window.partitionBy("name").orderBy("distance", "neighbor")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("name", F.col("rank").cast("int").alias("rank"), "neighbor", "distance")


def vm_size_clusters(vms: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster VM sizes by shape (log2 vCPUs, log2 memory, GPUs) with k-means.

    One row per size: its spec, cluster id, the cluster's member count and the
    cluster centre in the original units, so prices can be compared within a group.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = size_points(vms)
    assembled = VectorAssembler(inputCols=["x", "y", "z"], outputCol="_features").transform(points)
    distinct = assembled.select("x", "y", "z").distinct().count()
    model = KMeans(k=max(1, min(k, distinct)), seed=seed, featuresCol="_features", predictionCol="cluster").fit(assembled)
    clustered = model.transform(assembled)
    centres = model.clusterCenters()
    spark: SparkSession = vms.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(2 ** c[0]), float(2 ** c[1]), float(c[2])) for i, c in enumerate(centres)],
        "cluster int, centre_vcpus double, centre_memorygb double, centre_gpus double",
    )
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_sizes"))
    return (
        clustered.select("name", "vcpus", "memorygb", "gpus", F.col("cluster").cast("int").alias("cluster"))
        .join(sizes, "cluster")
        .join(F.broadcast(centre_df), "cluster")
        .select("name", "vcpus", "memorygb", "gpus", "cluster", "cluster_sizes",
                "centre_vcpus", "centre_memorygb", "centre_gpus")
    )

"""Graph algorithms implemented as iterative joins over an edge table with ``source`` and ``target`` columns.

Every iteration is materialized to shared storage, so query plans stay short and a lost executor costs at most one
iteration. There is no depth limit, and a node's neighbours are never collected into one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import many_to_many_join, salted_join
from tillhouse.sources.storage import materialize


def _clean_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, duplicate edges and edges with a null endpoint."""
    return edges.filter("source <> target").select("source", "target").distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and shortest path ``length`` for every reachable pair of distinct nodes.

    Uses path doubling: a shortest path longer than ``max_length`` is a path of exactly that length followed by a
    known path. Each iteration writes only the newly found pairs.
    """
    paths = frontier = materialize(_clean_edges(edges).withColumn("length", F.lit(1)))
    max_length = 1
    while not frontier.isEmpty():
        prefixes = frontier.select("source", F.col("target").alias("via"))
        candidates = (
            many_to_many_join(
                prefixes,
                paths.withColumnRenamed("source", "via"),
                ["via"],
                spread_by="source",
            )
            .filter("source <> target")
            .groupBy("source", "target")
            .agg((F.min("length") + max_length).alias("length"))
        )
        new_paths = materialize(
            candidates.join(paths, ["source", "target"], "left_anti")
        )
        paths = paths.unionByName(new_paths)
        max_length *= 2
        frontier = new_paths.filter(F.col("length") == max_length)
    return paths


def longest_path_depths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``depth``, the number of edges on the longest path ending at it.

    Depth is null for nodes on or downstream of a cycle.

    The state is a set of constraints "``target`` is at least ``steps`` deeper than ``source``", where a null source is
    a virtual root at depth 0. Each iteration substitutes nodes with at most one unresolved dependency into the
    constraints that reference them. This resolves the next layer and halves every chain, and the state never exceeds
    the number of edges plus nodes. If an iteration resolves nothing, every unresolved node depends on another
    unresolved node, which implies a cycle.
    """
    nodes = (
        edges.select(F.explode(F.array("source", "target")).alias("target"))
        .dropna()
        .distinct()
    )
    root_constraints = nodes.withColumn("steps", F.lit(0).cast("bigint"))
    constraints = materialize(
        _clean_edges(edges)
        .withColumn("steps", F.lit(1))
        .unionByName(root_constraints, allowMissingColumns=True)
    )

    def count_unresolved(state: DataFrame) -> int:
        return state.filter("source IS NOT NULL").select("target").distinct().count()

    num_unresolved = count_unresolved(constraints)
    prev_num_unresolved = None
    max_depth = num_unresolved
    while num_unresolved not in (0, prev_num_unresolved):
        substitutions = (
            constraints.groupBy(F.col("target").alias("node"))
            .agg(
                F.count("source").alias("awaited"),
                F.max("source").alias("origin"),
                F.expr("max(steps) FILTER (WHERE source IS NOT NULL)").alias(
                    "from_origin"
                ),
                F.expr("max(steps) FILTER (WHERE source IS NULL)").alias("from_ground"),
            )
            .filter("awaited <= 1")
            .withColumn("source", F.col("node"))
        )
        rewritten = salted_join(
            constraints, substitutions, ["source"], spread_by="target", how="left"
        ).selectExpr(
            "target",
            """stack(2, IF(node IS NULL, source, origin), IF(node IS NULL, steps, steps + from_origin),
                        NULL, steps + from_ground) AS (source, steps)""",
        )
        # Cap steps, which double along a cycle each iteration; no valid depth exceeds the initial unresolved count.
        capped_steps = F.least(F.max("steps"), F.lit(max_depth)).alias("steps")
        constraints = materialize(
            rewritten.filter("steps IS NOT NULL")
            .groupBy("source", "target")
            .agg(capped_steps)
        )
        num_unresolved, prev_num_unresolved = (
            count_unresolved(constraints),
            num_unresolved,
        )

    depth = F.when(F.count("source") == 0, F.max("steps")).cast("int")
    return constraints.groupBy(F.col("target").alias("node")).agg(depth.alias("depth"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node connected to it. That node itself gets no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which never increase the edge count and converge quickly even on long chains. Edges are oriented from the
    larger node to the smaller.
    """
    oriented_edges = edges.selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    current_edges = materialize(_clean_edges(oriented_edges))
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges.selectExpr("source AS node", "target AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source").agg(F.min("target").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("source", "target")
    joined = salted_join(
        edges, min_neighbours, ["target"], spread_by="source", how="left"
    )
    return joined.selectExpr("source", "coalesce(least, target) AS target").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbours(edges), ["source"], spread_by="target")
    return joined.selectExpr(
        "IF(target = least, source, target) AS source", "least AS target"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has either only incoming edges, or one outgoing edge and no others."""
    endpoints = edges.selectExpr("stack(2, source, 1, target, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("outgoing"), F.count("*").alias("links")
    )
    return degrees.filter("outgoing > 0 AND links > 1").isEmpty()

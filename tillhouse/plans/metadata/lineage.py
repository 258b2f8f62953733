"""Data lineage: transitive dependencies, change impact analysis and topological refresh order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import ascii_upper
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.graphs import longest_path_depths, shortest_paths
from tillhouse.plans.metadata.usage import full_name
from tillhouse.schemas import AUDIT
from tillhouse.sources.table import Table

_EDGE_COLUMNS = ["source_object", "target_object"]


def _to_graph_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(*_EDGE_COLUMNS).toDF("source", "target")


def compute_dependencies(edges_df: DataFrame) -> DataFrame:
    """Return the transitive closure of the lineage graph, with the shortest path length for each pair of objects."""
    return shortest_paths(_to_graph_edges(edges_df)).selectExpr(
        "source AS source_object",
        "target AS target_object",
        "length AS dependency_level",
        "IF(length = 1, 'DIRECT', 'INDIRECT') AS dependency_type",
    )


def store_dependencies(table: Table, edges_df: DataFrame, now: datetime) -> DataFrame:
    """Return all dependencies from the lineage table, rebuilding it first unless it matches the edges' fingerprint.

    A direct dependency keeps the attributes of its edge with the lowest ``lineage_id``.
    """
    fingerprint = edges_df.agg(
        F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
    ).first()[0]
    label = f"edges_{fingerprint or 0}"
    if [version.label for version in table.current()] == [label]:
        return table.read()
    first_edge = F.min(
        F.struct("lineage_id", "transformation_type", "transformation_frequency")
    )
    direct_edges_df = (
        edges_df.groupBy(*_EDGE_COLUMNS)
        .agg(first_edge.alias("edge"))
        .select(*_EDGE_COLUMNS, "edge.*")
    )
    dependencies_df = compute_dependencies(edges_df).join(
        direct_edges_df, _EDGE_COLUMNS, "left"
    )
    return table.replace(
        dependencies_df.withColumns(dict.fromkeys(AUDIT, timestamp_literal(now))), label
    )


def compute_change_impact(
    catalog_df: DataFrame, dependencies_df: DataFrame, usage_df: DataFrame
) -> DataFrame:
    """Count each catalogued object's direct and transitive dependents and their recent queries.

    ``dependencies_df`` is the lineage table and ``usage_df`` the materialized output of ``compute_usage_by_object``.
    ``is_unused`` marks candidates for deprecation: neither the object nor its dependents have recent reads of any kind.
    """
    aggregations = {
        "direct_dependents": F.count_if(F.col("dependency_level") == 1),
        "all_dependents": F.count("*"),
        "deepest_level": F.max("dependency_level"),
        "dependent_queries": F.sum("queries"),
    }
    impact_df = (
        dependencies_df.withColumn("object_key", ascii_upper("target_object"))
        .join(usage_df, "object_key", "left")
        .groupBy(F.col("source_object").alias("full_name"))
        .agg(
            *(expr.alias(name) for name, expr in aggregations.items()),
            F.sum("reads").alias("dependent_reads"),
        )
    )
    objects_df = catalog_df.select(
        "catalog_id",
        full_name().alias("full_name"),
        ascii_upper(full_name()).alias("object_key"),
    )
    return (
        objects_df.join(usage_df, "object_key", "left")
        .join(impact_df, "full_name", "left")
        .select(
            "catalog_id",
            "full_name",
            F.zeroifnull("queries").alias("own_queries"),
            *(F.zeroifnull(name).alias(name) for name in aggregations),
            (F.zeroifnull("reads") + F.zeroifnull("dependent_reads") == 0).alias(
                "is_unused"
            ),
        )
    )


def compute_refresh_levels(edges_df: DataFrame) -> DataFrame:
    """Return each object's topological level as ``wave``. Objects in or downstream of a cycle are marked blocked."""
    depths_df = longest_path_depths(_to_graph_edges(edges_df))
    return depths_df.selectExpr(
        "node AS full_name", "depth AS wave", "depth IS NULL AS is_blocked"
    )

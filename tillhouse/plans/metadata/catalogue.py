"""Maintain the lake's data catalogue: registered objects, data quality, downstream dependents and usage statistics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import rounded_ratio, sum_or_zero
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.combine import create_literal_df, union_all
from tillhouse.operators.dedup import first_per_key, filter_new_rows
from tillhouse.plans.loading.lake import ANALYTICS, PROCESSED, RAW, Lake
from tillhouse.plans.loading.model import MODEL_KEYS, read_model_tables
from tillhouse.plans.metadata.usage import full_name, compute_usage_by_object, add_usage
from tillhouse.plans.quality.checks import add_metric_ids, add_check_status
from tillhouse.schemas import (
    AUDIT,
    CATALOG_IDENTITY,
    DATA_CATALOG,
    REQUIRED_COLUMNS,
    conform_to_schema,
)
from tillhouse.sources.storage import materialize_concurrently

# Maps each built-in table and view to its direct upstream objects.
UPSTREAM_OBJECTS = {
    (RAW, "staging"): [],
    **{(PROCESSED, name): [(RAW, "staging")] for name in MODEL_KEYS},
    (ANALYTICS, "sales_by_country"): [(PROCESSED, "transactions")],
    (ANALYTICS, "monthly_revenue_trend"): [(PROCESSED, "transactions")],
    (ANALYTICS, "daily_sales_summary"): [(PROCESSED, "transactions")],
    (ANALYTICS, "top_products"): [(PROCESSED, "products")],
    (ANALYTICS, "customer_analysis"): [(PROCESSED, "customers")],
    (ANALYTICS, "returns_analysis"): [
        (PROCESSED, "transactions"),
        (PROCESSED, "products"),
    ],
}

_EDGE_COLUMNS = {"source_object": "string", "target_object": "string"}
_QUALITY_COLUMNS = ("row_count", "quality_score", "last_quality_check")


def check_keys_and_values(tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Return ``table_name``, ``total_records`` and ``failed_records`` for each fact or dimension table in ``tables``.

    ``tables`` is keyed by table name. A row fails if its key is duplicated or a required column is null.
    """

    def check_table(name: str, df: DataFrame) -> DataFrame:
        required_columns = [
            column
            for column in (*REQUIRED_COLUMNS, "total_amount")
            if column in df.columns
        ]
        incomplete_count = F.count_if(
            F.expr(" OR ".join(f"{column} IS NULL" for column in required_columns))
        )
        key_counts_df = df.groupBy(MODEL_KEYS[name]).agg(
            F.count("*").alias("copies"), incomplete_count.alias("lacking")
        )
        return key_counts_df.agg(
            F.lit(_build_full_name(database, (PROCESSED, name))).alias("table_name"),
            sum_or_zero("copies").alias("total_records"),
            sum_or_zero(F.expr("IF(copies > 1, copies, lacking)")).alias(
                "failed_records"
            ),
        )

    return union_all(check_table(name, df) for name, df in tables.items())


def refresh_catalogue(
    lake: Lake,
    database: str,
    checks_df: DataFrame,
    objects_df: DataFrame,
    edges_df: DataFrame,
    activity_df: DataFrame,
    now: datetime,
) -> DataFrame:
    """Register the built-in objects and ``objects_df`` without duplicates, and update quality, dependents and usage.

    ``checks_df`` is the output of ``check_keys_and_values`` and is also appended to the quality metrics table. Other
    catalogue columns are unchanged. Returns the stored catalogue with ``full_name`` and, for the checked tables,
    ``failed_rows``.
    """
    checks_df, dependents_df, usage_df = materialize_concurrently(
        checks_df,
        _aggregate_direct_dependents(edges_df, database),
        compute_usage_by_object(activity_df, now),
    )
    _record_quality_metrics(lake, checks_df, now)
    passed_count = F.col("total_records") - F.col("failed_records")
    quality_df = checks_df.select(
        F.col("table_name").alias("full_name"),
        F.col("total_records").alias("new_row_count"),
        F.coalesce(rounded_ratio(passed_count, F.col("total_records")), F.lit(1)).alias(
            "new_quality_score"
        ),
        timestamp_literal(now).alias("new_last_quality_check"),
    )
    entries_df = add_usage(
        _merge_entries(lake, database, objects_df, now), usage_df
    ).drop("dependent_objects")
    entries_df = entries_df.join(dependents_df, "full_name", "left").join(
        quality_df, "full_name", "left"
    )
    catalog_df = lake.catalog.replace(
        entries_df.withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in _QUALITY_COLUMNS}
        )
    )
    failures_df = checks_df.selectExpr(
        "table_name AS full_name", "failed_records AS failed_rows"
    )
    return catalog_df.withColumn("full_name", full_name()).join(
        failures_df, "full_name", "left"
    )


def refresh_catalogue_from_lake(lake: Lake, database: str) -> DataFrame:
    """Run ``refresh_catalogue`` on the lake's own model tables, lineage table and activity log."""
    objects_df = lake.catalog.read().select(*CATALOG_IDENTITY)
    edges_df = lake.lineage.read().filter("dependency_level = 1")
    checks_df = check_keys_and_values(read_model_tables(lake), database)
    return refresh_catalogue(
        lake,
        database,
        checks_df,
        objects_df,
        edges_df,
        lake.user_activity.read(),
        lake.clock(),
    )


def _build_full_name(database: str, object_key: tuple[str, str]) -> str:
    return ".".join([database, *object_key]).upper()


def _merge_entries(
    lake: Lake, database: str, objects_df: DataFrame, now: datetime
) -> DataFrame:
    """Return the existing entries plus one per new object. Duplicate registrations keep the lowest ``catalog_id``."""
    object_types = {
        _build_full_name(database, key): "VIEW" if ANALYTICS in key else "TABLE"
        for key in UPSTREAM_OBJECTS
    }
    builtin_entries = [
        dict(zip(CATALOG_IDENTITY, (None, *name.rsplit(".", 2), object_type)))
        for name, object_type in object_types.items()
    ]
    incoming_df = objects_df.unionByName(
        create_literal_df(lake.spark, builtin_entries, CATALOG_IDENTITY)
    )
    incoming_df = conform_to_schema(
        incoming_df.withColumns(dict.fromkeys(AUDIT, timestamp_literal(now))),
        DATA_CATALOG,
    )
    existing_df, incoming_df = (
        df.withColumn("full_name", full_name())
        for df in (lake.catalog.read(), incoming_df)
    )
    new_df = filter_new_rows(
        first_per_key(incoming_df, ["full_name"], [F.asc_nulls_last("catalog_id")]),
        existing_df,
        ["full_name"],
    )
    return existing_df.unionByName(
        new_df.withColumn(
            "catalog_id", F.coalesce("catalog_id", F.xxhash64("full_name"))
        )
    )


def _aggregate_direct_dependents(edges_df: DataFrame, database: str) -> DataFrame:
    builtin_edges = [
        dict(
            zip(
                _EDGE_COLUMNS,
                (
                    _build_full_name(database, source),
                    _build_full_name(database, target),
                ),
            )
        )
        for target, sources in UPSTREAM_OBJECTS.items()
        for source in sources
    ]
    direct_edges_df = edges_df.select(*_EDGE_COLUMNS).union(
        create_literal_df(edges_df.sparkSession, builtin_edges, _EDGE_COLUMNS)
    )
    dependents = F.array_join(F.sort_array(F.collect_set("target_object")), ",").alias(
        "dependent_objects"
    )
    return (
        direct_edges_df.filter("source_object <> target_object")
        .groupBy(F.col("source_object").alias("full_name"))
        .agg(dependents)
    )


def _record_quality_metrics(lake: Lake, checks_df: DataFrame, now: datetime) -> None:
    check_metadata = {
        "check_name": F.lit("keys_and_required_values"),
        "check_type": F.lit("CONSTRAINT_CHECK"),
        "check_description": F.lit(
            "fails when another row has its key, or a required value is null"
        ),
    }
    lake.quality_metrics.append(
        add_metric_ids(add_check_status(checks_df.withColumns(check_metadata)), now)
    )

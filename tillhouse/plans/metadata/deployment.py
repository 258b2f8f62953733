"""Register a lake in the Spark catalog so that SQL clients can query it as ``<name>_<layer>.<object>``.

Tables are external, with one partition per committed write, so SQL clients never see a partial write.
"""

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.combine import create_literal_df, union_all
from tillhouse.operators.merge import prefer_new, upsert
from tillhouse.plans.analytics.publish import get_published_versions
from tillhouse.plans.loading.lake import (
    ANALYTICS,
    LAYERS,
    METADATA,
    PROCESSED,
    RAW,
    Lake,
)
from tillhouse.schemas import AUDIT, to_ddl
from tillhouse.session import run_concurrently
from tillhouse.sources.storage import make_folder, get_size_in_bytes
from tillhouse.sources.table import OVERWRITE, REPLACE, VERSION_COLUMN, Table, Version

# Seed entries for the data catalogue, as (layer, name, description).
INITIAL_ENTRIES = (
    (RAW, "staging", "Cleaned invoice lines with their load metadata"),
    (PROCESSED, "transactions", "One row for each sale or return line"),
    (PROCESSED, "products", "Sales figures for each stock code"),
    (PROCESSED, "customers", "Purchases, segment and recency of each customer"),
    (ANALYTICS, "sales_by_country", "Sales and revenue share of each country"),
)
_ENTRY_KEY = ["database_name", "schema_name", "object_name"]
_BASE = "base"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Deployment:
    """A named deployment of a lake in the Spark catalog. Every step is safe to rerun.

    ``owners`` maps object names to data owners for the initial catalogue entries.
    """

    def __init__(self, lake: Lake, name: str, owners: dict[str, str] | None = None):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a lake's name may hold only lower-case letters, digits and '_': {name!r}"
            )
        self.lake = lake
        self.spark = lake.spark
        self.name = name
        self.owners = owners or {}

    def qualified(self, layer: str, name: str) -> str:
        """Return an object's qualified SQL name."""
        return f"{self.name}_{layer}.{name}"

    def create(self) -> None:
        """Create the four layer databases with their tables and views, and seed the catalogue."""
        for layer in LAYERS:
            self._create_layer(layer)
        for (layer, name), table in self.lake.tables().items():
            self._create_table(self.qualified(layer, name), table)
        if not self.lake.catalog.history():
            self.lake.catalog.replace(self._initial_entries())
        self.refresh()

    def refresh(self) -> None:
        """Point the SQL tables at their current versions and the views at the latest release."""
        table_tasks = (
            partial(self._refresh_table, *table_key) for table_key in self.lake.tables()
        )
        view_tasks = (
            partial(self._refresh_view, *view)
            for view in get_published_versions(self.lake).items()
        )
        run_concurrently(self.spark, *table_tasks, *view_tasks)

    def verify(self) -> None:
        """Raise ``RuntimeError`` if a layer, table or view is missing, or a schema differs from its declaration."""
        catalog = self.spark.catalog
        errors = [
            f"{layer} is missing"
            for layer in LAYERS
            if not catalog.databaseExists(f"{self.name}_{layer}")
        ]
        objects = self.lake.tables() | {
            (ANALYTICS, name): table for name, table in self.lake.views.items()
        }
        for (layer, name), table in objects.items():
            if not catalog.tableExists(self.qualified(layer, name)):
                errors.append(f"{layer}.{name} is missing")
            elif dict(self._published(layer, name).dtypes) != table.columns:
                errors.append(f"{layer}.{name} has other columns than declared")
        if errors:
            raise RuntimeError(f"lake {self.name} is not set up: {'; '.join(errors)}")

    def record_sizes(self) -> DataFrame:
        """Upsert size statistics for the seeded objects, as SQL clients see them, and return the catalogue."""
        versions_by_object = {
            table_key: table.current()
            for table_key, table in self.lake.tables().items()
        }
        versions_by_object |= {
            (ANALYTICS, name): versions
            for name, versions in get_published_versions(self.lake).items()
        }

        def compute_size_stats(layer: str, name: str) -> DataFrame:
            df = self._published(layer, name)
            size_bytes = sum(
                get_size_in_bytes(self.spark, version.path)
                for version in versions_by_object[layer, name]
            )
            stats = self._identity(layer, name) | {
                "column_count": len(df.columns),
                "data_size_bytes": size_bytes,
            }
            return df.agg(
                F.count("*").alias("row_count"),
                *(F.lit(value).alias(column) for column, value in stats.items()),
            )

        sizes_df = union_all(
            compute_size_stats(layer, name) for layer, name, _ in INITIAL_ENTRIES
        )
        sizes_df = sizes_df.withColumn(
            "updated_at", timestamp_literal(self.lake.clock())
        )
        merge_rules = {
            name: prefer_new for name in sizes_df.columns if name not in _ENTRY_KEY
        }
        catalog_df = self.lake.catalog.replace(
            upsert(self.lake.catalog.read(), sizes_df, _ENTRY_KEY, merge_rules)
        )
        self._refresh_table(METADATA, "data_catalog")
        return catalog_df

    def _create_layer(self, layer: str) -> None:
        database = f"{self.name}_{layer}"
        location = make_folder(self.spark, f"{self.lake.root}/{layer}")
        description = f"The lake layer at {location}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {_quote_sql_literal(description)} LOCATION {_quote_sql_literal(location)}"
        )
        if self.spark.catalog.getDatabase(database).description != description:
            raise RuntimeError(
                f"database {database} exists and does not belong to the lake at {self.lake.root}"
            )

    def _create_table(self, qualified_name: str, table: Table) -> None:
        partition_columns = {VERSION_COLUMN: "string"} | {
            column: table.stored_columns[column] for column in table.partition_by
        }
        location = make_folder(self.spark, table.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({to_ddl(table.columns | partition_columns)}) "
            f"USING parquet PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_quote_sql_literal(location)}"
        )

    def _refresh_view(self, name: str, versions: list[Version]) -> None:
        """Point a view at its published version. Before the first release it is empty, with the declared schema."""
        columns = self.lake.views[name].columns
        if versions:
            query = f"SELECT {', '.join(columns)} FROM parquet.`{versions[0].path}`"
        else:
            query = f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {column}' for column, dtype in columns.items())} LIMIT 0"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(ANALYTICS, name)} AS {query}"
        )

    def _refresh_table(self, layer: str, name: str) -> None:
        """Sync the table's partitions with its current versions. Each replaced partition is repointed in one step."""
        qualified_name = self.qualified(layer, name)
        table = self.lake.tables()[layer, name]
        if not table.history():
            return
        target_locations = {}
        for version, *subdirs in (
            table.live_partitions(table.current())
            if table.partition_by
            else zip(table.current())
        ):
            version_partition = f"{VERSION_COLUMN}={_BASE if version.mode in (REPLACE, OVERWRITE) else version.number}"
            target_locations["/".join([version_partition, *subdirs])] = "/".join(
                [version.path, *subdirs]
            )
        existing_partitions = {
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
        }

        def to_partition_spec(partition: str) -> str:
            pairs = (part.split("=") for part in partition.split("/"))
            return f"PARTITION ({', '.join(f'{key} = {_quote_sql_literal(value)}' for key, value in pairs)})"

        for partition in existing_partitions & target_locations.keys():
            if partition.startswith(f"{VERSION_COLUMN}={_BASE}"):
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} {to_partition_spec(partition)} SET LOCATION {_quote_sql_literal(target_locations[partition])}"
                )
        if new_specs := [
            f"{to_partition_spec(part)} LOCATION {_quote_sql_literal(target_locations[part])}"
            for part in target_locations.keys() - existing_partitions
        ]:
            self.spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(new_specs)}")
        if stale_specs := [
            to_partition_spec(part)
            for part in existing_partitions - target_locations.keys()
        ]:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} DROP {', '.join(stale_specs)}"
            )

    def _published(self, layer: str, name: str) -> DataFrame:
        """Read an object through the Spark catalog, dropping its partition columns."""
        table = self.lake.tables().get((layer, name))
        partition_columns = [VERSION_COLUMN, *table.partition_by] if table else []
        return self.spark.table(self.qualified(layer, name)).drop(*partition_columns)

    def _identity(self, layer: str, name: str) -> dict[str, str]:
        return dict(zip(_ENTRY_KEY, (self.name.upper(), layer.upper(), name.upper())))

    def _initial_entries(self) -> DataFrame:
        entries = [
            {
                "catalog_id": catalog_id,
                **self._identity(layer, name),
                "object_type": "VIEW" if layer == ANALYTICS else "TABLE",
                "data_owner": self.owners.get(name),
                "description": description,
                "query_count_last_30_days": 0,
                **dict.fromkeys(AUDIT, self.lake.clock()),
            }
            for catalog_id, (layer, name, description) in enumerate(
                INITIAL_ENTRIES, start=1
            )
        ]
        return create_literal_df(self.spark, entries, self.lake.catalog.columns)

"""Entry points for the migration jobs. Each reads the datasets in ``data_dir``.

The merge jobs write their table under ``output_dir``, or to session scratch space, and are idempotent per ``period``.
``period`` is required for persistent output because it distinguishes a retry from new data.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.loading.cleaning import read_valid_lines
from tillhouse.plans.loading.dimensions import union_dimensions
from tillhouse.plans.migration import carry_over, legacy
from tillhouse.schemas import Columns
from tillhouse.settings import BATCH_SIZE, REPORTING_DATE
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.storage import make_scratch_folder
from tillhouse.sources.table import Table


def merge_prior_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Merge product metrics from the invoice lines into the prior product dimension."""
    columns = carry_over.PRIOR_PRODUCT_COLUMNS
    merge = carry_over.merge_products
    return _merge_period(
        spark, data_dir, output_dir, period, "prior_products", columns, merge
    )


def merge_prior_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Merge customer metrics from the invoice lines into the prior dimension and recompute segments and recency."""
    columns = carry_over.PRIOR_CUSTOMER_COLUMNS
    merge = partial(carry_over.merge_customers, as_of=as_of)
    return _merge_period(
        spark, data_dir, output_dir, period, "prior_customers", columns, merge
    )


def merge_prior_countries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Merge country metrics from the invoice lines into the prior dimension, preserving codes and regions."""
    columns = carry_over.PRIOR_COUNTRY_COLUMNS
    merge = carry_over.merge_countries
    return _merge_period(
        spark, data_dir, output_dir, period, "prior_countries", columns, merge
    )


def _merge_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    period: str,
    dataset: str,
    columns: Columns,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    if output_dir and not period:
        raise ValueError(
            "name the period that these lines cover, so that it is merged into the store exactly once"
        )
    table = Table(
        spark,
        f"{output_dir or make_scratch_folder(spark, 'dimensions')}/{dataset}",
        columns,
    )
    prior = read_dataset(spark, data_dir, dataset)
    lines = read_valid_lines(spark, data_dir)
    return carry_over.merge_period_once(
        table, prior, period or "only", lambda existing: merge(existing, lines)
    )


def cumulative_merge_overcount(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compare each product's correct totals with those of a loader that re-adds all staged rows on every batch."""
    return legacy.compute_product_overcount(
        read_valid_lines(spark, data_dir), batch_size
    )


def legacy_dimension_replay(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Reproduce the legacy loader's three dimensions and union them, keyed by ``dimension`` and the dimension key."""
    return union_dimensions(
        legacy.build_legacy_dimensions(
            read_valid_lines(spark, data_dir), as_of, batch_size
        )
    )

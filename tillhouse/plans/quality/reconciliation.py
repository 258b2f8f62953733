"""Source-to-staging reconciliation and summaries of which staged rows are eligible for downstream tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import (
    batch_number,
    is_dimension_eligible,
    is_fact_eligible,
    line_amount,
)
from tillhouse.functions.money import total
from tillhouse.plans.loading.progress import TRANSACTION_KEY
from tillhouse.plans.quality.checks import find_key_violations
from tillhouse.schemas import SOURCE
from tillhouse.settings import BATCH_SIZE
from tillhouse.sources.spans import get_position_range

_VALUE_COLUMNS = [name for name in SOURCE if name not in TRANSACTION_KEY]


def repeated_keys(staged_df: DataFrame) -> DataFrame:
    """Return duplicate transaction keys in staging with their first and last load timestamps."""
    first_loaded = F.min("load_timestamp").alias("first_loaded")
    last_loaded = F.max("load_timestamp").alias("last_loaded")
    return find_key_violations(
        staged_df, TRANSACTION_KEY, _VALUE_COLUMNS, first_loaded, last_loaded
    )


def reconcile(
    valid_df: DataFrame, staged_df: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count matched, changed, missing and unexpected staging keys per batch, with source and staged amounts.

    Staged rows are first aggregated to a min and max per key; if both equal the source line, all of the key's rows do.
    Source lines outside the staged row number range are known to be missing, so they bypass the join.
    """
    value_struct = F.struct(*_VALUE_COLUMNS)
    expected_df = valid_df.select(
        *TRANSACTION_KEY, value_struct.alias("line"), "total_amount"
    )
    actual_df = (
        staged_df.dropna(subset="row_number_in_file")
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.min(value_struct).alias("low"),
            F.max(value_struct).alias("high"),
            F.sum(line_amount()).alias("amount"),
        )
    )
    staged_range = get_position_range(staged_df)
    in_staged_range = staged_range.holds_row() if staged_range else F.lit(False)
    return (
        expected_df.filter(in_staged_range)
        .join(actual_df, TRANSACTION_KEY, "full")
        .unionByName(expected_df.filter(~in_staged_range), allowMissingColumns=True)
        .groupBy(batch_number(batch_size).alias("batch_number"))
        .agg(
            F.expr("count_if(line = low AND line = high)").alias("matched_keys"),
            F.expr("count_if(line <> low OR line <> high)").alias("changed_keys"),
            F.expr("count_if(low IS NULL)").alias("missing_keys"),
            F.expr("count_if(line IS NULL)").alias("unexpected_keys"),
            total("total_amount").alias("source_amount"),
            total("amount").alias("staged_amount"),
        )
    )


def summarize_eligibility_by_tag(staged_df: DataFrame) -> DataFrame:
    """Summarize staged rows by country and by dimension and fact eligibility, as determined by their source tags."""
    eligibility_flags = is_dimension_eligible().alias(
        "feeds_dimensions"
    ), is_fact_eligible().alias("feeds_fact")
    return staged_df.groupBy("country", *eligibility_flags).agg(
        F.count("*").alias("staged_rows"),
        F.count_distinct("data_source").alias("distinct_tags"),
        total(line_amount()).alias("net_amount"),
    )

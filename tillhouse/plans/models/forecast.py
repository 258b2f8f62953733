"""Daily revenue forecast per country.

Total market revenue is forecast as a recent weekday baseline multiplied by a seasonal factor from the same weeks a
year earlier, then allocated to countries by historical share. Market statistics are medians of daily revenue and daily
shares are capped at 1, so a single mistyped line has little effect. The forecast does not require recent sales.
After the first aggregation, all steps use daily totals, whose size does not grow with the number of invoice lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_sale
from tillhouse.functions.money import safe_divide, total
from tillhouse.functions.times import days_until, timestamp_literal
from tillhouse.schemas import MONEY
from tillhouse.sources.storage import materialize

DAYS_PER_WEEK = 7
YEAR_LAG_DAYS = 52 * DAYS_PER_WEEK
BASELINE_WEEKS = 8
SHARE_HALF_LIFE = 13 * DAYS_PER_WEEK
SEASON_RADIUS = 10


def forecast_revenue(transactions: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return forecast and actual daily revenue for ``days`` days from ``start``, per country with earlier sales."""
    if not 1 <= days <= YEAR_LAG_DAYS - SEASON_RADIUS:
        raise ValueError(f"days must be between 1 and {YEAR_LAG_DAYS - SEASON_RADIUS}")
    daily_revenue = materialize(
        transactions.filter(is_sale())
        .groupBy("country", (-days_until("invoice_date", start)).alias("day"))
        .agg(total("total_amount").alias("revenue"))
    )
    history = daily_revenue.filter("day < 0")
    market_revenue = (
        history.groupBy("day")
        .agg(F.sum("revenue").cast("double").alias("market"))
        .filter("market > 0")
    )

    expected_revenue = (
        F.col("share") * F.col("level") * F.coalesce("season", F.lit(1.0))
    )
    return (
        _compute_country_shares(history, market_revenue)
        .withColumn("day", _explode_date_range(0, days - 1))
        .withColumn("weekday", F.pmod("day", F.lit(DAYS_PER_WEEK)))
        .join(_compute_weekday_baselines(market_revenue), "weekday", "left")
        .join(_compute_seasonal_factors(market_revenue), "day", "left")
        .join(daily_revenue, ["country", "day"], "left")
        .select(
            "country",
            F.date_add(timestamp_literal(start).cast("date"), "day").alias(
                "forecast_date"
            ),
            F.zeroifnull("revenue").cast(MONEY).alias("actual_revenue"),
            F.greatest(expected_revenue, F.lit(0.0)).alias("forecast_revenue"),
        )
    )


def _explode_date_range(first_day: Column | int, last_day: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))


def _filter_baseline_weeks(market_revenue: DataFrame) -> DataFrame:
    week_rank = F.dense_rank().over(
        Window.orderBy(F.floor(F.col("day") / DAYS_PER_WEEK).desc())
    )
    return market_revenue.withColumn("week", week_rank).filter(
        F.col("week") <= BASELINE_WEEKS
    )


def _compute_weekday_baselines(market_revenue: DataFrame) -> DataFrame:
    """Compute median market revenue per weekday over the latest weeks with sales, regardless of their age."""
    baseline_days = _filter_baseline_weeks(market_revenue)
    return baseline_days.groupBy(
        F.pmod("day", F.lit(DAYS_PER_WEEK)).alias("weekday")
    ).agg(F.median("market").alias("level"))


def _compute_seasonal_factors(market_revenue: DataFrame) -> DataFrame:
    """Compute each day's ratio of centred rolling median revenue to baseline median revenue, both a year earlier."""
    day = F.col("day")
    prior_year_baseline = (
        market_revenue.join(
            _filter_baseline_weeks(market_revenue).select(
                (day - YEAR_LAG_DAYS).alias("day")
            ),
            "day",
        )
        .agg(F.median("market"))
        .scalar()
    )
    windowed = market_revenue.select(
        "market",
        _explode_date_range(
            day + YEAR_LAG_DAYS - SEASON_RADIUS, day + YEAR_LAG_DAYS + SEASON_RADIUS
        ).alias("day"),
    )
    rolling_medians = windowed.groupBy("day").agg(F.median("market").alias("typical"))
    return rolling_medians.select(
        "day", safe_divide(F.col("typical"), prior_year_baseline).alias("season")
    )


def _compute_country_shares(history: DataFrame, market_revenue: DataFrame) -> DataFrame:
    """Compute each country's recency-weighted mean revenue share. Trading days on which it had no sales count as 0."""
    weighted_days = market_revenue.withColumn(
        "weight", F.pow(2.0, F.col("day") / SHARE_HALF_LIFE)
    )
    daily_share = F.least(
        F.greatest(safe_divide(F.col("revenue"), F.col("market")), F.lit(0.0)),
        F.lit(1.0),
    )
    weighted_shares = (
        history.join(weighted_days, "day", "left")
        .groupBy("country")
        .agg(F.sum(daily_share * F.col("weight")).alias("share"))
    )
    return weighted_shares.withColumn(
        "share",
        safe_divide(F.col("share"), weighted_days.agg(F.sum("weight")).scalar()),
    )

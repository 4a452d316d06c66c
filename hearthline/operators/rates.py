"""Enrich sales and listings with mortgage rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.datasets import RATE, Dataset, data_fields
from hearthline.errors import DataQualityError, raise_or_warn, require_columns
from hearthline.functions.dates import days, month_key
from hearthline.operators.casting import cast_fields
from hearthline.operators.frames import stack
from hearthline.operators.joins import lookup_join

RATE_COLUMNS = (
    RATE,
    "weekly_observation_count",
    "first_weekly_observation",
    "last_weekly_observation",
)

# A weekly rate is valid until the next observation, for at most this many days.
MAX_RATE_AGE_DAYS = 28


def monthly_rates(observations: DataFrame) -> DataFrame:
    """Aggregate observations by ``year_month`` into an unweighted mean rate, a count, and the first and last date.

    Years have four digits, so the result never exceeds 120,000 rows and is safe to broadcast.
    """
    observed_date = F.to_date("observed_at")
    aggregates = (F.avg(RATE), F.count("*"), F.min(observed_date), F.max(observed_date))
    return observations.groupBy(month_key("observed_at").alias("year_month")).agg(
        *(expr.alias(name) for name, expr in zip(RATE_COLUMNS, aggregates, strict=True))
    )


def add_month(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Derive ``year_month`` from the key date, leaving that column unchanged. Unparseable dates yield null."""
    require_columns(df, [dataset.key_date], f"the {dataset.name} table")
    parsed_df = cast_fields(
        df.withColumn("year_month", F.col(dataset.key_date)),
        dates=["year_month"],
        numbers=(),
    )
    return parsed_df.withColumn("year_month", month_key("year_month"))


def add_monthly_rate(df: DataFrame, monthly: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``year_month`` and its `RATE_COLUMNS`. Missing rates stay null and are not filled from other months."""
    rates_df = F.broadcast(monthly.withColumnRenamed("year_month", "_rate_month"))
    keyed_df = add_month(df.drop(*RATE_COLUMNS), dataset)
    return keyed_df.join(
        rates_df, F.col("year_month") == F.col("_rate_month"), "left"
    ).drop("_rate_month")


def add_rate_as_of(
    df: DataFrame, observations: DataFrame, timestamp_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the latest rate observed at or before `timestamp_col`, unless that rate has expired.

    Rates with the same timestamp are averaged. The as-of join runs as an equi-join on the date: each rate is exploded
    to one row per day of its validity period, along with the timestamp at which the next rate supersedes it.
    """
    max_age = days(MAX_RATE_AGE_DAYS)
    valid_from = F.col("_since")
    valid_to = F.col("_until")
    event_time = F.col(timestamp_col)
    daily_rates_df = (
        observations.groupBy(F.col("observed_at").alias("_since"))
        .agg(F.avg(RATE).alias("_rate"))
        .withColumn(
            "_day",
            F.explode(
                F.sequence(F.to_date(valid_from), F.to_date(valid_from + max_age))
            ),
        )
        .withColumn(
            "_until",
            F.lead(valid_from).over(Window.partitionBy("_day").orderBy(valid_from)),
        )
        .filter(valid_to.isNull() | (valid_to > F.col("_day").cast("timestamp_ntz")))
        .groupBy("_day")
        .agg(
            F.sort_array(F.collect_list(F.struct("_since", "_rate")), asc=False).alias(
                "_rates"
            )
        )
    )
    valid_rates = F.filter(
        "_rates",
        lambda rate: event_time.between(rate["_since"], rate["_since"] + max_age),
    )
    joined_df = lookup_join(
        df.withColumn("_day", F.to_date(event_time)), daily_rates_df, ["_day"]
    )
    return joined_df.withColumn(output_col, F.get(valid_rates, 0)["_rate"]).drop(
        "_day", "_rates"
    )


def monthly_rate_coverage(
    tables: Mapping[str, DataFrame], monthly: DataFrame
) -> DataFrame:
    """Return the rate and a row count named after each table, for every ``year_month`` in `tables`, including null."""
    months_df = stack(
        df.select("year_month", F.lit(1).alias(name)) for name, df in tables.items()
    )
    counts_df = months_df.groupBy("year_month").agg(
        *(F.count(name).alias(name) for name in tables)
    )
    return counts_df.join(
        F.broadcast(monthly.select("year_month", RATE)), "year_month", "left"
    )


def rates_in_use(monthly: DataFrame, coverage_df: DataFrame) -> DataFrame:
    """Return the monthly rates for the months in `coverage_df`, sorted by month."""
    return monthly.join(coverage_df, "year_month", "left_semi").orderBy("year_month")


def check_one_rate_per_month(monthly: DataFrame) -> None:
    """Raise if a month has multiple rate rows, which would duplicate its sales in the join."""
    duplicates = (
        monthly.groupBy("year_month").count().filter(F.col("count") > 1).collect()
    )
    if duplicates:
        raise DataQualityError(
            f"more than one rate row for {', '.join(sorted(row.year_month for row in duplicates))}"
        )


def check_rate_coverage(coverage_df: DataFrame, label: str, strict: bool) -> None:
    """Warn, or raise if `strict`, when rows lack a valid key date or a rate. Months without a rate are listed."""
    row_count = sum(
        F.col(name) for name in coverage_df.columns if name not in ("year_month", RATE)
    )
    unmatched = dict(
        coverage_df.filter(F.col(RATE).isNull())
        .select("year_month", row_count)
        .collect()
    )
    problems = []
    if invalid_date_count := unmatched.pop(None, 0):
        problems.append(f"{invalid_date_count} rows have a null or unreadable key date")
    if unmatched:
        problems.append(
            f"{sum(unmatched.values())} rows have no mortgage rate, in {', '.join(sorted(unmatched))}"
        )
    if problems:
        raise_or_warn(f"{label}: {'; '.join(problems)}", strict)


def merge_audit(
    source_df: DataFrame,
    source_row_count: int,
    enriched_df: DataFrame,
    dataset: Dataset,
) -> DataFrame:
    """Return a single-row audit of a table before and after `add_monthly_rate`. The mean rate is row-weighted."""
    return enriched_df.agg(
        F.lit(source_row_count).cast("bigint").alias("source_rows"),
        F.count("*").alias("enriched_rows"),
        F.lit(len(data_fields(source_df.columns))).alias("source_columns"),
        F.lit(len(data_fields(enriched_df.columns))).alias("enriched_columns"),
        F.lit(dataset.key_date).alias("merge_date_column"),
        F.min("year_month").alias("min_year_month"),
        F.max("year_month").alias("max_year_month"),
        (F.count("*") - F.count(RATE)).alias("missing_rate_count"),
        F.min(RATE).alias(f"min_{RATE}"),
        F.max(RATE).alias(f"max_{RATE}"),
        F.avg(RATE).alias(f"mean_{RATE}"),
    )

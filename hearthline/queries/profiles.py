"""Queries that profile the residential records before cleaning."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthline.datasets import SOLD, Dataset
from hearthline.operators import distributions, profiling
from hearthline.operators.frames import union_datasets
from hearthline.plans.profile import profile_dataset
from hearthline.queries.landed import Landed
from hearthline.runtime.scratch import checkpoint


def _build_value_counts_report(
    landing: Landed, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_datasets(
        landing.spark,
        lambda dataset: report_fn(
            distributions.value_counts(landing.residential(dataset))
        ),
    )


def _publish_report(landing: Landed, name: str, report_df: DataFrame) -> DataFrame:
    checkpointed_df = checkpoint(report_df)
    landing.output(SOLD).write_report(name, checkpointed_df)
    return checkpointed_df


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports for both datasets and return their summary metrics."""
    landing = Landed(spark, data_dir)
    return union_datasets(
        spark,
        lambda dataset: profile_dataset(landing.raw(dataset), landing.output(dataset)),
    )


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's null statistics and group (analysis or metadata), and write the field count per group."""
    landing = Landed(spark, data_dir)

    def profile_nulls(dataset: Dataset) -> DataFrame:
        null_profile = checkpoint(profiling.null_profile(landing.residential(dataset)))
        landing.output(dataset).write_report(
            "field_groups", profiling.field_group_counts(null_profile)
        )
        return null_profile

    return union_datasets(spark, profile_nulls)


def high_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that are null in more than 90% of residential rows, including core fields."""
    landing = Landed(spark, data_dir)
    null_profile = union_datasets(
        spark, lambda dataset: profiling.null_profile(landing.residential(dataset))
    )
    return profiling.high_missing_columns(null_profile).drop("high_missing", "dtype")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, range, mean and exact percentiles for the nine key measures."""
    return _build_value_counts_report(
        Landed(spark, data_dir), distributions.numeric_profile
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine key measures in a single pass using approximate percentiles."""
    landing = Landed(spark, data_dir)
    return union_datasets(
        spark,
        lambda dataset: distributions.approximate_profile(landing.residential(dataset)),
    )


def extreme_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values below Q1 - 3 * IQR or above Q3 + 3 * IQR for each key measure."""
    return _build_value_counts_report(
        Landed(spark, data_dir),
        lambda counts: distributions.extreme_outlier_report(
            counts, distributions.numeric_profile(counts)
        ),
    )


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each key measure."""
    return _build_value_counts_report(
        Landed(spark, data_dir),
        lambda counts: distributions.box_plot_stats(
            counts, distributions.numeric_profile(counts)
        ),
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each key measure."""
    return _build_value_counts_report(Landed(spark, data_dir), distributions.histograms)


def date_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return counts of sales whose listing, contract and close dates are out of order."""
    landing = Landed(spark, data_dir)
    return _publish_report(
        landing,
        "date_consistency",
        profiling.date_consistency(landing.residential(SOLD)),
    )


def sale_to_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of homes sold above, below and at list price."""
    return profiling.sale_to_list(Landed(spark, data_dir).residential(SOLD))


def days_on_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the days-on-market distribution for sold homes."""
    landing = Landed(spark, data_dir)
    profile = distributions.numeric_profile(
        distributions.value_counts(landing.residential(SOLD), ["DaysOnMarket"])
    )
    return _publish_report(
        landing, "days_on_market", profiling.days_on_market_metrics(profile)
    )


def county_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count and the median and mean close price per county."""
    return profiling.county_prices(Landed(spark, data_dir).residential(SOLD))


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten counties by median close price among those with at least 100 sales."""
    return profiling.top_counties_by_price(county_prices(spark, data_dir))

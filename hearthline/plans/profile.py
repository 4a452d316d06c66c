"""Data profiling for a dataset before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.arithmetic import percent
from hearthline.operators import distributions, profiling
from hearthline.operators.cleaning import RESIDENTIAL, residential
from hearthline.operators.frames import unpivot_metrics, stack
from hearthline.runtime.concurrency import run_concurrently
from hearthline.runtime.scratch import checkpoint
from hearthline.sinks.outputs import Output


def profile_dataset(raw_df: DataFrame, output: Output) -> DataFrame:
    """Write the residential rows to ``validated``, write all profile reports and return the headline metrics row."""
    residential_df = residential(raw_df).withColumn("PropertyType", F.lit(RESIDENTIAL))
    type_shares_df, null_profile_df, numeric_profile_df, *_ = run_concurrently(
        output.spark,
        lambda: _report_property_types(raw_df, output),
        lambda: _report_nulls(residential_df, output),
        lambda: _report_distributions(residential_df, output),
        lambda: (
            _report_sales(residential_df, output)
            if output.dataset.closed_deals
            else None
        ),
        lambda: output.write_table("validated", residential_df),
    )
    headline_df = checkpoint(
        _build_headline_metrics(type_shares_df, null_profile_df, numeric_profile_df)
    )
    output.write_report("headline", headline_df)
    return headline_df


def _report_property_types(raw_df: DataFrame, output: Output) -> DataFrame:
    type_shares_df = profiling.property_type_share(raw_df)
    output.write_report("property_type_share", type_shares_df)
    return type_shares_df


def _report_nulls(residential_df: DataFrame, output: Output) -> DataFrame:
    null_profile_df = checkpoint(profiling.null_profile(residential_df))
    output.write_reports(
        {
            "null_profile": null_profile_df,
            "high_missing_columns": profiling.high_missing_columns(null_profile_df),
            "field_groups": profiling.field_group_counts(null_profile_df),
        }
    )
    return null_profile_df


def _report_distributions(residential_df: DataFrame, output: Output) -> DataFrame:
    value_counts_df = distributions.value_counts(residential_df)
    numeric_profile_df = checkpoint(distributions.numeric_profile(value_counts_df))
    reports = {
        "numeric_profile": numeric_profile_df,
        "extreme_outliers": distributions.extreme_outlier_report(
            value_counts_df, numeric_profile_df
        ),
        "histograms": distributions.histograms(value_counts_df).orderBy(
            "field", "bin_no"
        ),
        "box_plots": distributions.box_plot_stats(value_counts_df, numeric_profile_df),
    }
    if output.dataset.closed_deals:
        reports["days_on_market"] = profiling.days_on_market_metrics(numeric_profile_df)
    output.write_reports(reports)
    return numeric_profile_df


def _report_sales(sales_df: DataFrame, output: Output) -> None:
    output.write_reports(
        {
            "sale_to_list": unpivot_metrics(profiling.sale_to_list(sales_df)),
            "date_consistency": profiling.date_consistency(sales_df),
            "county_prices": profiling.county_prices(sales_df).orderBy(
                F.desc("median_close_price"), "CountyOrParish"
            ),
        }
    )


def _build_headline_metrics(
    type_shares_df: DataFrame, null_profile_df: DataFrame, numeric_profile_df: DataFrame
) -> DataFrame:
    """Derive the headline metrics from the profile reports so that they are always consistent with each other."""
    raw_rows = F.coalesce(F.sum("row_count"), F.lit(0))
    residential_rows = F.coalesce(
        F.sum(F.when(F.col("PropertyType") == RESIDENTIAL, F.col("row_count"))),
        F.lit(0),
    )
    summary_stats = [
        F.max(F.when(F.col("field") == field, F.col(statistic))).alias(
            f"{prefix}_{name}"
        )
        for field, name in {
            "ClosePrice": "close_price",
            "DaysOnMarket": "days_on_market",
        }.items()
        for statistic, prefix in {"median": "median", "mean": "average"}.items()
    ]
    return stack([type_shares_df, null_profile_df, numeric_profile_df]).agg(
        raw_rows.alias("raw_rows"),
        residential_rows.alias("residential_rows"),
        percent(residential_rows, raw_rows).alias("residential_share_pct"),
        F.count("column_name").cast("int").alias("column_count"),
        F.count_if("high_missing").cast("int").alias("high_missing_columns"),
        *summary_stats,
    )

"""Pipeline stages from the combined table to the market summaries.

Each stage takes the upstream table, writes its own tables and audit reports, and returns the saved result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.errors import DataQualityError
from hearthline.operators import (
    casting,
    cleaning,
    districts,
    features,
    market,
    outliers,
    rates,
)
from hearthline.operators.frames import stack
from hearthline.operators.profiling import null_profile
from hearthline.operators.pruning import HIGH_MISSING_PCT, plan_pruning
from hearthline.operators.spatial import PolygonIndex
from hearthline.runtime.concurrency import run_concurrently
from hearthline.runtime.scratch import checkpoint
from hearthline.sinks.outputs import Output


@dataclass(frozen=True)
class AnalysisConfig:
    """Configurable settings for cleaning, outlier detection and summaries.

    Attributes:
        sparse_pct: The null percentage above which a non-core column is dropped.
        outlier_fields: The numeric columns to check for outliers.
        outlier_reach: The IQR multiplier that sets how far beyond the quartiles a value may lie.
        levels: The grouping columns for each summary level.
    """

    sparse_pct: float = HIGH_MISSING_PCT
    outlier_fields: Sequence[str] = outliers.OUTLIER_FIELDS
    outlier_reach: float = outliers.OUTLIER_IQR_MULTIPLIER
    levels: market.Levels = field(default_factory=lambda: market.MARKET_LEVELS)


def enrich_with_rates(
    combined: DataFrame, monthly: DataFrame, output: Output, strict: bool = False
) -> DataFrame:
    """Add each row's month and monthly mortgage rate, and write the result to ``with_rates``.

    Rows without a parseable key date or a matching rate are kept and reported; with `strict` they fail the job before
    anything is written.
    """
    dataset = output.dataset
    rates.check_one_rate_per_month(monthly)
    coverage_df = checkpoint(
        rates.monthly_rate_coverage(
            {"row_count": rates.add_month(combined, dataset)}, monthly
        )
    )
    rates.check_rate_coverage(coverage_df, dataset.name, strict)

    enriched_df = output.write_table(
        "with_rates", rates.add_monthly_rate(combined, monthly, dataset)
    )
    source_count = coverage_df.agg(F.sum("row_count")).first()[0] or 0
    if (written_count := enriched_df.count()) != source_count:
        raise DataQualityError(
            f"adding rates turned {source_count} {dataset.name} rows into {written_count}"
        )
    output.write_reports(
        {
            "rate_coverage": coverage_df.orderBy("year_month"),
            "rates_in_use": rates.rates_in_use(monthly, coverage_df),
            "rate_merge_audit": rates.merge_audit(
                combined, source_count, enriched_df, dataset
            ),
        }
    )
    return enriched_df


def clean_dataset(
    rated: DataFrame, output: Output, rules: AnalysisConfig = AnalysisConfig()
) -> DataFrame:
    """Write ``starter`` (all rows, cast and flagged) and ``cleaned`` (invalid rows and sparse columns dropped)."""
    spark, dataset = output.spark, output.dataset

    def write_cast_audits() -> None:
        audit_df = checkpoint(casting.cast_audit(rated))
        output.write_reports(
            {
                "date_conversion": audit_df.filter("is_date").select(
                    *casting.DATE_AUDIT_COLUMNS
                ),
                "number_conversion": audit_df.filter("NOT is_date").select(
                    *casting.NUMBER_AUDIT_COLUMNS
                ),
            }
        )

    def write_tables() -> DataFrame:
        pruning = plan_pruning(rated, dataset, rules.sparse_pct)
        typed_df = casting.cast_fields(rated.drop(*pruning.empty))
        starter_df = output.write_table("starter", cleaning.add_quality_flags(typed_df))
        reports = {
            "cleaning_shape": pruning.shape_summary(spark),
            "dropped_columns": pruning.report(spark).coalesce(1),
            "quality_flags": cleaning.flag_summary(starter_df, dataset),
            "row_removal": stack(
                [cleaning.removal_audit(starter_df, dataset), pruning.as_rules(spark)]
            ).coalesce(1),
            "starter_null_profile": null_profile(starter_df),
        }
        valid_df = cleaning.drop_invalid_rows(starter_df, dataset).drop(*pruning.sparse)
        cleaned_df, _ = run_concurrently(
            spark,
            lambda: output.write_table("cleaned", valid_df),
            lambda: output.write_reports(reports),
        )
        output.write_report("cleaned_null_profile", null_profile(cleaned_df))
        return cleaned_df

    return run_concurrently(spark, write_tables, write_cast_audits)[0]


def map_districts(
    cleaned: DataFrame, unified: PolygonIndex, output: Output
) -> DataFrame:
    """Add the unified school district containing each row's location, and write the result to ``mapped``."""
    return report_districts(
        output.write_table("mapped", districts.add_district(cleaned, unified)), output
    )


def report_districts(mapped_df: DataFrame, output: Output) -> DataFrame:
    """Write the district reports for a saved ``mapped`` table and return the table unchanged."""
    output.write_reports(
        {
            "district_coverage": districts.coverage_report(mapped_df),
            "top_districts": districts.top_districts_by_count(mapped_df),
        }
    )
    return mapped_df


def screen_outliers(
    cleaned: DataFrame,
    output: Output,
    fences: Mapping[str, outliers.Fence] | None = None,
    rules: AnalysisConfig = AnalysisConfig(),
) -> DataFrame:
    """Write ``filtered`` (outliers removed) and ``flagged`` (all rows with outlier flags), and return ``flagged``.

    If `fences` is not provided, the IQR fences are fitted on `cleaned`.
    """
    fields = rules.outlier_fields
    typed_df = casting.cast_fields(cleaned, dates=(), numbers=fields)
    fences = (
        outliers.fit_fences(typed_df, fields, reach=rules.outlier_reach)
        if fences is None
        else fences
    )
    flagged_df = output.write_table(
        "flagged", outliers.add_outlier_flags(typed_df, fences)
    )
    run_concurrently(
        output.spark,
        lambda: output.write_table(
            "filtered", flagged_df.filter(~F.col(outliers.ANY_OUTLIER_FLAG))
        ),
        lambda: output.write_report(
            "outlier_thresholds", outliers.threshold_report(flagged_df, fences, fields)
        ),
        lambda: output.write_report(
            "outlier_flags", outliers.flag_counts(flagged_df, fields)
        ),
        lambda: output.write_report(
            "outlier_impact", outliers.impact_report(flagged_df, fields)
        ),
    )
    return flagged_df


def derive_features(filtered: DataFrame, output: Output) -> DataFrame:
    """Add the derived columns used by dashboards, and write the result to ``features``."""
    features_df = output.write_table(
        "features", features.add_features(filtered, output.dataset)
    )
    output.write_report(
        "feature_completeness", features.completeness_report(features_df)
    )
    return features_df


def publish_summaries(
    featured: DataFrame, output: Output, rules: AnalysisConfig = AnalysisConfig()
) -> DataFrame:
    """Write ``summaries`` and sorted CSV reports: one per level, a union of all levels, and a 12-month preview."""
    levels = rules.levels
    summaries_df = output.write_table(
        "summaries", market.market_summaries(featured, output.dataset, levels)
    )
    reports = {
        f"{level}_summary": market.level_summary(summaries_df, level, levels)
        for level in levels
    }
    reports["all_summaries"] = summaries_df.orderBy(*market.level_keys(levels))
    if "monthly" in levels:
        reports["monthly_preview"] = market.monthly_preview(summaries_df, levels)
    output.write_reports(reports)
    return summaries_df

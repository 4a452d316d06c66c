"""Outlier detection queries for price, living area and days on market in the cleaned records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import SOLD, Dataset
from hearthline.functions.arithmetic import any_of
from hearthline.operators import outliers
from hearthline.operators.frames import union_datasets
from hearthline.operators.outliers import (
    ANY_OUTLIER_FLAG,
    OUTLIER_FIELDS,
    Fence,
    add_outlier_flags,
    fit_fences,
)
from hearthline.plans.stages import screen_outliers
from hearthline.queries.landed import Landed
from hearthline.runtime.scratch import materialize

# Homes are compared within their county and subtype peer group when it has enough values for stable quartiles.
PEER_COLUMNS = ("CountyOrParish", "PropertySubType")
MIN_PEER_VALUES = 30

SHORT_NAMES = {"ClosePrice": "price", "LivingArea": "area", "DaysOnMarket": "days"}


def _build_fence_report(
    landing: Landed, report_fn: Callable[[DataFrame, dict[str, Fence]], DataFrame]
) -> DataFrame:
    def build_report(dataset: Dataset) -> DataFrame:
        clean_df = materialize(landing.clean(dataset, OUTLIER_FIELDS))
        return report_fn(clean_df, fit_fences(clean_df))

    return union_datasets(landing.spark, build_report)


def flag_and_filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dataset's flagged and filtered tables and their reports, and return the row-level outlier flags."""
    landing = Landed(spark, data_dir)

    def flag_dataset(dataset: Dataset) -> DataFrame:
        flagged_df = screen_outliers(
            landing.clean(dataset), landing.output(dataset), landing.fences(dataset)
        )
        flag_columns = map(outliers.outlier_flag, OUTLIER_FIELDS)
        return flagged_df.select(
            "record_id", *OUTLIER_FIELDS, *flag_columns, ANY_OUTLIER_FLAG
        )

    return union_datasets(spark, flag_dataset)


def iqr_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR fences and outlier count for each checked field."""
    return _build_fence_report(Landed(spark, data_dir), outliers.threshold_report)


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dataset's row count and medians before and after outlier removal."""
    return _build_fence_report(
        Landed(spark, data_dir),
        lambda *args: outliers.impact_report(add_outlier_flags(*args)),
    )


def outlier_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each outlier flag set, and the rows with any flag set."""
    return _build_fence_report(
        Landed(spark, data_dir),
        lambda *args: outliers.flag_counts(add_outlier_flags(*args)),
    )


def approx_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dataset filtered by IQR fences from approximate quartiles, and report exact outlier counts."""
    landing = Landed(spark, data_dir)

    def filter_and_report(dataset: Dataset) -> DataFrame:
        values_df = materialize(landing.clean(dataset, OUTLIER_FIELDS))
        fences = fit_fences(values_df, approximate=True)
        inliers_df = landing.clean(dataset).filter(~outliers.is_outlier(fences))
        filtered_df = landing.output(dataset).write_table("filtered", inliers_df)
        return outliers.threshold_report(values_df, fences).select(
            "field",
            (F.col("non_missing_count") + F.col("missing_count")).alias("rows_before"),
            "non_missing_count",
            "q1",
            "q3",
            "lower_bound",
            "upper_bound",
            "outlier_count",
            F.lit(filtered_df.count()).cast("bigint").alias("rows_after"),
        )

    return union_datasets(spark, filter_and_report)


def local_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier sales within each county and subtype to avoid excluding entire high-priced markets."""
    clean_df = materialize(
        Landed(spark, data_dir).clean(
            SOLD, ["record_id", *PEER_COLUMNS, *OUTLIER_FIELDS]
        )
    )
    global_fences = fit_fences(clean_df)
    flag_columns = {
        field: f"{name}_outlier_flag" for field, name in SHORT_NAMES.items()
    }
    return outliers.add_peer_outlier_flags(
        clean_df, PEER_COLUMNS, global_fences, flag_columns, MIN_PEER_VALUES
    ).select(
        "record_id",
        *flag_columns.values(),
        any_of(map(F.col, flag_columns.values())).alias("any_local_outlier_flag"),
        outliers.is_outlier(global_fences).alias(ANY_OUTLIER_FLAG),
    )


def iterated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the outlier filter until no rows are removed, to show how many outliers a single pass misses."""
    landing = Landed(spark, data_dir)
    bound_columns = {
        field: f"{name}_upper_bound" for field, name in SHORT_NAMES.items()
    }
    return union_datasets(
        spark,
        lambda dataset: outliers.trim_until_stable(
            landing.clean(dataset, OUTLIER_FIELDS), bound_columns
        ),
    )

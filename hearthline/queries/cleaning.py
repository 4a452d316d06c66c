"""Data cleaning queries and their audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthline.datasets import COORDINATES, LISTINGS, RATE, SOLD, Dataset
from hearthline.operators import casting, cleaning
from hearthline.operators.frames import select_present, union_datasets
from hearthline.operators.profiling import null_profile
from hearthline.operators.pruning import plan_pruning
from hearthline.operators.rates import add_monthly_rate
from hearthline.plans.stages import clean_dataset
from hearthline.queries.landed import Landed

# Columns returned from the cleaned tables; the saved tables contain the full set.
OUTPUT_COLUMNS = (
    "record_id",
    "CloseDate",
    "PurchaseContractDate",
    "ListingContractDate",
    "ClosePrice",
    "ListPrice",
    "LivingArea",
    "DaysOnMarket",
    *COORDINATES,
    RATE,
)
WARNING_FLAGS = tuple(
    rule.flag for rule in (*cleaning.DATE_ORDER_RULES, *cleaning.COORDINATE_RULES)
)


def _load_with_rates(landing: Landed, dataset: Dataset) -> DataFrame:
    return add_monthly_rate(
        landing.residential(dataset), landing.monthly_rates(), dataset
    )


def _load_typed_rule_inputs(
    landing: Landed, dataset: Dataset, rules: Sequence[cleaning.Rule]
) -> DataFrame:
    return casting.cast_fields(
        select_present(landing.residential(dataset), cleaning.rule_inputs(rules))
    )


def clean_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, flag and clean the residential sales, write the audit reports, and return the cleaned rows."""
    landing = Landed(spark, data_dir)
    return clean_dataset(_load_with_rates(landing, SOLD), landing.output(SOLD)).select(
        *OUTPUT_COLUMNS, *WARNING_FLAGS
    )


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, flag, clean and return the residential listings. Close price and close date are optional."""
    landing = Landed(spark, data_dir)
    cleaned_df = clean_dataset(
        _load_with_rates(landing, LISTINGS), landing.output(LISTINGS)
    )
    return cleaned_df.select(
        *OUTPUT_COLUMNS, cleaning.INVALID_CLOSE_PRICE.flag, *WARNING_FLAGS
    )


def date_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report value counts before and after casting the four date columns."""
    landing = Landed(spark, data_dir)
    return union_datasets(
        spark, lambda dataset: casting.date_cast_audit(landing.residential(dataset))
    )


def number_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report value counts before and after casting the twelve numeric columns."""
    landing = Landed(spark, data_dir)
    return union_datasets(
        spark,
        lambda dataset: casting.number_cast_audit(_load_with_rates(landing, dataset)),
    )


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each of the twelve quality flags, before and after invalid rows are dropped."""
    landing = Landed(spark, data_dir)

    def summarize_flags(dataset: Dataset) -> DataFrame:
        flagged_df = cleaning.add_quality_flags(
            _load_typed_rule_inputs(landing, dataset, cleaning.QUALITY_RULES)
        )
        return cleaning.flag_summary(flagged_df, dataset)

    return union_datasets(spark, summarize_flags)


def row_removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matching each removal rule and the total rows removed."""
    landing = Landed(spark, data_dir)

    def audit_removals(dataset: Dataset) -> DataFrame:
        return cleaning.removal_audit(
            _load_typed_rule_inputs(landing, dataset, cleaning.removal_rules(dataset)),
            dataset,
        )

    return union_datasets(spark, audit_removals)


def cleaned_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in the rows and columns retained after cleaning. Unparseable values count as null."""
    landing = Landed(spark, data_dir)

    def profile_nulls(dataset: Dataset) -> DataFrame:
        pruning = plan_pruning(landing.residential(dataset), dataset)
        cleaned_df = landing.clean(dataset).drop(*pruning.empty, *pruning.sparse)
        return null_profile(cleaned_df).select(
            "column_name", "missing_count", "missing_pct", "dtype"
        )

    return union_datasets(spark, profile_nulls)


def column_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the all-null and sparse columns dropped during cleaning."""
    landing = Landed(spark, data_dir)
    return union_datasets(
        spark,
        lambda dataset: plan_pruning(landing.residential(dataset), dataset).report(
            spark
        ),
    )


def cleaning_shape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts before, during and after cleaning."""
    landing = Landed(spark, data_dir)
    return union_datasets(
        spark,
        lambda dataset: plan_pruning(
            _load_with_rates(landing, dataset), dataset
        ).shape_summary(spark),
    )

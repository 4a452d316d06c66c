"""Tests for derived features and market summaries."""

from datetime import datetime

from hearthline.datasets import DISTRICT, LISTINGS, SOLD
from hearthline.operators.cleaning import clean_rows
from hearthline.operators.features import add_features, completeness_report
from hearthline.operators.frames import with_absent_as_null
from hearthline.operators.market import level_summary, market_summaries
from hearthline.operators.outliers import remove_outliers
from hearthline.plans.stages import publish_summaries
from hearthline.runtime.scratch import materialize
from hearthline.sinks.outputs import Output
from tests.builders import index_by_key, column, read_report, records


def test_analysis_date_uses_dataset_key_date_with_fallback(spark):
    df = records(spark, {})

    assert add_features(df, SOLD).first().analysis_date == datetime(2024, 1, 25)
    assert add_features(df, LISTINGS).first().analysis_date == datetime(2024, 1, 2)
    assert add_features(df.drop("CloseDate"), SOLD).first().analysis_date == datetime(
        2024, 1, 2
    )
    assert (
        add_features(df.drop("CloseDate", "ListingContractDate"), SOLD)
        .first()
        .year_month
        is None
    )


def test_skips_features_with_missing_input_columns(spark):
    features_df = add_features(
        records(spark, {}, {"ClosePrice": None}).drop("LivingArea"), SOLD
    )

    completeness = index_by_key(
        completeness_report(features_df), "feature", "non_missing_percent"
    )

    assert not {"close_price_per_sqft", "list_price_per_sqft", DISTRICT} & {
        *features_df.columns,
        *completeness,
    }
    assert completeness["close_to_list_ratio"] == 50.0
    assert column(features_df, "sold_above_list_flag") == [True, False]


def test_labels_null_district_unassigned_and_absent_column_missing(spark):
    def get_district_labels(df):
        return column(
            level_summary(
                market_summaries(add_features(df, SOLD), SOLD), "school_district"
            ),
            DISTRICT,
        )

    assert get_district_labels(with_absent_as_null(records(spark, {}), [DISTRICT])) == [
        "Unassigned"
    ]
    assert get_district_labels(records(spark, {})) == ["Missing"]


def test_shares_include_all_rows_but_counts_exclude_null_keys(spark):
    sales_df = records(
        spark, {"City": None}, {"City": None, "ClosePrice": None, "ListingKey": None}
    )
    features_df = add_features(sales_df, SOLD)

    city_summary_df = level_summary(market_summaries(features_df, SOLD), "city")

    metrics = index_by_key(
        city_summary_df,
        "City",
        "sales_count",
        "pct_sold_above_list",
        "average_mortgage_rate",
    )
    assert metrics == {"Missing": (1, 0.5, None)}


def test_chained_operators_summarize_by_custom_column(spark):
    condo = {"PropertySubType": "Condominium"}
    sales_df = records(
        spark,
        condo,
        condo,
        {},
        {},
        {**condo, "ClosePrice": "9e6"},
        {**condo, "LivingArea": "0"},
    )

    subtype_summary_df = (
        sales_df.transform(clean_rows, SOLD)
        .transform(materialize)
        .transform(remove_outliers)
        .transform(add_features, SOLD)
        .transform(market_summaries, SOLD, {"subtype": ["PropertySubType"]})
    )

    assert index_by_key(subtype_summary_df, "PropertySubType", "sales_count") == {
        "Condominium": 2,
        "Missing": 2,
    }


def test_summaries_are_written_per_level_in_key_order(spark, tmp_path):
    months = [f"{year}-{month:02d}" for year in (2024, 2025) for month in range(1, 8)]
    sales_df = records(
        spark, *({"CloseDate": f"{month}-15"} for month in reversed(months))
    )
    output = Output(spark, str(tmp_path), SOLD)

    summaries_df = publish_summaries(add_features(sales_df, SOLD), output)

    assert [
        row["year_month"] for row in read_report(output.report_path("monthly_summary"))
    ] == months
    assert [
        row["year_month"] for row in read_report(output.report_path("monthly_preview"))
    ] == months[:12]
    assert list(read_report(output.report_path("city_summary"))[0])[:5] == [
        "dataset",
        "summary_level",
        "CountyOrParish",
        "City",
        "sales_count",
    ]
    assert (
        len(read_report(output.report_path("all_summaries")))
        == summaries_df.count()
        == len(months) + 3
    )

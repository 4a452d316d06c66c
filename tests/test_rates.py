"""Tests for reading the mortgage rate series and for monthly and as-of rate joins."""

from datetime import date, datetime

import pytest

from hearthline.datasets import RATE, SOLD
from hearthline.errors import DataQualityError, SchemaError
from hearthline.operators.frames import literal_frame
from hearthline.operators.rates import RATE_COLUMNS, add_rate_as_of, monthly_rates
from hearthline.plans.stages import enrich_with_rates
from hearthline.sinks.outputs import Output
from hearthline.sources.rates import (
    WEEKLY_RATE_SCHEMA,
    rate_observations,
    read_weekly_rates,
)
from tests.builders import index_by_key, read_report, records

RATE_GAP_SALES = [
    {},
    {"CloseDate": "TBD"},
    {"CloseDate": "2024-05-01"},
    {"CloseDate": "2024-03-01"},
    {"CloseDate": "2024-03-02"},
]


def observations(spark, *weekly_rates):
    return rate_observations(literal_frame(spark, weekly_rates, WEEKLY_RATE_SCHEMA))


@pytest.fixture
def monthly(spark):
    return monthly_rates(observations(spark, ("2024-01-04", "6"), ("2024-02-01", "7")))


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "out"), SOLD)


def test_monthly_rate_is_mean_of_valid_weekly_rates(spark, tmp_path):
    lines = [
        "2024-01-04,6.0",
        "2024-01-11,.",
        "2024-01-18,7.5",
        "2024-01-18,7.5",
        "unknown,1",
        "2024-02-01,",
    ]
    (tmp_path / "rates.csv").write_text(
        "\n".join(["observation_date,MORTGAGE30US", *lines])
    )

    monthly_df = monthly_rates(
        rate_observations(read_weekly_rates(spark, str(tmp_path / "rates.csv")))
    )

    assert monthly_df.collect() == [
        ("2024-01", 7.0, 3, date(2024, 1, 4), date(2024, 1, 18))
    ]


def test_unmatched_rows_are_retained_and_reported(spark, monthly, output, caplog):
    sales = records(spark, *RATE_GAP_SALES)

    enriched_df = enrich_with_rates(sales, monthly, output)

    assert enriched_df.columns == [*sales.columns, "year_month", *RATE_COLUMNS]
    assert index_by_key(enriched_df, "record_id", RATE) == {
        1: 6.0,
        2: None,
        3: None,
        4: None,
        5: None,
    }
    assert [
        row["year_month"] for row in read_report(output.report_path("rates_in_use"))
    ] == ["2024-01"]
    assert (
        read_report(output.report_path("rate_merge_audit"))[0]["missing_rate_count"]
        == "4"
    )
    assert "1 rows have a null or unreadable key date" in caplog.text


def test_strict_mode_lists_missing_months_and_fails_before_writing(
    spark, monthly, output
):
    with pytest.raises(
        DataQualityError, match="3 rows have no mortgage rate, in 2024-03, 2024-05"
    ):
        enrich_with_rates(records(spark, *RATE_GAP_SALES), monthly, output, strict=True)

    assert not output.has_table("with_rates")


def test_rejects_duplicate_monthly_rates(spark, monthly, output):
    with pytest.raises(DataQualityError, match="more than one rate row for 2024-01"):
        enrich_with_rates(records(spark, {}), monthly.union(monthly), output)


def test_rejects_missing_key_date_column(spark, monthly, output):
    with pytest.raises(SchemaError, match="CloseDate"):
        enrich_with_rates(records(spark, {}).drop("CloseDate"), monthly, output)


def test_as_of_join_uses_latest_weekly_rate_within_28_days(spark):
    weekly_df = observations(
        spark, ("2024-01-04", "6"), ("2024-01-04", "7"), ("2024-01-11 12:00:00", "8")
    )
    expected = {
        datetime(2024, 1, 3, 23, 59): None,
        datetime(2024, 1, 4): 6.5,
        datetime(2024, 1, 11, 11, 59): 6.5,
        datetime(2024, 1, 11, 12): 8.0,
        datetime(2024, 2, 8, 12): 8.0,
        datetime(2024, 2, 8, 12, 1): None,
        None: None,
    }
    timestamps_df = literal_frame(
        spark, [(timestamp,) for timestamp in expected], "moment TIMESTAMP_NTZ"
    )

    assert (
        index_by_key(
            add_rate_as_of(timestamps_df, weekly_df, "moment", "rate"), "moment", "rate"
        )
        == expected
    )

"""Tests for value parsing and shared column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hearthline.functions.arithmetic import band, ratio, rounded_percent
from hearthline.functions.dates import elapsed_days, month_key
from hearthline.functions.text import normalise_text, trim_whitespace
from hearthline.months import MonthRange
from hearthline.operators.casting import cast_fields
from hearthline.operators.features import DAYS_ON_MARKET_BANDS, PRICE_BANDS
from hearthline.operators.frames import literal_frame
from tests.builders import column

# Synthetic inputs, many deliberately malformed, mapped to their expected parsed values.
NUMBER_CASES = {
    "12": 12.0,
    "\xa0-1.5e3\t": -1500.0,
    "+5.": 5.0,
    ".5": 0.5,
    "7\n": 7.0,
    **dict.fromkeys(
        [
            "1,200",
            "12d",
            "12f",
            "NaN",
            "Infinity",
            "1e999",
            "0x10",
            "1 2",
            "١٢",
            ".",
            "",
            None,
        ]
    ),
}
TIMESTAMP_CASES = {
    " 2024-02-29\n": datetime(2024, 2, 29),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-12-31T23:59:59.5Z": datetime(2024, 12, 31, 23, 59, 59, 500_000),
    **dict.fromkeys(
        [
            "2023-02-29",
            "2024",
            "2024-1-1",
            "14/03/2025",
            "2024-01-01Z",
            "0000-01-01",
            "",
            None,
        ]
    ),
    **dict.fromkeys(
        ["2024-01-01T24:00:00", "2024-01-01T10:00", "2024-01-01T10:00:00+01:00"]
    ),
}


def values(spark, inputs, data_type="STRING"):
    return literal_frame(spark, [(value,) for value in inputs], f"x {data_type}")


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_only_plain_decimal_numbers(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)

    assert column(cast_fields(values(spark, NUMBER_CASES), numbers=["x"]), "x") == list(
        NUMBER_CASES.values()
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parses_only_valid_iso_dates_regardless_of_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    typed_df = cast_fields(values(spark, TIMESTAMP_CASES), dates=["x"])

    assert column(typed_df, "x") == list(TIMESTAMP_CASES.values())
    assert column(typed_df.select(month_key("x").alias("x")), "x")[:4] == [
        "2024-02",
        "2024-03",
        "2024-12",
        None,
    ]


def test_parses_custom_date_formats_when_configured(spark):
    typed_df = cast_fields(
        values(spark, ["14/03/2025", "2024-01-02", "TBD"]),
        dates=["x"],
        date_formats=["dd/MM/yyyy"],
    )

    assert column(typed_df, "x") == [datetime(2025, 3, 14), datetime(2024, 1, 2), None]


def test_cast_accepts_typed_input_and_converts_nan_to_null(spark):
    schema = "CloseDate DATE, YearBuilt INT, ListPrice DOUBLE"
    df = literal_frame(spark, [(date(2024, 1, 2), 3, float("nan"))], schema)

    assert tuple(cast_fields(cast_fields(df)).first()) == (
        datetime(2024, 1, 2),
        3.0,
        None,
    )


def test_filter_on_cast_column_does_not_repeat_parsing(spark, capsys):
    raw_df = spark.range(3).selectExpr("string(id) AS ClosePrice")

    cast_fields(raw_df).filter("ClosePrice > 0 AND ClosePrice < 2").explain()

    assert capsys.readouterr().out.count("regexp_extract") == 1


def test_trims_ascii_and_unicode_whitespace(spark):
    row = (
        values(spark, ["\t\xa0 12  Elm\nST\u2003\n"])
        .select(trim_whitespace("x"), normalise_text("x"))
        .first()
    )

    assert tuple(row) == ("12  Elm\nST", "12 elm st")


def test_elapsed_days_are_floored_and_unaffected_by_dst(spark, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    cases = {
        (datetime(2024, 1, 2, 1), datetime(2024, 1, 1, 23)): -1,
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)): 0,
        (datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 12)): 1,
        (datetime(2024, 1, 1), None): None,
    }
    df = literal_frame(spark, cases, "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")

    assert column(df.select(elapsed_days(df.a, df.b).alias("days")), "days") == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("bands", "expected"),
    [
        (
            PRICE_BANDS,
            {
                -1: None,
                0: "Under $500K",
                499_999: "Under $500K",
                500_000: "$500K-$750K",
                2e6: "$2M+",
            },
        ),
        (
            DAYS_ON_MARKET_BANDS,
            {
                7.5: "0-7",
                8: "8-14",
                90: "61-90",
                91: "91+",
                None: None,
                float("inf"): None,
            },
        ),
    ],
)
def test_bands_include_lower_bound_and_exclude_upper_bound(spark, bands, expected):
    labels_df = values(spark, expected, "DOUBLE").select(
        band(F.col("x"), bands).alias("x")
    )

    assert column(labels_df, "x") == list(expected.values())


def test_ratio_is_null_unless_denominator_is_positive(spark):
    ratios_df = values(spark, [2.0, 0.0, -2.0, None], "DOUBLE").select(
        ratio(F.lit(1), F.col("x")).alias("x")
    )

    assert column(ratios_df, "x") == [0.5, None, None, None]


def test_percentages_round_half_to_even(spark):
    df = literal_frame(spark, [(1, 800), (3, 800), (0, 0)], "part INT, whole INT")

    assert column(df.select(rounded_percent(df.part, df.whole).alias("x")), "x") == [
        0.12,
        0.38,
        None,
    ]


def test_month_range_is_inclusive():
    assert list(MonthRange("2024-11", "2025-01")) == ["2024-11", "2024-12", "2025-01"]


@pytest.mark.parametrize(
    "ends", [("2024-13", "2025-01"), ("202401", "202402"), ("2025-01", "2024-12")]
)
def test_month_range_rejects_invalid_bounds(ends):
    with pytest.raises(ValueError, match="not a range"):
        MonthRange(*ends)


def test_custom_date_formats_are_tried_in_order_and_require_full_match(spark):
    valid_dates = {
        " 3/4/2025": "2025-03-04",
        "14/3/2025": "2025-03-14",
        "02/29/2024": "2024-02-29",
    }
    invalid_dates = [
        "3/4/25",
        "2/30/2025",
        "3/4/2025 10:00",
        '"3/4/2025"',
        "3/4/2025\tx",
        "3/4/0000",
        "3/4/20255",
        "",
    ]
    raw_df = values(spark, [*valid_dates, *invalid_dates])

    typed_df = cast_fields(raw_df, dates=["x"], date_formats=["M/d/yyyy", "d/M/yyyy"])

    assert [row.x and str(row.x.date()) for row in typed_df.collect()] == [
        *valid_dates.values(),
        *[None] * len(invalid_dates),
    ]

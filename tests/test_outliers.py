"""Tests for IQR fences, outlier reports, peer-group fences and iterative trimming."""

import pytest

from hearthline.datasets import SOLD
from hearthline.operators import outliers
from hearthline.operators.frames import literal_frame
from hearthline.operators.outliers import (
    ANY_OUTLIER_FLAG,
    Fence,
    add_outlier_flags,
    fit_fences,
)
from hearthline.plans.stages import screen_outliers
from hearthline.sinks.outputs import Output
from tests.builders import column, read_report


def make_prices_df(spark, values):
    return literal_frame(
        spark,
        [(value, None) for value in values],
        "ClosePrice DOUBLE, LivingArea DOUBLE",
    )


@pytest.mark.parametrize(
    ("values", "fence", "flagged"),
    [
        ([1, 2, 3, 4, 7, None], Fence(2, 4, -1, 7), []),
        ([1, 2, 3, 4, 8, None], Fence(2, 4, -1, 7), [8]),
        ([5, 5, 5, 5, 6], Fence(5, 5, 5, 5), [6]),
        ([1, 2, 3, 4], Fence(1.75, 3.25, -0.5, 5.5), []),
    ],
)
def test_flags_only_values_strictly_outside_fences(spark, values, fence, flagged):
    df = make_prices_df(spark, values)

    fences = fit_fences(df)

    assert fences == {"ClosePrice": fence, "LivingArea": Fence()}
    assert (
        column(add_outlier_flags(df, fences).filter(ANY_OUTLIER_FLAG), "ClosePrice")
        == flagged
    )


def test_screening_writes_both_tables_and_reports_missing_column(spark, tmp_path):
    output = Output(spark, str(tmp_path), SOLD)

    flagged_df = screen_outliers(make_prices_df(spark, [1, 2, 3, 4, 8, None]), output)

    assert (flagged_df.count(), output.read_table("filtered").count()) == (6, 5)
    thresholds = {
        row["field"]: row
        for row in read_report(output.report_path("outlier_thresholds"))
    }
    assert thresholds["ClosePrice"]["outlier_percent_of_rows"] == "16.67"
    assert (
        thresholds["DaysOnMarket"]["field_exists"],
        thresholds["DaysOnMarket"]["missing_count"],
    ) == ("false", "6")
    median_changes = {
        row["field"]: row["median_change"]
        for row in read_report(output.report_path("outlier_impact"))
    }
    assert median_changes == {
        "ClosePrice": "-0.5",
        "LivingArea": "",
        "DaysOnMarket": "",
    }
    assert [
        row["flagged_rows"] for row in read_report(output.report_path("outlier_flags"))
    ] == ["1", "0", "1"]


def test_peer_group_fences_apply_only_with_minimum_sample_size(spark):
    markets = (
        [("cheap", 1.0)] * 30 + [(None, 100.0)] * 4 + [(None, 1.0), ("tiny", 100.0)]
    )
    df = literal_frame(spark, markets, "market STRING, ClosePrice DOUBLE")

    flagged_df = outliers.add_peer_outlier_flags(
        df, ["market"], fit_fences(df), {"ClosePrice": "odd"}, min_values=5
    )

    assert set(flagged_df.filter("odd").drop("odd").collect()) == {
        (None, 1.0),
        ("tiny", 100.0),
    }


def test_trimming_iterates_until_no_rows_are_removed(spark):
    log = outliers.trim_until_stable(
        make_prices_df(spark, [1, 2, 3, 4, 10, 1000, None]), {"ClosePrice": "upper"}
    )

    assert log.collect() == [(1, 7, 1, 17.875), (2, 6, 1, 7.0), (3, 5, 0, 5.5)]

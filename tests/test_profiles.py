"""Tests for profiling reports on raw records, before cleaning."""

from pathlib import Path

from hearthline.datasets import SOLD
from hearthline.operators import distributions, profiling
from hearthline.operators.frames import literal_frame
from hearthline.plans.profile import profile_dataset
from hearthline.sinks.outputs import Output, write_csv
from hearthline.sources.tables import read_csv
from tests.builders import index_by_key, column, read_report, records
from tests.compare import assert_same_rows


def get_value_counts(spark, *values):
    return distributions.value_counts(
        literal_frame(spark, [(value,) for value in values], "ClosePrice STRING")
    )


def test_unparseable_values_count_as_neither_numeric_nor_missing(spark):
    profile = distributions.numeric_profile(
        get_value_counts(spark, "1", "3", "3", "x", None)
    )

    assert index_by_key(profile, "field", "non_null_count", "missing_count", "p25") == {
        "ClosePrice": (3, 1, 2.0)
    }


def test_histogram_includes_empty_bins_and_last_bin_is_right_inclusive(spark):
    bins = distributions.histograms(get_value_counts(spark, "0", "1", "4", "4"), bins=4)

    assert index_by_key(bins, "bin_start", "row_count") == {0: 1, 1: 1, 2: 0, 3: 2}


def test_histogram_of_constant_column_spans_one_unit(spark):
    bins = distributions.histograms(get_value_counts(spark, "5", "5"), bins=2)

    assert index_by_key(bins, "bin_no", "bin_start", "bin_end", "row_count") == {
        1: (4.5, 5.0, 0),
        2: (5.0, 5.5, 2),
    }


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    counts = get_value_counts(spark, "0", "0", "0", "100")

    stats = distributions.box_plot_stats(
        counts, distributions.numeric_profile(counts)
    ).first()

    assert (
        stats.q3,
        stats.whisker_low,
        stats.whisker_high,
        stats.low_points,
        stats.high_points,
    ) == (25, 0, 25, 0, 1)


def test_sale_to_list_requires_valid_close_and_list_prices(spark):
    report = profiling.sale_to_list(
        records(spark, {}, {"ClosePrice": None}, {"ListPrice": "0"})
    ).first()

    assert (report.valid_price_comparison_rows, report.sold_above_list_pct) == (
        1,
        100.0,
    )


def test_top_counties_by_price_requires_min_sales_and_breaks_ties_by_name(spark):
    counties = {"b": 2, "a": 2, "c": 2, "rare": 1, None: 5}
    sales = records(
        spark,
        *(
            {"CountyOrParish": name}
            for name, count in counties.items()
            for _ in range(count)
        ),
    )

    ranked_df = profiling.top_counties_by_price(
        profiling.county_prices(sales), count=2, min_sales=2
    )

    assert index_by_key(ranked_df, "price_rank", "CountyOrParish") == {1: "a", 2: "b"}


def test_profile_rerun_overwrites_all_reports(spark, tmp_path):
    output = Output(spark, str(tmp_path), SOLD)
    profile_dataset(records(spark, {"CountyOrParish": "Earlier"}), output)
    expensive_sale = {"ClosePrice": "9e5", "CountyOrParish": "Dear"}
    sales = records(
        spark, {"PropertyType": " Residential"}, expensive_sale, {"PropertyType": None}
    )

    summary = profile_dataset(sales, output).first()

    assert (summary.raw_rows, summary.residential_rows, summary.median_close_price) == (
        3,
        2,
        705_000,
    )
    assert column(output.read_table("validated"), "PropertyType") == ["Residential"] * 2
    assert [
        row["CountyOrParish"]
        for row in read_report(output.report_path("county_prices"))
    ] == ["Dear", "Alder"]
    shares = read_report(output.report_path("property_type_share"))
    assert [row["PropertyType"] for row in shares] == ["Residential", "Missing"]
    for name in ("sale_to_list", "date_consistency", "days_on_market"):
        assert list(read_report(output.report_path(name))[0]) == [
            "dataset",
            "metric",
            "value",
        ]
    assert all(
        read_report(report / "sold") for report in Path(tmp_path, "reports").iterdir()
    )


def test_csv_round_trip_preserves_values_except_null_tokens(spark, tmp_path):
    values = [" padded ", 'say "hi", twice', "two\nlines", "back\\slash", None]
    write_csv(
        literal_frame(spark, enumerate([*values, "N/A"]), "id INT, `a.b` STRING"),
        str(tmp_path),
    )

    expected = [(str(i), value) for i, value in enumerate([*values, None])]
    assert_same_rows(read_csv(spark, str(tmp_path)).collect(), expected)

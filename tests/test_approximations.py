"""Tests that sketch-based estimates stay within their error bounds and all other statistics are exact."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline.operators import market
from hearthline.queries import outliers, profiles, summaries
from hearthline.queries.landed_sql import RECORDS
from tests.compare import connect


@pytest.fixture(scope="module")
def homes(data_dir):
    """Return the typed residential rows, computed with DuckDB as a reference."""
    with connect(data_dir) as connection:
        return connection.sql(f"WITH {RECORDS} SELECT * FROM homes").df()


def assert_near_quantile(estimate, values, quantile, rank_error):
    values = values.dropna()
    if values.empty:
        assert estimate is None
        return
    tolerance = rank_error + 1 / len(values)
    lower_bound, upper_bound = np.quantile(
        values, [max(0, quantile - tolerance), min(1, quantile + tolerance)]
    )
    assert lower_bound <= estimate <= upper_bound


def test_approx_percentiles_are_within_rank_error(spark, data_dir, homes):
    profile = profiles.approx_numeric_profile(spark, data_dir).collect()

    assert len(profile) == 18
    for row in profile:
        values = homes[homes.dataset == row.dataset][row.field]
        exact_stats = (values.count(), values.min(), values.max(), values.mean())
        assert (row.non_null_count, row["min"], row["max"], row.mean) == pytest.approx(
            exact_stats
        )
        for percentile in (1, 5, 25, 50, 75, 95, 99):
            assert_near_quantile(
                row[f"p{percentile:02d}"], values, percentile / 100, 0.001
            )


def test_outlier_counts_are_exact_for_approx_iqr_bounds(spark, data_dir, homes):
    report = outliers.approx_outlier_filter(spark, data_dir).collect()

    for dataset, clean_pdf in homes[~homes.is_unusable].groupby("dataset"):
        rows = [row for row in report if row.dataset == dataset]
        outlier_masks = {
            row: (clean_pdf[row.field] < row.lower_bound)
            | (clean_pdf[row.field] > row.upper_bound)
            for row in rows
        }
        assert len(rows) == 3
        for row in rows:
            assert_near_quantile(row.q1, clean_pdf[row.field], 0.25, 0.001)
            assert_near_quantile(row.q3, clean_pdf[row.field], 0.75, 0.001)
            assert row.upper_bound == row.q3 + 1.5 * (row.q3 - row.q1)
            assert (row.rows_before, row.outlier_count) == (
                len(clean_pdf),
                outlier_masks[row].sum(),
            )
            assert row.rows_after == (sum(outlier_masks.values()) == 0).sum()


def test_approx_medians_are_within_rank_error_for_every_group(spark, data_dir, homes):
    sales_pdf = homes[(homes.dataset == "sold") & ~homes.is_unusable].fillna(
        {"City": "Missing"}
    )
    groups = {
        (level, *key): group
        for level, keys in {
            "monthly": ["year_month"],
            "county": ["county"],
            "city": ["county", "City"],
        }.items()
        for key, group in sales_pdf.groupby(keys)
    }

    medians = summaries.approx_market_medians(spark, data_dir).collect()

    assert len(medians) == len(groups)
    for row in medians:
        group = groups[tuple(key for key in row[:4] if key is not None)]
        assert row.sales_count == group.ListingKey.count()
        assert_near_quantile(row.median_close_price, group.ClosePrice, 0.5, 0.005)
        assert_near_quantile(
            row.median_price_per_sqft, group.ClosePrice / group.LivingArea, 0.5, 0.005
        )
        ratios = (group.ClosePrice / group.ListPrice)[group.ListPrice > 0]
        assert_near_quantile(row.median_close_to_list_ratio, ratios, 0.5, 0.005)


def test_small_distinct_counts_are_exact(spark, data_dir, homes):
    listings_pdf = homes[(homes.dataset == "listings") & homes.year_month.notna()]
    groups = {("total",): listings_pdf}
    for level, keys in {
        "county": ["county"],
        "county_month": ["county", "year_month"],
    }.items():
        groups |= {(level, *key): group for key, group in listings_pdf.groupby(keys)}

    counts = summaries.approx_distinct_counts(spark, data_dir).collect()

    assert {
        tuple(key for key in row[:3] if key is not None): row[3:] for row in counts
    } == {
        key: (
            len(group),
            group.ListingKey.nunique(),
            group.ListAgentFullName.nunique(),
            group.ListOfficeName.nunique(),
        )
        for key, group in groups.items()
    }


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id % 3) AS place", "string(id) AS key", "string(NULL) AS nothing"
    )

    def estimate_distinct_counts(input_df):
        levels = {"each": ["place"], "all": []}
        counts_df = market.approximate_distinct_counts(
            input_df, {"keys": "key", "none": "nothing"}, levels
        )
        return {row.place: (row["keys"], row.none) for row in counts_df.collect()}

    baseline = estimate_distinct_counts(df)

    assert baseline[None] == (pytest.approx(200_000, rel=0.05), 0)
    assert baseline["0"] == (pytest.approx(66_667, rel=0.05), 0)
    assert (
        estimate_distinct_counts(df.union(df).repartition(5, F.reverse("key")))
        == baseline
    )

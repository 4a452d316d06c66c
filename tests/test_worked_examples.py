"""Tests for the catalog queries on small synthetic datasets, checked against hand-calculated results."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from hearthline.datasets import LISTINGS
from hearthline.operators.frames import literal_frame
from hearthline.queries.catalog import all_queries
from tests.builders import layer, make_polygon, records, make_square
from tests.compare import assert_same_rows

# The default sale's coordinates fall within the West district.
DISTRICTS = [
    {"DistrictName": "West", "geometry": make_polygon(make_square(-118, 34, 1))},
    {"DistrictName": "East", "geometry": make_polygon(make_square(-117, 34, 1))},
    {"DistrictName": "West", "geometry": make_polygon(make_square(-118, 36, 1))},
]
EAST = {"Longitude": "-116.5"}
OTHER_WEST = {"Latitude": "36.5"}
BORDER = {"Longitude": "-117"}
NOWHERE = {"Latitude": "0"}
LEASE = {"PropertyType": "Lease"}
UNUSABLE = {"LivingArea": "0"}
NEWER = {"extracted_at": datetime(2024, 9, 1)}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes the given rows as Parquet tables, runs a named query and collects the result."""

    def run_query(
        query,
        sold=(),
        listings=(),
        rates=(),
        districts=DISTRICTS,
        prior=DISTRICTS,
        files=(),
        lines=(),
    ):
        tables = {
            "sold_records": records(spark, *sold),
            "listing_records": records(spark, *listings, dataset=LISTINGS),
            "weekly_rates": literal_frame(
                spark, rates, "observation_date STRING, MORTGAGE30US STRING"
            ),
            "district_areas": layer(spark, *districts),
            "district_areas_prior": layer(spark, *prior),
            "extract_files": literal_frame(
                spark, files, "file_name STRING, header STRING"
            ),
            "extract_lines": literal_frame(
                spark, lines, "line_id BIGINT, file_name STRING, line STRING"
            ),
        }
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return all_queries()[query](spark, str(tmp_path)).collect()

    return run_query


def make_priced_sales(*prices_in_thousands, **overrides):
    return [
        {"ClosePrice": None if price is None else f"{price}e3", **overrides}
        for price in prices_in_thousands
    ]


def test_district_scorecard(answer):
    sold = (
        make_priced_sales(*[600] * 9)
        + make_priced_sales(600, **OTHER_WEST)
        + make_priced_sales(*[300] * 10, **EAST)
        + make_priced_sales(450, **BORDER)
    )
    rows = answer(
        "district_scorecard",
        [*sold, *make_priced_sales(9000), LEASE],
        [EAST, {**EAST, "ListingKey": None}],
    )
    expected = [
        ("West", 10, 0, 6e5, 400.0, 8.0, 1.0, 400 / 3, 1),
        ("East", 10, 1, 3e5, 200.0, 8.0, 0.0, 200 / 3, 2),
        ("Unassigned", 1, 0, 4.5e5, 300.0, 8.0, 0.0, 100.0, None),
    ]
    assert_same_rows(rows, expected)


def test_district_boundary_changes(answer):
    prior = [
        {"DistrictName": "West", "geometry": make_polygon(make_square(-118, 34, 2))}
    ]
    sold = (
        make_priced_sales(1, 4)
        + make_priced_sales(None, **EAST)
        + make_priced_sales(7, **OTHER_WEST)
    )
    rows = answer("district_boundary_changes", sold, prior=prior)
    expected = [("West", "West", False, 2, 2500.0), ("West", "East", True, 1, None)]
    assert_same_rows(rows, [*expected, ("Unassigned", "West", True, 1, 7e3)])


def test_district_from_postal_code(answer):
    reference_listings = [
        {**location, "PostalCode": "90001"}
        for location in ({}, OTHER_WEST, EAST, EAST, BORDER)
    ]
    ungeocoded_listings = [
        {**NOWHERE, "PostalCode": code} for code in (" 90001-1234", "90002", "9000x")
    ]
    rows = answer(
        "district_from_postal_code", listings=reference_listings + ungeocoded_listings
    )
    assert_same_rows(
        rows,
        [
            (6, "90001", "East", 5, 0.4),
            (7, "90002", None, 0, None),
            (8, None, None, 0, None),
        ],
    )


def test_district_coverage(answer):
    rows = answer(
        "district_coverage", [{}, OTHER_WEST, EAST, BORDER, NOWHERE, UNUSABLE]
    )
    assert_same_rows(rows, [("sold", 5, 4, 1, 3, 1, 2), ("listings", 0, 0, 0, 0, 0, 0)])


def test_top_districts(answer):
    rows = answer("top_districts", [{}, OTHER_WEST, EAST, BORDER, NOWHERE])
    assert_same_rows(
        rows,
        [("sold", 1, "Unassigned", 2), ("sold", 2, "West", 2), ("sold", 3, "East", 1)],
    )


def test_nearest_district_is_null_without_unified_districts(answer):
    rows = answer(
        "nearest_district_for_unassigned",
        [{}],
        districts=[{**DISTRICTS[0], "DistrictType": "High"}],
    )
    assert_same_rows(rows, [(1, None, None, None)])


def test_county_price_trends(answer):
    sold = (
        make_priced_sales(100, 100, 400)
        + make_priced_sales(200, CloseDate="2024-02-01")
        + make_priced_sales(300, CloseDate="2025-01-31")
    )
    rows = answer(
        "county_price_trends", sold + make_priced_sales(200, CloseDate="2023-12-31")
    )
    metrics_by_month = {row.year_month: row[2:] for row in rows}
    assert len(rows) == len(metrics_by_month) == 30
    assert metrics_by_month["2024-01"] == (3, 1e5, None, None, 1e5, 3)
    assert metrics_by_month["2024-02"] == (1, 2e5, 2, None, 1.5e5, 4)
    assert metrics_by_month["2024-04"] == (0, None, None, None, 2e5, 4)
    assert metrics_by_month["2024-05"] == (0, None, None, None, None, 4)
    assert metrics_by_month["2025-01"] == (1, 3e5, None, 3, 3e5, 1)


def test_market_speed_by_price_band(answer):
    sold = (
        make_priced_sales(500, 600)
        + make_priced_sales(749, DaysOnMarket="7", ListPrice="0")
        + make_priced_sales(None, DaysOnMarket=None)
    )
    expected = [
        (2024, 1, "$500K-$750K", "8-14", 2, 2 / 3, 0.5, 1.1),
        (2024, 1, "$500K-$750K", "0-7", 1, 1 / 3, 1.0, None),
        (2024, 1, "Missing", "Missing", 1, 1.0, 0.0, None),
    ]
    assert_same_rows(answer("market_speed_by_price_band", sold), expected)


def test_price_cut_outcomes(answer):
    sold = [
        {"ListPrice": f"{price}e3", "OriginalListPrice": "1e6"}
        for price in (900, 950, 951, 1000, 1001, 0)
    ]
    changes = {
        "deep_cut": (2, -75e3),
        "small_cut": (1, -49e3),
        "unchanged": (1, 0.0),
        "raised": (1, 1e3),
    }
    expected = [
        ("Alder", name, count, count / 5, change, 8.0, 0.51)
        for name, (count, change) in changes.items()
    ]
    assert_same_rows(answer("price_cut_outcomes", sold), expected)


def test_mortgage_payment_trend(answer):
    rates = [
        ("2024-01-04", "5"),
        ("2024-01-04", "7"),
        ("2024-01-09", "."),
        ("2024-03-01", "0"),
    ]
    contract_dates = (
        "2024-01-03",
        "2024-01-10",
        "2024-02-01",
        "2024-02-01 00:00:01",
        "2024-03-02",
    )
    rows = answer(
        "mortgage_payment_trend",
        [
            make_priced_sales(125, PurchaseContractDate=date)[0]
            for date in contract_dates
        ],
        rates=rates,
    )
    payment = 599.5505251527569
    expected = [
        ("2024-01", 2, 1, 6.0, payment),
        ("2024-02", 2, 1, 6.0, payment),
        ("2024-03", 1, 0, None, None),
    ]
    assert_same_rows(rows, [("Alder", *row) for row in expected])


def test_price_heat_grid(answer):
    rows = answer(
        "price_heat_grid",
        make_priced_sales(300, Longitude="-117.51")
        + make_priced_sales(600, Longitude="-117.53")
        + [NOWHERE],
    )
    expected = [(4, -471, 138, 2, 4.5e5, 300.0), (16, -1881, 552, 2, 4.5e5, 300.0)]
    expected += [(64, -7521, 2208, 1, 3e5, 200.0), (64, -7522, 2208, 1, 6e5, 400.0)]
    assert_same_rows(rows, [(*row, 8.0) for row in expected])


def test_office_market_share(answer):
    sold = (
        make_priced_sales(100, ListOfficeName=" B ")
        + make_priced_sales(100, None, ListOfficeName="b")
        + make_priced_sales(400, ListOfficeName=" ")
    )
    sold += make_priced_sales(200, ListOfficeName="A", ListingKey="twice", **NEWER)
    sold += make_priced_sales(900, ListOfficeName="c", ListingKey="twice")
    expected = [
        ("Alder", 2024, 1, "a", 1, 2e5, 0.25),
        ("Alder", 2024, 2, "b", 2, 2e5, 0.25),
    ]
    assert_same_rows(answer("office_market_share", sold), expected)


def test_asking_price_check(answer):
    listing = {
        "ListingKey": "new",
        "ListingContractDate": "2024-02-01",
        "ListPrice": "6e5",
        "LivingArea": "1600",
    }
    sold = (
        make_priced_sales(300, 600)
        + make_priced_sales(900, CloseDate="2024-02-02")
        + make_priced_sales(900, **EAST)
    )
    assert_same_rows(
        answer("asking_price_check", sold, [listing]), [(1, 2, 0, 300.0, 4.8e5, 1.25)]
    )


def test_duplicate_listing_keys(answer):
    variants = [
        {**NEWER, "source_file": "b.csv"},
        {"CloseDate": "2024-02-01", **LEASE},
        {"CloseDate": "soon"},
        {},
    ]
    sold = [{"ListingKey": "a", **variant} for variant in variants] + [
        {"ListingKey": key} for key in ("A", None, None)
    ]
    rows = answer(
        "duplicate_listing_keys",
        sold,
        [{"ListingKey": "a", "ListingContractDate": None}] * 2,
    )
    assert_same_rows(
        rows, [("sold", "a", 4, 3, 2, 2, 1), ("listings", "a", 2, 1, 1, 0, 2)]
    )


def test_listing_sale_reconciliation(answer):
    sold = [
        {"CloseDate": "2024-01-25 13:00:00"},
        {"ClosePrice": "511e3"},
        {"CloseDate": None},
        {},
    ]
    sold.append({"ListingKey": "own"})
    listings = [{}, {}, {}, {"MlsStatus": None}, {}, {"MlsStatus": "closed"}]
    expected = [
        ("K1", 1, 1, "agree", 0.0),
        ("K2", 2, 2, "conflict", 1e3),
        ("K3", 3, 3, "conflict", 0.0),
        ("K4", 4, 4, "listing_stale", 0.0),
        ("K5", 5, None, "sale_missing", None),
        ("K6", 6, None, "unsold", None),
        ("own", None, 5, "sale_only", None),
    ]
    assert_same_rows(answer("listing_sale_reconciliation", sold, listings), expected)


def test_schema_drift_report(answer):
    files = [
        ("Sold202401.csv", "A,B,A.1"),
        ("Sold202402_filled.csv", "A,latfilled,lonfilled"),
        ("Sold202403.csv", "B"),
    ]
    lines = [
        (1, files[0][0], "x,NA,y"),
        (2, files[0][0], ",x"),
        (3, files[0][0], "1,2,3,4"),
        (4, files[1][0], "x,1,2"),
    ]
    expected = [
        ("sold", "A", 2, 1, "2024-01", "2024-02", 0, 1, 2),
        ("sold", "B", 2, 1, "2024-01", "2024-03", 1, 1, 1),
    ]
    assert_same_rows(answer("schema_drift_report", files=files, lines=lines), expected)


def test_extreme_outlier_report(answer):
    years = (-21, -20, 10, 12, 15, 18, 20, 50, 51, "old")
    sold = [{"YearBuilt": str(year)} for year in years] + [
        {"YearBuilt": "9e9", **LEASE}
    ]
    rows = answer("extreme_outlier_report", sold)
    stats_by_field = {row.field: row[2:] for row in rows}
    assert stats_by_field["YearBuilt"] == pytest.approx(
        (9, 10, 20, 10, -20, 50, 1, 1, 2, 200 / 9, -21, 51)
    )
    assert "LotSizeAcres" not in stats_by_field and {row.dataset for row in rows} == {
        "sold"
    }


def test_date_consistency_report(answer):
    same_day = dict.fromkeys(
        ["CloseDate", "PurchaseContractDate", "ListingContractDate"], "2024-01-25"
    )
    sold = [
        same_day,
        {"CloseDate": "2024-01-01"},
        {"PurchaseContractDate": "2024-01-25 00:00:01"},
        {"CloseDate": "?"},
    ]
    assert dict(answer("date_consistency_report", sold)) == {
        "listing_after_close_count": 1,
        "purchase_after_close_count": 2,
        "purchase_before_listing_count": 0,
        "rows_with_any_date_issue": 2,
    }


def test_days_on_market_profile(answer):
    rows = answer(
        "days_on_market_profile",
        [{"DaysOnMarket": days} for days in ("-10", "0", "0", "10", "110", "12d")],
    )
    percentiles = {
        "min": -10,
        "p25": 0,
        "median": 0,
        "p75": 10,
        "p95": 90,
        "p99": 106,
        "max": 110,
    }
    assert dict(rows) == pytest.approx(
        {"valid_days_on_market_rows": 5, "mean": 22, **percentiles}
    )


def test_null_profile_and_high_missing_columns(answer):
    sold = [
        {"YearBuilt": " ", "City": None},
        *[{}] * 9,
        {"BuilderName": "lease", **LEASE},
    ]

    profile = {row[:2]: row[2:6] for row in answer("column_null_profile", sold)}
    high_missing = {row[:2] for row in answer("high_missing_columns", sold)}

    assert len(profile) == 79 + 70
    assert profile["sold", "City"] == (1, 10, False, "market_analysis")
    assert profile["sold", "YearBuilt"] == (9, 90, False, "market_analysis")
    assert profile["sold", "BuilderName"] == (10, 100, True, "metadata_or_support")
    assert profile["listings", "City"] == (0, None, False, "market_analysis")
    assert high_missing == {
        column for column, stats in profile.items() if stats[0] == 10
    }

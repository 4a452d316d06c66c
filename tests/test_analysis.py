"""Tests for the market analyses on small edge-case inputs."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from hearthline.analysis import identity, offices, supply
from hearthline.analysis.comparables import (
    ComparableSearchConfig,
    check_asking_prices,
    find_comparable_sales,
)
from hearthline.datasets import LISTINGS, SOLD
from hearthline.months import MonthRange
from hearthline.operators.casting import cast_fields
from hearthline.operators.frames import literal_frame
from hearthline.queries.identity import resolve_office_names
from hearthline.runtime.limits import BROADCAST_BYTES, GROUP_ROWS
from tests.builders import index_by_key, records
from tests.compare import assert_same_rows
from tests.events import logged_events, sum_shuffle_bytes

HOME_SCHEMA = (
    "record_id BIGINT, ListingKey STRING, Latitude DOUBLE, Longitude DOUBLE, {} TIMESTAMP_NTZ, LivingArea DOUBLE, "
    "ClosePrice DOUBLE"
)


def generate_homes(seed, count):
    """Generate homes with about a third at one point and the rest near a town, the date line or the North Pole."""
    rng = random.Random(seed)
    location_generators = [
        lambda: (34.5, -117.5),
        lambda: (34.5 + rng.uniform(-0.03, 0.03), -117.5 + rng.uniform(-0.03, 0.03)),
        lambda: (
            10 + rng.uniform(0, 0.02),
            rng.choice([-1, 1]) * rng.uniform(179.99, 180),
        ),
        lambda: (rng.uniform(89.985, 90), rng.uniform(-180, 180)),
    ]
    return [
        (
            record_id,
            f"K{record_id}",
            *rng.choices(location_generators, [3, 4, 1, 1])[0](),
            datetime(2024, 1, 1) + timedelta(days=73 * rng.randint(0, 9)),
            100.0 * rng.randint(8, 15),
            1e6,
        )
        for record_id in range(count)
    ]


def distance_metres(point_a, point_b):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return round(
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
    )


@pytest.mark.parametrize("shown_per_cell", [6, 64])
def test_comparable_sales_match_brute_force(spark, shown_per_cell):
    listings = generate_homes(1, 300)
    sales = generate_homes(2, 1500)
    expected = []
    for listing_id, key, *location, list_date, area, _ in listings:
        candidates = sorted(
            (distance_metres(location, sale_location), sale_id, price / sale_area)
            for sale_id, sale_key, *sale_location, close_date, sale_area, price in sales
            if sale_key != key
            and 0 < (list_date - close_date).days <= 365
            and 5 * abs(sale_area - area) <= area
        )
        expected += [
            (listing_id, rank, sale_id, metres, price_per_sqft)
            for rank, (metres, sale_id, price_per_sqft) in enumerate(
                candidates[:5], start=1
            )
            if metres <= 2000
        ]

    comparables_df = find_comparable_sales(
        literal_frame(spark, listings, HOME_SCHEMA.format("ListingContractDate")),
        literal_frame(spark, sales, HOME_SCHEMA.format("CloseDate")),
        ComparableSearchConfig(shown_per_cell=shown_per_cell),
    )

    assert_same_rows(comparables_df.collect(), expected)


def generate_dense_homes(spark, date_column, first_id, count):
    """Generate synthetic homes within about four square kilometres, with dates spanning two years."""

    def uniform_sql(salt):
        return f"pmod(xxhash64(id, '{salt}'), 100000) / 1e5"

    return spark.range(first_id, first_id + count).selectExpr(
        "id AS record_id",
        "concat('K', id) AS ListingKey",
        f"34.5 + 0.02 * {uniform_sql('north')} AS Latitude",
        f"-117.5 + 0.02 * {uniform_sql('east')} AS Longitude",
        f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(730 * {uniform_sql('day')})) AS {date_column}",
        f"round(1000 + 2000 * {uniform_sql('area')}) AS LivingArea",
        "1e6 AS ClosePrice",
    )


def test_comparable_search_shuffle_is_bounded_on_dense_data(spark, configure, tmp_path):
    configure(BROADCAST_BYTES.setting, 100_000)
    listings_df = generate_dense_homes(spark, "ListingContractDate", 0, 8000)
    sales_df = generate_dense_homes(spark, "CloseDate", 8000, 8000)

    with logged_events(spark, tmp_path / "events") as events:
        comparables = find_comparable_sales(listings_df, sales_df).collect()

    assert len(comparables) > 4.9 * 8000
    assert sum_shuffle_bytes(events) < 500 * 16_000


def test_asking_price_check_shuffle_is_bounded_on_dense_data(
    spark, configure, tmp_path
):
    configure(BROADCAST_BYTES.setting, 100_000)
    listings_df = generate_dense_homes(
        spark, "ListingContractDate", 0, 6000
    ).selectExpr("*", "375 * LivingArea AS ListPrice")
    sales_df = generate_dense_homes(spark, "CloseDate", 6000, 6000)
    sales_df = sales_df.withColumn("ClosePrice", 300 * sales_df["LivingArea"])

    with logged_events(spark, tmp_path / "events") as events:
        price_checks = check_asking_prices(
            listings_df, find_comparable_sales(listings_df, sales_df)
        ).collect()

    assert len(price_checks) > 0.98 * 6000
    assert {
        (row.comp_price_per_sqft, row.asking_to_implied_ratio) for row in price_checks
    } == {(300.0, 1.25)}
    assert sum_shuffle_bytes(events) < 500 * 12_000


def test_asking_price_check_shuffle_per_home_does_not_grow_with_density(
    spark, configure, tmp_path
):
    configure(BROADCAST_BYTES.setting, 50_000)

    def measure_shuffle_bytes_per_home(count):
        listings_df = generate_dense_homes(
            spark, "ListingContractDate", 0, count
        ).selectExpr("*", "1e6 AS ListPrice")
        sales_df = generate_dense_homes(spark, "CloseDate", count, count)
        with logged_events(spark, tmp_path / str(count)) as events:
            price_checks = check_asking_prices(
                listings_df, find_comparable_sales(listings_df, sales_df)
            ).collect()
        assert len(price_checks) > 0.98 * count
        return sum_shuffle_bytes(events) / count

    assert measure_shuffle_bytes_per_home(8000) <= measure_shuffle_bytes_per_home(500)


def test_distance_ties_are_broken_by_id_including_duplicate_and_null_ids(
    spark, configure
):
    configure(GROUP_ROWS.setting, 20)
    close_date = datetime(2024, 6, 1)
    # Synthetic homes at a single point, with more listings than the per-task row limit.
    prices = [(record_id, 1e6) for record_id in range(700, 99, -1)] + [
        (7, 3e5),
        (7, 2e5),
        (7, 2e5),
        (None, 9e5),
    ]
    sales = [
        (record_id, f"S{i}", 34.5, -117.5, close_date, 1000.0, price)
        for i, (record_id, price) in enumerate(prices)
    ]
    listings = [
        (
            record_id,
            f"L{record_id}",
            34.5,
            -117.5,
            close_date + timedelta(days=1),
            1000.0,
            1e6,
        )
        for record_id in range(70)
    ]

    comparables_df = find_comparable_sales(
        literal_frame(spark, listings, HOME_SCHEMA.format("ListingContractDate")),
        literal_frame(spark, sales, HOME_SCHEMA.format("CloseDate")),
    )

    ranked_sales = [
        (1, None, 0, 900.0),
        (2, 7, 0, 200.0),
        (3, 7, 0, 200.0),
        (4, 7, 0, 300.0),
        (5, 100, 0, 1000.0),
    ]
    assert_same_rows(
        comparables_df.collect(),
        [(record_id, *sale) for record_id in range(70) for sale in ranked_sales],
    )


def test_finds_comparable_sales_when_most_candidates_are_outside_size_range(
    spark, as_if_huge
):
    close_date = datetime(2024, 6, 1)
    # Synthetic sales at a single point. Every 400th is in the listings' size range; the rest are just above or below.
    areas = [1000.0 if i % 400 == 399 else (799.0, 1201.0)[i % 2] for i in range(2400)]
    sales = [
        (i, f"K{i}", 34.5, -117.5, close_date, area, 1e6)
        for i, area in enumerate(areas)
    ]
    listings = [
        (i, "K799", 34.501, -117.5, close_date + timedelta(days=365), 1000.0, 1e6)
        for i in range(30)
    ]

    comparables_df = find_comparable_sales(
        literal_frame(spark, listings, HOME_SCHEMA.format("ListingContractDate")),
        literal_frame(spark, sales, HOME_SCHEMA.format("CloseDate")),
        ComparableSearchConfig(shown_per_cell=6),
    )

    ranked_sales = list(enumerate([399, 1199, 1599, 1999, 2399], start=1))
    assert_same_rows(
        comparables_df.collect(),
        [(i, *sale, 111, 1000.0) for i in range(30) for sale in ranked_sales],
    )


def test_listing_stays_active_for_its_days_on_market(spark):
    listing_periods = [
        ("2024-01-22", "10"),
        ("2024-01-22", "9.9"),
        ("2024-02-01", "0"),
        ("2020-01-01", "1e300"),
        ("2024-01-05", None),
    ]
    listings_df = records(
        spark,
        *(
            {"ListingContractDate": list_date, "DaysOnMarket": days}
            for list_date, days in listing_periods
        ),
    )

    sales_df = cast_fields(records(spark, {}))
    summary_df = supply.summarise_supply_and_sales(
        cast_fields(listings_df), sales_df, MonthRange("2024-01", "2024-03")
    )

    actual = index_by_key(
        summary_df, "year_month", "new_listings", "active_listings", "months_of_supply"
    )
    assert actual == {
        "2024-01": (3, 2, 2.0),
        "2024-02": (1, 1, None),
        "2024-03": (0, 1, None),
    }


def test_time_to_contract_curve_censors_withdrawn_listings(spark):
    outcomes = [
        ("Closed", "2.5"),
        ("Withdrawn", "2.75"),
        ("Pending", "10"),
        (None, "10"),
        ("Closed", "60"),
    ]
    listings_df = cast_fields(
        records(
            spark,
            *({"MlsStatus": status, "DaysOnMarket": days} for status, days in outcomes),
        )
    )

    curve = index_by_key(
        supply.compute_time_to_contract_curve(listings_df),
        "after_days",
        "share_without_contract",
    )

    assert curve == pytest.approx({7: 4 / 5, 14: 8 / 15, 30: 8 / 15, 60: 0, 90: 0})


def test_links_home_records_by_key_address_or_coordinates_and_area(spark):
    missing_location = {"Latitude": None}
    listings_df = records(
        spark,
        {"ListingKey": "shared", **missing_location},
        {
            "ListingKey": None,
            "UnparsedAddress": " ",
            "PostalCode": "90001",
            **missing_location,
        },
        {
            "ListingKey": None,
            "UnparsedAddress": " ",
            "PostalCode": "90001",
            **missing_location,
        },
    )
    sales_df = records(
        spark,
        {
            "ListingKey": "shared",
            "UnparsedAddress": "1 Elm St",
            "PostalCode": "90001-1234",
            **missing_location,
        },
        {"UnparsedAddress": " 1  ELM\nst", "PostalCode": "90001"},
        {"Latitude": "34.50", "LivingArea": "1.5e3"},
        {"LivingArea": "1501"},
    )

    homes = identity.group_by_home({SOLD: sales_df, LISTINGS: listings_df}).collect()

    linked_rows = [
        (*row, "listings", 1, 4)
        for row in [("listings", 1), ("sold", 1), ("sold", 2), ("sold", 3)]
    ]
    assert_same_rows(
        homes,
        linked_rows
        + [(*row, *row, 1) for row in [("listings", 2), ("listings", 3), ("sold", 4)]],
    )


def test_office_name_variants_merge_but_fuzzy_matches_require_shared_agent(spark):
    # The office and agent names are synthetic.
    mentions = [
        *[("Peña & Sons Realty", "Ada")] * 9,
        ("THE PENA AND SONS REALTY, L.L.C. ", None),
        ("Peña & Snos Realty Inc", "Ada"),
        ("Pena & Sons Realy", "Ada"),
        ("Lena & Sons Realty", "Bo"),
        ("Harbor Homes", "Ada"),
        (" ", "Ada"),
    ]
    df = records(
        spark,
        *(
            {
                "ListOfficeName": office,
                "ListAgentFirstName": agent,
                "ListAgentLastName": "Moss",
            }
            for office, agent in mentions
        ),
        {"BuyerOfficeName": "harbor homes"},
        {"BuyerOfficeName": "Harbor Homes"},
    )

    resolved = index_by_key(
        offices.resolve_brokerages([df]),
        "office_name",
        "brokerage",
        "brokerage_mentions",
    )

    assert resolved == {
        **{office: ("Peña & Sons Realty", 12) for office, _ in mentions[:12]},
        "Lena & Sons Realty": ("Lena & Sons Realty", 1),
        **dict.fromkeys(["Harbor Homes", "harbor homes"], ("Harbor Homes", 3)),
    }


def test_shared_agent_name_alone_does_not_merge_similar_brokerages(spark):
    # Synthetic offices whose agents all have the same name.
    mention_counts = {
        ("Park Realty", "Alder"): 100,
        ("Mark Realty", "Alder"): 30,
        ("Park Relaty", "Alder"): 10,
        ("Pak Relaty", "Alder"): 1,
        ("Lark Realty", "Cedar"): 1,
        ("Coastal Realty 1", "Alder"): 40,
        ("Coastal Realty 2", "Alder"): 1,
        ("Coastal Realty 21", "Alder"): 1,
        ("Long " * 60 + "Realty", "Alder"): 10,
        ("Long " * 60 + "Realy", "Alder"): 1,
    }
    agent = {"ListAgentFirstName": "Ada", "ListAgentLastName": "Moss"}
    mentions = Counter(mention_counts).elements()
    rows = [
        {"ListOfficeName": office, "CountyOrParish": county, **agent}
        for office, county in mentions
    ]

    resolved = index_by_key(
        offices.resolve_brokerages([records(spark, *rows)]), "office_name", "brokerage"
    )

    merged = {
        office: brokerage
        for office, brokerage in resolved.items()
        if office != brokerage
    }
    assert merged == {
        "Park Relaty": "Park Realty",
        "Long " * 60 + "Realy": "Long " * 60 + "Realty",
    }


def test_landed_office_names_resolve_regardless_of_case_whitespace_and_legal_suffix(
    spark, data_dir
):
    resolved = resolve_office_names(spark, data_dir).collect()

    pairs = {
        (row.office_name.lower().strip().removesuffix(" llc"), row.brokerage)
        for row in resolved
    }

    assert len({row.office_name for row in resolved}) == len(resolved) > len(pairs)
    assert len(pairs) == len({normalised_name for normalised_name, _ in pairs})
    assert len({brokerage for _, brokerage in pairs}) > 0.99 * len(pairs)

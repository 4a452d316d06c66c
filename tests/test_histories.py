"""Tests for relistings, sales revisions and brokerage shares, using synthetic rows and hand-calculated results."""

import random
from collections import Counter
from datetime import datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hearthline.analysis import brokerages, relistings, revisions
from hearthline.datasets import LISTINGS, SOLD
from hearthline.operators.cleaning import clean_rows
from hearthline.operators.frames import literal_frame
from hearthline.operators.ranking import with_preceding_aggregate
from tests.builders import index_by_key, records
from tests.compare import assert_same_rows
from tests.events import logged_events


def clean(spark, fields, *overrides, dataset=SOLD):
    return clean_rows(records(spark, *overrides, dataset=dataset), dataset, fields)


def make_listing(key, month_day, days, original_price, price, **overrides):
    base_fields = {
        "OriginalListPrice": original_price,
        "ListPrice": price,
        "MlsStatus": "Expired",
    }
    return {
        "ListingKey": key,
        "ListingContractDate": f"2024-{month_day}",
        "DaysOnMarket": days,
        **base_fields,
        **overrides,
    }


def test_attempts_end_at_each_sale_and_count_overlapping_days_once(spark):
    address = {"UnparsedAddress": "1 Elm St", "PostalCode": "90001"}
    address_variant = {
        "UnparsedAddress": " 1  ELM st",
        "PostalCode": "90001-1234",
        "Latitude": None,
    }
    listings = [
        make_listing("b", "01-01", "30", "0", "600"),
        make_listing("a", "01-11", "5", "590", "580"),
        make_listing("c", "01-21 12:00:00", "20", "570", "560", **address),
        make_listing("d", "03-01", "99", "1", "1", extracted_at=datetime(2025, 1, 1)),
        make_listing(
            "e", "06-01", None, "700", "750", MlsStatus="Closed", **address_variant
        ),
        make_listing("f", "06-01", "4", None, "800"),
        make_listing("g", "01-01", "7", "100", "100", Latitude="0"),
        make_listing(None, "01-01", "500", "100", "100"),
    ]
    sales_df = clean(
        spark, relistings.INPUT_FIELDS, make_listing("d", "03-01", "10", "550", None)
    )

    attempts_df = relistings.build_selling_attempts(
        clean(spark, relistings.INPUT_FIELDS, *listings, dataset=LISTINGS), sales_df
    )

    expected = [
        ("b", 1, 4, True, 50.5, 30.0),
        ("b", 2, 1, True, None, -50.0),
        ("b", 3, 1, False, 4.0, None),
    ]
    assert_same_rows(attempts_df.collect(), [*expected, ("g", 1, 1, False, 7.0, 0.0)])


def test_correction_reassigns_sale_without_changing_earlier_snapshots(spark):
    def make_version(key, extract_month, price, **overrides):
        return {
            "ListingKey": key,
            "extracted_at": datetime(2024, extract_month, 9),
            "ClosePrice": price,
            **overrides,
        }

    correction = {"CountyOrParish": None, "CloseDate": "2024-02-02"}
    versions = [
        make_version("a", 2, "50"),
        make_version("a", 2, "100"),
        make_version("b", 3, "300"),
        make_version("b", 5, "300"),
    ]
    versions += [
        make_version("a", 6, None, **correction),
        make_version("b", 7, "400", **correction),
        make_version(None, 8, "1"),
    ]

    history_df = revisions.build_revision_history(
        clean(spark, revisions.INPUT_FIELDS, *versions)
    )

    expected = [
        ("Alder", "2024-01", "2024-02", 1, 100.0, None, None),
        ("Alder", "2024-01", "2024-03", 2, 200.0, 1, 100.0),
        ("Alder", "2024-01", "2024-05", 2, 200.0, 0, 0.0),
        ("Alder", "2024-01", "2024-06", 1, 300.0, -1, 100.0),
        ("Alder", "2024-01", "2024-07", 0, None, -1, None),
        ("Missing", "2024-02", "2024-06", 1, None, None, None),
        ("Missing", "2024-02", "2024-07", 2, 400.0, 1, None),
    ]
    assert_same_rows(history_df.collect(), expected)


def test_brokerage_shares_count_both_sides_merge_typos_and_rank_ties_equally(spark):
    def make_sale(list_office, agent="Lee", buyer=None):
        return {
            "ListOfficeName": list_office,
            "ListAgentLastName": agent,
            "BuyerOfficeName": buyer,
            "ClosePrice": "100",
        }

    sales = [make_sale(" Park\tRealty, Inc. LLC", buyer="PARK realty")] * 5
    sales += [
        make_sale("Park Relty"),
        make_sale("Mark Realty", agent="Kim"),
        make_sale("Park Realty2"),
        make_sale(" . "),
        make_sale(None),
    ]

    shares_df = brokerages.compute_brokerage_shares(
        clean(spark, brokerages.INPUT_FIELDS, *sales)
    )

    assert index_by_key(
        shares_df, "brokerage", "side_count", "volume_share", "volume_rank"
    ) == {
        "park realty": (11, 0.55, 1),
        "mark realty": (1, 0.05, 2),
        "park realty2": (1, 0.05, 2),
    }


def test_misspelled_names_match_brute_force_single_edit_search(spark):
    rng = random.Random(3)
    letters = "ab𝒶"
    totals = Counter()
    rows = [
        (
            "".join(rng.choices(letters + "1", k=rng.randint(1, 4))),
            rng.choice(["x", None]),
            rng.choice("pq"),
            sides,
        )
        for sides in rng.choices([1, 1, 1, 10, 10, 100], k=300)
    ]
    for name, *_, sides in rows:
        totals[name] += sides
    county_agents = {
        name: {row[1:3] for row in rows if row[0] == name and row[1]} for name in totals
    }
    expected = {}
    for name, total in totals.items():
        edit_spans = [
            (start, end)
            for start in range(len(name) + 1)
            for end in (start, start + 1)
            if name[start:end] != "1"
        ]
        edits = {
            name[:start] + letter + name[end:]
            for start, end in edit_spans
            for letter in ["", *letters]
        }
        if candidates := [
            edit
            for edit in edits
            if totals[edit] >= 10 * total and county_agents[edit] & county_agents[name]
        ]:
            expected[name] = min(candidates, key=lambda edit: (-totals[edit], edit))

    sides = literal_frame(
        spark, rows, "name STRING, CountyOrParish STRING, agent STRING, sides BIGINT"
    )

    assert (
        len(expected) > 10
        and index_by_key(brokerages.find_misspelled_names(sides), "name", "meant")
        == expected
    )


@pytest.mark.parametrize(
    ("combine", "step"), [(F.sum, int.__add__), (F.max, max)], ids=["sum", "max"]
)
def test_running_aggregate_spans_partitions_of_skewed_key(
    spark, configure, tmp_path, combine, step
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(4000).selectExpr("'crowded' AS key", "id")

    with logged_events(spark, tmp_path / "events") as events:
        actual = index_by_key(
            with_preceding_aggregate(
                skewed_df, ["key"], ["id"], combine, F.col("id") % 1500, "before"
            ),
            "id",
            "before",
        )

    assert actual == dict(
        enumerate([None, *accumulate((i % 1500 for i in range(3999)), step)])
    )
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )
        < 2500
    )

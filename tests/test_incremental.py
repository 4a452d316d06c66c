"""Tests for incremental tables: upserts, failure recovery and preservation of unchanged partitions."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from hearthline.plans import incremental
from hearthline.plans.incremental import CurrentListings, SalesStore
from hearthline.runtime.limits import LOADS_PER_COMPACTION
from hearthline.sinks import versions
from hearthline.sinks.versions import KeyedTable, Store
from tests.builders import index_by_key, column, file_stamps, make_page, pages, records

INITIAL_LOAD = [
    {"ListingKey": "stays"},
    {"ListingKey": "moves", "CloseDate": "2024-02-05"},
    {"ListingKey": "neighbour", "CloseDate": "2024-03-01"},
]
APRIL = datetime(2024, 4, 1)
CORRECTIONS = [
    {
        "record_id": 8,
        "ListingKey": "moves",
        "CloseDate": "2024-03-05",
        "ClosePrice": "1",
        "extracted_at": APRIL,
    },
    {
        "record_id": 9,
        "ListingKey": "stays",
        "ClosePrice": "2",
        "extracted_at": datetime(2024, 1, 1),
    },
]
MERGED_SALES = {
    "stays": ("2024-01", 510_000),
    "moves": ("2024-03", 1),
    "neighbour": ("2024-03", 510_000),
}
MERGED_SUMMARY = {"2024-01": 1, "2024-03": 2}


@pytest.fixture
def store(spark, tmp_path):
    sales_store = SalesStore(spark, str(tmp_path))
    sales_store.merge(records(spark, *INITIAL_LOAD))
    return sales_store


def test_merge_updates_only_changed_partitions(spark, store, tmp_path):
    def get_january_file_stamps():
        return file_stamps(tmp_path / "sales/year_month=2024-01") | file_stamps(
            tmp_path / "summary/year_month=2024-01"
        )

    january_before = get_january_file_stamps()

    report = store.merge_and_reconcile(records(spark, *CORRECTIONS))

    assert sorted(report.collect()) == [
        ("2024-01", 1, 0, 0, 1, False, 510_000),
        ("2024-02", 1, 0, 1, 0, True, None),
        ("2024-03", 1, 1, 0, 2, True, 255_000.5),
    ]
    assert (
        index_by_key(store.sales(), "ListingKey", "year_month", "ClosePrice")
        == MERGED_SALES
    )
    assert len(january_before) == 2 and get_january_file_stamps() == january_before

    stamps_before_rerun = file_stamps(tmp_path)
    assert store.merge(records(spark, *CORRECTIONS)).isEmpty()
    assert file_stamps(tmp_path) == stamps_before_rerun


def test_merge_recovers_from_failed_partition_overwrite(
    spark, configure, store, tmp_path, monkeypatch
):
    configure(LOADS_PER_COMPACTION.setting, 1)
    original_overwrite = versions.overwrite_partitions

    def delete_march_and_fail(df, path, partition_column, emptied):
        if not path.endswith("sales"):
            return original_overwrite(df, path, partition_column, emptied)
        original_overwrite(df.filter("false"), path, partition_column, ["2024-03"])
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(versions, "overwrite_partitions", delete_march_and_fail)
        store.merge(records(spark, *CORRECTIONS))

    reopened = SalesStore(spark, str(tmp_path))
    reopened.merge(records(spark, *CORRECTIONS))

    assert (
        index_by_key(reopened.sales(), "ListingKey", "year_month", "ClosePrice")
        == MERGED_SALES
    )
    assert index_by_key(reopened.summary(), "year_month", "row_count") == MERGED_SUMMARY


def test_merge_rolls_back_on_failure_before_summary(
    spark, store, tmp_path, monkeypatch
):
    def fail(sales):
        raise OSError("the cluster went away")

    rows_before = sorted(store.sales().collect())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(incremental, "monthly_medians", fail)
        store.merge(records(spark, *CORRECTIONS))

    reopened = SalesStore(spark, str(tmp_path))
    assert (
        sorted(store.sales().collect())
        == sorted(reopened.sales().collect())
        == rows_before
    )
    reopened.merge(records(spark, *CORRECTIONS))
    assert (
        index_by_key(reopened.sales(), "ListingKey", "year_month", "ClosePrice")
        == MERGED_SALES
    )
    assert reopened.sales().count() == 3


def test_late_updates_across_partitions_write_only_deltas_until_compaction(
    spark, configure, tmp_path
):
    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "sales").rglob("part-*.parquet")
        )

    sales = [{"CloseDate": f"2024-{2 + i % 10:02}-05"} for i in range(500)]
    store = SalesStore(spark, str(tmp_path))
    store.merge(records(spark, *sales))

    store.merge(
        records(
            spark,
            *(
                {**sale, "ClosePrice": "7", "extracted_at": APRIL}
                for sale in sales[:10]
            ),
        )
    )
    new_row_count, tombstone_count = 10, 10
    assert count_stored_rows() == 500 + new_row_count + tombstone_count

    configure(LOADS_PER_COMPACTION.setting, 3)
    store.merge(records(spark, {"ListingKey": "one more"}))
    assert count_stored_rows() == store.sales().count() == 501
    assert store.sales().filter("ClosePrice = 7").count() == 10


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    table = KeyedTable(Store(spark, str(tmp_path)), "numbers", "id BIGINT", ["id"])
    with table.store.load():
        table.change(spark.range(1000))

    matched_df = table.rows_of(spark.range(7, 8))

    assert column(matched_df, "id") == [7]
    assert (
        len(matched_df.inputFiles())
        == 1
        < len(table.read().inputFiles())
        == table.store.buckets
    )


@pytest.mark.parametrize("order", [(1, 2), (2, 1, 1)])
def test_current_listings_are_independent_of_load_order(spark, tmp_path, order):
    early = datetime(2024, 2, 1)
    late = datetime(2024, 3, 1)
    loads = {
        1: [
            make_page(
                1,
                [
                    {"ListingKey": "a", "ListPrice": 1},
                    {"ListingKey": "b", "ListPrice": 2},
                    {},
                ],
                fetched_at=early,
            )
        ],
        2: [
            make_page(
                2,
                [{"ListingKey": "a", "ListPrice": 3}, {"ListingKey": "a"}],
                fetched_at=late,
            ),
            make_page(3, "cut off"),
        ],
    }
    current = CurrentListings(spark, str(tmp_path))

    for load_id in order:
        current.merge(pages(spark, *loads[load_id]), load_id)

    actual = index_by_key(
        current.listings(), "ListingKey", "ListPrice", "first_seen_at", "last_seen_at"
    )
    assert actual == {"a": (None, early, late), "b": ("2", early, early)}
    assert current.listings().count() == 2
    assert column(spark.read.parquet(str(tmp_path / "bad_pages")), "page_id") == [3]
    assert column(
        spark.read.parquet(str(tmp_path / "keyless_records")), "record_no"
    ) == [3]

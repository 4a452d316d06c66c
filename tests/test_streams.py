"""Tests that streaming results match batch results regardless of arrival order, batch size and restarts."""

import os
import random
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from hearthline.datasets import SOLD
from hearthline.operators.frames import literal_frame
from hearthline.queries import streams, streams_sql
from hearthline.queries.landed import Landed
from hearthline.runtime.limits import FILES_PER_BATCH
from hearthline.runtime.scratch import checkpoint
from hearthline.sources.extracts import ExtractFolder
from hearthline.sources.tables import record_schema
from hearthline.streaming import feed, files, records, runner
from tests.builders import index_by_key, column, write_extract
from tests.compare import TABLES, assert_matches_sql

# Maps each streaming query to its reference SQL and its streaming source tables.
STREAM_CASES = {
    streams.stream_feed_landing: (streams_sql.LANDED_RECORD_COUNTS, ["feed_pages"]),
    streams.stream_listing_changes: (streams_sql.LISTING_CHANGES, ["feed_pages"]),
    streams.stream_file_ingest: (streams_sql.INGESTED_MONTHS, ["extract_files"]),
    streams.stream_monthly_sales: (streams_sql.COUNTY_MONTH_SALES, ["sold_records"]),
    streams.stream_district_sales: (streams_sql.DISTRICT_WINDOWS, ["sold_records"]),
    streams.stream_quality_monitor: (
        streams_sql.DAILY_QUALITY,
        ["sold_records", "listing_records"],
    ),
}
NUM_DELIVERIES = 3

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


def land_delivery(data_dir, landing_dir, table, delivery_index):
    """Write a shuffled third of a table to the landing directory, backdating each delivery's mtime by another month."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    shuffled_indices = random.Random(5).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    path = table_dir / f"part-{delivery_index}.parquet"
    mtime = time.time() - delivery_index * 30 * 86_400
    pq.write_table(
        arrow_table.take(shuffled_indices[delivery_index::NUM_DELIVERIES]), path
    )
    os.utime(path, (mtime, mtime))


def fail_once_after_writing(monkeypatch):
    """Patch ``process_batches`` to fail the next micro-batch just before its commit, then restart the query."""
    failed_batch_ids = []

    def process_batches_with_restart(stream, handler, checkpoint_dir):
        def handle_and_fail_once(batch_df, batch_id):
            handler(batch_df, batch_id)
            if not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("the cluster went away")

        try:
            runner.process_batches(stream, handle_and_fail_once, checkpoint_dir)
        except StreamingQueryException:
            runner.process_batches(stream, handler, checkpoint_dir)

    for module in (feed, files, records):
        monkeypatch.setattr(module, "process_batches", process_batches_with_restart)


@pytest.mark.parametrize("query", STREAM_CASES, ids=lambda query: query.__name__)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, configure, monkeypatch, data_dir, tmp_path, query
):
    reference_sql, streaming_tables = STREAM_CASES[query]
    root = str(tmp_path / "job")
    for table in set(TABLES) - set(streaming_tables):
        shutil.copyfile(f"{data_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    configure(FILES_PER_BATCH.setting, 1)

    for table in streaming_tables:
        land_delivery(data_dir, tmp_path, table, 0)
    query(spark, str(tmp_path), root)
    for table in streaming_tables:
        land_delivery(data_dir, tmp_path, table, 1)
        land_delivery(data_dir, tmp_path, table, 2)
    fail_once_after_writing(monkeypatch)

    assert_matches_sql(query(spark, str(tmp_path), root), reference_sql, data_dir)


def test_stream_salts_district_lookup_too_large_to_broadcast(
    spark, as_if_huge, data_dir
):
    assert_matches_sql(
        streams.stream_district_sales(spark, data_dir),
        streams_sql.DISTRICT_WINDOWS,
        data_dir,
    )


def test_district_sales_codegen_stays_within_jit_method_size_limit(
    spark, configure, monkeypatch, data_dir, tmp_path
):
    landing = Landed(spark, data_dir)
    captured_dfs = []

    def process_single_batch(df, handler, _):
        captured_dfs.append(df)
        handler(checkpoint(df), 0)

    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(records, "process_batches", process_single_batch)
    monkeypatch.setattr(records, "append_batch", lambda df, *_: captured_dfs.append(df))

    records.track_district_sales(
        landing.raw(SOLD),
        landing.unified_districts(),
        landing.monthly_rates(),
        str(tmp_path),
    )

    codegen = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq
    plan_stages = [
        codegen(df._jdf.queryExecution().executedPlan()) for df in captured_dfs
    ]
    max_bytes = max(
        stages.apply(i)._3().maxMethodCodeSize()
        for stages in plan_stages
        for i in range(stages.size())
    )
    assert max_bytes <= MAX_COMPILED_METHOD_BYTES


def test_district_sales_keep_duplicates_and_unparseable_prices_but_drop_invalid_rows(
    spark, data_dir, tmp_path
):
    # Synthetic test data: one valid sale and corrupted copies of it.
    sale = {
        "PropertyType": " Residential",
        "CloseDate": "2024-03-05",
        "ListingContractDate": "2024-01-02",
    }
    sale |= {"ClosePrice": "5e5", "ListPrice": "7"}
    retained = [
        {},
        {},
        {"ClosePrice": None},
        {"ClosePrice": "-1e999", "ListPrice": "n/a"},
    ]
    dropped = [
        {"ClosePrice": "0"},
        {"CloseDate": "soon"},
        {"DaysOnMarket": "-1"},
        {"PropertyType": None},
    ]
    schema = StructType.fromDDL(record_schema(SOLD))
    rows = [
        [(sale | overrides).get(name) for name in schema.names]
        for overrides in retained + dropped
    ]
    literal_frame(spark, rows, schema).coalesce(1).write.parquet(
        str(tmp_path / "sold_records.parquet")
    )
    for table in ("district_areas", "weekly_rates"):
        shutil.copyfile(f"{data_dir}/{table}.parquet", tmp_path / f"{table}.parquet")

    windows_df = streams.stream_district_sales(
        spark, str(tmp_path), str(tmp_path / "job")
    )

    metrics = windows_df.select(
        "UnifiedSchoolDistrict", "row_count", "average_close_price"
    ).collect()
    assert metrics == [("Unassigned", 4, 500_000)] * 4
    prices_df = spark.read.parquet(str(tmp_path / "job/enriched")).select(
        "ClosePrice", "ListPrice"
    )
    assert prices_df.orderBy(*prices_df.columns).collect() == [
        (None, None),
        (None, 7),
        (500_000, 7),
        (500_000, 7),
    ]


def test_micro_batches_clean_up_scratch_tables(spark, configure, data_dir, tmp_path):
    configure(FILES_PER_BATCH.setting, 1)
    for delivery_index in range(2):
        land_delivery(data_dir, tmp_path, "sold_records", delivery_index)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("table-*"))

    assert (
        streams.stream_monthly_sales(
            spark, str(tmp_path), str(tmp_path / "job")
        ).count()
        > 0
    )
    assert set(checkpoint_dir.glob("table-*")) == tables_before


def test_outlier_alerts_reuse_initial_bounds_and_have_no_duplicates(
    spark, data_dir, tmp_path
):
    root = str(tmp_path / "job")
    land_delivery(data_dir, tmp_path, "sold_records", 0)
    first_run = streams.stream_outlier_alerts(spark, str(tmp_path), root).collect()
    land_delivery(data_dir, tmp_path, "sold_records", 1)

    second_run = streams.stream_outlier_alerts(spark, str(tmp_path), root).collect()

    assert set(first_run) < set(second_run) and len(set(second_run)) == len(second_run)
    assert {(row.field, row.upper_bound) for row in second_run} == {
        (row.field, row.upper_bound) for row in first_run
    }


def test_higher_priority_file_overwrites_month_with_schema_evolution(spark, tmp_path):
    landing_dir = tmp_path / "csv"
    extracts = ExtractFolder(spark, str(landing_dir))
    ingest = files.FileIngest(extracts, str(tmp_path / "job"), datasets=[SOLD])
    write_extract(landing_dir / "Sold202401_filled.csv", [{}, {}])
    write_extract(landing_dir / "Sold202402_filled.csv", [{}])
    write_extract(landing_dir / "file_name=Sold202403.csv" / "part-0.csv", [{}])
    ingest.catch_up(files.watch_folder(extracts))

    # The second data row is a synthetic malformed record with one extra field.
    (landing_dir / "Sold202401.csv").write_text(
        "Solar,PropertyType\nyes,Residential\nno,Residential,extra\n"
    )
    write_extract(landing_dir / "Sold202402.csv", [])
    write_extract(landing_dir / "Sold202403_filled.csv", [{}, {}, {}])
    ingest.catch_up(files.watch_folder(extracts))

    row_counts = index_by_key(ingest.summary(), "file_name", "row_count")
    assert row_counts == {"Sold202401.csv": 1, "Sold202402.csv": 0, "Sold202403.csv": 1}
    assert index_by_key(ingest.combined(SOLD), "file_month", "Solar") == {
        "2024-01": "yes",
        "2024-03": None,
    }
    quarantine_df = spark.read.parquet(str(Path(ingest.root, "sold/malformed_lines")))
    assert column(quarantine_df, "line") == ["no,Residential,extra"]

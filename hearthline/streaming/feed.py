"""Streaming jobs over feed pages. Redelivered pages are deduplicated no matter how late they arrive."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthline.datasets import DATASETS, SOLD
from hearthline.functions.arithmetic import any_of
from hearthline.operators.casting import cast_fields
from hearthline.operators.joins import lookup_join
from hearthline.operators.ranking import with_lag
from hearthline.runtime.concurrency import map_concurrently, run_concurrently
from hearthline.runtime.scratch import materialize
from hearthline.sinks.partitions import append_batch, read_or_empty
from hearthline.sinks.versions import KeyedTable, Store
from hearthline.sources.feed import (
    answers_request,
    bad_pages,
    decode_pages,
    deduplicate_pages,
    page_records,
)
from hearthline.streaming.runner import process_batches

_MONTH_KEYS = ["dataset", "request_month"]
_MONTH_SCHEMA = "dataset STRING, request_month STRING"

_OBSERVATION_COLUMNS = ["ListingKey", "page_id", "record_no", "fetched_at"]
_OBSERVATION_SCHEMA = (
    "ListingKey STRING, page_id BIGINT, record_no INT, fetched_at TIMESTAMP_NTZ"
)
_STATE_SCHEMA = f"{_OBSERVATION_SCHEMA}, MlsStatus STRING, ListPrice DOUBLE"
_CHANGE_SCHEMA = f"{_OBSERVATION_SCHEMA}, old_status STRING, new_status STRING, old_list_price DOUBLE, new_list_price DOUBLE"
_PROCESSED_PAGE_SCHEMA = (
    f"page_id BIGINT, {_MONTH_SCHEMA}, is_good BOOLEAN, batch_id BIGINT"
)


def land_feed_pages(pages: DataFrame, root: str) -> DataFrame:
    """Write records that match their request to ``<root>/records`` and return counts per dataset and month.

    Other records go to ``<root>/rejected_records`` and bad pages to ``<root>/bad_pages``. Processed pages are tracked
    in ``<root>/pages`` rather than in streaming state, from which they could never be evicted.
    """
    spark = pages.sparkSession
    processed_pages = KeyedTable(
        Store(spark, root), "pages", _PROCESSED_PAGE_SCHEMA, ["page_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A retried batch finds its own pages already recorded. It reprocesses them and overwrites its earlier output.
        existing = materialize(processed_pages.rows_of(batch))
        duplicate_ids = existing.filter(F.col("batch_id") < batch_id).select("page_id")
        new_pages = deduplicate_pages(
            lookup_join(batch, duplicate_ids, ["page_id"], "left_anti")
        )
        decoded = materialize(decode_pages(new_pages, SOLD.fields))
        records = page_records(decoded)
        matches_request = any_of(map(answers_request, DATASETS))
        accepted = records.filter(matches_request).hint("rebalance", *_MONTH_KEYS)
        batch_pages = decoded.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        with processed_pages.store.load():
            run_concurrently(
                spark,
                lambda: append_batch(
                    accepted, f"{root}/records", batch_id, partition_by=_MONTH_KEYS
                ),
                lambda: append_batch(
                    records.filter(~matches_request),
                    f"{root}/rejected_records",
                    batch_id,
                ),
                lambda: append_batch(bad_pages(decoded), f"{root}/bad_pages", batch_id),
                lambda: processed_pages.change(
                    batch_pages, retired=existing.filter(F.col("batch_id") == batch_id)
                ),
            )

    process_batches(pages, process_batch, f"{root}/checkpoint")
    return _build_landing_summary(processed_pages.read(), root)


def _build_landing_summary(processed_pages: DataFrame, root: str) -> DataFrame:
    def group_by_month(table: str) -> GroupedData:
        df = read_or_empty(
            processed_pages.sparkSession,
            f"{root}/{table}",
            f"ListingKey STRING, {_MONTH_SCHEMA}",
        )
        return df.groupBy(*_MONTH_KEYS)

    page_aggs = (
        F.count("*").alias("page_count"),
        F.count_if(~F.col("is_good")).alias("bad_pages"),
    )
    page_counts = processed_pages.groupBy(*_MONTH_KEYS).agg(*page_aggs)
    landed_counts = group_by_month("records").agg(
        F.count("*").alias("landed_records"),
        F.count_distinct("ListingKey").alias("distinct_keys"),
    )
    rejected_counts = group_by_month("rejected_records").agg(
        F.count("*").alias("rejected_records")
    )
    summary = (
        page_counts.join(landed_counts, _MONTH_KEYS, "left")
        .join(rejected_counts, _MONTH_KEYS, "left")
        .fillna(0)
    )
    return summary.select(
        *page_counts.columns, "landed_records", "rejected_records", "distinct_keys"
    )


def track_listing_changes(pages: DataFrame, root: str) -> DataFrame:
    """Maintain and return a log of status and list price changes in ``<root>/changes``.

    A late page can fall between two observations that were already compared. All observations are therefore stored in
    ``<root>/sightings``, and each batch recomputes the change log for only the listings it contains.
    """
    store = Store(pages.sparkSession, root)
    keys = ["ListingKey", "page_id", "record_no"]
    observations = KeyedTable(store, "sightings", _STATE_SCHEMA, keys)
    change_log = KeyedTable(store, "changes", _CHANGE_SCHEMA, keys)

    def process_batch(batch: DataFrame, _: int) -> None:
        records = cast_fields(
            page_records(decode_pages(batch, ["ListingKey", "MlsStatus", "ListPrice"]))
        )
        incoming = materialize(
            records.filter(F.col("ListingKey").isNotNull()).select(
                *_OBSERVATION_COLUMNS, "MlsStatus", "ListPrice"
            )
        )
        history, logged = map_concurrently(
            store.spark,
            lambda table: materialize(table.rows_of(incoming)),
            [observations, change_log],
        )
        changes = materialize(detect_listing_changes(history.union(incoming)))
        with store.load():
            run_concurrently(
                store.spark,
                lambda: observations.change(incoming.subtract(history)),
                lambda: change_log.change(
                    changes.subtract(logged), retired=logged.subtract(changes)
                ),
            )

    process_batches(pages, process_batch, f"{root}/checkpoint")
    return change_log.read()


def detect_listing_changes(observations: DataFrame) -> DataFrame:
    """Return observations whose status or list price differs from the listing's previous observation."""
    deduplicated = materialize(
        observations.select(*_OBSERVATION_COLUMNS, "MlsStatus", "ListPrice").distinct()
    )
    states = deduplicated.select(
        *_OBSERVATION_COLUMNS, F.struct("MlsStatus", "ListPrice").alias("new")
    )
    lagged = with_lag(
        states, "ListingKey", ["fetched_at", "page_id", "record_no"], "new", "old"
    )
    return lagged.filter(F.col("old") != F.col("new")).selectExpr(
        *_OBSERVATION_COLUMNS,
        "old.MlsStatus AS old_status",
        "new.MlsStatus AS new_status",
        "old.ListPrice AS old_list_price",
        "new.ListPrice AS new_list_price",
    )

"""Incremental tables that upsert late-arriving and corrected records without a full rebuild.

Merges are idempotent and independent of load order, so a load can safely be replayed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import SOLD
from hearthline.errors import require_columns
from hearthline.operators.cleaning import clean_rows
from hearthline.operators.frames import literal_frame, with_absent_as_null
from hearthline.operators.quantiles import median, summarize
from hearthline.operators.ranking import (
    RECENCY_COLUMNS,
    last_per_key,
    latest_per_listing,
)
from hearthline.operators.rates import add_month
from hearthline.runtime.concurrency import run_concurrently
from hearthline.runtime.scratch import materialize, scratch_scope
from hearthline.sinks.partitions import append_batch
from hearthline.sinks.versions import (
    KeyedTable,
    Store,
    VersionedTable,
    get_replaced_rows,
)
from hearthline.sources.feed import (
    PAGE_SCHEMA,
    bad_pages,
    decode_pages,
    deduplicate_pages,
    page_records,
)
from hearthline.sources.tables import record_schema

_KEY = "ListingKey"


def monthly_medians(sales: DataFrame) -> DataFrame:
    """Return the number of sales and the exact median close price per month."""
    return summarize(
        sales,
        ["year_month"],
        {"row_count": F.count("*"), "median_close_price": median("ClosePrice")},
    )


class SalesStore:
    """Stores the latest cleaned version of each sale and an incrementally refreshed monthly summary.

    ``<root>/sales`` and ``<root>/summary`` are partitioned by close month. ``<root>/keys`` indexes the stored version
    and partition of each sale, so a merge can find the rows to replace without scanning the sales table.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        empty_df = self._as_stored(literal_frame(spark, [], record_schema(SOLD)))
        self._store = Store(spark, root)
        self._keys = KeyedTable(
            self._store,
            "keys",
            empty_df.select(_KEY, *RECENCY_COLUMNS, "year_month").schema,
            [_KEY],
        )
        self._sales = VersionedTable(
            self._store, "sales", empty_df.schema, "year_month", [_KEY]
        )
        self._summary = VersionedTable(
            self._store, "summary", monthly_medians(empty_df).schema, "year_month", []
        )

    def sales(self) -> DataFrame:
        """Read the sales table."""
        return self._sales.read()

    def summary(self) -> DataFrame:
        """Read the monthly summary table."""
        return self._summary.read()

    @scratch_scope()
    def merge(self, raw_df: DataFrame) -> DataFrame:
        """Upsert raw sold records and return ``year_month, rows_added, rows_removed`` for the months that changed."""
        require_columns(raw_df, [*RECENCY_COLUMNS, _KEY], "the load of sales")
        added = self._keys.winners(
            latest_per_listing(self._as_stored(raw_df)),
            RECENCY_COLUMNS,
            recall=["year_month"],
        )
        removed = get_replaced_rows(added)
        changes_df = added.selectExpr("year_month", "true AS is_added").union(
            removed.selectExpr("year_month", "false")
        )
        counts = (
            changes_df.groupBy("year_month")
            .agg(F.count_if("is_added"), F.count_if(~F.col("is_added")))
            .collect()
        )

        def update_sales_and_summary() -> None:
            changed_months = [row.year_month for row in counts]
            self._sales.change(added, removed)
            prices_df = materialize(
                self._sales.read(changed_months).select("year_month", "ClosePrice")
            )
            self._summary.change(
                monthly_medians(prices_df), self._summary.read(changed_months)
            )

        if counts:
            with self._store.load():
                run_concurrently(
                    raw_df.sparkSession,
                    update_sales_and_summary,
                    lambda: self._keys.change(added, removed),
                )
        return literal_frame(
            raw_df.sparkSession,
            counts,
            "year_month STRING, rows_added BIGINT, rows_removed BIGINT",
        )

    def merge_and_reconcile(self, raw_df: DataFrame) -> DataFrame:
        """Run `merge` and return a reconciliation of each month's row counts before and after it."""
        before_df = materialize(
            self.summary().select("year_month", F.col("row_count").alias("rows_before"))
        )
        changes_df = self.merge(raw_df)
        after_df = self.summary().withColumnRenamed("row_count", "rows_after")
        count_cols = ["rows_before", "rows_added", "rows_removed", "rows_after"]
        return (
            before_df.join(after_df, "year_month", "full")
            .join(changes_df, "year_month", "left")
            .select(
                "year_month",
                *count_cols,
                F.col("rows_added").isNotNull().alias("refreshed"),
                "median_close_price",
            )
            .fillna(0, count_cols)
        )

    @staticmethod
    def _as_stored(raw_df: DataFrame) -> DataFrame:
        columns = ["record_id", "source_file", "extracted_at", *SOLD.fields]
        return add_month(
            clean_rows(with_absent_as_null(raw_df, columns), SOLD, columns), SOLD
        )


class CurrentListings:
    """Stores the latest record of each listing in the feed, with its first-seen and last-seen timestamps.

    Records are stored in ``<root>/current``. First-seen timestamps are stored separately in ``<root>/first_seen``, so
    a late-arriving older page does not rewrite any record. Rejected pages and records are quarantined in
    ``<root>/bad_pages`` and ``<root>/keyless_records``.
    """

    _RECENCY = ("last_seen_at", "page_id", "record_no")

    def __init__(self, spark: SparkSession, root: str) -> None:
        empty_df = self._sightings(
            decode_pages(literal_frame(spark, [], PAGE_SCHEMA), SOLD.fields)
        )
        self._store = Store(spark, root)
        self._current = KeyedTable(self._store, "current", empty_df.schema, [_KEY])
        self._first_seen = KeyedTable(
            self._store,
            "first_seen",
            f"{_KEY} STRING, first_seen_at TIMESTAMP_NTZ",
            [_KEY],
        )

    def listings(self) -> DataFrame:
        """Read the stored listings, with their field values as received from the feed."""
        return self._current.read().join(self._first_seen.read(), _KEY, "left")

    @scratch_scope()
    def merge(self, pages: DataFrame, load_id: int) -> DataFrame:
        """Merge feed pages, quarantine rejects under `load_id`, and return ``rows_inserted`` and ``rows_updated``."""
        spark, root = self._store.spark, self._store.root
        decoded_df = materialize(decode_pages(deduplicate_pages(pages), SOLD.fields))
        records_df = self._sightings(decoded_df)
        first_seen_df = (
            records_df.groupBy(_KEY)
            .agg(F.min("last_seen_at").alias("first_seen_at"))
            .dropna()
        )
        current_upserts, first_seen_upserts, *_ = run_concurrently(
            spark,
            lambda: self._current.winners(
                last_per_key(records_df, _KEY, self._RECENCY), self._RECENCY
            ),
            lambda: self._first_seen.winners(
                first_seen_df, ["first_seen_at"], least=True
            ),
            lambda: append_batch(bad_pages(decoded_df), f"{root}/bad_pages", load_id),
            lambda: append_batch(
                records_df.filter(F.col(_KEY).isNull()),
                f"{root}/keyless_records",
                load_id,
            ),
        )
        with self._store.load():
            counts, *_ = run_concurrently(
                spark,
                current_upserts.selectExpr(
                    "count(*) - count(replaced)", "count(replaced)"
                ).collect,
                lambda: self._current.change(
                    current_upserts, get_replaced_rows(current_upserts)
                ),
                lambda: self._first_seen.change(
                    first_seen_upserts, get_replaced_rows(first_seen_upserts)
                ),
            )
        return literal_frame(spark, counts, "rows_inserted BIGINT, rows_updated BIGINT")

    @staticmethod
    def _sightings(decoded_df: DataFrame) -> DataFrame:
        return page_records(decoded_df).withColumnRenamed("fetched_at", "last_seen_at")

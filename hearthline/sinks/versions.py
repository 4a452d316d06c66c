"""Append-only, merge-on-read Parquet tables, where an upsert writes only the rows it changes.

A load appends its new rows plus a small tombstone for each row it replaces. Readers filter out tombstoned rows and
loads that never committed, so the tables of one `Store` are updated atomically. Periodic compaction rewrites the
partitions that have doubled in size, dropping their tombstoned rows; only during compaction can a reader find a
partition missing. Concurrent writers are not supported.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.operators.frames import literal_frame
from hearthline.operators.joins import Lookup
from hearthline.runtime.filesystem import (
    exists,
    list_directory,
    read_marker,
    write_marker,
)
from hearthline.runtime.limits import KEY_BUCKETS, LOADS_PER_COMPACTION
from hearthline.runtime.scratch import materialize, scratch_scope
from hearthline.sinks.outputs import write_parquet
from hearthline.sinks.partitions import overwrite_partitions

BUCKET = "key_bucket"

# Load ID assigned to compacted rows; it sorts before all other load IDs.
_COMPACTED_LOAD_ID = 0


class Store:
    """The tables under `root`, with a transaction log of started and committed loads in ``<root>/loads``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.tables: list[VersionedTable] = []
        self.buckets = read_marker(
            spark, f"{self.root}/buckets.json"
        ) or KEY_BUCKETS.of(spark)
        markers = (
            list(list_directory(spark, f"{self.root}/loads"))
            if exists(spark, f"{self.root}/loads")
            else []
        )
        started = {
            int(marker.removesuffix(".begun"))
            for marker in markers
            if marker.endswith(".begun")
        }
        committed = {
            int(marker.removesuffix(".done"))
            for marker in markers
            if marker.endswith(".done")
        }
        self.last_load = max(started, default=_COMPACTED_LOAD_ID)
        self._abandoned = started - committed

    def is_visible(self, load_id: Column) -> Column:
        """Return a predicate matching committed loads and this store's in-progress load."""
        return (load_id <= self.last_load) & ~load_id.isin(list(self._abandoned))

    @contextmanager
    def load(self) -> Iterator[None]:
        """Commit the changes made inside the block atomically if it exits without an error."""
        self.last_load += 1
        if not read_marker(self.spark, f"{self.root}/buckets.json"):
            write_marker(self.spark, f"{self.root}/buckets.json", self.buckets)
        write_marker(self.spark, f"{self.root}/loads/{self.last_load}.begun", None)
        try:
            yield
            write_marker(self.spark, f"{self.root}/loads/{self.last_load}.done", None)
        except BaseException:
            self._abandoned.add(self.last_load)
            raise
        if self.last_load % LOADS_PER_COMPACTION.of(self.spark) == 0:
            for table in self.tables:
                table.compact()


class VersionedTable:
    """A store's table at ``<root>/<name>``, partitioned by the string column `partition_col`.

    Within a partition, tombstones are matched to rows on `key_cols`.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        partition_col: str,
        key_cols: Sequence[str],
    ) -> None:
        self.store = store
        self.path = f"{store.root}/{name}"
        self.columns = schema.names
        self._partition = partition_col
        self._identity = list(dict.fromkeys([partition_col, *key_cols]))
        self._stored_schema = (
            f"{schema.toNullable().toDDL()}, load BIGINT, is_retirement BOOLEAN"
        )
        store.tables.append(self)
        self._finish_compaction()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows. Partitions that are not requested are pruned before their files are listed."""
        entries = self._entries(partitions)
        rows = entries.filter("NOT is_retirement").alias("rows")
        tombstones = entries.filter("is_retirement").alias("notes")
        keys_match = [
            F.col(f"rows.{name}").eqNullSafe(F.col(f"notes.{name}"))
            for name in self._identity
        ]
        return rows.join(
            tombstones, [*keys_match, F.expr("rows.load < notes.load")], "left_anti"
        ).select(self.columns)

    def change(self, added: DataFrame, retired: DataFrame | None = None) -> None:
        """Within a load, append `added` and tombstone `retired`, which needs only the partition and key columns."""
        entries = added.select(*self.columns, F.lit(False).alias("is_retirement"))
        if retired is not None:
            tombstones = retired.select(
                *self._identity, F.lit(True).alias("is_retirement")
            )
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        entries = entries.withColumn("load", F.lit(self.store.last_load).cast("bigint"))
        sorted_entries = entries.hint(
            "rebalance", self._partition
        ).sortWithinPartitions(*self._identity)
        sorted_entries.write.mode("append").partitionBy(self._partition).parquet(
            self.path
        )

    def compact(self) -> None:
        """Rewrite partitions that have doubled since their last compaction, keeping the total rewrite cost linear.

        The output is staged next to the table first, so an interrupted overwrite is retried when it is next opened.
        """
        stats = (
            self._entries()
            .groupBy(self._partition)
            .agg(F.avg((F.col("load") > _COMPACTED_LOAD_ID).cast("int")))
        )
        if partitions := [
            partition
            for partition, appended_ratio in stats.collect()
            if appended_ratio >= 0.5
        ]:
            compacted = self.read(partitions).selectExpr(
                "*", f"{_COMPACTED_LOAD_ID}L AS load", "false AS is_retirement"
            )
            write_parquet(compacted, f"{self.path}.staged")
            write_marker(self.store.spark, f"{self.path}.pending", partitions)
            self._finish_compaction()

    def _finish_compaction(self) -> None:
        spark = self.store.spark
        if pending := read_marker(spark, f"{self.path}.pending"):
            staged = spark.read.parquet(f"{self.path}.staged")
            empty_partitions = set(pending) - {
                row[0] for row in staged.select(self._partition).distinct().collect()
            }
            overwrite_partitions(staged, self.path, self._partition, empty_partitions)
            write_marker(spark, f"{self.path}.pending", None)

    def _entries(self, partitions: Collection[str] | None = None) -> DataFrame:
        spark = self.store.spark
        partition_dirs = (
            set(list_directory(spark, self.path)) if exists(spark, self.path) else set()
        )
        if partitions is not None:
            partition_dirs &= {
                f"{self._partition}={partition}" for partition in partitions
            }
        if not partition_dirs:
            return literal_frame(spark, [], self._stored_schema)
        reader = spark.read.schema(self._stored_schema).option("basePath", self.path)
        entries = reader.parquet(
            *(
                f"{self.path}/{partition_dir}"
                for partition_dir in sorted(partition_dirs)
            )
        )
        return entries.filter(self.store.is_visible(F.col("load")))


class KeyedTable:
    """A `VersionedTable` hash-partitioned on the first of `key_cols`, so key lookups read only matching buckets."""

    def __init__(
        self, store: Store, name: str, schema: StructType | str, key_cols: Sequence[str]
    ) -> None:
        self.store, self.key = store, key_cols[0]
        ddl = schema if isinstance(schema, str) else schema.toDDL()
        self._table = VersionedTable(
            store, name, StructType.fromDDL(f"{ddl}, {BUCKET} STRING"), BUCKET, key_cols
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read().drop(BUCKET)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, skipping files outside their min/max range."""
        key = F.col(self.key)
        lookup = Lookup(
            keys_df.select(F.struct(key).alias("_wanted")).distinct(), ["_wanted"]
        )
        pruning_aggs = F.collect_set(BUCKET), F.min(key), F.max(key)
        buckets, min_key, max_key = (
            self._bucketed(lookup.rows.select("_wanted.*")).agg(*pruning_aggs).first()
        )
        in_range = self._table.read(buckets).filter(
            key.isNull() | key.between(min_key, max_key)
        )
        return lookup.join(
            in_range.withColumn("_wanted", F.struct(key)), "left_semi"
        ).drop("_wanted", BUCKET)

    def change(self, added: DataFrame, retired: DataFrame | None = None) -> None:
        """Assign rows to buckets and delegate to `VersionedTable.change`."""
        self._table.change(
            self._bucketed(added), None if retired is None else self._bucketed(retired)
        )

    def winners(
        self,
        updates: DataFrame,
        order_by: Sequence[str],
        recall: Sequence[str] = (),
        least: bool = False,
    ) -> DataFrame:
        """Return the `updates` (one per key) that are new or sort after the stored row by `order_by`.

        With `least`, an update must sort before the stored row instead. Each result has a ``replaced`` struct
        holding the stored row's key, `order_by` and `recall` columns, or null for a new key.
        """
        stored = self.rows_of(updates).select(
            self.key, F.struct(self.key, *order_by, *recall).alias("replaced")
        )
        incoming = F.struct(*order_by)
        existing = F.struct(*(f"replaced.{name}" for name in order_by))
        should_upsert = F.col("replaced").isNull() | (
            incoming < existing if least else incoming > existing
        )
        return materialize(updates.join(stored, self.key, "left").filter(should_upsert))

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            BUCKET, F.pmod(F.xxhash64(self.key), self.store.buckets).cast("string")
        )


def get_replaced_rows(upserts: DataFrame) -> DataFrame:
    """Return the stored rows replaced by `upserts`, the output of `KeyedTable.winners`."""
    return upserts.filter(F.col("replaced").isNotNull()).select("replaced.*")


class RunningTotals:
    """Sums grouped by `keys`, updated incrementally from signed deltas. A group exists while ``row_count > 0``."""

    def __init__(
        self, store: Store, name: str, template_df: DataFrame, keys: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._sums = [column for column in template_df.columns if column not in keys]
        self._types = dict(
            template_df.groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in self._sums))
            .dtypes
        )
        ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self._types.items()
        )
        self._table = KeyedTable(store, name, f"{ddl}, batch_id BIGINT", keys)

    def read(self) -> DataFrame:
        """Return the totals of all non-empty groups."""
        return self._table.read().drop("batch_id")

    @scratch_scope()
    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Within a load, add `deltas` to the totals, skipping groups last updated by this `batch_id`.

        `deltas` must have the same columns as the constructor's `template_df`.
        """
        sums = [F.sum(name).cast(self._types[name]).alias(name) for name in self._sums]
        deltas = materialize(deltas.groupBy(*self._keys).agg(*sums))
        totals = (
            self._table.rows_of(deltas)
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy(*self._keys)
            .agg(
                *sums,
                F.max("batch_id").alias("last_batch"),
                F.bool_or(F.isnull("batch_id")).alias("is_changed"),
            )
            .filter(F.col("is_changed") & ~F.col("last_batch").eqNullSafe(batch_id))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        self._table.change(
            totals.filter("row_count > 0"),
            retired=totals.filter("last_batch IS NOT NULL"),
        )

"""Read landed tables as streams and run streaming queries with the available-now trigger.

Each streaming job processes all available data in micro-batches and then stops. Progress is checkpointed under the
job's output directory, so a scheduler can run it at any frequency and restart it after a failure.
"""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from hearthline.runtime.filesystem import is_directory, require_path
from hearthline.runtime.limits import FILES_PER_BATCH
from hearthline.runtime.scratch import materialize, scratch_scope
from hearthline.sinks.versions import KeyedTable, Store


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader that limits the files per micro-batch and never skips old files."""
    # Copied files may retain an old modification time, and by default Spark ignores files more than a week old.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=FILES_PER_BATCH.of(spark), maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    require_path(spark, path, "table to stream")
    if not is_directory(spark, path):
        # Spark can stream a single file only when its path is a glob pattern.
        parent_dir, file_name = posixpath.split(path)
        path = f"{parent_dir}/{{{file_name}}}"
    return create_file_stream_reader(spark, schema).parquet(path)


def _run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def process_batches(
    stream: DataFrame, handler: Callable[[DataFrame, int], object], checkpoint: str
) -> None:
    """Call ``handler(batch, batch_id)`` for each new micro-batch. The last batch is replayed after a failure.

    Scratch tables are released at the end of each batch.
    """
    _run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(scratch_scope()(handler)),
        checkpoint,
    )


def append_to_table(stream: DataFrame, path: str) -> DataFrame:
    """Append the new rows to a Parquet table exactly once, and return the table."""
    _run_available_now(
        stream.writeStream.format("parquet").option("path", path), f"{path}.checkpoint"
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def upsert_aggregate(
    aggregate: DataFrame, keys: Sequence[str], root: str, name: str
) -> DataFrame:
    """Upsert a streaming aggregate into ``<root>/<name>`` by `keys`, and return the table.

    Each batch writes only the groups it updates. There is no watermark, so late rows are never dropped and all groups
    remain in state. This suits keys whose cardinality is bounded by the calendar rather than by the record count.
    """
    table = KeyedTable(
        Store(aggregate.sparkSession, root), name, aggregate.schema, keys
    )

    def upsert_batch(updates: DataFrame, _: int) -> None:
        updates = materialize(updates)
        with table.store.load():
            table.change(added=updates, retired=updates)

    process_batches(aggregate, upsert_batch, f"{root}/{name}.checkpoint")
    return table.read()

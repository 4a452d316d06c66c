"""Shared scratch storage that survives executor loss."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hearthline.errors import MissingInputError
from hearthline.runtime.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_tables_in_scope: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        active_dir = context.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
        if not checkpoint_dir:
            if not context.master.startswith("local"):
                raise MissingInputError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="hearthline-")
        if (
            not active_dir
            or posixpath.normpath(urlparse(checkpoint_dir).path) not in active_dir
        ):
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table in the checkpoint directory for reuse across multiple passes.

    Use this for tables that scale with the input, since each pass benefits from column pruning, and in iterative
    algorithms, since the optimizer sees the actual table size instead of an estimate that multiplies with every join.
    The table is deleted by `release`, when the enclosing `scratch_scope` exits, or when the application ends.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.deleteOnExit(hadoop_path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    _tables_in_scope.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`; they must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            filesystem, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            filesystem.delete(hadoop_path, True)
            filesystem.cancelDeleteOnExit(hadoop_path)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each action finishes, instead of when its plan is garbage-collected."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all tables materialized inside the block when it exits.

    Yields a function that retains a table by moving it to the enclosing scope.
    """
    tables: list[DataFrame] = []
    outer_tables = _tables_in_scope.get([])

    def retain(table: DataFrame) -> DataFrame:
        tables.remove(table)
        outer_tables.append(table)
        return table

    scope_token = _tables_in_scope.set(tables)
    try:
        yield retain
    finally:
        _tables_in_scope.reset(scope_token)
        release(*tables)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory, preserving partitioning and order.

    This is faster than `materialize` for small results.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()

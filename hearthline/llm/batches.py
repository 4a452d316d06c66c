"""Helpers for processing text in size-limited batches within a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are many times larger than the input text, so Spark's batches are split to about this many bytes.
SLICE_BYTES = 1 << 20

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split consecutive items into slices that exceed `target_size` by at most their last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(run_start_mask(slice_ids)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `texts` into slices of about `target_bytes`, keeping each text intact."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` in its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts(batch["text"], target_bytes)
    )


def apply_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    data_type: str,
    text: Column | str,
) -> Column:
    """Apply an Arrow UDF to a text column, treating nulls as empty strings.

    `make_transform` is called once per task and returns a function that maps a slice of texts to their output values.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            for chunk in slice_texts(texts):
                yield transform(texts[chunk].fill_null(""))

    _set_default_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, data_type)(text)


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a default batch size suited to rows that contain full texts."""
    _set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size unless the session already sets it.

    Spark's default 64 MB batches are buffered off-heap in both the JVM and the Python worker.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(2 * SLICE_BYTES))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first item and wherever any of `keys` differs from the previous item."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate every ``range(start, start + length)`` into a single array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def group_sorted_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Group rows already sorted by their first column, yielding one tuple per remaining column for each key."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    return (
        list(zip(*group, strict=True))[1:] for _, group in groupby(rows, itemgetter(0))
    )


def label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, given the edges ``left[i], right[i]``."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def to_record_batches(
    rows: Iterable[tuple[int, ...]], *col_names: str
) -> Iterator[pa.RecordBatch]:
    """Convert rows of integers to Arrow record batches with the given column names."""
    return (
        pa.record_batch(list(np.array(chunk, np.int64).T), col_names)
        for chunk in batched(rows, 10_000)
    )

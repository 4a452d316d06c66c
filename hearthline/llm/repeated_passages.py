"""Exact substring deduplication using run-length indexes.

A corpus-wide index would not fit on one machine, so the corpus is sharded by content: `segments` assigns identical
windows to the same anchor. A segment with a unique anchor cannot contain a duplicate, and one identical to an earlier
segment is a duplicate in full; both cases are resolved from hashes, without shuffling text. The remaining segments are
grouped into blocks without splitting any anchor. Each block gets a `RunLengthIndex`, whose matching statistics link
identical windows, and every occurrence after the first is marked for removal.

A skewed anchor, with too many segments for one block, is exploded into windows that are distributed across all tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthline.llm.batches import (
    slice_by_size,
    label_connected_components,
    map_texts,
    run_start_mask,
)
from hearthline.llm.expressions import bound
from hearthline.llm.run_length_index import RunLengthIndex
from hearthline.llm.segments import SEGMENT_SCHEMA, split_into_segments
from hearthline.operators.joins import lookup_join
from hearthline.operators.ranking import deduplicate_by_key
from hearthline.runtime.scratch import materialize, prompt_shuffle_cleanup, release

BLOCK_BYTES = 1 << 18

# Skew is estimated from a 1-in-N sample of distinct segments. This only selects the route; both routes are exact.
_SKEW_SAMPLING_FACTOR = 32


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 100, anchor_segments: int = 2048
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of `min_bytes` bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. They may overlap, but never cross document boundaries.
    Returns ``doc_id``, ``n_bytes``, ``removed`` (the merged ``start, end`` ranges) and ``kept`` (the remaining bytes,
    which may split a multi-byte character). `anchor_segments` is the segment count above which an anchor is treated as
    skewed and split; it never changes the result.

    Null text is treated as empty. Rows are deduplicated by ``doc_id``, keeping the text that sorts last. Rows with a
    null id cannot be ordered, so they are left intact and cause no removals elsewhere. Other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("passages must be at least 8 bytes long")
    rows = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
    )
    texts = deduplicate_by_key(rows.filter("doc_id IS NOT NULL"), "doc_id", ["text"])
    segments = materialize(
        map_texts(
            texts,
            lambda batches: split_into_segments(batches, min_bytes),
            SEGMENT_SCHEMA,
        )
    )
    with prompt_shuffle_cleanup(documents.sparkSession):
        candidates = materialize(_find_candidate_segments(segments, anchor_segments))
    release(segments)

    # All three joins with `texts` are in the same query, so they reuse a single shuffle of it.
    blocks = (
        _attach_segment_text(candidates.filter("route = 'index'"), texts)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    duplicate_ranges = (
        blocks.mapInArrow(
            lambda batches: _mark_blocks(batches, min_bytes),
            "doc_id long, start long, end long",
        )
        .union(
            _mark_windows(
                _attach_segment_text(candidates.filter("route = 'windows'"), texts),
                min_bytes,
            )
        )
        .union(
            candidates.filter("route = 'copy'").selectExpr(
                "doc_id", "start", "start + length"
            )
        )
    )
    with_ranges = texts.join(
        _merge_overlapping_ranges(duplicate_ranges).hint("merge"), "doc_id", "left"
    )
    with_ranges = with_ranges.unionByName(
        rows.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    removed = F.coalesce("removed", F.array())
    remainder = bound(F.col("text"), lambda text: _remove_ranges(text, removed)).alias(
        "kept"
    )
    return with_ranges.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        remainder,
    )


def _find_candidate_segments(segments: DataFrame, anchor_segments: int) -> DataFrame:
    """Return the segments that may contain duplicates, each with its processing ``route``: copy, index or windows."""
    first_occurrences = segments.filter("NOT is_copy")
    sampling_factor = min(_SKEW_SAMPLING_FACTOR, anchor_segments)
    skewed_anchors = (
        first_occurrences.filter(F.col("digest") % sampling_factor == 0)
        .groupBy("anchor")
        .agg(
            (F.count_distinct("digest") * sampling_factor > anchor_segments).alias(
                "crowded"
            )
        )
        .filter("crowded")
    )

    by_anchor = Window.partitionBy("group").orderBy("digest", "doc_id", "start")
    shares_anchor = F.lag("digest").over(by_anchor).isNotNull() | (
        F.col("digest") != _last("digest", by_anchor)
    )
    route = (
        F.when(F.lag("digest").over(by_anchor) == F.col("digest"), "copy")
        .when(F.col("crowded"), "windows")
        .when(shares_anchor, "index")
    )
    group_key = F.when(F.col("crowded"), F.xxhash64("anchor", "digest")).otherwise(
        F.col("anchor")
    )
    grouped = lookup_join(first_occurrences, skewed_anchors, ["anchor"]).withColumn(
        "group", group_key
    )
    routed = grouped.select(
        "doc_id",
        "start",
        "length",
        F.col("group").alias("anchor"),
        route.alias("route"),
    )
    duplicates = segments.filter("is_copy").select(
        "doc_id", "start", "length", "anchor", F.lit("copy")
    )
    return routed.filter("route IS NOT NULL").union(duplicates)


def _last(column: str, window_spec: WindowSpec) -> Column:
    return F.last(column).over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _attach_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's text from its document, returning ``doc_id, anchor, start, text``."""

    def extract_segments(text: Column) -> Column:
        def add_text(span: Column) -> Column:
            return span.withField(
                "text", F.substring(text, span["start"] + 1, span["length"])
            ).dropFields("length")

        return F.transform("wanted", add_text)

    doc_spans = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "length")).alias("wanted")
    )
    return texts.join(doc_spans.hint("merge"), "doc_id").select(
        "doc_id", F.inline(bound(F.col("text"), extract_segments))
    )


def _mark_blocks(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group anchor-sorted segments into blocks without splitting an anchor, and yield each block's duplicate ranges."""
    pending = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        anchor_starts = np.flatnonzero(run_start_mask(segments["anchor"].to_numpy()))
        anchor_bytes = np.add.reduceat(
            pc.binary_length(segments["text"]).to_numpy(), anchor_starts
        )
        *full_blocks, last_block = slice_by_size(anchor_bytes, BLOCK_BYTES)
        for block in full_blocks:
            yield _mark_block(
                segments[anchor_starts[block.start] : anchor_starts[block.stop]],
                min_bytes,
            )
        pending = [segments[anchor_starts[last_block.start] :]]
    yield from (_mark_block(segments, min_bytes) for segments in pending)


def _mark_block(segments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    lengths = pc.binary_length(segments["text"]).to_numpy().astype(np.int64)
    index = RunLengthIndex.build(b"".join(segments["text"].to_pylist()), lengths)
    statistics = index.matching_statistics()
    matching_pairs = np.hstack(
        [np.compress(length >= min_bytes, pair, axis=1) for *pair, length in statistics]
    )
    # Segments are in corpus order, so the smallest position among identical windows is the first occurrence.
    positions, edges = np.unique(matching_pairs, return_inverse=True)
    duplicates = positions[
        label_connected_components(len(positions), *edges.reshape(2, -1))
        != np.arange(len(positions))
    ]

    run_starts = np.flatnonzero(run_start_mask(duplicates - np.arange(len(duplicates))))
    run_positions = duplicates[run_starts]
    run_lengths = np.diff(run_starts, append=len(duplicates))
    segment_offsets = np.cumsum(lengths + 1) - (lengths + 1)
    segment_indices = np.searchsorted(segment_offsets, run_positions, side="right") - 1
    start = (
        segments["start"].to_numpy()[segment_indices]
        + run_positions
        - segment_offsets[segment_indices]
    )
    doc_id = segments["doc_id"].to_numpy()[segment_indices]
    return pa.record_batch(
        {"doc_id": doc_id, "start": start, "end": start + run_lengths + min_bytes - 1}
    )


def _mark_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate window ranges. An anti join on first-occurrence positions avoids a skewed join on content."""
    offsets = F.sequence(F.lit(0), F.length("text") - min_bytes)
    windows = segments.select("*", F.explode(offsets).alias("shift")).select(
        "doc_id",
        (F.col("start") + F.col("shift")).alias("start"),
        F.unhex(F.md5(F.substring("text", F.col("shift") + 1, min_bytes))).alias(
            "content"
        ),
    )
    earliest = (
        windows.groupBy("content")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .select("first.*")
    )
    duplicates = windows.select("doc_id", "start").join(
        earliest, ["doc_id", "start"], "left_anti"
    )
    return duplicates.withColumn("end", F.col("start") + min_bytes)


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    by_document = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_document.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = ranges.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_range_id = with_start_flag.withColumn(
        "range", F.count_if("opens").over(by_document)
    )
    merged = with_range_id.groupBy("doc_id", "range").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )


def _remove_ranges(text: Column, ranges: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), ranges["end"])
    ends = F.concat(ranges["start"], F.array(F.length(text)))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")

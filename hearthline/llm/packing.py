"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

The whole corpus is treated as one bin packing problem. Pieces are counted by length, `packing_plan` turns that
histogram into packing patterns, and the n-th piece of each length is joined to the n-th slot for that length. The size
of the collected and broadcast data depends only on the capacity.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.text import quoted
from hearthline.llm.batches import map_texts, split_batches
from hearthline.llm.encoders import TokenizerFile
from hearthline.llm.packing_plan import Pattern, plan_sequences
from hearthline.llm.tokens import encode_in_chunks
from hearthline.runtime.scratch import materialize, release

SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append `end_id`, and split the result only if it is longer than `capacity`.

    Returns ``doc_id, piece, start, length, ids``, with the ids encoded as little-endian uint32. Every piece after a
    document's first has exactly `capacity` tokens. Null or empty text produces only `end_id`. Every input row is
    encoded, even if its ``doc_id`` is null or duplicated; other columns are ignored.
    """
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "piece": pa.int32(),
            "start": pa.int64(),
            "length": pa.int64(),
            "ids": pa.binary(),
        }
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        end_token = np.array([end_id], np.uint32)
        for batch in split_batches(batches):
            pieces = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                ids = np.concatenate(
                    [*encode_in_chunks(encoder, text or ""), end_token], dtype="<u4"
                )
                for piece_index, end in enumerate(
                    range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                ):
                    start = max(end - capacity, 0)
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
            yield pa.record_batch(list(map(list, zip(*pieces, strict=True))), schema)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_texts(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, large_fraction: float = 0.3, max_groups: int = 512
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    `pieces` requires ``doc_id``, ``piece`` and a ``length`` from 1 to `capacity`; other columns are passed through.
    Pieces longer than ``large_fraction * capacity`` are rounded up to at most `max_groups` sizes for planning.
    Sequences are numbered from 0 and filled without gaps. Duplicate rows each get their own slot, and empty input
    produces no sequences.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    salt = F.hash("doc_id", "piece").alias("spread")
    staged = materialize(
        pieces.select(
            "length", salt, F.struct(*map(quoted, passthrough_cols)).alias("row")
        )
    )
    histogram = dict(
        staged.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    ranked = _rank_within_length(staged)
    release(staged)
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(
            plan_sequences(histogram, capacity, large_fraction, max_groups)
        )
    )
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are split across partitions to avoid skew."""
    partitioned = materialize(
        pieces.repartitionByRange("length", "spread").withColumn(
            "slice", F.spark_partition_id()
        )
    )
    # Range partitioning by length keeps the offsets table smaller than the number of lengths plus partitions.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy("length", "slice")
        .count()
        .select("length", "slice", rank_offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("spread", F.xxhash64("row"))
    )
    with_offsets = partitioned.join(F.broadcast(offsets), ["length", "slice"])
    return with_offsets.select(
        "length", "row", (F.col("before") + local_rank - 1).alias("rank")
    )


def _build_slot_table(patterns: Mapping[Pattern, int]) -> pa.Table:
    """Build one row per run of equal lengths in a pattern, mapping a range of piece ranks to sequences and offsets."""
    slots, next_rank, next_sequence = [], Counter(), 0
    for pattern, n_sequences in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            run_size = len(list(run))
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + run_size * n_sequences,
                    run_size,
                    next_sequence,
                    offset,
                )
            )
            next_rank[length] += run_size * n_sequences
            offset += run_size * length
        next_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T), SLOT_COLUMNS
    )

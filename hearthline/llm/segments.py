"""Content-defined segmentation in which identical byte windows always fall in segments with the same anchor.

A window's anchor is the minimum hash of its k-grams (its minimiser; Roberts et al., 2004), so it depends only on the
window's content. Adjacent windows usually share an anchor, and each such run of windows forms a segment. With 100-byte
windows, this gives about one segment per 35 windows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from hearthline.llm.batches import run_start_mask, split_batches

SEGMENT_SCHEMA = (
    "anchor long, digest long, doc_id long, start int, length int, is_copy boolean"
)

# Batch sizes for hashing the windows of a text and for detecting duplicate segments within a task.
_WINDOW_BATCH_SIZE = 1 << 16
_SEGMENT_BATCH_SIZE = 500_000

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def split_into_segments(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Split ``doc_id, text`` batches into segments, each with a ``digest`` of its bytes.

    Segments that duplicate an earlier one in the same task are merged into contiguous ranges flagged ``is_copy``. Each
    task therefore emits a passage roughly once, however often it repeats.
    """
    pending, n_pending = [], 0
    for batch in split_batches(batches):
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            for offset in range(0, len(text) - window_size + 1, _WINDOW_BATCH_SIZE):
                chunk = text[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1]
                pending.append(_segment_text(chunk, doc_id, offset, window_size))
                n_pending += pending[-1].shape[1]
                if n_pending >= _SEGMENT_BATCH_SIZE:
                    yield _merge_duplicate_segments(np.hstack(pending))
                    pending, n_pending = [], 0
    if pending:
        yield _merge_duplicate_segments(np.hstack(pending))


def _segment_text(
    text: bytes, doc_id: int, offset: int, window_size: int
) -> np.ndarray:
    """Return rows of anchors, digests, document ids, starts and ends. Hashed k-grams are at most half a window long."""
    hashes = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * np.uint64(
        _HASH_MULTIPLIER
    )
    kgram_size = 8
    while 4 * kgram_size <= window_size:
        hashes ^= hashes >> np.uint64(29)
        hashes = (
            hashes[:-kgram_size] * np.uint64(_HASH_MULTIPLIER) + hashes[kgram_size:]
        ) * np.uint64(_HASH_MULTIPLIER)
        kgram_size *= 2

    # Pack the position into the low bits so that a window's minimum also locates its leftmost minimum hash.
    minimisers = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_covered = 1
    kgrams_per_window = window_size - kgram_size + 1
    while step := min(n_covered, kgrams_per_window - n_covered):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        n_covered = n_covered + step

    starts = np.flatnonzero(run_start_mask(minimisers))
    ends = np.append(starts[1:], len(minimisers)) + window_size - 1
    contents = map(text.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(starts)
    ).view(np.int64)
    anchors = hashes[minimisers[starts].astype(np.uint32)].view(np.int64)
    return np.array(
        [anchors, digests, np.full(len(starts), doc_id), starts + offset, ends + offset]
    )


def _merge_duplicate_segments(segments: np.ndarray) -> pa.RecordBatch:
    anchor, digest, doc_id, start, end = segments[:, segments[2].argsort(kind="stable")]
    digest_order = digest.argsort()
    group_starts = np.flatnonzero(
        run_start_mask(digest[digest_order], anchor[digest_order])
    )
    is_copy = np.ones(len(digest), bool)
    is_copy[np.minimum.reduceat(digest_order, group_starts)] = False
    run_starts = np.flatnonzero(~is_copy | run_start_mask(is_copy, doc_id))
    run_ends = np.append(run_starts[1:], len(digest)) - 1
    return pa.record_batch(
        {
            "anchor": anchor[run_starts],
            "digest": digest[run_starts],
            "doc_id": doc_id[run_starts],
            "start": start[run_starts].astype(np.int32),
            "length": (end[run_ends] - start[run_starts]).astype(np.int32),
            "is_copy": is_copy[run_starts],
        }
    )

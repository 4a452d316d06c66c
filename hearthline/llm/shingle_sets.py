"""Word shingle sets, MinHash signatures, and pairwise similarities within a small group of documents."""

from collections.abc import Sequence

import numpy as np
import xxhash

from hearthline.llm.batches import run_start_mask

# Number of MinHash tokens per signature, and bytes per token.
TOKENS, TOKEN_BYTES = 128, 2

_SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(TOKENS)], np.uint32
)
_BATCH_SIZE = 2048


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct word shingles.

    Tokenization and lowercasing are ASCII-only. A text with fewer than `shingle_size` words forms a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    width = max(min(shingle_size, len(words)), 1)
    hashes = word_hashes[: len(words) - width + 1].copy()
    for offset in range(1, width):
        hashes = (
            hashes * _SHINGLE_HASH_MULTIPLIER
            + word_hashes[offset : offset + len(hashes)]
        )
    hashes.sort()
    return hashes[run_start_mask(hashes)]


def signature(shingles: np.ndarray) -> bytes:
    """Return the MinHash signature. Two sets match on each token with probability equal to their Jaccard similarity."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.full(TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _BATCH_SIZE):
        min_hashes = np.minimum(
            min_hashes,
            (_PERMUTATIONS * hashes[start : start + _BATCH_SIZE]).min(axis=1),
        )
    return min_hashes.astype("<u2").tobytes()


def count_signature_agreements(signatures: Sequence[bytes]) -> np.ndarray:
    """Return the number of matching tokens for each pair of signatures."""
    tokens = np.frombuffer(b"".join(signatures), "<u2").reshape(-1, TOKENS)
    if len(tokens) <= TOKENS // 2:
        return (tokens[:, None] == tokens).sum(axis=2)
    counts = np.zeros((len(tokens), len(tokens)), np.uint8)
    for token_column in tokens.T.copy():
        counts += (token_column[:, None] == token_column).view(np.uint8)
    return counts


def intersection_sizes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the number of shared shingles for each pair of sets. Only off-diagonal entries are meaningful."""
    shingles = np.concatenate(shingle_sets)
    order = shingles.argsort(kind="stable")
    set_ids = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[
        order
    ]
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    split_indices = np.flatnonzero(run_start_mask(columns // _BATCH_SIZE))[1:]
    for block_set_ids, block_columns in zip(
        np.split(set_ids, split_indices),
        np.split(columns % _BATCH_SIZE, split_indices),
        strict=True,
    ):
        incidence = np.zeros(
            (len(shingle_sets), block_columns.max(initial=0) + 1), np.float32
        )
        incidence[block_set_ids, block_columns] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes

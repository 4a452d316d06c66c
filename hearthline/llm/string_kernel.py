"""The subsequence string kernel (Lodhi et al., 2002), evaluated against a fixed list of landmark words.

Word similarity is based on shared character subsequences, which need not be contiguous. Each skipped character lowers
an occurrence's weight, so a word stays similar to the original after an insertion or deletion.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import prod

import numpy as np

from hearthline.llm.batches import concatenated_ranges, slice_by_size, run_start_mask

_CHARS_PER_BATCH = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each occurrence is packed into one integer sort key: word index, then subsequence hash, then gap count.
_HASH_BITS, _GAP_BITS = 44, 4


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of `length` characters with at most `most_gaps` gaps, each weighted by `decay`.

    Word boundary markers count as characters. The kernel is normalized to 1 for identical words and raised to `degree`.
    """

    length: int = 3
    most_gaps: int = 4
    decay: float = 0.7
    degree: int = 3

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse, L2-normalized feature vectors as arrays of word indices, subsequence hashes and weights."""
        code_points = np.frombuffer(
            "".join(f"^{word}$" for word in words).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        char_word_ids = np.repeat(
            np.arange(len(words)), [len(word) + 2 for word in words]
        )
        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.most_gaps), self.length - 1
        ):
            starts = np.flatnonzero(
                char_word_ids[: -offsets[-1]] == char_word_ids[offsets[-1] :]
            )
            hashes = code_points[starts] * _HASH_MULTIPLIER
            for offset in offsets:
                hashes = (hashes + code_points[starts + offset]) * _HASH_MULTIPLIER
            feature_keys = char_word_ids[starts] << _HASH_BITS | (
                hashes >> np.uint64(64 - _HASH_BITS)
            ).view(np.int64)
            occurrences.append(
                feature_keys << _GAP_BITS | offsets[-1] + 1 - self.length
            )
        sorted_occurrences = np.sort(np.concatenate(occurrences))
        is_run_start = run_start_mask(feature_keys := sorted_occurrences >> _GAP_BITS)
        gap_weights = self.decay ** np.arange(1 << _GAP_BITS)
        weights = np.bincount(
            np.cumsum(is_run_start) - 1,
            gap_weights[sorted_occurrences & (1 << _GAP_BITS) - 1],
        )
        word_ids = feature_keys[is_run_start] >> _HASH_BITS
        subsequences = feature_keys[is_run_start] & (1 << _HASH_BITS) - 1
        return (
            word_ids,
            subsequences,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """Landmark words for a Nystroem approximation of the kernel's feature space."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel) -> None:
        self.words, self.kernel = list(words), kernel
        landmark_ids, subsequences, weights = kernel.features(self.words)
        order = subsequences.argsort(kind="stable")
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        self._subsequences, self._counts = np.unique(subsequences, return_counts=True)
        self._first = np.cumsum(self._counts) - self._counts

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` (rows) and the landmarks (columns) in blocks of rows."""
        for batch in slice_by_size(
            np.array([len(word) + 2 for word in words], int), _CHARS_PER_BATCH
        ):
            word_ids, subsequences, weights = self.kernel.features(words[batch])
            positions = np.searchsorted(self._subsequences, subsequences) % len(
                self._subsequences
            )
            matches = np.flatnonzero(self._subsequences[positions] == subsequences)
            counts = self._counts[positions[matches]]
            postings = concatenated_ranges(self._first[positions[matches]], counts)
            entries = np.repeat(matches, counts)
            shape = batch.stop - batch.start, len(self.words)
            flat_indices = word_ids[entries] * shape[1] + self._landmark[postings]
            cosines = np.bincount(
                flat_indices, weights[entries] * self._weight[postings], prod(shape)
            )
            yield prod([cosines.astype(np.float32)] * self.kernel.degree).reshape(shape)

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps `similarities` to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.vstack(list(self.similarities(self.words)), dtype=float)
        )
        above_tolerance = eigenvalues > 1e-5
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

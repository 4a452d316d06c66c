"""Run-length index (r-index) over a collection of byte strings (Gagie, Navarro and Prezza, 2018).

The Burrows-Wheeler transform (BWT) of repetitive text consists of a few long single-symbol runs. The index stores a few
values per run, including the suffix array sample at the end of the run, but not the text or the full suffix array.

Positions are offsets into the concatenated strings. Each string is followed by a unique terminator, so matches never
cross string boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from hearthline.llm.batches import concatenated_ranges, run_start_mask


@dataclass(frozen=True)
class RunLengthIndex:
    """BWT runs, stored in sorted suffix (row) order.

    Prepending a run's symbol to its suffixes (the LF mapping) maps its rows to consecutive rows starting at
    `run_targets`. The suffix in the row before that target comes from the end of another run: `sample_above` is its
    position and `length_above` is the length of its longest common prefix (LCP) with the target's suffix.
    """

    run_rows: np.ndarray
    run_targets: np.ndarray
    sample_above: np.ndarray
    length_above: np.ndarray
    string_lengths: np.ndarray

    @classmethod
    def build(cls, data: bytes, string_lengths: np.ndarray) -> "RunLengthIndex":
        """Build an index of the strings concatenated in `data`, given their `string_lengths`."""
        n_strings = len(string_lengths)
        terminators = np.cumsum(string_lengths + 1) - 1
        symbols = np.empty(len(data) + n_strings, np.int32)
        symbols[terminators] = np.arange(n_strings)
        positions = concatenated_ranges(terminators - string_lengths, string_lengths)
        symbols[positions] = np.frombuffer(data, np.uint8).astype(np.int32) + n_strings

        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        run_rows = np.flatnonzero(run_start_mask(bwt))
        run_lengths = np.diff(run_rows, append=len(symbols))
        end_samples = (suffix_array[run_rows + run_lengths - 1] - 1) % len(symbols)

        symbol_order = bwt[run_rows].argsort(kind="stable")
        run_targets = np.empty_like(run_rows)
        sample_above = np.empty_like(run_rows)
        run_targets[symbol_order] = (
            np.cumsum(run_lengths[symbol_order]) - run_lengths[symbol_order]
        )
        sample_above[symbol_order] = np.roll(end_samples[symbol_order], 1)
        length_above = _common_prefix_lengths(
            symbols, suffix_array[run_targets], sample_above
        )
        return cls(run_rows, run_targets, sample_above, length_above, string_lengths)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``position, match, length`` for every byte, scanning all strings right to left in lockstep.

        The suffix at `position` shares a prefix of `length` bytes with the suffix at `match`, the longest match among
        the suffixes that sort before it. Within a run, both are preceded by the same symbol, so the match extends by
        one. At the start of a run, it resets to the stored sample.
        """
        rows = np.arange(len(self.string_lengths))
        remaining = self.string_lengths
        position = np.cumsum(remaining + 1) - 1
        match = np.roll(position, 1)
        length = np.zeros_like(position)
        while (active := remaining > 0).any():
            rows = rows[active]
            remaining = remaining[active] - 1
            position = position[active] - 1
            runs = np.searchsorted(self.run_rows, rows, side="right") - 1
            offset_in_run = rows - self.run_rows[runs]
            match = np.where(
                offset_in_run > 0, match[active] - 1, self.sample_above[runs]
            )
            length = np.where(
                offset_in_run > 0, length[active] + 1, self.length_above[runs]
            )
            rows = self.run_targets[runs] + offset_in_run
            yield position, match, length


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    suffix_array = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    tied_rows = suffix_array.copy()
    keys = symbols
    prefix_length = 1
    while len(tied_rows):
        order = keys.argsort()
        suffix_array[tied_rows] = positions = suffix_array[tied_rows[order]]
        is_group_start = run_start_mask(keys[order])
        rank[positions] = np.maximum.accumulate(tied_rows * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_rows = tied_rows[still_tied]
        positions = positions[still_tied]
        keys = rank[positions] << 32 | rank[positions + prefix_length]
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    matching = np.flatnonzero(left != right)
    length = 0
    while len(
        matching := matching[
            symbols[left[matching] + length] == symbols[right[matching] + length]
        ]
    ):
        length += 1
        lengths[matching] = length
    return lengths

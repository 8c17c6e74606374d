"""Recompression (Jez, 2015) of word sequences, which parses equal word windows into the same high-level symbols.

Each round collapses runs of the same symbol and merges every run of a *left* symbol with the run of a *right*
symbol that follows it. Symbols are split into left and right pseudorandomly, using a different hash bit each round.
Each merge gets a new symbol ID, consistent across all texts, that identifies its symbols, run lengths and order.

Only the symbols at the boundaries of a window can merge with symbols outside it. Trimming those in each round
gives the window's *interior*, which depends only on the window's words. Its *core* is the last interior that still
covers a third of the window, and its *signature* is the core surrounded by the trimmed boundary symbols. Since a
signature expands to the window's words, two windows are equal if and only if their signatures are equal.

Among the minimal spans of a core that cover a third of the window, the one with the smallest hash is the window's
*anchor*. Equal windows have equal anchors, and adjacent windows often share an anchor.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from terraloom.llm.batches import (
    offsets_to_group_ids,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from terraloom.llm.words import mix64

# On average, each round makes symbols a third longer and trims this many boundary symbols from an interior.
_GROWTH_FACTOR = 4 / 3
_BOUNDARY_SYMBOLS_PER_ROUND = 2.5
_CORE_FRACTION = 1 / 3


def estimate_rounds(window: int) -> int:
    """Estimate the rounds needed for a typical window to reach its core. Any round count finds the same repeats."""
    non_core_words = (1 - _CORE_FRACTION) * window
    return max(
        1,
        int(
            math.log(
                1 + non_core_words * (_GROWTH_FACTOR - 1) / _BOUNDARY_SYMBOLS_PER_ROUND,
                _GROWTH_FACTOR,
            )
        ),
    )


def _find_merge_boundaries(
    symbols: np.ndarray, round_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the next round's symbols within `symbols`, and the end of each one's first run."""
    run_offsets = np.append(run_starts(symbols), len(symbols))
    is_left = (
        mix64(symbols[run_offsets[:-1]].view(np.uint64)) & (1 << 63 - round_idx) != 0
    )
    is_boundary = np.ones(len(run_offsets), bool)
    is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
    first_runs = np.flatnonzero(is_boundary)
    return run_offsets[first_runs], run_offsets[first_runs[:-1] + 1]


class Interiors(NamedTuple):
    """Window indices, with the start and end offsets of their interiors in one level's symbols."""

    windows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class ParseHierarchy:
    """Symbol levels built from word IDs and each round's symbol sizes and merged symbol IDs."""

    def __init__(
        self, words: np.ndarray, rounds: Iterable[tuple[np.ndarray, np.ndarray]] = ()
    ):
        self.levels = [words]
        self._words_before = [np.arange(len(words) + 1)]
        self._borders: list[np.ndarray] = []
        for sizes, symbol_ids in rounds:
            offsets = sizes_to_offsets(sizes)
            symbols = self.levels[-1][offsets[:-1]]
            symbols[np.flatnonzero(sizes > 1)] = symbol_ids
            self.levels.append(symbols)
            self._borders.append(offsets)
            self._words_before.append(self._words_before[-1][offsets])

    def next_round(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each new symbol's child count and, for those with several children, two (symbol, length) runs."""
        symbols = self.levels[-1]
        offsets, splits = _find_merge_boundaries(symbols, len(self._borders))
        sizes = np.diff(offsets)
        merged = np.flatnonzero(sizes > 1)
        starts = offsets[merged]
        splits = splits[merged]
        ends = offsets[merged + 1]
        return sizes, np.column_stack(
            [symbols[starts], splits - starts, symbols[ends - 1], ends - splits]
        )

    def _interiors(self, starts: np.ndarray, window: int) -> Iterator[Interiors]:
        """Yield each level's interiors, omitting windows that reached their core at a lower level."""
        interiors = Interiors(np.arange(len(starts)), starts, starts + window)
        yield interiors
        for offsets, word_offsets in zip(self._borders, self._words_before[1:]):
            is_boundary = np.zeros(offsets[-1] + 1, np.intp)
            is_boundary[offsets] = 1
            boundary_counts = np.cumsum(is_boundary, out=is_boundary)
            starts = boundary_counts[interiors.starts]
            ends = boundary_counts[interiors.ends - 1] - 1
            active = np.flatnonzero(
                word_offsets[ends] - word_offsets[starts]
                >= math.ceil(window * _CORE_FRACTION)
            )
            interiors = Interiors(
                interiors.windows[active], starts[active], ends[active]
            )
            yield interiors

    def _least_stretches(
        self, level: int, starts: np.ndarray, ends: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return the smallest hash among the minimal symbol spans covering `n_words` in each [start, end) range."""
        symbol_hashes = mix64(self.levels[level].view(np.uint64))
        word_offsets = self._words_before[level]
        pair_sums = np.cumsum(mix64(3 * np.roll(symbol_hashes, 1) + symbol_hashes))
        symbol_idx = offsets_to_group_ids(word_offsets)
        hashes = (
            symbol_hashes
            - pair_sums
            + pair_sums[symbol_idx.take(word_offsets[:-1] + (n_words - 1), mode="clip")]
        )
        spans = np.column_stack([starts, symbol_idx[word_offsets[ends] - n_words] + 1])
        return np.minimum.reduceat(np.pad(hashes, (0, 1)), spans.ravel())[::2]

    def anchors(self, starts: np.ndarray, window: int) -> np.ndarray:
        """Return the anchor hash of the `window`-word window at each of `starts`, which must be ascending."""
        hashes = np.empty(len(starts), np.uint64)
        is_pending = np.ones(len(starts), bool)
        for level, interiors in reversed(
            list(enumerate(self._interiors(starts, window)))
        ):
            if len(cores := np.flatnonzero(is_pending[interiors.windows])):
                windows, lows, highs = (values[cores] for values in interiors)
                hashes[windows] = self._least_stretches(
                    level, lows, highs, math.ceil(window * _CORE_FRACTION)
                )
                is_pending[windows] = False
        return hashes

    def signatures(
        self, starts: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of the windows at `starts` as a flat symbol array and per-window offsets."""
        # A signature has two spans per level: one ascending to its core and one descending from it.
        lows, highs = np.zeros((2, len(starts), 2 * len(self.levels)), np.intp)
        interiors_by_level = list(self._interiors(starts, window))
        for level, interiors in enumerate(interiors_by_level):
            lows[interiors.windows, level], highs[interiors.windows, level] = (
                interiors.starts,
                interiors.ends,
            )
        for level, (offsets, parents) in enumerate(
            zip(self._borders, interiors_by_level[1:])
        ):
            lows[parents.windows, -1 - level] = offsets[parents.ends]
            highs[parents.windows, -1 - level] = highs[parents.windows, level]
            highs[parents.windows, level] = offsets[parents.starts]
        level_starts = sizes_to_offsets([len(symbols) for symbols in self.levels])[:-1]
        sizes = highs - lows
        indices = concat_ranges(
            (lows + np.append(level_starts, level_starts[::-1])).ravel(), sizes.ravel()
        )
        return np.concatenate(self.levels)[indices], sizes_to_offsets(sizes.sum(axis=1))

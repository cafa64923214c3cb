"""Run-length Burrows-Wheeler transform (BWT) index over a size-limited shard of passages.

Implements the r-index of Gagie, Navarro and Prezza (2020): the BWT is run-length encoded, and the
suffix array is sampled only at run boundaries. The index size scales with the amount of distinct
text, not the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

from joulecast.llm.text_arrays import sizes_to_offsets

# Three positions fit in one 64-bit sort key.
_POSITION_BITS = 21
MAX_INDEX_BYTES = 1 << _POSITION_BITS
_POSITION_MASK = MAX_INDEX_BYTES - 1
# Each separator encodes its passage index in octal, using bytes 0xF8-0xFF as digits.
# These bytes never occur in UTF-8, so matches cannot cross passage boundaries.
SEPARATOR_BYTES = 7
_ZERO_DIGIT = 0xF8
# Suffixes that are still tied at this prefix length are mostly true duplicates.
_SKIP_AHEAD_DEPTH = 20


class Matches(NamedTuple):
    """Text positions with their suffix array rows, preceding rows' positions and LCP lengths."""

    position: np.ndarray
    row: np.ndarray
    partner: np.ndarray
    length: np.ndarray


def _uint64_windows(text: np.ndarray) -> np.ndarray:
    """Return the little-endian 8-byte word at each position of the cyclic text, repeated twice."""
    repeated = np.resize(text, 2 * len(text) + 8)
    return np.ndarray(2 * len(text), "<u8", repeated, strides=(1,))


def _find_next_branch_points(
    rank: np.ndarray, tied: np.ndarray, tied_ranks: np.ndarray, depth: int
) -> np.ndarray:
    """For each tied position, find the next one whose tie group diverges within ``2 * depth`` bytes.

    Tied suffixes are identical up to that point, so a long duplicate is sorted in one iteration.
    """
    next_ranks = rank.take(tied + depth, mode="wrap")
    group_diverges = np.zeros(len(rank), bool)
    group_diverges[
        tied_ranks[1:][
            (tied_ranks[1:] == tied_ranks[:-1]) & (next_ranks[1:] != next_ranks[:-1])
        ]
    ] = True
    branch_points = np.flatnonzero(group_diverges.take(rank)).astype(np.int32)
    if not len(branch_points):
        return tied
    segment_lengths = np.diff(branch_points, prepend=-1, append=len(rank) - 1)
    return np.repeat(np.append(branch_points, branch_points[0]), segment_lengths).take(
        tied
    )


def build_cyclic_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a cyclic text by prefix doubling, re-sorting only tied suffixes."""
    size, depth = len(text), 5
    rank, suffix_array = np.empty((2, size), np.int32)
    rows, tied = np.arange(size, dtype=np.int32), np.arange(size)
    keys = (_uint64_windows(text)[:size].byteswap() >> np.uint64(64 - 8 * depth)).view(
        np.int64
    )
    while len(tied):
        keys <<= _POSITION_BITS
        keys |= tied
        keys.sort()
        np.bitwise_and(keys, _POSITION_MASK, out=tied)
        keys >>= _POSITION_BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[tied] = tied_ranks = np.maximum.accumulate(rows * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, tied, tied_ranks = (
            array.take(still_tied) for array in (rows, tied, tied_ranks)
        )
        lookahead = (
            _find_next_branch_points(rank, tied, tied_ranks, depth)
            if depth == _SKIP_AHEAD_DEPTH
            else tied
        ) + depth
        keys = np.left_shift(
            tied_ranks, _POSITION_BITS, out=keys[: len(tied)], dtype=np.int64
        )
        keys |= rank.take(lookahead, mode="wrap")
        depth *= 2
    suffix_array[rank] = np.arange(size, dtype=np.int32)
    return suffix_array


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes for each pair of distinct positions."""
    words, one = _uint64_windows(text), np.uint64(1)
    lengths = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    while len(active_pairs):
        diff_bits = words[left] ^ words[right]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - one)) >> 3
        lengths[active_pairs] += matched_bytes
        full_matches = np.flatnonzero(matched_bytes == 8)
        active_pairs = active_pairs[full_matches]
        left = left[full_matches] + 8
        right = right[full_matches] + 8
    return lengths


class _RankBitVector:
    """Bit vector with constant-time rank queries (the number of set bits up to a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(-len(bits) % 64, bool))
        self._words = np.packbits(padded).view(">u8").astype(np.uint64)
        self._before = sizes_to_offsets(np.bitwise_count(self._words)) - 1

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's bit and the zero-based rank of the last set bit at or before it."""
        word_idx = positions >> 6
        prefix_bits = self._words[word_idx] >> (~positions & 63).view(np.uint64)
        return (prefix_bits & 1).astype(bool), self._before[
            word_idx
        ] + np.bitwise_count(prefix_bits)


class RunLengthIndex:
    """BWT runs and run-boundary suffix array samples for passages, which are slices of valid UTF-8.

    Neither the text nor the full suffix array is stored. ``starts`` holds each passage's offset in
    the concatenated text.
    """

    def __init__(self, passages: Sequence[bytes]):
        self._sizes = np.array([len(passage) for passage in passages])
        self.starts = sizes_to_offsets(self._sizes + SEPARATOR_BYTES)[:-1]
        separator = bytearray(SEPARATOR_BYTES)
        text = np.frombuffer(separator.join(passages) + separator, np.uint8)
        if len(text) > MAX_INDEX_BYTES:
            raise ValueError(f"An index holds at most {MAX_INDEX_BYTES} bytes.")
        ends = self.starts + self._sizes
        digit_idx = np.arange(SEPARATOR_BYTES)
        passage_ids = np.arange(len(passages))[:, None]
        text[ends[:, None] + digit_idx] = _ZERO_DIGIT + (
            passage_ids >> 3 * digit_idx & 7
        )

        suffix_array = build_cyclic_suffix_array(text)
        self._sample_runs(text, suffix_array)
        # Separators sort after all text bytes, so the passage ends are among the last rows.
        n_text_rows = self._sizes.sum()
        rows = n_text_rows + np.flatnonzero(
            np.isin(suffix_array[n_text_rows:], ends, kind="table")
        )
        self._end_rows = rows[np.argsort(suffix_array[rows])]
        self._end_partners = suffix_array[self._end_rows - 1]

    def _sample_runs(self, text: np.ndarray, suffix_array: np.ndarray) -> None:
        prev_positions = np.where(suffix_array, suffix_array, len(text)) - 1
        bwt = text.take(prev_positions)
        is_run_head = np.append(True, bwt[1:] != bwt[:-1])
        run_heads = np.flatnonzero(is_run_head)
        run_lengths = np.diff(run_heads, append=len(text))
        first_samples = prev_positions[run_heads]
        last_samples = prev_positions[run_heads + run_lengths - 1]

        # LF mapping (one step back in the text) maps the runs, sorted by byte, to consecutive rows.
        run_order = np.argsort(bwt[run_heads], kind="stable")
        self._heads = _RankBitVector(is_run_head)
        self._runs = np.empty((len(run_heads), 3), np.int32)
        lf_offsets, predecessors, lcp_lengths = self._runs.T
        lf_offsets[run_order] = (
            sizes_to_offsets(run_lengths[run_order])[:-1] - run_heads[run_order]
        )
        predecessors[run_order] = np.roll(last_samples[run_order], 1)
        lcp_lengths[:] = _common_prefix_lengths(text, first_samples, predecessors)

    @property
    def n_runs(self) -> int:
        """The number of BWT runs, which determines the index size."""
        return len(self._runs)

    def matching_statistics(self) -> Iterator[Matches]:
        """Yield matches while traversing all passages backwards, one byte per passage per step.

        Each position is matched with its predecessor in suffix order (``partner``). Within a run
        the match extends by one byte; at a run head it restarts from the previous run's end sample.
        A position's longest match overall is with either its predecessor or its successor.
        """
        longest_first = np.argsort(-self._sizes)
        ends = (self.starts + self._sizes)[longest_first].astype(np.int32)
        row = self._end_rows[longest_first]
        predecessor = self._end_partners[longest_first]
        length = np.zeros_like(predecessor)
        active_counts = len(ends) - np.cumsum(np.bincount(self._sizes))[:-1]
        for step, n_active in enumerate(active_counts.tolist(), 1):
            is_run_head, run_idx = self._heads.probe(row[:n_active])
            lf_offset, sample, lcp_length = self._runs.take(run_idx, axis=0).T
            predecessor = np.where(is_run_head, sample, predecessor[:n_active] - 1)
            length = np.where(
                is_run_head, np.minimum(lcp_length, step), length[:n_active] + 1
            )
            row = row[:n_active] + lf_offset
            yield Matches(ends[:n_active] - step, row, predecessor, length)

    def later_occurrences(
        self, corpus_offsets: np.ndarray, min_length: int
    ) -> np.ndarray:
        """Return the sorted corpus offsets of ``min_length``-byte substrings that also occur earlier.

        ``corpus_offsets`` gives the offset of each passage's first byte in the corpus.
        """
        steps = list(islice(self.matching_statistics(), min_length - 1, None))
        if not steps:
            return np.empty(0, np.int64)
        position, row, predecessor, length = map(np.concatenate, zip(*steps))
        packed_matches = (
            row << _POSITION_BITS | position
        ) << _POSITION_BITS | predecessor
        sorted_matches = np.sort(packed_matches[length >= min_length])

        # Long matches in consecutive rows form a group containing all occurrences of one substring.
        rows = sorted_matches >> 2 * _POSITION_BITS
        shifts = np.repeat(corpus_offsets - self.starts, self._sizes + SEPARATOR_BYTES)
        position_pair = (
            sorted_matches >> _POSITION_BITS & _POSITION_MASK,
            sorted_matches & _POSITION_MASK,
        )
        offsets, predecessor_offsets = (
            positions + shifts.take(positions) for positions in position_pair
        )
        is_group_start = np.diff(rows, prepend=-2) > 1
        min_offsets = np.minimum.reduceat(
            np.minimum(offsets, predecessor_offsets), np.flatnonzero(is_group_start)
        )
        head_offsets = predecessor_offsets[is_group_start]
        duplicates = [
            head_offsets[head_offsets > min_offsets],
            offsets[offsets > min_offsets[np.cumsum(is_group_start) - 1]],
        ]
        return np.sort(np.concatenate(duplicates))

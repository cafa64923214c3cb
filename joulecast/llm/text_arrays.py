"""NumPy views of Arrow text batches, and vectorized hashing of words and sliding windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multiplier must be odd to have an inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# Code point range containing combining marks and the vowel signs of Indic and Semitic scripts.
_MARK_CODE_POINTS = range(0x0300, 0x2000)


def iter_text_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about ``batch_bytes``, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    batch_ids = (np.cumsum(sizes) - sizes) // batch_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_lower_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all texts, one per input character, and the text offsets."""
    concatenated = str(to_flat_bytes(pc.utf8_lower(texts))[0], "utf-8")
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def is_letter(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are Unicode letters."""
    return np.strings.isalpha(code_points.view("<U1"))


def is_mark(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that may be part of a word without being letters."""
    return (code_points >= _MARK_CODE_POINTS.start) & (
        code_points < _MARK_CODE_POINTS.stop
    )


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at text boundaries."""
    is_boundary = np.zeros(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    true_runs = np.flatnonzero(mask[boundaries[:-1]])
    return boundaries[true_runs], boundaries[true_runs + 1]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``, which must span the whole array."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(_HASH_BASE)
    return hashes


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of a matrix of positive integers."""
    return _mix_hashes(
        rows.astype(np.uint64) @ _compute_powers(_HASH_BASE, rows.shape[1])
    )


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(_compute_powers(_HASH_BASE, len(values)) * values, out=self._sums[1:])
        self._unshift = _compute_powers(_HASH_BASE_INVERSE, len(values) + 1)

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end."""
        return _mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` values."""
        return self.spans(slice(-width), slice(width, None))


class HashLookup:
    """Lookup table from 64-bit hashes to numeric values, backed by a sorted array.

    A prefilter on the leading bits rejects most missing hashes before the binary search.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray | float = 1.0):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.values = np.broadcast_to(values, len(order))[order]
        prefix_bits = len(hashes).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._in_use = np.zeros(1 << prefix_bits, bool)
        self._in_use[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching input hashes and their positions in the table."""
        candidate_indices = np.flatnonzero(
            self._in_use[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.searchsorted(self.hashes[:-1], hashes[candidate_indices])
        is_match = self.hashes[positions] == hashes[candidate_indices]
        return candidate_indices[is_match], positions[is_match]

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if the hash is missing."""
        matched_indices, positions = self.find(hashes)
        values = np.full(len(hashes), default, np.float64)
        values[matched_indices] = self.values[positions]
        return values

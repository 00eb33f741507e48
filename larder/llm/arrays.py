"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every segment."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the ``offsets`` of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` at ``bounds`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose ``sizes`` sum to roughly ``target_size`` each."""
    return pairwise(run_offsets(offsets(sizes)[:-1] // target_size).tolist())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of roughly ``target_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, target_bytes
        ):
            yield batch.slice(start, stop - start)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word and the word count of each text."""
    tokens = pc.ascii_split_whitespace(texts)
    dict_encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    indices = dict_encoded.indices.to_numpy()
    is_word = (pc.binary_length(dict_encoded.dictionary).to_numpy() > 0)[indices]
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            dict_encoded.dictionary.to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
    return hashes[indices[is_word]], np.diff(
        offsets(is_word)[tokens.offsets.to_numpy()]
    )


class RabinKarp:
    """Polynomial hashing modulo 2**64 of arbitrary subarrays, each computed from two prefix sums."""

    def __init__(self, values: np.ndarray):
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _BASE, np.uint64)),
            out=self._prefix[1:],
        )
        self._shift_back = np.cumprod(np.full(len(values), _INVERSE_BASE, np.uint64))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a signed 64-bit hash per subarray. Equal subarrays have equal hashes regardless of position."""
        hashes = (
            self._prefix[starts + lengths] - self._prefix[starts]
        ) * self._shift_back[starts]
        return hashes.view(np.int64)

"""Small NumPy and Arrow idioms for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator: its increment and the two multipliers of its finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# At index n, the mask that keeps the first n bytes of a little-endian word.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Slices that hold `max_bytes` of a column and one row more at most, so working arrays stay small."""
    for batch in batches:
        starts = offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for first, end in pairwise(
            [*np.flatnonzero(run_start_mask(starts // max_bytes)), batch.num_rows]
        ):
            yield batch.slice(first, end - first)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def get_lengths(items: list) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers of `range(start, start + size)`, for one pair after the other."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for each value that opens a run of equal ones."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as a column of lists."""
    return pa.ListArray.from_arrays(offsets(sizes).astype(np.int32), values)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """The eight bytes from each position on, as one number, without a copy."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice. The data must go on for seven bytes after the last one."""
    loads = sliding_uint64_view(data)
    hashes = mix(loads[starts] & BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.astype(
        np.uint64
    )
    if len(long := np.flatnonzero(lengths > 8)):
        further = (lengths[long] - 1) // 8
        owner = np.repeat(long, further)
        skip = concat_ranges(1, further) * 8
        pieces = (
            loads[starts[owner] + skip]
            & BYTE_MASKS[np.minimum(lengths[owner] - skip, 8)]
        )
        hashes[long] += np.add.reduceat(
            mix(pieces + skip.astype(np.uint64) * GOLDEN_RATIO_64),
            offsets(further)[:-1],
        )
    return hashes


class KeyIndex:
    """Finds many 64-bit values among few sorted keys. A table of flags rules out most without a search."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._shift = 64 - min(24, len(keys).bit_length() + 7)
        self._flags = np.zeros(1 << 64 - self._shift, bool)
        self._flags[self._slots(keys)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the values that are keys, and the number of the key that each one is."""
        at = np.flatnonzero(self._flags[self._slots(values)])
        numbers = np.minimum(np.searchsorted(self.keys, values[at]), len(self.keys) - 1)
        found = self.keys[numbers] == values[at]
        return at[found], numbers[found]

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values * GOLDEN_RATIO_64 >> self._shift).view(np.int64)

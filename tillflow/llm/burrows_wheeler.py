"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). It computes longest common prefix (LCP) lengths and skips settled
blocks, as proposed by Egidi and Manzini (2017). Each symbol is a byte value plus 1; 0 is the string
terminator and never matches.
"""

from dataclasses import dataclass

import numpy as np

from tillflow.llm.arrays import run_start_mask, get_lengths, offsets

SYMBOL_DTYPE = np.dtype("<u2")


def transform(strings: list[bytes]) -> np.ndarray:
    """Return the BWT: the symbol preceding each sorted suffix. Row `i` is the empty suffix of string `i`."""
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(SYMBOL_DTYPE) + 1
    text[offsets(get_lengths(strings) + 1)[1:] - 1] = 0
    bwt = np.empty_like(text)
    bwt[_compute_suffix_ranks(text)] = np.roll(text, 1)
    return bwt


@dataclass(frozen=True)
class MergedTransforms:
    """Several BWTs merged into one suffix order, with rows numbered consecutively across the inputs."""

    # Input row at each position of the merged order.
    interleave: np.ndarray
    # LCP array: prefix bytes each suffix shares with its predecessor, capped at the merge depth.
    common: np.ndarray
    # LF mapping: for each row, the row of the suffix that starts one byte earlier.
    longer: np.ndarray
    # Rows of the empty suffixes, one per string.
    ends: np.ndarray

    def suffix_array(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the suffix array, with string `i` at offset `starts[i]`. Traverses all strings in lockstep."""
        order = np.argsort(-lengths)
        rows = self.ends[order]
        ends = (starts + lengths)[order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max() + 1), side="right"
        )
        positions = np.empty(len(self.longer), np.int64)
        for suffix_length, count in enumerate(active_counts.tolist()):
            rows = rows[:count]
            positions[rows] = ends[:count] - suffix_length
            rows = self.longer[rows]
        return positions[self.interleave]


def merge(transforms: list[np.ndarray], depth: int) -> MergedTransforms:
    """Interleave the transforms so that their suffixes are sorted by the first `depth` bytes.

    Suffixes are never compared directly. Each pass buckets the rows by their preceding symbol, which extends
    the sorted prefix by one byte for the suffixes that start one byte earlier. Only a newly split block can
    split another, so each pass visits only those blocks. The pass that separates two adjacent suffixes gives
    their LCP length.
    """
    bwt = _downcast_symbols(np.concatenate(transforms))
    positions = np.arange(len(bwt))
    bounds = offsets(get_lengths(transforms))
    lf_map = np.empty(len(positions), np.int32)
    first_column = np.empty_like(bwt)
    for span in map(slice, bounds, bounds[1:]):
        inverse_lf = np.argsort(bwt[span], kind="stable")
        lf_map[span][inverse_lf], first_column[span] = positions[span], bwt[span].take(
            inverse_lf
        )

    rows = np.argsort(first_column, kind="stable")
    is_block_start = run_start_mask(sorted_symbols := first_column.take(rows)) | (
        sorted_symbols == 0
    )
    lcp = np.where(is_block_start, 0, depth).astype(np.int32)
    # A block's ID is its start position.
    block_by_row = np.empty_like(lf_map)
    block_by_row[rows] = block_ids = _block_starts(
        is_block_start, positions.astype(np.int32)
    )
    for prefix_length in range(1, depth):
        symbols = bwt.take(rows)
        order = np.argsort(symbols, kind="stable")[
            len(rows) - np.count_nonzero(symbols) :
        ]
        rows = lf_map.take(rows.take(order)).astype(np.intp)
        parent_ids = block_by_row.take(rows)
        is_parent_start = run_start_mask(parent_ids)
        boundaries = np.flatnonzero(
            run_start_mask(block_ids.take(order)) | is_parent_start
        )
        is_new = ~is_parent_start.take(boundaries)
        if not is_new.any():
            break
        # Only sub-blocks whose parent block has split stay active for the next pass.
        subblocks = np.flatnonzero(is_new | np.append(is_new[1:], False))
        first_idx = boundaries.take(subblocks)
        is_new = is_new.take(subblocks)
        sizes = np.append(boundaries, len(rows)).take(subblocks + 1) - first_idx
        starts = (
            parent_ids.take(first_idx) + first_idx - _block_starts(~is_new, first_idx)
        ).astype(np.int32)
        lcp[starts.compress(is_new)] = prefix_length
        subblock_ids = _expand_run_ids(sizes)
        rows = rows.take(
            positions[: len(subblock_ids)]
            + (first_idx - offsets(sizes)[:-1]).take(subblock_ids)
        )
        block_by_row[rows] = block_ids = starts.take(subblock_ids)
    return MergedTransforms(
        _argsort_with_run_starts(block_by_row.astype(np.int64))[0],
        lcp,
        lf_map,
        np.flatnonzero(first_column == 0),
    )


def _compute_suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank suffixes by prefix doubling, skipping those whose rank is already unique."""
    symbol_bits = int(text.max()).bit_length() or 1
    prefix_length = (63 - len(text).bit_length()) // symbol_bits
    keys = np.zeros(len(text), np.int64)
    in_string = np.ones(len(text), bool)
    for offset in range(prefix_length):
        symbols = np.roll(text, -offset) * in_string
        keys = keys << symbol_bits | symbols
        in_string = symbols != 0
    pending, is_block_start = _argsort_with_run_starts(keys)
    is_block_start |= ~in_string.take(pending)

    positions = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    while len(pending):
        ranks[pending] = block_ids = _block_starts(is_block_start, positions)
        tied = np.flatnonzero(~(is_block_start & np.append(is_block_start[1:], True)))
        pending = pending.take(tied)
        positions = positions.take(tied)
        order, is_block_start = _argsort_with_run_starts(
            block_ids.take(tied) * len(text) + ranks.take(pending + prefix_length)
        )
        pending = pending.take(order)
        prefix_length = 2 * prefix_length
    return ranks


def _argsort_with_run_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of `keys` and a mask of where each run of equal sorted keys starts."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> 63 - index_bits:
        order = np.argsort(keys, kind="stable")
        return order, run_start_mask(keys.take(order))
    # Sorting keys with their indices packed into the low bits is several times faster than `argsort`.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (1 << index_bits) - 1, run_start_mask(packed >> index_bits)


def _downcast_symbols(symbols: np.ndarray) -> np.ndarray:
    """Downcast to the smallest dtype. Valid UTF-8 symbols fit in a byte, so radix sort needs only one pass."""
    return symbols.astype(np.min_scalar_type(symbols.max()))


def _expand_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given consecutive run sizes. Runs must be non-empty."""
    bounds = offsets(sizes)
    increments = np.zeros(bounds[-1], np.intp)
    increments[bounds[1:-1]] = 1
    return increments.cumsum(out=increments)


def _block_starts(is_block_start: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(positions * is_block_start)

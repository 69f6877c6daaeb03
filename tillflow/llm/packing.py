"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import as_bytes, split_batches_by_size, offsets, concat_ranges
from tillflow.llm.frames import deduplicate_by_id, select_texts
from tillflow.llm.tokens import broadcast_encoder
from tillflow.sources.scratch import materialize

_ID_BYTES = 4


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of `capacity` tokens plus a remainder.

    Returns one row per piece with `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian uint32).
    An empty or null text yields a single piece containing `end_id`. Rows with a null id are dropped, and
    rows sharing an id are deduplicated by keeping the greatest text.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, max_bytes=1 << 21):
            ids, token_counts = get_encoder().encode(as_bytes(batch["text"]))
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            piece_counts = token_counts // capacity + 1
            starts = concat_ranges(0, piece_counts) * capacity
            doc_tokens = np.repeat(token_counts + 1, piece_counts)
            lengths = np.minimum(doc_tokens - starts, capacity)
            buffers = [
                None,
                pa.py_buffer((offsets(lengths) * _ID_BYTES).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return deduplicate_by_id(select_texts(docs)).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pool_pieces: int = 4096
) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within that sequence.

    Pieces are hash-partitioned into pools of about `pool_pieces`, so every pool reflects the corpus's length
    distribution, and each pool is packed independently. Ties on length are broken by ascending id and start,
    so the result does not depend on input order or partitioning. Other columns are passed through.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_pools = pieces.count() // pool_pieces + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bin_ids, positions = np.array(
            pack_best_fit(pool["length"].to_pylist(), capacity)
        ).T
        seq_ids = bin_ids * num_pools + pool["pool"][0].as_py()
        return pa.table(
            {
                "doc_id": pool["doc_id"],
                "start": pool["start"],
                "sequence_id": seq_ids,
                "offset": positions,
            }
        )

    pooled = pieces.select(
        "doc_id",
        "start",
        "length",
        F.pmod(F.xxhash64("doc_id", "start"), num_pools).alias("pool"),
    )
    packed = pooled.groupBy("pool").applyInArrow(
        pack_pool, "doc_id long, start long, sequence_id long, offset long"
    )
    return pieces.join(packed.hint("shuffle_hash"), ["doc_id", "start"])


def assemble_sequences(
    packed: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's `sequence_id`, `n_tokens`, padded `ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, capacity * _ID_BYTES, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Place each item, in order, in the fullest bin that fits it and return the (bin id, offset) pairs."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"pieces must hold 1 to {capacity} ids")
    open_bins = _CapacitySegmentTree(capacity)
    num_bins = 0
    placements = []
    for length in lengths:
        bin_id, remaining = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        placements.append((bin_id, capacity - remaining))
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return placements


class _CapacitySegmentTree:
    """Segment tree with one leaf per remaining capacity; each node stores the maximum available in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def add(self, bin_id: int, remaining: int) -> None:
        self._by_room.setdefault(remaining, []).append(bin_id)
        self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits `length` and return (bin id, remaining capacity), or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._by_room[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        tree = self._most_room
        tree[node] = remaining if self._by_room[remaining] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

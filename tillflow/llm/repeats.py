"""Exact substring deduplication using suffix arrays merged from per-shard Burrows-Wheeler transforms (BWTs).

1. `anchors` extracts candidate passages and assigns all occurrences of a window to the same bucket.
2. Identical passages are deduplicated. A bucket that is still too large for one task, for example because of
   many near duplicates, is repartitioned with longer anchors and smaller regions.
3. Buckets are hashed into shard groups (the `lot` column), and each group is split into shards. One Spark stage
   builds the BWT of every shard, and the next merges each group's BWTs by interleave refinement.
4. In the merged order, suffixes that share a window form an interval. Its earliest suffix is the first
   occurrence of that window. Every other window of a passage is a duplicate.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.anchors import AnchorPartitioning, find_candidate_passages
from tillflow.llm.arrays import (
    as_bytes,
    split_batches_by_size,
    get_lengths,
    offsets,
    concat_ranges,
    find_true_runs,
)
from tillflow.llm.burrows_wheeler import SYMBOL_DTYPE, merge, transform
from tillflow.llm.frames import (
    salted_join,
    deduplicate_by_id,
    array_or_empty,
    select_texts,
)
from tillflow.sources.scratch import Steps, materialize

# Windows per chunk; long documents are processed in overlapping chunks.
_CHUNK_SIZE = 1 << 14

_SHARD_GROUP_BYTES = 1 << 18
_SHARDS_PER_GROUP = 4

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, max_bucket_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs earlier in the corpus.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal removed `spans` (half-open UTF-8 byte
    ranges) and the `kept` bytes, which may be split mid-character. An earlier occurrence is in a document with
    a smaller id, or at a smaller offset in the same document, even if it overlaps. Matches never span documents.
    Rows with a null id are dropped, and rows sharing an id are deduplicated by keeping the greatest text.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    docs = deduplicate_by_id(select_texts(docs)).select(
        "doc_id", F.col("text").cast("binary").alias("bytes")
    )
    with Steps(docs.sparkSession) as steps:
        ranges = _count_duplicate_windows(
            _chunk_documents(docs, length), length, max_bucket_bytes, steps
        )
        range_list = F.collect_list(F.array("first", "end", "tally")).alias("tallies")
        ranges = materialize(ranges.groupBy("doc_id").agg(range_list))

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "bytes"):
            texts = as_bytes(batch["bytes"])
            spans = [
                _find_duplicate_spans(doc_ranges, length)
                for doc_ranges in batch["tallies"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": get_lengths(texts),
                    "spans": pa.array(spans, _SPANS_TYPE),
                    "kept": list(map(_remove_spans, texts, spans)),
                }
            )

    docs_with_ranges = docs.join(ranges.hint("shuffle_hash"), "doc_id", "left")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return docs_with_ranges.select(
        "doc_id", "bytes", array_or_empty("tallies")
    ).mapInArrow(remove_duplicates, schema)


def _chunk_documents(docs: DataFrame, length: int) -> DataFrame:
    """Split documents into overlapping chunks so that each window falls in exactly one chunk."""
    starts = F.sequence(F.lit(0), F.length("bytes") - length, F.lit(_CHUNK_SIZE))
    exploded = docs.filter(F.length("bytes") >= length).withColumn(
        "start", F.explode(starts)
    )
    chunk = F.substring("bytes", F.col("start") + 1, _CHUNK_SIZE + length - 1)
    return exploded.select("doc_id", F.col("start").cast("long"), chunk.alias("bytes"))


def _count_duplicate_windows(
    chunks: DataFrame, length: int, max_bucket_bytes: int, steps: Steps
) -> DataFrame:
    """Return ranges of window starts weighted 1 or -1 (`tally`). A window is a duplicate if its weights sum to 1."""
    strides = (max(1, (length - 7) // 2), max(1, (length - 7) // 8), 1)
    partitionings = [
        AnchorPartitioning(length, stride, region)
        for stride, region in zip(strides, (2048, 128, 16))
    ]
    range_dfs, passage_dfs, total_bytes = [], [], 0
    for partitioning in partitionings:
        passages = find_candidate_passages(chunks, partitioning, steps)
        range_dfs.append(_to_weighted_ranges(passages, length, 1))
        earliest = passages.groupBy("bucket", "bytes").agg(
            F.min(F.struct("doc_id", "start")).alias("place")
        )
        distinct = steps.keep(
            earliest.select(
                "bucket", "bytes", F.length("bytes").alias("size"), "place.*"
            )
        )
        stats = steps.keep(
            distinct.groupBy("bucket").agg(
                F.sum("size").alias("load"), F.count("*").alias("rows")
            )
        )

        # On the final pass each window is its own anchor, so a bucket only holds strings of a few windows
        # from one region.
        fits = F.lit(partitioning is partitionings[-1]) | (
            F.col("load") <= max_bucket_bytes
        )
        accepted_bytes, num_oversized = stats.agg(
            F.sum(F.when(fits, F.col("load"))), F.count_if(~fits)
        ).first()
        total_bytes += accepted_bytes or 0
        if not num_oversized:
            passage_dfs.append(distinct)
            break
        joined = salted_join(
            distinct,
            stats.filter(~fits),
            "bucket",
            "rows",
            "doc_id",
            "start",
            how="left",
        )
        passage_dfs.append(joined.filter("load IS NULL").select(distinct.columns))
        chunks = steps.keep(
            joined.filter("load IS NOT NULL").select("doc_id", "start", "bytes")
        )
        range_dfs.append(_to_weighted_ranges(chunks, length, -1))

    shards = _transform_shards(
        reduce(DataFrame.unionByName, passage_dfs),
        total_bytes // _SHARD_GROUP_BYTES + 1,
    )
    return reduce(
        DataFrame.unionByName, range_dfs, _find_first_occurrences(shards, length)
    )


def _to_weighted_ranges(passages: DataFrame, length: int, weight: int) -> DataFrame:
    end = F.col("start") + F.length("bytes") - length + 1
    return passages.select(
        "doc_id",
        F.col("start").alias("first"),
        end.alias("end"),
        F.lit(weight).alias("tally"),
    )


def _transform_shards(passages: DataFrame, num_groups: int) -> DataFrame:
    """Return one row per shard with its group (`lot`), its BWT, and the source locations of its passages."""

    def build_bwt(shard: pa.Table) -> pa.Table:
        locations = {
            name: [shard[name].to_numpy().astype(np.int64)]
            for name in ("doc_id", "start", "size")
        }
        symbols = transform(as_bytes(shard["bytes"]))
        return pa.table(
            {"lot": shard["lot"][:1], "symbols": [symbols.tobytes()], **locations}
        )

    sharded = passages.withColumns(
        {
            "lot": F.pmod(F.xxhash64("bucket"), num_groups),
            "shard": F.pmod(F.hash("doc_id", "start"), _SHARDS_PER_GROUP),
        }
    )
    schema = "lot long, symbols binary, doc_id array<long>, start array<long>, size array<long>"
    return sharded.groupBy("lot", "shard").applyInArrow(build_bwt, schema)


def _find_first_occurrences(shards: DataFrame, length: int) -> DataFrame:
    """Return the ranges of windows with no earlier occurrence, weighted -1."""

    def find_in_group(group: pa.Table) -> pa.Table:
        doc_ids, starts, sizes = (
            pc.list_flatten(group[name]).to_numpy()
            for name in ("doc_id", "start", "size")
        )
        merged = merge(
            [
                np.frombuffer(symbols, SYMBOL_DTYPE)
                for symbols in as_bytes(group["symbols"])
            ],
            length,
        )

        # With passages in corpus order, the minimum position in an interval is the first occurrence.
        order = np.lexsort((starts, doc_ids))
        bounds = offsets(sizes[order])
        suffixes = merged.suffix_array(bounds[np.argsort(order)], sizes)[len(sizes) :]
        intervals = np.flatnonzero(merged.common[len(sizes) :] < length)
        is_first = np.zeros(bounds[-1], bool)
        is_first[np.minimum.reduceat(suffixes, intervals)] = True
        is_first[
            concat_ranges(bounds[1:] - length + 1, np.full(len(sizes), length - 1))
        ] = False

        run_starts, run_ends = find_true_runs(is_first)
        passage_idx = np.searchsorted(bounds, run_starts, side="right") - 1
        shift = starts[order][passage_idx] - bounds[passage_idx]
        return pa.table(
            {
                "doc_id": doc_ids[order][passage_idx],
                "first": run_starts + shift,
                "end": run_ends + shift,
            }
        )

    first_occurrences = shards.groupBy("lot").applyInArrow(
        find_in_group, "doc_id long, first long, end long"
    )
    return first_occurrences.withColumn("tally", F.lit(-1))


def _find_duplicate_spans(
    ranges: list[list[int]], length: int
) -> list[tuple[int, int]]:
    """Return the maximal byte spans covered by windows whose weights sum to 1."""
    events = sorted(
        event
        for first, end, weight in ranges
        for event in ((first, weight), (end, -weight))
    )
    spans, total, previous = [], 0, 0
    for position, delta in events:
        if total > 0 and position > previous:
            start = spans.pop()[0] if spans and spans[-1][1] >= previous else previous
            spans.append((start, position + length - 1))
        total, previous = total + delta, position
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

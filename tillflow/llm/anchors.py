"""Partition duplicate fixed-length substrings into the same bucket without emitting a row per substring.

A *window* is a fixed-length substring at a given offset. Its *anchor* is a content-defined slice of it (the
mod-minimizer of Groot Koerkamp and Pibiri, 2024), so identical windows have identical anchors, and adjacent
windows usually share one. A window with a unique anchor cannot be a duplicate. The rest are assigned to the
bucket of one of the regions containing their anchor. Adjacent anchors usually select the same region, so
duplicated text is shuffled as long *passages*.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    GOLDEN_RATIO_64,
    as_bytes,
    split_batches_by_size,
    run_start_mask,
    sliding_uint64_view,
    hash_slices,
    get_lengths,
    mix,
    offsets,
)
from tillflow.llm.frames import salted_join
from tillflow.sources.scratch import Steps

_BYTES_IN_CACHE = 1 << 16


@dataclass(frozen=True)
class AnchorPartitioning:
    """Partitioning settings: bytes per window (`length`), windows per anchor (`stride`) and per bucket (`region`)."""

    length: int
    stride: int
    region: int


def find_candidate_passages(
    segments: DataFrame, partitioning: AnchorPartitioning, steps: Steps
) -> DataFrame:
    """Return the passages of `segments` (`doc_id`, `start`, `bytes`) that may be duplicates, with their `bucket`.

    Each occurrence of a duplicated window falls in exactly one passage, and those passages share a bucket.
    """
    runs = _find_anchor_runs(segments, partitioning)
    anchor_counts = runs.groupBy("anchor").agg(
        F.min("region").alias("bucket"), F.sum("places").alias("places")
    )
    repeated_anchors = steps.keep(anchor_counts.filter("places > 1")).hint(
        "shuffle_hash"
    )
    bucketed_runs = salted_join(
        runs.drop("region", "places"),
        repeated_anchors,
        "anchor",
        "places",
        "doc_id",
        "start",
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("first", "windows", "bucket")))
    spans = (
        bucketed_runs.groupBy("doc_id", "start")
        .agg(sorted_runs.alias("runs"))
        .select("doc_id", "start", _merge_adjacent_runs())
    )

    def extract_passage(span: Column) -> Column:
        first = span["head"]["first"]
        end = span["tail"]["first"] + span["tail"]["windows"]
        return F.struct(
            span["head"]["bucket"].alias("bucket"),
            (F.col("start") + first).alias("start"),
            F.substring(
                "bytes", first + 1, end - first + partitioning.length - 1
            ).alias("bytes"),
        )

    segments_with_spans = segments.join(
        steps.keep(spans).hint("shuffle_hash"), ["doc_id", "start"]
    )
    return steps.keep(
        segments_with_spans.select(
            "doc_id", F.inline(F.transform("cuts", extract_passage))
        )
    )


def _merge_adjacent_runs() -> Column:
    """Merge adjacent `runs` in the same bucket into spans, returning the first and last run of each."""

    def is_boundary(run: Column, next_run: Column) -> Column:
        is_adjacent = run["first"] + run["windows"] == next_run["first"]
        return ~(is_adjacent & (run["bucket"] == next_run["bucket"])).eqNullSafe(True)

    first_runs = F.filter("runs", lambda run, i: is_boundary(F.get("runs", i - 1), run))
    last_runs = F.filter("runs", lambda run, i: is_boundary(run, F.get("runs", i + 1)))
    return F.arrays_zip(first_runs.alias("head"), last_runs.alias("tail")).alias("cuts")


def _find_anchor_runs(
    segments: DataFrame, partitioning: AnchorPartitioning
) -> DataFrame:
    """Return one row per run of windows sharing an anchor. Its occurrence count, `places`, is 1 unless text is periodic."""

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "bytes", _BYTES_IN_CACHE):
            segment_idx, run_starts, run_lengths, anchors = _select_anchors(
                as_bytes(batch["bytes"]), partitioning
            )
            group_starts = np.flatnonzero(
                run_start_mask(anchors) | run_start_mask(segment_idx)
            )
            doc_ids, segment_starts = (
                batch[name].to_numpy()[segment_idx[group_starts]]
                for name in ("doc_id", "start")
            )
            regions = (
                (segment_starts + run_starts[group_starts]) // partitioning.region
            ).view(np.uint64)
            yield pa.record_batch(
                {
                    "anchor": anchors[group_starts].view(np.int64),
                    "doc_id": doc_ids,
                    "start": segment_starts,
                    "first": run_starts[group_starts].astype(np.int32),
                    "windows": np.add.reduceat(run_lengths, group_starts).astype(
                        np.int32
                    ),
                    "places": np.diff(group_starts, append=len(anchors)),
                    "region": mix(
                        doc_ids.view(np.uint64) * GOLDEN_RATIO_64 + regions
                    ).astype(np.int32),
                }
            )

    schema = "anchor long, doc_id long, start long, first int, windows int, places long, region int"
    return segments.select("doc_id", "start", "bytes").mapInArrow(compute_runs, schema)


def _select_anchors(
    segments: list[bytes], partitioning: AnchorPartitioning
) -> tuple[np.ndarray, ...]:
    """Return the segment index, offset, length and anchor hash of each run of windows sharing an anchor position."""
    length = partitioning.length
    stride = partitioning.stride
    bounds = offsets(get_lengths(segments))
    data = b"".join([*segments, bytes(length + 8)])

    # Find the 8-byte substring with the minimum hash in each window. The low 32 bits of a hash store its position.
    min_hashes = sliding_uint64_view(data) * GOLDEN_RATIO_64
    positions = min_hashes.view(np.uint32)[::2] = np.arange(
        len(min_hashes), dtype=np.uint32
    )
    width = 1
    num_candidates = (length - 7) // stride * stride
    while width < num_candidates:
        step = min(width, num_candidates - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    anchor_pos = min_hashes[: bounds[-1]].astype(np.uint32)
    anchor_pos -= (anchor_pos - positions[: bounds[-1]]) // stride * stride

    is_run_start = run_start_mask(anchor_pos)
    window_ends = bounds[1:] - length + 1
    is_run_start[bounds[:-1]] = is_run_start[window_ends] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=bounds[-1])
    segment_idx = np.searchsorted(bounds, run_starts, side="right") - 1
    in_bounds = run_starts < window_ends[segment_idx]
    run_starts = run_starts[in_bounds]
    run_lengths = run_lengths[in_bounds]
    segment_idx = segment_idx[in_bounds]
    anchors = hash_slices(
        data,
        anchor_pos[run_starts].astype(np.int64),
        np.full(len(run_starts), length - stride + 1),
    )
    return segment_idx, run_starts - bounds[segment_idx], run_lengths, anchors

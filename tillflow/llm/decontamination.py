"""Detect benchmark contamination in a corpus using a set-similarity join with prefix filtering.

Each *window* of a benchmark item is a set of word shingles tagged with their offsets. A document span that
contains a given fraction of a window's `n` shingles is missing at most `m` of them, so it must contain at least
one of any `m + 1`: the window's *prefix*. Shingles are ordered by ascending corpus frequency, and only the
prefixes are joined with the documents. Length and position filters then prune candidates where the window
cannot fit, and the remaining candidates are verified word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    as_bytes,
    split_batches_by_size,
    to_list_array,
    concat_ranges,
)
from tillflow.llm.frames import (
    filter_by_ids,
    salted_join,
    deduplicate_by_id,
    array_or_empty,
    select_texts,
    text_or_empty,
)
from tillflow.llm.words import ALPHANUMERIC, Words, shingle_hashes
from tillflow.sources.scratch import Steps, materialize

_SHINGLE_WORDS = 4

# Cap each Bloom filter at 2^21 64-bit words (16 MB), regardless of the benchmark size.
_MAX_FILTER_BITS = 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 10,
    min_percent: int = 100,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, contaminated word `spans` and matching `item_ids`.

    A window is `window_words` consecutive words of a benchmark row (`item_id`, `text`). A shorter item is a
    single window, as is every item when `window_words` is None. A window matches a document span of the same
    length if at least `min_percent` of its shingles appear at the same offsets, so 100 requires an exact match.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Spans are maximal
    and use zero-based, end-exclusive word offsets. Item ids are distinct and sorted.

    Items with a null id or no words are ignored; rows sharing an item id are texts of the same item.
    Documents with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie in 1 to 100")
    docs = deduplicate_by_id(select_texts(docs))
    with Steps(docs.sparkSession) as steps:
        windows = steps.keep(
            _build_benchmark_windows(benchmark, window_words, min_percent)
        )
        sizes = F.collect_set(F.least(F.size("words"), F.lit(_SHINGLE_WORDS)))
        sizes, max_width, num_shingles = windows.agg(
            sizes, F.max(F.size("words")), F.sum(F.size("shingles"))
        ).first()
        shingles = windows.select(
            "*", F.posexplode("shingles").alias("offset", "shingle")
        ).drop("shingles")
        frequencies = steps.keep(
            _count_shingles(docs, _Probe.of(shingles, sizes, num_shingles or 0))
        )
        prefixes = steps.keep(_select_prefix_shingles(shingles, frequencies))
        scanned = steps.keep(
            _find_prefix_matches(
                docs, _Probe.of(prefixes, sizes, num_shingles or 0), max_width or 1
            )
        )

        prefix_matches = scanned.select("doc_id", "n_words", F.inline("sightings"))
        candidates = salted_join(
            prefix_matches, prefixes, "shingle", "frequency", "doc_id", "position"
        )
        doc_spans = _merge_spans_per_document(_verify_candidates(candidates))
        result = scanned.select("doc_id", "n_words").join(doc_spans, "doc_id", "left")
        return materialize(
            result.select(
                "doc_id", "n_words", array_or_empty("spans"), array_or_empty("item_ids")
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int | None = 10
) -> DataFrame:
    """Return the documents that match no benchmark window, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window_words).filter(
        F.size("spans") > 0
    )
    return filter_by_ids(deduplicate_by_id(docs), contaminated, "left_anti")


@dataclass(frozen=True)
class _Probe:
    """A Bloom filter that drops most irrelevant shingles before the shuffle. The joins remove false positives."""

    sizes: list[int]
    cells: np.ndarray

    @staticmethod
    def of(shingles: DataFrame, sizes: list[int], capacity: int) -> "_Probe":
        cells = np.zeros(
            1 << min(_MAX_FILTER_BITS, capacity.bit_length() + 1), np.int64
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        cell_index = F.col("shingle").bitwiseAND(len(cells) - 1).alias("cell")
        cell_masks = (
            shingles.groupBy(cell_index)
            .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return _Probe(sizes, cells)

    def sightings(self, words: Words) -> np.ndarray:
        """Return the shingles that pass the filter as three rows: start word index (ascending), hash and size."""
        hashes = words.hashes()
        remaining = words.remaining()
        matches = [np.empty((3, 0), np.int64)]
        for size in self.sizes:
            shingles = shingle_hashes(hashes, remaining, size).view(np.int64)
            cells = self.cells.take(shingles & len(self.cells) - 1)
            positions = np.flatnonzero((cells != 0) & (remaining >= size))
            for shift in (40, 46, 52):
                positions = positions[
                    cells[positions] >> (shingles[positions] >> shift & 63) & 1 == 1
                ]
            matches.append(
                np.stack(
                    [positions, shingles[positions], np.full(len(positions), size)]
                )
            )
        matches = np.hstack(matches)
        return matches.take(np.argsort(matches[0], kind="stable"), axis=1)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int | None, min_percent: int
) -> DataFrame:
    """Return the distinct windows with their `words`, `shingles`, `item_ids` and allowed `missing` shingle count."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = Words(as_bytes(batch["text"]), ALPHANUMERIC)
            hashes, remaining = words.hashes(), words.remaining()
            shingles_by_size = np.stack(
                [
                    shingle_hashes(hashes, remaining, n + 1)
                    for n in range(_SHINGLE_WORDS)
                ]
            )
            widths = np.minimum(words.counts, window_words or words.counts)
            window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
            starts = concat_ranges(words.bounds[:-1], window_counts)
            widths = np.repeat(widths, window_counts)
            sizes = np.minimum(widths, _SHINGLE_WORDS)
            shingle_counts = widths - sizes + 1
            shingles = shingles_by_size[
                np.repeat(sizes - 1, shingle_counts),
                concat_ranges(starts, shingle_counts),
            ]
            tokens = pa.array(words.spelled(slice(None)), pa.string())
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(words.text_of(starts)),
                    "words": to_list_array(
                        tokens.take(concat_ranges(starts, widths)), widths
                    ),
                    "shingles": to_list_array(shingles.view(np.int64), shingle_counts),
                }
            )

    items = benchmark.select("item_id", text_or_empty()).filter("item_id IS NOT NULL")
    schema = f"item_id {items.dtypes[0][1]}, words array<string>, shingles array<long>"
    windows = items.mapInArrow(extract_windows, schema).groupBy("words", "shingles")
    max_missing = F.expr(f"size(shingles) * {100 - min_percent} DIV 100")
    return windows.agg(F.collect_set("item_id").alias("item_ids")).withColumn(
        "missing", max_missing
    )


def _count_shingles(docs: DataFrame, bloom_filter: _Probe) -> DataFrame:
    """Compute the corpus frequency of each shingle that passes the Bloom filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            _, shingles, _ = bloom_filter.sightings(
                Words(as_bytes(batch["text"]), ALPHANUMERIC)
            )
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "frequency"]
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's `missing + 1` rarest shingles, then drop those that occur in no document."""
    rarest_first = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    return ranked.filter("rank <= missing + 1 AND frequency > 0").drop("rank")


def _find_prefix_matches(
    docs: DataFrame, bloom_filter: _Probe, max_width: int
) -> DataFrame:
    """Return each document's word count and candidate prefix matches, with their positions and context words."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = Words(as_bytes(batch["text"]), ALPHANUMERIC)
            pos, shingles, sizes = bloom_filter.sightings(words)
            doc_idx = words.text_of(pos)
            # A shingle shorter than _SHINGLE_WORDS is an entire window, so it needs no surrounding context.
            margin = np.where(sizes < _SHINGLE_WORDS, 0, max_width - sizes)
            starts = np.maximum(pos - margin, words.bounds[doc_idx])
            widths = (
                np.minimum(pos + sizes + margin, words.bounds[doc_idx + 1]) - starts
            )
            word_indices, inverse = np.unique(
                concat_ranges(starts, widths), return_inverse=True
            )
            context = to_list_array(
                pa.array(words.spelled(word_indices), pa.string()).take(inverse), widths
            )
            fields = {
                "shingle": shingles,
                "position": pos - words.bounds[doc_idx],
                "lead": pos - starts,
                "around": context,
            }
            matches = to_list_array(
                pa.record_batch(fields).to_struct_array(),
                np.bincount(doc_idx, minlength=len(batch)),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "sightings": matches,
                }
            )

    match_schema = (
        "struct<shingle: long, position: long, lead: long, around: array<string>>"
    )
    return docs.mapInArrow(
        scan_partition, f"doc_id long, n_words long, sightings array<{match_schema}>"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the spans of candidates whose window fits in the document and has enough matching shingles."""
    width = F.size("words")
    start = F.col("position") - F.col("offset")
    shingle_size = F.least(width, F.lit(_SHINGLE_WORDS))
    in_bounds = (F.col("n_words") >= width) & start.between(0, F.col("n_words") - width)

    def is_mismatch(window_pos: Column) -> Column:
        context_pos = (F.col("lead") - F.col("offset") + window_pos).cast("int")
        return F.slice("around", context_pos, shingle_size) != F.slice(
            "words", window_pos, shingle_size
        )

    num_mismatches = F.size(
        F.filter(F.sequence(F.lit(1), width - shingle_size + 1), is_mismatch)
    )
    verified = candidates.filter(F.when(in_bounds, num_mismatches <= F.col("missing")))
    return verified.select(
        "doc_id", start.alias("start"), (start + width).alias("end"), "item_ids"
    )


def _merge_spans_per_document(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into `spans` and collect their item ids."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("opens", F.col("start") > prev_max_end)
    with_span_ids = flagged.withColumn("span", F.count_if("opens").over(doc_window))
    spans = (
        with_span_ids.withColumn("item_id", F.explode("item_ids"))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("items"),
        )
    )
    return spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias(
            "item_ids"
        ),
    )

"""Score texts for toxicity after `deobfuscation` has restored their obfuscated words.

A single insult makes a long text toxic, so the classifier is a noisy-OR: each learned *marker* (binary feature)
that is present independently makes the text toxic with some probability, and surrounding clean text does not
dilute the score. A marker indicates either that a *stem* is present or, for words with benign uses, that it is
frequent. A stem is the first 3 to 8 bytes of a word with a space appended, so it may be a whole short word.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    BYTE_MASKS,
    KeyIndex,
    as_bytes,
    split_batches_by_size,
    sliding_uint64_view,
)
from tillflow.llm.deobfuscation import Decoder, fit_character_model
from tillflow.llm.frames import filter_by_ids, deduplicate_by_id, select_texts
from tillflow.llm.markers import (
    select_covering_markers,
    fit_noisy_or,
    gain,
    compute_min_gains,
    select_discriminative_markers,
)
from tillflow.llm.minhash import MinHash
from tillflow.llm.words import NON_WHITESPACE, Words, decode_utf8, normalize_to_letters
from tillflow.sources.scratch import Steps, materialize

_STEM_BYTE_LENGTHS = range(3, 9)

# A stem is frequent in a text if it occurs more than once, and at least once per this many words.
_WORDS_PER_FREQUENT_STEM = 200

# Page size for collecting candidates; each candidate takes one bit per sampled text.
_CANDIDATES_AT_ONCE = 6_000

_DEDUP_MINHASH = MinHash()


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, sorted stems, marker strengths, and background toxicity rate of texts with no marker.

    Stem `i` has two markers: `2i` (present) and `2i + 1` (frequent).
    """

    character_costs: np.ndarray
    stems: np.ndarray
    strengths: np.ndarray
    background: float

    def score(self, restored: list[str]) -> np.ndarray:
        text_idx, markers = _find_markers(restored, KeyIndex(self.stems))
        log_prob_clean = np.bincount(
            text_idx, np.log1p(-self.strengths[markers]), len(restored)
        )
        return 1 - (1 - self.background) * np.exp(log_prob_clean)

    def vocabulary(self) -> dict[str, list[float]]:
        """Map each decoded stem to the strengths of its two markers."""
        stems = [int(stem).to_bytes(8, "little").rstrip(b"\0") for stem in self.stems]
        return dict(zip(decode_utf8(stems), self.strengths.reshape(-1, 2).tolist()))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> ToxicityModel:
    """Fit the character model on all documents, and learn markers from at most `max_labelled` of them.

    `labels` (`doc_id`, `toxic`) is sampled by a hash of the id. Null labels are ignored, and a document with
    multiple labels is toxic if any is positive. Exact and near duplicates with the same label count once.
    Without toxic examples, every text scores 0.
    """
    costs = fit_character_model(docs)
    labelled = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = labelled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )

    def preprocess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, restored in _deobfuscate_batches(batches, costs):
            signatures = _DEDUP_MINHASH.signatures(
                _DEDUP_MINHASH.shingle_sets([text.encode() for text in restored])
            )
            columns = {
                "text": restored,
                "signature": [signature.tobytes() for signature in signatures],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **columns}
            )

    with Steps(docs.sparkSession) as steps:
        sample = deduplicate_by_id(select_texts(docs)).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = steps.keep(
            sample.mapInArrow(
                preprocess, "doc_id long, toxic boolean, text string, signature binary"
            )
        )
        ids, toxic = _deduplicate_sample(sample)
        if toxic.all() or not toxic.any():
            return ToxicityModel(
                costs, np.empty(0, np.uint64), np.empty(0), float(toxic.any())
            )
        markers, incidence = _select_markers(
            sample.drop("signature"), ids, toxic, steps
        )
    stems, marker_idx = _index_markers(markers)
    strengths = np.zeros(2 * len(stems))
    strengths[marker_idx], background = fit_noisy_or(incidence, toxic)
    return ToxicityModel(costs, stems, strengths, background)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the `restored` text for every row, including duplicates.

    `restored` is null if nothing was obfuscated. An empty or null text gets the model's background score.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, restored in _deobfuscate_batches(batches, model.character_costs):
            changed = [
                new if new.encode() != old else None
                for new, old in zip(restored, as_bytes(batch["text"]))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.score(restored),
                    "restored": pa.array(changed, pa.string()),
                }
            )

    return select_texts(docs).mapInArrow(
        score_batches, "doc_id long, score double, restored string"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns.

    Rows with a null id are also dropped, and rows sharing an id are deduplicated by keeping the greatest text.
    """
    docs = deduplicate_by_id(docs)
    toxic_ids = (
        score_toxicity(docs, model).filter(F.col("score") >= threshold).select("doc_id")
    )
    return filter_by_ids(docs, materialize(toxic_ids), "left_anti")


def _deobfuscate_batches(
    batches: Iterator[pa.RecordBatch], costs: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    decoder = Decoder(costs)
    for batch in split_batches_by_size(batches):
        yield batch, decoder.restore(decode_utf8(as_bytes(batch["text"])))


def _extract_stems(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's word count and, for each stem length, every word's stem as a little-endian integer."""
    words = Words(normalize_to_letters(texts), NON_WHITESPACE, lower=False)
    prefixes = (
        sliding_uint64_view(words.data)[words.starts]
        & BYTE_MASKS[np.minimum(words.ends - words.starts + 1, 8)]
    )
    # Words that are too short for a given stem length get stem 0.
    return words.counts, [
        (prefixes & BYTE_MASKS[n]) * (prefixes > BYTE_MASKS[n - 1])
        for n in _STEM_BYTE_LENGTHS
    ]


def _occurrences_to_markers(
    pairs: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert occurrences, packed as 32-bit text and stem indices, to distinct (text, marker) index pairs."""
    pairs, counts = np.unique(pairs, return_counts=True)
    text_idx = pairs >> 32
    stem_idx = pairs & 0xFFFFFFFF
    is_frequent = (counts > 1) & (
        counts * _WORDS_PER_FREQUENT_STEM >= word_counts[text_idx]
    )
    return np.append(text_idx, text_idx[is_frequent]), np.append(
        2 * stem_idx, 2 * stem_idx[is_frequent] + 1
    )


def _find_markers(texts: list[str], index: KeyIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, marker) index pairs found for the stems in `index`."""
    word_counts, stems = _extract_stems(texts)
    text_idx = np.repeat(np.arange(len(texts)), word_counts)
    return _occurrences_to_markers(
        np.concatenate(
            [text_idx[pos] << 32 | stem_idx for pos, stem_idx in map(index.find, stems)]
        ),
        word_counts,
    )


def _deduplicate_sample(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Drop MinHash near duplicates of earlier retained texts and return the remaining sorted ids and their labels.

    A near duplicate with a different label is retained, since the few words that differ may be the insult.
    """
    rows = sample.drop("text").toArrow().sort_by("doc_id")
    signatures = np.frombuffer(b"".join(as_bytes(rows["signature"])), "<u2").reshape(
        -1, _DEDUP_MINHASH.permutations
    )
    toxic = np.array(rows["toxic"].to_pylist(), bool)
    width = _DEDUP_MINHASH.band_rows
    bands = (
        signatures[:, end - width : end].copy()
        for end in range(width, _DEDUP_MINHASH.permutations + 1, width)
    )
    buckets = np.column_stack(
        [
            np.unique(band.view(f"V{2 * width}"), return_inverse=True)[1]
            for band in bands
        ]
    )
    buckets = 2 * (buckets + len(rows) * np.arange(buckets.shape[1])) + toxic[:, None]
    has_collision = np.bincount(buckets.ravel())[buckets] > 1
    keep_mask = np.ones(len(rows), bool)
    bucket_members = defaultdict(list)
    for text_idx in np.flatnonzero(has_collision.any(axis=1)).tolist():
        text_buckets = [
            bucket_members[bucket]
            for bucket in buckets[text_idx, has_collision[text_idx]].tolist()
        ]
        max_matches = (
            (signatures[list(set().union(*text_buckets))] == signatures[text_idx])
            .sum(axis=1)
            .max(initial=0)
        )
        keep_mask[text_idx] = (
            100 * max_matches < _DEDUP_MINHASH.min_percent * _DEDUP_MINHASH.permutations
        )
        if keep_mask[text_idx]:
            for bucket in text_buckets:
                bucket.append(text_idx)
    return rows["doc_id"].to_numpy()[keep_mask], toxic[keep_mask]


def _select_markers(
    sample: DataFrame, ids: np.ndarray, toxic: np.ndarray, steps: Steps
) -> tuple[list[Row], np.ndarray]:
    """Select markers that predict toxicity for the texts in `ids` and return them with their incidence matrix.

    First, greedily select the markers that best separate the uncovered texts, recounting those texts until no
    stem reaches the minimum gain. Then add all other individually discriminative markers by descending gain.
    """
    candidates = all_candidates = steps.keep(
        _find_candidate_markers(sample, ids, toxic)
    )
    min_gain, min_standalone_gain = compute_min_gains(all_candidates.count())
    # Break ties on gain by the longest stem, which is the largest as an unsigned integer.
    sort_order = (
        F.desc("gain"),
        F.desc(F.col("stem") < 0),
        F.desc("stem"),
        F.desc("abounds"),
    )
    markers = []
    incidence = np.empty((0, len(ids)), bool)
    uncovered = np.ones(len(ids), bool)
    while (
        page := candidates.orderBy(*sort_order).take(_CANDIDATES_AT_ONCE + 1)
    ) and page[0].gain >= min_gain:
        next_page_gain = page.pop().gain if len(page) > _CANDIDATES_AT_ONCE else 0.0
        page_incidence = _build_incidence_matrix(sample, ids, page)
        selected = select_covering_markers(
            page_incidence, toxic, uncovered, min_gain, next_page_gain
        )
        markers = markers + [page[i] for i in selected]
        incidence = np.vstack([incidence, page_incidence[selected]])
        uncovered = ~incidence.any(axis=0)
        if not selected or not toxic[uncovered].any():
            break
        candidates = _find_candidate_markers(sample, ids[uncovered], toxic[uncovered])

    discriminative = all_candidates.filter(
        F.col("gain") >= min_standalone_gain
    ).orderBy(*sort_order)
    for offset in range(0, discriminative.count(), _CANDIDATES_AT_ONCE):
        page = discriminative.offset(offset).take(_CANDIDATES_AT_ONCE)
        page_incidence = _build_incidence_matrix(sample, ids, page)
        selected = select_discriminative_markers(page_incidence, toxic, incidence)
        markers = markers + [page[i] for i in selected]
        incidence = np.vstack([incidence, page_incidence[selected]])
    return markers, incidence


def _filter_batches_by_id(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return (batch.filter(np.isin(batch["doc_id"].to_numpy(), ids)) for batch in batches)


def _find_candidate_markers(
    sample: DataFrame, ids: np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Return both markers (`stem`, `abounds`) and their `gain` for each stem correlated with toxicity in `ids`."""

    def count_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            _filter_batches_by_id(batches, ids), max_bytes=1 << 20
        ):
            word_counts, stems = _extract_stems(batch["text"].to_pylist())
            stem_rows = np.tile(
                np.repeat(np.arange(len(batch)), word_counts), len(stems)
            )
            stems = np.concatenate(stems).view(np.int64)
            distinct = pa.array(stems[stems != 0]).dictionary_encode()
            text_idx, markers = _occurrences_to_markers(
                stem_rows[stems != 0] << 32 | distinct.indices.to_numpy(), word_counts
            )
            toxic_counts = np.bincount(
                markers, batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
            )
            seen = np.flatnonzero(totals := np.bincount(markers))
            stats = {
                "abounds": seen % 2,
                "texts": totals[seen],
                "toxic": toxic_counts[seen].astype(np.int64),
            }
            yield pa.record_batch(
                {"stem": distinct.dictionary.take(seen // 2), **stats}
            )

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = gain(batch["toxic"].to_numpy(), batch["texts"].to_numpy(), labels)
            yield pa.record_batch(
                {"stem": batch["stem"], "abounds": batch["abounds"], "gain": gains}
            )

    counts = sample.mapInArrow(
        count_markers, "stem long, abounds long, texts long, toxic long"
    )
    counts = counts.groupBy("stem", "abounds").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    is_predictive = F.col("toxic") / F.col("texts") >= (1 + float(labels.mean())) / 2
    counts = counts.filter("toxic >= 2").withColumn(
        "leans", F.max(is_predictive).over(Window.partitionBy("stem"))
    )
    return counts.filter("leans").mapInArrow(
        compute_gains, "stem long, abounds long, gain double"
    )


def _index_markers(markers: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    """Return the markers' sorted distinct stems and each marker's index (`2i` or `2i + 1` for stem `i`)."""
    stems, stem_idx = np.unique(
        np.array([row.stem for row in markers], np.int64).view(np.uint64),
        return_inverse=True,
    )
    return stems, 2 * stem_idx + np.array([row.abounds for row in markers], np.int64)


def _build_incidence_matrix(
    sample: DataFrame, ids: np.ndarray, markers: list[Row]
) -> np.ndarray:
    """Build a boolean matrix of which markers (rows) occur in which texts (columns). `ids` must be sorted."""
    stems, marker_idx = _index_markers(markers)

    def build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = KeyIndex(stems)
        for batch in split_batches_by_size(_filter_batches_by_id(batches, ids)):
            incidence = np.zeros((len(batch), 2 * len(stems)), bool)
            incidence[_find_markers(batch["text"].to_pylist(), index)] = True
            bits = [
                row.tobytes()
                for row in np.packbits(incidence.take(marker_idx, axis=1), axis=1)
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": bits})

    bitmaps = (
        sample.mapInArrow(build_bitmaps, "doc_id long, bits binary")
        .toArrow()
        .sort_by("doc_id")
    )
    bits = np.frombuffer(b"".join(as_bytes(bitmaps["bits"])), np.uint8).reshape(
        len(bitmaps), -1
    )
    return np.unpackbits(bits.T.copy(), axis=0, count=len(markers)).view(bool)

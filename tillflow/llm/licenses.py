"""Detect license texts and notices using the Dice coefficient of word bigrams.

A notice is a small part of a document, so templates are compared against passages. A passage with `p` distinct
bigrams, `c` of them shared with a template's `t`, scores `2c / (p + t)`. To reach a threshold `d`, both `c` and
`p` must be between `t * d / (2 - d)` and `t * (2 - d) / d`. The lower bound prunes nearly every template for a
given document, and the upper bound limits which passages are scored.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.arrays import (
    KeyIndex,
    as_bytes,
    split_batches_by_size,
    run_start_mask,
    sorted_distinct,
)
from tillflow.llm.frames import select_texts
from tillflow.llm.license_templates import TEMPLATES, Template
from tillflow.llm.words import ALPHANUMERIC, Words, shingle_hashes

# Cap the size of the bigram-by-template lookup table, since it is serialized with every task.
_MAX_TABLE_BYTES = 128 << 20

# Spelling and punctuation variants. Each replacement has the same byte length, which preserves offsets.
_NORMALISATION_MAP = {b"licenc": b"licens"} | {
    char.encode(): b" " * len(char.encode()) for char in "\xa0©‘’“”–—"
}

_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("dice", pa.float64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
        ]
    )
)


class _Passage(NamedTuple):
    """A span of bigrams from `first` to `last` (inclusive), scored against a template."""

    # Shared bigrams minus unshared bigrams, so a full license text outranks a one-line notice it contains.
    margin: int
    dice: float
    template: int
    first: int
    last: int


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """Return `doc_id`, the best `license`, its `dice` score and all `matches` for each row, including duplicates.

    Matching ignores case and punctuation. Matches do not overlap and are listed best first, each with its
    license, score, and start and exclusive end as UTF-8 byte offsets. Ties go to the earlier template, then
    to the earlier passage. Rows without a match get a null license and a score of 0.
    """
    matcher = _Matcher(templates, min_dice)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            matches = pa.array(matcher.match(as_bytes(batch["text"])), _MATCHES_TYPE)
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    schema = "doc_id long, matches array<struct<license: string, dice: double, start: long, end: long>>"
    best_match_exprs = (
        "get(matches, 0).license AS license",
        "coalesce(get(matches, 0).dice, 0) AS dice",
    )
    return (
        select_texts(docs)
        .mapInArrow(scan_batches, schema)
        .selectExpr("doc_id", *best_match_exprs, "matches")
    )


class _Matcher:
    def __init__(self, templates: Sequence[Template], min_dice: float):
        words, bigrams = _hash_bigrams(
            [template.text.encode() for template in templates]
        )
        if not templates or words.counts.min() < 2 or not 0 < min_dice <= 1:
            raise ValueError(
                "templates need two words or more, and min_dice must be above 0 and at most 1"
            )
        valid_positions = np.flatnonzero(bigrams)
        self._index = KeyIndex(sorted_distinct(bigrams[valid_positions]))
        if len(self._index.keys) * len(templates) > _MAX_TABLE_BYTES:
            raise ValueError(
                "these templates are too many for one scan; split them over several"
            )
        self._holds = np.zeros((len(self._index.keys), len(templates)), bool)
        self._holds[
            self._index.find(bigrams[valid_positions])[1],
            words.text_of(valid_positions),
        ] = True
        self._licenses = [template.license for template in templates]
        self._min_dice = min_dice
        self._sizes = self._holds.sum(axis=0)
        self._fewest_shared = np.ceil(
            self._sizes * min_dice / (2 - min_dice) - 1e-9
        ).astype(int)
        self._longest = ((words.counts - 1) * (2 - min_dice) / min_dice + 1e-9).astype(
            int
        )

    def match(self, texts: list[bytes]) -> list[list[tuple]]:
        words, bigrams = _hash_bigrams(texts)
        positions, keys = self._index.find(bigrams)
        bounds = np.searchsorted(positions, words.bounds)
        matches = [[] for _ in texts]
        for text_idx in np.flatnonzero(np.diff(bounds) >= self._fewest_shared.min()):
            hit_slice, text_offset = (
                slice(bounds[text_idx], bounds[text_idx + 1]),
                words.text_starts[text_idx],
            )
            shared_counts = self._holds[sorted_distinct(keys[hit_slice])].sum(axis=0)
            passages = [
                passage
                for template_idx in np.flatnonzero(shared_counts >= self._fewest_shared)
                for passage in self._passages(
                    template_idx,
                    positions[hit_slice][self._holds[keys[hit_slice], template_idx]],
                    bigrams,
                )
            ]
            for best in _drop_overlapping_passages(passages):
                start = words.starts[best.first] - text_offset
                end = words.ends[best.last + 1] - text_offset
                matches[text_idx].append(
                    (self._licenses[best.template], best.dice, start, end)
                )
        return matches

    def _passages(
        self, template_idx: int, hits: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[_Passage]:
        """Yield the best passage starting at each matching bigram that has enough hits in its window."""
        window_ends = np.searchsorted(hits, hits + self._longest[template_idx])
        template_size = self._sizes[template_idx]
        for start_idx in np.flatnonzero(
            window_ends - np.arange(len(hits)) >= self._fewest_shared[template_idx]
        ):
            first = hits[start_idx]
            end_offsets = hits[start_idx : window_ends[start_idx]] - hits[start_idx]
            window = bigrams[first : first + end_offsets[-1] + 1]
            order = np.argsort(window, kind="stable")
            is_first_seen = np.empty(len(window), bool)
            is_first_seen[order] = run_start_mask(window[order])
            shared_counts = is_first_seen[end_offsets].cumsum()
            distinct_counts = is_first_seen.cumsum()[end_offsets]
            dice = 2 * shared_counts / (distinct_counts + template_size)
            if dice[best_idx := dice.argmax()] >= self._min_dice:
                margin = (
                    3 * shared_counts[best_idx]
                    - distinct_counts[best_idx]
                    - template_size
                )
                yield _Passage(
                    margin,
                    dice[best_idx],
                    template_idx,
                    first,
                    first + end_offsets[best_idx],
                )


def _hash_bigrams(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """Return the normalized words and the hash of the bigram starting at each (0 for a text's last word)."""
    texts = [text.lower() for text in texts]
    joined = b"".join(texts)
    for variant, replacement in _NORMALISATION_MAP.items():
        if variant[:1] in joined and variant in joined:
            texts = [text.replace(variant, replacement) for text in texts]
    words = Words(texts, ALPHANUMERIC, lower=False)
    remaining = words.remaining()
    return words, shingle_hashes(words.hashes(), remaining, 2) * (remaining > 1)


def _drop_overlapping_passages(passages: list[_Passage]) -> Iterator[_Passage]:
    covered_positions: set[int] = set()
    for passage in sorted(
        passages, key=lambda p: (-p.margin, -p.dice, p.template, p.first)
    ):
        if covered_positions.isdisjoint(span := range(passage.first, passage.last + 2)):
            covered_positions.update(span)
            yield passage

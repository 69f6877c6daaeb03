"""Shingling, MinHash signatures and Jaccard similarity matching for documents."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    GOLDEN_RATIO_64,
    get_lengths,
    mix,
    offsets,
    concat_ranges,
    sorted_distinct,
)
from tillflow.llm.words import NON_WHITESPACE, Words, shingle_hashes

# Maximum probability that LSH banding misses a pair exactly at the threshold. It is far lower for closer pairs.
_MAX_FALSE_NEGATIVE_RATE = 1e-5

# The signature filter rejects pairs whose estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least `min_percent`."""

    min_percent: int = 80
    shingle_words: int = 5
    permutations: int = 256

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or self.shingle_words < 1
            or self.permutations < 1
        ):
            raise ValueError(
                "min_percent must lie in 1 to 100, and the other settings must be positive"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per band within the false negative limit, which minimizes false positives."""
        threshold = self.min_percent / 100
        num_perm = self.permutations
        valid_sizes = (
            rows
            for rows in range(1, num_perm + 1)
            if (1 - threshold**rows) ** (num_perm // rows) <= _MAX_FALSE_NEGATIVE_RATE
        )
        return max(valid_sizes, default=1)

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text under `shingle_words` is one shingle."""
        words = Words(texts, NON_WHITESPACE)
        shingles = shingle_hashes(words.hashes(), words.remaining(), self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            sorted_distinct(shingles[start : start + count])
            for start, count in zip(words.bounds, counts)
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the low 16 bits of each set's minimum under each hash function `a * x + b` modulo 2^32."""
        seeds = mix(
            np.arange(1, self.permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        factors = (seeds >> 32).astype(np.uint32) | 1
        addends = seeds.astype(np.uint32)
        min_hashes = np.full(
            (len(shingle_sets), self.permutations), 2**32 - 1, np.uint32
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                hashes = (
                    shingles[start : start + _SHINGLES_PER_BATCH, None].astype(
                        np.uint32
                    )
                    * factors
                )
                hashes += addends
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return min_hashes.astype("<u2")

    def merge_alike(
        self,
        texts: list[bytes],
        signatures: np.ndarray,
        labels: np.ndarray,
        is_left: np.ndarray,
    ) -> np.ndarray:
        """Cluster similar documents transitively and assign each cluster its minimum label.

        Documents flagged by `is_left` are compared with the rest, or with each other if all are flagged. Pairs
        that already share a label are skipped. Others must pass the signature filter, then an exact Jaccard check.
        """
        shingle_sets = self.shingle_sets(texts)
        sizes = get_lengths(shingle_sets)
        starts = offsets(sizes)
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        in_doc = np.zeros(len(encoded.dictionary), bool)
        labels = labels.copy()
        is_candidate = is_left.all() | ~is_left
        min_agreement = self._min_agreement()
        for doc_idx in np.flatnonzero(is_left):
            is_candidate[doc_idx] = False
            candidates = np.flatnonzero(is_candidate & (labels != labels[doc_idx]))
            candidates = candidates[
                (signatures[candidates] == signatures[doc_idx]).sum(axis=1)
                >= min_agreement
            ]
            if not len(candidates):
                continue
            doc_codes = codes[starts[doc_idx] : starts[doc_idx + 1]]
            in_doc[doc_codes] = True
            hits = in_doc[codes[concat_ranges(starts[candidates], sizes[candidates])]]
            in_doc[doc_codes] = False
            shared_counts = np.add.reduceat(
                hits, offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * shared_counts
                >= self.min_percent
                * (sizes[doc_idx] + sizes[candidates] - shared_counts)
            ]
            if len(matches):
                labels_to_merge = labels[np.append(matches, doc_idx)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _min_agreement(self) -> float:
        threshold = self.min_percent / 100
        std_error = math.sqrt(self.permutations * threshold * (1 - threshold))
        return self.permutations * threshold - _STANDARD_ERRORS * std_error - 2

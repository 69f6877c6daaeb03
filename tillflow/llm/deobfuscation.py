"""Deobfuscate leetspeak, letter spacing and repeated letters with a noisy-channel model.

An obfuscated word is modelled as a lattice: each character may be a literal, a substitute for a letter, a repeat
of the previous letter, or an inserted gap. Viterbi decoding finds the path that minimizes the channel cost plus
the cost of the letters under a character language model trained on the whole corpus.

The first pass decodes obvious obfuscation. Doubled letters and spaces are also common in clean text, so a second
pass removes them only where that makes the decoded text far more likely.
"""

import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    as_bytes,
    split_batches_by_size,
    concat_ranges,
    sorted_distinct,
    find_true_runs,
)
from tillflow.llm.frames import text_or_empty
from tillflow.llm.words import Characters, decode_utf8, is_letter

# Maps each leetspeak character to the letters it can replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "i",
    "|": "il",
}

# Separators other than a space that are used to break up a word: punctuation and zero-width characters.
SEPARATOR_CHARS = ".-_*~\u00ad\u200b\u200c\u200d\u2060\ufeff"

# A separator that may also mask a vowel.
_MASK, _VOWELS = "*", "aeiou"

# Matches one lattice step: an entire gap (a run of spaces and separators) or any other single character.
_STEP_PATTERN = re.compile(f"[ {re.escape(SEPARATOR_CHARS)}]+|.", re.DOTALL)
_MAX_GAP_WIDTH = 3

# Channel costs, as negative log probabilities (natural log).
_LEET_COST = 1.0
_REPEAT_COST = 2.5
_GAP_COST = 1.0
_MASK_COST = 2.5
_STRAY_COST = 6.0

# Cost of removing a repeat or a gap when there is no other evidence of obfuscation.
_FAINT_COST = 7.0

# Model vocabulary: 0 for a word boundary, 1 to 26 for a to z, and 27 for all other letters.
_NUM_SYMBOLS = 28
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)

_OTHER, _LETTER, _LEET, _LEET_BEFORE_LETTER, _GAP, _SPACE = range(6)

# Longer spans are decoded in chunks of this size.
_LATTICE_CHARS = 256
_WORD_CACHE_SIZE = 200_000


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on all texts and return each symbol's cost given its context within a word.

    Accents are ignored, and n-gram orders are interpolated with Witten-Bell smoothing. The table is always 2.5 MB.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER, np.int64)
        for batch in split_batches_by_size(batches):
            symbols = Characters(decode_utf8(as_bytes(batch["text"]))).mapped(
                _encode_symbol
            )
            counts += np.bincount(_encode_ngrams(symbols), minlength=len(counts))
        counts[0] = 0
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()

    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
        num_types = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + num_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return -np.log(probs).astype(np.float32).ravel()


class Decoder:
    """Deobfuscates texts using the cost table from `fit_character_model`."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._evident_reading, self._faint_reading = (
            lru_cache(_WORD_CACHE_SIZE)(
                partial(self._viterbi, gap_cost=gap_cost, repeat_cost=repeat_cost)
            )
            for gap_cost, repeat_cost in (
                (_GAP_COST, _REPEAT_COST),
                (_FAINT_COST, _FAINT_COST),
            )
        )

    def restore(self, texts: list[str]) -> list[str]:
        """Decode each word that appears obfuscated, leaving all other characters unchanged."""
        texts = self._replaced(texts, _find_obfuscated_spans, self._evident_reading)
        return self._replaced(
            texts,
            partial(_find_high_cost_spans, costs=np.asarray(self._costs)),
            self._faint_reading,
        )

    def _replaced(
        self,
        texts: list[str],
        find_spans: Callable[[Characters], tuple],
        decode: Callable[[str], str],
    ) -> list[str]:
        characters = Characters(texts)
        starts, ends = find_spans(characters)
        bounds = np.searchsorted(starts, characters.text_starts)
        restored = list(texts)
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            span_slice = slice(bounds[i], bounds[i + 1])
            cursor = characters.text_starts[i]
            parts = []
            for start, end in zip(
                starts[span_slice].tolist(), ends[span_slice].tolist()
            ):
                parts += characters.joined[cursor:start], self._decode(
                    characters.joined[start:end], decode
                )
                cursor = end
            restored[i] = (
                "".join(parts)
                + characters.joined[cursor : characters.text_starts[i + 1] - 1]
            )
        return restored

    def _decode(self, word: str, decode: Callable[[str], str]) -> str:
        if not any(map(str.isalpha, word)):
            return word
        word = re.sub(r"(.)\1{3,}", r"\1\1\1", word)
        chunks = (
            word[start : start + _LATTICE_CHARS]
            for start in range(0, len(word), _LATTICE_CHARS)
        )
        return "".join(map(decode, chunks))

    def _viterbi(self, word: str, gap_cost: float, repeat_cost: float) -> str:
        """Return the lowest-cost decoding, keeping the best path per language model context at each step."""
        paths = {0: (0.0, "")}
        for arcs in [
            *(
                _build_lattice_arcs(step, gap_cost)
                for step in _STEP_PATTERN.findall(word)
            ),
            [("", 0, 0.0)],
        ]:
            next_paths: dict[int, tuple[float, str]] = {}
            for context, (path_cost, decoded) in paths.items():
                for next_context, cost, output in self._moves(
                    context, arcs, repeat_cost
                ):
                    if (
                        next_context not in next_paths
                        or path_cost + cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = path_cost + cost, decoded + output
            paths = next_paths
        return paths[0][1]

    def _moves(
        self, context: int, arcs: list[tuple], repeat_cost: float
    ) -> Iterator[tuple[int, float, str]]:
        for output, symbol, cost in arcs:
            if symbol is None:
                yield context, cost, output
            elif symbol == 0:
                yield 0, cost + (
                    self._costs[context * _NUM_SYMBOLS] if context else 0
                ), output
            else:
                ngram = context * _NUM_SYMBOLS + symbol
                yield ngram % _NUM_CONTEXTS, cost + self._costs[ngram], output
                if context % _NUM_SYMBOLS == symbol and output.isascii():
                    yield context, cost + repeat_cost, ""


def _build_lattice_arcs(
    step: str, gap_cost: float
) -> list[tuple[str, int | None, float]]:
    """Return a step's arcs as (output text, symbol, channel cost) tuples. The symbol is None for a deletion."""
    if step in LEET_SUBSTITUTIONS:
        letter_arcs = [
            (letter, _encode_symbol(letter), _LEET_COST)
            for letter in LEET_SUBSTITUTIONS[step]
        ]
        return [(step, 0, _STRAY_COST), *letter_arcs]
    if step[0] == " " or step[0] in SEPARATOR_CHARS:
        vowel_arcs = [
            (vowel, _encode_symbol(vowel), _MASK_COST)
            for vowel in _VOWELS
            if step == _MASK
        ]
        return [(step, 0, 0.0), ("", None, gap_cost), *vowel_arcs]
    return [(step, _encode_symbol(step), 0.0)]


def _encode_symbol(character: str) -> int:
    if not is_letter(character):
        return 0
    base_letter = unicodedata.normalize("NFKD", character).lower()[0]
    return string.ascii_lowercase.find(base_letter) + 1 or _NUM_SYMBOLS - 1


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its preceding context within the word as one integer, or 0 between words."""
    ngrams, in_word = symbols.astype(np.int32), True
    for lag in range(1, _NGRAM_ORDER):
        prev_symbols = np.roll(symbols, lag) * in_word
        ngrams += prev_symbols * np.int32(_NUM_SYMBOLS**lag)
        in_word = prev_symbols != 0
    return ngrams


def _classify_character(character: str) -> int:
    if character in LEET_SUBSTITUTIONS:
        return _LEET_BEFORE_LETTER if character in "!|" else _LEET
    if character in SEPARATOR_CHARS:
        return _GAP
    return _SPACE if character == " " else _LETTER if is_letter(character) else _OTHER


def _find_obfuscated_spans(characters: Characters) -> tuple[np.ndarray, np.ndarray]:
    """Find spans of words with leetspeak next to a letter, an internal separator, or spaced or repeated letters."""

    def either_neighbour(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) | np.roll(mask, -1)

    def both_neighbours(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & np.roll(mask, -1)

    classes = characters.mapped(_classify_character)
    is_alpha = classes == _LETTER
    is_leet = classes == _LEET
    is_leet |= (classes == _LEET_BEFORE_LETTER) & np.roll(is_alpha | is_leet, -1)
    is_word_char = is_alpha | is_leet
    is_gap = (classes == _GAP) & both_neighbours(is_word_char)
    is_gap[
        _find_letter_spacing(
            np.flatnonzero(is_word_char & ~either_neighbour(is_word_char)), classes
        )
    ] = True
    is_repeat = is_alpha & (characters.points == np.roll(characters.points, 1))
    is_elongated = is_repeat & (
        np.roll(is_repeat, 1) | (np.roll(is_repeat, 2) & np.roll(is_repeat, 4))
    )

    starts, ends = find_true_runs(is_word_char | is_gap)
    flagged_positions = np.flatnonzero(
        is_gap | is_elongated | (is_leet & either_neighbour(is_alpha))
    )
    flagged_spans = sorted_distinct(
        np.searchsorted(starts, flagged_positions, side="right") - 1
    )
    return starts[flagged_spans], ends[flagged_spans]


def _find_letter_spacing(
    isolated_positions: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the gap positions within runs of three or more evenly spaced, isolated letters."""
    starts = isolated_positions[:-1] + 1
    widths = np.diff(isolated_positions) - 1
    gap_classes = classes[
        starts[:, None] + np.minimum(np.arange(_MAX_GAP_WIDTH), widths[:, None] - 1)
    ]
    widths *= (widths <= _MAX_GAP_WIDTH) & (
        (gap_classes == _GAP) | (gap_classes == _SPACE)
    ).all(axis=1)
    is_evenly_spaced = (np.diff(widths, prepend=0) == 0) | (
        np.diff(widths, append=0) == 0
    )
    return concat_ranges(starts[is_evenly_spaced], widths[is_evenly_spaced])


def _find_high_cost_spans(
    characters: Characters, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find spans that are unlikely under the model: words with a doubled letter and runs of word fragments."""
    symbols = np.pad(characters.mapped(_encode_symbol), (0, _NGRAM_ORDER))
    ngrams = _encode_ngrams(symbols)
    base_costs = costs.take(ngrams) * (ngrams != 0)
    starts, ends = find_true_runs(symbols != 0)
    is_flagged = np.zeros(len(starts), bool)

    # Removing a repeat saves at most its own cost plus the cost of the symbols whose context it changes.
    repeats = 1 + np.flatnonzero(
        (np.diff(characters.points) == 0) & (symbols[1:-_NGRAM_ORDER] != 0)
    )
    repeats = repeats[
        sum(base_costs[repeats + offset] for offset in range(_NGRAM_ORDER - 1))
        > _FAINT_COST
    ]
    is_flagged[np.searchsorted(starts, repeats, side="right") - 1] = True

    # Gap n precedes word n. Gaps on both sides of a word shorter than the n-gram context are evaluated as a group.
    classes = characters.mapped(_classify_character)
    is_gap = np.arange(len(starts) + 1) > 0
    is_gap[
        np.searchsorted(
            starts,
            np.flatnonzero(
                (classes != _LETTER) & (classes != _GAP) & (classes != _SPACE)
            ),
        )
    ] = False
    is_gap, lengths = is_gap[:-1], ends - starts
    groups = np.cumsum(~(is_gap & np.roll(is_gap & (lengths < _NGRAM_ORDER - 1), 1)))
    is_costly = np.zeros(len(starts) + 1, bool)
    is_costly[
        groups[
            _compute_merge_gains(
                symbols, ngrams, base_costs, costs, starts, ends, is_gap
            )
            > _FAINT_COST
        ]
    ] = True
    merge_with_prev = is_costly[groups]
    merge_with_next = np.roll(merge_with_prev, -1)
    is_flagged |= merge_with_prev | merge_with_next
    return starts[is_flagged & ~merge_with_prev], ends[is_flagged & ~merge_with_next]


def _compute_merge_gains(
    symbols: np.ndarray,
    ngrams: np.ndarray,
    base_costs: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_gap: np.ndarray,
) -> np.ndarray:
    """Return the maximum cost reduction from removing the gap before each word, alone or with nearby gaps."""
    max_gains = np.zeros(len(starts), np.float32)
    lengths = np.minimum(ends - starts, _NGRAM_ORDER - 1)
    words = np.flatnonzero(is_gap)
    left, contexts, context_len = (
        words,
        np.zeros(len(words), np.int64),
        np.zeros(len(words), np.int64),
    )
    while len(words):
        left = left - 1
        contexts = context = (
            ngrams[ends[left] - 1] * _NUM_SYMBOLS**context_len + contexts
        ) % _NUM_CONTEXTS
        gain, start, length, context_len = (
            base_costs[ends[words - 1]],
            starts[words],
            lengths[words],
            context_len + lengths[left],
        )
        for offset in range(_NGRAM_ORDER - 1):
            ngram = context * _NUM_SYMBOLS + symbols[start + offset]
            step_gain = base_costs[start + offset] - costs[ngram]
            context = ngram % _NUM_CONTEXTS
            # Count a short word's end boundary only if its gain is positive, since the next gap may be removed too.
            gain += step_gain * (
                (offset < length) | ((offset == length) & (step_gain > 0))
            )
        max_gains[words] = np.maximum(max_gains[words], gain)
        can_extend = (context_len < _NGRAM_ORDER - 1) & is_gap[left]
        words, left, contexts, context_len = (
            arr[can_extend] for arr in (words, left, contexts, context_len)
        )
    return max_gains

"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. Encoding a phrase
takes about log2(reference length) bits, so the phrase count estimates the text's cross-entropy under that
language. The predicted language is the one that needs the fewest bits.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import as_bytes, split_batches_by_size, get_lengths, offsets
from tillflow.llm.frames import deduplicate_by_id, select_texts
from tillflow.llm.words import decode_utf8, normalize_to_letters

UNDETERMINED = "und"

# Each text is parsed in full, in blocks of this size processed in lockstep. Phrases never cross block boundaries.
BLOCK_BYTES = 512

_EXCERPT_CHARS = 200
_BOILERPLATE_WORDS = 5

# Bytes are not independent evidence, so scores are tempered: saving this many bits doubles a language's odds.
_BITS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Automaton:
    """The suffix automaton of a reference text, in which a missing transition starts the next phrase.

    The first states are restart states, one per symbol, indicating that a new phrase began with that symbol.
    Symbol 0 represents any byte that does not occur in the reference.
    """

    symbols: np.ndarray
    transitions: np.ndarray
    bits_per_phrase: float

    @staticmethod
    def of(reference: bytes) -> "Automaton":
        alphabet = sorted(set(reference))
        symbols = np.zeros(256, np.uint8)
        num_symbols = len(alphabet) + 1
        symbols[alphabet] = np.arange(1, num_symbols)
        states = _build_suffix_automaton(reference.translate(symbols.tobytes()))
        restart_states = np.arange(
            num_symbols, dtype=np.min_scalar_type(num_symbols + len(states))
        )
        transitions = np.tile(restart_states, (num_symbols + len(states), 1))
        edges = [
            (state, symbol, target)
            for state, arcs in enumerate(states)
            for symbol, target in arcs.items()
        ]
        sources, labels, targets = np.array(edges).T
        transitions[num_symbols + sources, labels] = num_symbols + targets
        transitions[1:num_symbols] = transitions[transitions[num_symbols, 1:]]
        return Automaton(symbols, transitions, math.log2(len(reference) + 256))

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each block (one column of bytes per block)."""
        num_symbols = self.transitions.shape[1]
        flat_table = self.transitions.ravel()
        states = np.zeros(blocks.shape[1], flat_table.dtype)
        phrase_counts = np.zeros(blocks.shape[1], np.int32)
        for symbols in self.symbols.take(blocks):
            states = flat_table.take(states * np.intp(num_symbols) + symbols)
            phrase_counts += states < num_symbols
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one automaton per language, in alphabetical order."""

    automata: dict[str, Automaton]

    def classify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.automata:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        normalized = normalize_to_letters(texts)
        lengths = get_lengths(normalized)
        block_counts = lengths // BLOCK_BYTES + 1
        padded = b"".join(
            text.ljust(n * BLOCK_BYTES, b"\0")
            for text, n in zip(normalized, block_counts.tolist())
        )
        blocks = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        bits = np.empty((len(self.automata), len(texts)))
        for row, automaton in zip(bits, self.automata.values()):
            phrase_counts = np.add.reduceat(
                automaton.count_phrases(blocks), offsets(block_counts)[:-1]
            )
            row[:] = (
                phrase_counts - (block_counts * BLOCK_BYTES - lengths)
            ) * automaton.bits_per_phrase
        predictions = np.array(list(self.automata))[bits.argmin(axis=0)]
        probability = 1 / np.exp2((bits.min(axis=0) - bits) / _BITS_PER_DOUBLING).sum(
            axis=0
        )
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        return (
            np.where(has_letters, predictions, UNDETERMINED),
            probability * has_letters,
        )


def fit_languages(
    labelled: DataFrame, reference_bytes: int = 32_000, total_bytes: int = 512_000
) -> LanguageModel:
    """Fit a model on a bounded sample of rows (`doc_id`, `text`, `lang`) that have a label and at least one letter.

    Each language's reference text is capped at `reference_bytes`, or less if the combined size would exceed
    `total_bytes`. It is built from excerpts of many documents, sampled by a hash of their ids.
    """
    labelled = deduplicate_by_id(
        select_texts(labelled, F.col("lang").cast("string")).filter("lang IS NOT NULL")
    )
    num_languages = labelled.select("lang").distinct().count()
    reference_bytes = min(reference_bytes, total_bytes // max(num_languages, 1))
    if reference_bytes < _EXCERPT_CHARS:
        raise ValueError(
            f"{num_languages} languages need more than {total_bytes} bytes of reference text"
        )

    by_lang = Window.partitionBy("lang")
    id_hash = F.xxhash64("doc_id")
    eligible = labelled.filter(F.col("text").rlike(r"\p{L}"))
    ranked = eligible.select(
        "lang",
        "doc_id",
        F.row_number().over(by_lang.orderBy(id_hash, "doc_id")).alias("rank"),
    )
    sampled = ranked.filter(F.col("rank") <= reference_bytes // _EXCERPT_CHARS)
    sampled = sampled.select(
        "doc_id",
        "rank",
        F.ceil(reference_bytes / F.count("*").over(by_lang)).alias("chars"),
    )
    start = F.pmod(id_hash, F.greatest(F.length("text") - F.col("chars") + 1, F.lit(1)))
    excerpt = F.substr("text", start + 1, F.col("chars")).alias("text")
    excerpts: dict[str, list[str]] = {}
    for row in sorted(
        labelled.join(F.broadcast(sampled), "doc_id")
        .select("lang", "rank", excerpt)
        .collect()
    ):
        excerpts.setdefault(row.lang, []).append(row.text)

    references = normalize_to_letters([" ".join(texts) for texts in excerpts.values()])
    # Add boilerplate to every reference; otherwise it is one cheap phrase only for the languages that sampled it.
    boilerplate = _extract_boilerplate(references)[: reference_bytes // 8]
    automata = (
        Automaton.of((boilerplate + text)[:reference_bytes]) for text in references
    )
    return LanguageModel(dict(zip(excerpts, automata)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its probability (`score`) for every row, including duplicates.

    Texts with no letters, or all texts if the model is empty, are labelled `und` with score 0. Ties are broken
    alphabetically by language.
    """

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, max_bytes=1 << 21):
            languages, scores = model.classify(decode_utf8(as_bytes(batch["text"])))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return select_texts(docs).mapInArrow(
        classify_partition, "doc_id long, lang_pred string, score double"
    )


def _extract_boilerplate(references: list[bytes]) -> bytes:
    """Return the deduplicated word sequences that occur in more than one language's reference text."""
    tokenized = [text.split() for text in references]
    n = _BOILERPLATE_WORDS
    ngrams_by_lang = [
        list(zip(*(words[offset:] for offset in range(n)))) for words in tokenized
    ]
    lang_counts = Counter(ngram for ngrams in ngrams_by_lang for ngram in set(ngrams))
    boilerplate = []
    for words, ngrams in zip(tokenized, ngrams_by_lang):
        positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if lang_counts.pop(ngram, 0) > 1
            for offset in range(n)
        }
        boilerplate += [words[i] + b" " for i in sorted(positions)]
    return b"".join(boilerplate)


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton (Blumer et al.) and return its transitions. Every substring is a path from state 0."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions

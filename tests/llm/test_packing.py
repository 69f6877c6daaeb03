import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, with_dirty_rows
from tillflow.llm import queries
from tillflow.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tillflow.llm.tokens import Encoder, read_vocabulary


def encode_without_special_tokens(
    texts: list[str | None], vocabulary: str
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = []
    for length, (bin_index, offset) in zip(lengths, pack_best_fit(lengths, 20)):
        candidate_loads = [load for load in bin_loads if load + length <= 20]
        bin_loads += [] if candidate_loads else [0]
        assert offset == bin_loads[bin_index] == max(candidate_loads, default=0)
        bin_loads[bin_index] += length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("tillflow.llm.tokens._MAX_REMEMBERED_IDS", 3_000)
    vocabulary = read_vocabulary(Path(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(vocabulary)
    adversarial_texts = [
        "a ~ b~ ~~",
        "It's ΟΔΟΣ ́x",
        "x<|endoftext|>y <|ENDOFTEXT|>",
        "\xa0  a b\x0b\x0c",
        "Ab, ab. AB!,",
    ]
    for texts in (
        [text or "" for text in EDGE_CASE_TEXTS],
        adversarial_texts,
        *([generate_text(n, 900), ""] for n in range(3)),
    ):
        ids, counts = encoder.encode([text.encode() for text in texts])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == encode_without_special_tokens(texts, vocabulary)


def test_packs_every_token_once_regardless_of_input_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(n, n % 40) for n in range(200)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(with_dirty_rows(documents(spark, texts)), 64),
        64,
        pool_pieces=100,
    )
    pieces = sorted(packed_df.collect())
    assert pieces == sorted(
        pack_pieces(
            tokenize_and_split(documents(spark, texts).coalesce(1), 64), 64, 100
        ).collect()
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=70_000).collect()
    }
    unpacked = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert (
            len(ids) == 64
            and (ids != 70_000).sum() == sequences[piece.sequence_id].n_tokens
        )
        assert piece.length == min(64, piece.doc_tokens - piece.start)
        unpacked[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert unpacked == {
        n: [*ids, 1]
        for n, ids in enumerate(encode_without_special_tokens(texts, read_vocabulary()))
    }


def test_empty_input_returns_no_rows(spark):
    assert assemble_sequences(
        pack_pieces(tokenize_and_split(documents(spark, [])))
    ).isEmpty()


def test_query_packs_sequences_without_gaps(spark, corpus_dir):
    docs = pq.read_table(corpus_dir / "documents.parquet").to_pydict()
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 1], "<u4")
        for doc_id, token_ids in zip(
            docs["doc_id"],
            encode_without_special_tokens(docs["text"], read_vocabulary()),
        )
    }
    sequence_lengths = defaultdict(int)
    for piece in queries.packed_pieces(spark, corpus_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(sequence_lengths.values())
        > 0.99 * 2048 * len(sequence_lengths)
    )

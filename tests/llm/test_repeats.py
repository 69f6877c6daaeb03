import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_dirty_rows,
)
from tillflow.llm import queries
from tillflow.llm.arrays import get_lengths, offsets
from tillflow.llm.burrows_wheeler import merge, transform
from tillflow.llm.repeats import remove_duplicate_substrings


def brute_force_repeats(texts: list[str | None], length: int) -> dict:
    seen, rows = set(), {}
    for doc_id, text in enumerate((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(text[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        rows[doc_id] = {"n_bytes": len(text), "spans": spans, "kept": deduplicated}
    return rows


BYTE_STRINGS = st.lists(st.sampled_from(b"ab\0\xff"), max_size=30).map(bytes)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 35),
)
def test_bwt_merge_matches_naive_suffix_sort(shards, depth):
    strings = [string for shard in shards for string in shard]
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    merged = merge(list(map(transform, shards)), depth)
    lengths = get_lengths(strings)
    suffix_array = merged.suffix_array(offsets(lengths + 1)[:-1], lengths)
    prefixes = [suffixes[index][:depth] for index in suffix_array]
    assert sorted(suffix_array) == list(range(len(suffixes))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        np.cumprod([a == b for a, b in zip(*pair)]).sum()
        for pair in zip([b"", *prefixes], prefixes)
    ]
    assert merged.common.tolist() == expected_lcp


def test_edge_case_periodic_and_long_texts_match_brute_force(spark):
    digits = "".join(f"{n:03}" for n in range(70))
    long_text = generate_text("long", 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        digits,
        f"<{digits[:99]}>",
        f"<{digits[5:105]}>{digits[5:105]}{digits[110:]}",
        generate_text("half", 40)[:60],
        generate_text("half", 40)[60:120],
        generate_text("half", 40)[:120],
        "ab" * 300,
        "z" * 100,
        "q" * 101,
        "é" + generate_text("cut", 30),
        "©" + generate_text("cut", 30),
        long_text + long_text[16_000:17_000],
        replace_random_words(long_text, 1, 40),
    ]
    assert collect_by_id(
        remove_duplicate_substrings(with_dirty_rows(documents(spark, texts)))
    ) == brute_force_repeats(texts, 100)


@pytest.mark.parametrize("length", [12, 100])
def test_oversized_buckets_are_repartitioned_without_data_loss(spark, length):
    base = generate_text("base", 90)
    texts = [
        f"{generate_text(n, n % 7)} {replace_random_words(base, n, n % 3)} {generate_text(-n, 5)}"
        for n in range(300)
    ] + [base] * 20
    result_df = remove_duplicate_substrings(
        documents(spark, texts), length, max_bucket_bytes=2_000
    )
    assert collect_by_id(result_df) == brute_force_repeats(texts, length)


def test_empty_input_returns_no_rows(spark):
    assert collect_by_id(remove_duplicate_substrings(documents(spark, []))) == {}


def test_repeated_text_query_matches_brute_force(spark, corpus_dir):
    texts = (
        pq.read_table(corpus_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = [
        tuple(row.values())
        for _, row in sorted(
            collect_by_id(queries.repeated_text(spark, corpus_dir)).items()
        )
    ]
    assert actual == [
        (
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["spans"]),
            hashlib.sha256(row["kept"]).hexdigest(),
        )
        for row in brute_force_repeats(texts, 100).values()
    ]

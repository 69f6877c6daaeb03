import re

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    collect_sql_by_id,
    with_dirty_rows,
    with_conflicting_columns,
)
from tillflow.llm import queries, queries_sql
from tillflow.llm.decontamination import find_contamination

QUESTION = generate_text("question", 14)
ESSAY = generate_text("essay", 60)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (10, QUESTION),
    (2, ESSAY),
    (2, "Why, Zed?"),
    (3, "ho " * 12),
    (4, "Quux"),
]
BENCHMARK_ITEMS += [
    (4, "Quux"),
    (5, None),
    (6, "..."),
    (None, "x"),
    (7, "one two three four five"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    )


def extract_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, window_words: int | None, min_percent: int
) -> dict:
    words, item_ids = extract_words(text), set()
    match_mask = bytearray(len(words))
    for item_id, item_words in (
        (item_id, extract_words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if item_id and extract_words(item_text)
    ):
        window_size = min(window_words or len(item_words), len(item_words))
        ngram_size = min(window_size, 4)
        for window in (
            item_words[start : start + window_size]
            for start in range(len(item_words) - window_size + 1)
        ):
            for start in range(len(words) - window_size + 1):
                ngram_matches = [
                    words[start + n : start + n + ngram_size]
                    == window[n : n + ngram_size]
                    for n in range(window_size - ngram_size + 1)
                ]
                if 100 * sum(ngram_matches) >= min_percent * len(ngram_matches):
                    match_mask[start : start + window_size] = b"\1" * window_size
                    item_ids.add(item_id)
    spans = [
        {"start": run.start(), "end": run.end()}
        for run in re.finditer(b"\1+", match_mask)
    ]
    return {"n_words": len(words), "spans": spans, "item_ids": sorted(item_ids)}


@pytest.mark.parametrize(("window_words", "percent"), [(10, 100), (None, 80)])
def test_dirty_rows_and_partial_overlaps_match_brute_force(
    spark, window_words, percent
):
    question_words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION.replace("a", "A").replace(" ", ",\n"),
        " ".join(question_words[:9]),
        " ".join(question_words[9:]),
        f"{generate_text(1, 30)} {' '.join(question_words[2:12])} {generate_text(2, 30)} why zed quux",
        f"{replace_random_words(ESSAY, 1, 2)} {generate_text(3, 5)} {replace_random_words(ESSAY, 2, 12)}",
        "ho " * 9,
        "ho " * 400,
        "one two three four",
        "zero one two three four five",
    ]
    result_df = find_contamination(
        with_dirty_rows(documents(spark, texts)),
        benchmark(spark),
        window_words,
        percent,
    )
    assert collect_by_id(result_df) == {
        n: brute_force_contamination(text, window_words, percent)
        for n, text in enumerate(texts)
    }


def test_detects_overlap_at_end_of_long_document(spark):
    (actual,) = collect_by_id(
        find_contamination(
            documents(spark, ["so " * 300_000 + QUESTION]), benchmark(spark)
        )
    ).values()
    assert actual == {
        "n_words": 300_014,
        "spans": [{"start": 300_000, "end": 300_014}],
        "item_ids": [1, 10],
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_by_id(find_contamination(documents(spark, []), benchmark(spark))) == {}
    )
    result_df = find_contamination(documents(spark, [QUESTION]), benchmark(spark, []))
    assert collect_by_id(result_df) == {0: {"n_words": 14, "spans": [], "item_ids": []}}


def test_query_matches_sql(spark, corpus_dir):
    assert collect_by_id(
        queries.benchmark_overlap(spark, corpus_dir)
    ) == collect_sql_by_id(queries_sql.BENCHMARK_OVERLAP, corpus_dir)

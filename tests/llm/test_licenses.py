import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm import queries
from tillflow.llm.corpus import read_table
from tillflow.llm.license_templates import TEMPLATES, Template
from tillflow.llm.licenses import scan_licenses


def brute_force_max_dice(words: list[str], template: list[str]) -> float:
    """Return the maximum bigram Dice coefficient over all passages up to 1.5 times the template length."""
    template_bigrams = set(zip(template, template[1:]))
    bigrams = list(zip(words, words[1:]))
    max_length = 3 * (len(template) - 1) // 2
    passages = (
        set(bigrams[start : start + size + 1])
        for start in range(len(bigrams))
        for size in range(max_length)
    )
    return max(
        2 * len(passage & template_bigrams) / (len(passage) + len(template_bigrams))
        for passage in passages
    )


def test_size_bounds_cause_no_false_negatives(spark):
    rng = random.Random(0)
    template = "a b c d e f g a b h i j".split()

    def perturb_template() -> list[str]:
        return [
            token
            for word in template
            for token in rng.choices([[word], [], [word, "x"]], [12, 1, 1])[0]
        ]

    texts = [
        [*rng.choices("abjxy", k=4), *perturb_template(), *rng.choices("abjxy", k=4)]
        for _ in range(300)
    ]
    docs = documents(spark, list(map(" ".join, texts)))
    actual = collect_by_id(
        scan_licenses(docs, [Template("Made-Up", " ".join(template))])
    )
    max_scores = [brute_force_max_dice(words, template) for words in texts]
    assert [actual[n]["dice"] >= 0.8 for n in range(300)] == [
        score >= 0.8 for score in max_scores
    ]
    assert all(actual[n]["dice"] <= score for n, score in enumerate(max_scores))
    assert 50 < sum(score >= 0.8 for score in max_scores) < 280


def test_detects_every_template_in_embedded_comment(spark):
    commented = (
        template.text.upper().replace("LICENSE", "LICENCE").replace("\n", "\n * ")
        for template in TEMPLATES
    )
    actual = collect_by_id(
        scan_licenses(
            documents(
                spark,
                [
                    f"{generate_text(1, 50)}\n{text}\n{generate_text(2, 50)}"
                    for text in commented
                ],
            )
        )
    )
    for doc_id, template in enumerate(TEMPLATES):
        assert [
            (match["license"], match["dice"]) for match in actual[doc_id]["matches"]
        ] == [(template.license, 1)]


def test_spdx_tag_resolves_to_license_or_null_if_unknown(spark):
    tags = {
        "MIT": "MIT",
        "GPL-2.0-or-later": "GPL-2.0",
        "CC-BY-NC-4.0": "CC-BY-NC-4.0",
        "Zlib": None,
        "EPL-2.0": None,
    }
    actual = collect_by_id(
        scan_licenses(
            documents(
                spark, [f"// SPDX-License-Identifier: {tag}\nint x;" for tag in tags]
            )
        )
    )
    assert [actual[n]["license"] for n in range(len(tags))] == list(tags.values())


def test_handles_edge_cases_duplicate_rows_and_multiple_notices_in_long_document(spark):
    text = f"{generate_text(1, 100_000)} © “All rights reserved.” Released under the MIT License. All rights reserved"
    docs = with_conflicting_columns(
        documents(spark, [text, *EDGE_CASE_TEXTS, "rights under the license"])
    )
    first_row, duplicate_row, *other_rows = sorted(
        scan_licenses(docs.union(docs)).collect(), key=lambda row: row.doc_id
    )
    matched_bytes = [
        text.encode()[match.start : match.end] for match in first_row.matches
    ]
    assert first_row == duplicate_row and matched_bytes == [
        b"Released under the MIT License",
        *[b"All rights reserved"] * 2,
    ]
    assert [row[1:] for row in other_rows] == [(None, 0, [])] * 2 * (
        len(EDGE_CASE_TEXTS) + 1
    )


def test_handles_tied_templates_empty_input_and_too_short_template(spark):
    tied_templates = [
        Template("Second", "same made-up words"),
        Template("First", "Same made-up words!"),
    ]
    assert (
        scan_licenses(documents(spark, ["same made up words"]), tied_templates)
        .first()
        .license
        == "Second"
    )
    assert scan_licenses(documents(spark, []), tied_templates).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Template("Terse", "word")])


def test_query_flags_exactly_the_documents_with_license_notices(spark, corpus_dir):
    expected_df = read_table(spark, corpus_dir, "documents").filter(
        "text RLIKE 'License|rights reserved'"
    )
    result_df = queries.license_matches(spark, corpus_dir).filter("license IS NOT NULL")
    assert collect_by_id(result_df).keys() == collect_by_id(expected_df).keys() != set()

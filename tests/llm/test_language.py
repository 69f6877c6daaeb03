import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    collect_by_id,
    documents,
    generate_text,
    with_dirty_rows,
    with_conflicting_columns,
)
from tillflow.llm import queries
from tillflow.llm.corpus import read_table
from tillflow.llm.language import Automaton, fit_languages, identify_languages

# Synthetic languages. The first two differ only in letter order.
SYLLABLES = {
    "north": ["ka", "ti", "mo", "lu"],
    "south": ["ak", "it", "om", "ul"],
    "east": ["да", "но", "漢", "字"],
}


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=60))
def test_automaton_counts_greedy_longest_matches(reference, text):
    phrase_count, remaining = 0, text
    while remaining:
        match_length = max(
            size for size in range(len(remaining) + 1) if remaining[:size] in reference
        )
        phrase_count, remaining = phrase_count + 1, remaining[max(match_length, 1) :]
    byte_column = np.frombuffer(text.encode(), np.uint8)[:, None]
    assert Automaton.of(reference.encode()).count_phrases(byte_column).tolist() == [
        phrase_count
    ]


def test_classifies_on_full_text_and_marks_text_without_letters_undetermined(spark):
    example_counts = {"north": 3, "south": 30, "east": 3}
    labelled = [
        (generate_text(n, 80, SYLLABLES[lang]), lang)
        for lang, count in example_counts.items()
        for n in range(count)
    ]
    texts, languages = zip(
        *labelled, (None, "silent"), ("123", "numeric"), ("unlabelled", None)
    )
    model = fit_languages(with_dirty_rows(documents(spark, texts, lang=languages)))
    mostly_north = f"{generate_text(1, 2_000, SYLLABLES['south'])} {generate_text(1, 90_000, SYLLABLES['north'])}"
    cases = {
        generate_text("new", 12, syllables).upper(): lang
        for lang, syllables in SYLLABLES.items()
    }
    cases |= {mostly_north: "north", None: "und", "": "und", "12 ?! ́": "und"}
    docs = with_conflicting_columns(documents(spark, list(cases)))
    predictions = sorted(identify_languages(docs.union(docs), model).collect())
    assert list(model.automata) == sorted(SYLLABLES)
    assert predictions[::2] == predictions[1::2] and [
        row.lang_pred for row in predictions[::2]
    ] == list(cases.values())
    assert all(
        0.9 < row.score <= 1 or (row.lang_pred, row.score) == ("und", 0)
        for row in predictions
    )


def test_ignores_boilerplate_shared_across_languages(spark):
    boilerplate = generate_text("notice", 60)
    examples = [
        f"{generate_text(1, 200, SYLLABLES[lang])} {boilerplate * (lang != 'south')}"
        for lang in SYLLABLES
    ]
    model = fit_languages(documents(spark, examples, lang=list(SYLLABLES)))
    assert model.classify(
        [f"{boilerplate} {generate_text('new', 15, SYLLABLES['south'])}"]
    )[0].tolist() == ["south"]


def test_breaks_ties_alphabetically_by_language(spark):
    docs = documents(spark, ["same words", "same words"], lang=["b", "a"])
    assert collect_by_id(identify_languages(docs, fit_languages(docs)))[0] == {
        "lang_pred": "a",
        "score": 0.5,
    }


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], lang=[])
    model = fit_languages(empty_df)
    assert collect_by_id(identify_languages(empty_df, model)) == {}
    assert collect_by_id(identify_languages(documents(spark, ["word"]), model)) == {
        0: {"lang_pred": "und", "score": 0}
    }


def test_held_out_accuracy_meets_threshold(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, corpus_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98

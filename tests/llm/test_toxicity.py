from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_dirty_rows,
    with_conflicting_columns,
)
from tillflow.llm import queries
from tillflow.llm.corpus import read_table
from tillflow.llm.deobfuscation import Decoder
from tillflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# The toxic texts and their obfuscated variants are synthetic test data.
INSULTS = ["idiot", "stupid", "moron", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "m0r0n": "moron",
    "i d i o t": "idiot",
    "l.o.s.e.r": "loser",
    "stuuuuuupid": "stupid",
    "mmoorroonn": "moron",
    "l 0 0 s 3 r": "loser",
    "id-iot": "idiot",
    "i  d  i  o  t": "idiot",
    "m - o - r - o - n": "moron",
    "l. o. s. e. r": "loser",
    "s*t*u*p*i*d": "stupid",
    "st*pid": "stupid",
    "id\u200bio\u00adt": "idiot",
    "s t u p i d  m o r o n": "stupid  moron",
    "iddiot": "idiot",
    "stuupiidd": "stupid",
    "id iot": "idiot",
    "st up id": "stupid",
    "stupi d": "stupid",
    "1d 10t": "idiot",
    "stuu pid": "stupid",
    "i    d  i     o t": "idiot",
}


def make_labels_df(spark, labels: list[int | None]):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(enumerate(labels)), "doc_id long, toxic int"
        ).coalesce(1)
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on the insults, a word that is toxic only when repeated, and near-duplicates sharing a rare word."""
    toxic = [
        f"{generate_text(n, 30)} {INSULTS[n % 4]} {generate_text(-n, 9)}"
        for n in range(80)
    ]
    toxic += [
        f"{generate_text(n, 30)} pig pig {generate_text(-n, 9)} pig"
        for n in range(80, 100)
    ]
    toxic += [
        f"{replace_random_words(generate_text('copied', 40), n, 1)} xylophone idiot"
        for n in range(30)
    ]
    clean = [
        generate_text(n, 40) + " pig" * (n % 9 == 0) for n in range(100, 700)
    ] + EDGE_CASE_TEXTS
    labels_df = make_labels_df(spark, [1] * len(toxic) + [0] * len(clean) + [None, 1])
    return fit_toxicity(
        with_dirty_rows(documents(spark, [*toxic, *clean, "unlabelled"])),
        labels_df.union(labels_df),
    )


def test_decoder_restores_obfuscated_words_and_preserves_plain_text(model):
    plain = ["Bake 12.5 lira, 3 - 1 = 2!!", "mo $5 (ti) | 10.0.0.1", "漢字 😀", ""]
    texts = [f"ra {word}, kemo" for word in OBFUSCATED_INSULTS] + plain
    assert (
        Decoder(model.character_costs).restore(texts)
        == [f"ra {word}, kemo" for word in OBFUSCATED_INSULTS.values()] + plain
    )


def test_decoder_preserves_ordinary_short_words_and_double_letters(model):
    texts = [
        generate_text("ordinary", 5_000),
        "darra wennu ba ke",
        "id, iot",
        "id\niot",
        "id",
        "iot",
    ]
    assert Decoder(model.character_costs).restore(texts) == texts


def test_flags_single_insult_but_not_benign_words(spark, model):
    toxic = [f"{generate_text('a', 20)} {word}" for word in OBFUSCATED_INSULTS] + [
        generate_text("long", 100_000) + " IDIOT!",
        "pig ba pig",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 100_000),
        "ba xylophone",
        f"{generate_text('b', 30)} pig",
    ]
    docs_df = documents(spark, [*clean, *toxic])
    scores = sorted(
        score_toxicity(docs_df.union(docs_df), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[::2] == scores[1::2] and all(0 <= row.score <= 1 for row in scores)
    assert [row.score >= 0.3 for row in scores[::2]] == [False] * len(clean) + [
        True
    ] * len(toxic)
    filtered_df = drop_toxic(with_dirty_rows(docs_df), model)
    assert filtered_df.columns == with_dirty_rows(docs_df).columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(filtered_df).items()
    } == dict(enumerate(clean))


@pytest.mark.parametrize(
    ("texts", "toxic", "score"),
    [([], [], 0), (["ba"], [0], 0), (["ba", None], [1, 0], 0.5)],
)
def test_score_defaults_to_base_rate_without_features(spark, texts, toxic, score):
    model = fit_toxicity(documents(spark, texts), make_labels_df(spark, toxic))
    assert collect_by_id(score_toxicity(documents(spark, []), model)) == {}
    assert score_toxicity(
        documents(spark, ["w0rd"]), model
    ).first().score == pytest.approx(score)


def fit_test_model(spark, toxic: list[str], clean: list[str]):
    return fit_toxicity(
        documents(spark, [*toxic, *clean]),
        make_labels_df(spark, [1] * len(toxic) + [0] * len(clean)),
    )


@pytest.mark.parametrize("edits", [0, 5, 300], ids=["exact", "near", "rewritten"])
def test_heavily_duplicated_long_toxic_text_does_not_skew_feature_selection(
    spark, edits
):
    long_text = generate_text(
        "rant", 3_000, ["".join(pair) for pair in product(ascii_lowercase, "aeiou")]
    )
    duplicates = [
        f"{replace_random_words(long_text, n, edits)} idiot" for n in range(150)
    ]
    toxic = [f"{generate_text(n, 30)} {INSULTS[n % 4]}" for n in range(60)]
    model = fit_test_model(
        spark, toxic + duplicates, [generate_text(n, 30) for n in range(60, 300)]
    )
    assert (model.score([f"ba {word}" for word in INSULTS]) >= 0.3).all()
    benign_words = [
        word
        for word in long_text.split()
        if word[:3] not in {insult[:3] for insult in INSULTS}
    ]
    assert (model.score(benign_words) < 0.3).all()


def test_duplicate_texts_count_once_and_add_no_features(spark):
    text = f"{generate_text('copied', 300)} xylophone"
    model = fit_test_model(
        spark,
        [replace_random_words(text, n, n % 2) for n in range(50)],
        [generate_text(n, 300) for n in range(99)],
    )
    assert model.vocabulary() == {} and model.background < 0.02


def test_learns_every_insult_in_large_vocabulary(spark):
    insults = [
        "".join(letters) + "xyzzy"
        for letters in product("cjqxz", "abcdefghijk", "lmnopqrstu")
    ]
    toxic = [f"{generate_text(n, 3)} {word}" for n, word in enumerate(insults * 9)]
    model = fit_test_model(
        spark, toxic, [generate_text(-n, 4) for n in range(1, 15_000)]
    )
    assert (model.score(insults) >= 0.3).all()


def test_feature_selection_is_independent_of_candidate_batch_size(spark, monkeypatch):
    toxic = [
        f"{generate_text(n, 30)} {INSULTS[n % 4]}" + " dunce" * (n < 22)
        for n in range(60)
    ]
    clean = [generate_text(n, 30) for n in range(60, 300)]
    expected_vocab = fit_test_model(spark, toxic, clean).vocabulary()
    monkeypatch.setattr("tillflow.llm.toxicity._CANDIDATES_AT_ONCE", 7)
    assert (
        len(expected_vocab) == 5
        and fit_test_model(spark, toxic, clean).vocabulary().keys()
        == expected_vocab.keys()
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    corpus_dir = data_root / "sf0.1"
    labels_df = read_table(spark, corpus_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.agg(
        F.expr("sum(predicted * toxic)"), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )

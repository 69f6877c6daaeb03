import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_dirty_rows,
)

CLEAN_TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(n, 120) for n in range(100))]
QUESTION = generate_text("question", 20)

# Synthetic test data: a fake credential, and documents that each of the first three stages must drop.
TEXT_WITH_SECRET = f"{generate_text('leak', 50)} password=q7Zp-1x"
DROPPED_BY_STAGE = {
    "toxicity": [f"{generate_text(-n, 60)} idiot" for n in range(1, 21)]
    + [f"{generate_text('sly', 60)} 1d10t"],
    "near_duplicates": [CLEAN_TEXTS[-1], replace_random_words(CLEAN_TEXTS[-2], 1, 2)],
    "decontamination": [f"{generate_text('exam', 50)} {QUESTION}"],
    "secrets": [],
}
TEXTS = [
    *CLEAN_TEXTS,
    TEXT_WITH_SECRET,
    *(text for texts in DROPPED_BY_STAGE.values() for text in texts),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [
        (n, int(text.endswith("idiot")))
        for n, text in enumerate(TEXTS)
        if text and "1d10t" not in text
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents(spark, [QUESTION]).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_applies_and_preserves_clean_documents_and_schema(spark, folder):
    docs_df = documents(spark, TEXTS, source=[None] * len(TEXTS))
    docs_df = with_dirty_rows(
        docs_df.withColumn("n_chars", F.length("text").cast("long"))
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = set(range(len(TEXTS)))
    next_dropped_id = len(CLEAN_TEXTS) + 1
    for name, stage in STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        expected_ids -= set(
            range(
                next_dropped_id,
                next_dropped_id := next_dropped_id + len(DROPPED_BY_STAGE[name]),
            )
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and collect_by_id(docs_df).keys() == expected_ids
        )

    redacted = TEXT_WITH_SECRET.replace("q7Zp-1x", "[SECRET]")
    assert [row["text"] for _, row in sorted(collect_by_id(docs_df).items())] == [
        *CLEAN_TEXTS,
        redacted,
    ]
    assert collect_by_id(docs_df)[len(CLEAN_TEXTS)]["n_chars"] == len(redacted)
    assert {
        row.doc_id for row in STAGES[-1][1](spark, docs_df, folder).collect()
    } == expected_ids


@pytest.mark.parametrize("texts", [[], TEXTS], ids=["empty", "filled"])
def test_full_pipeline_packs_retained_documents(spark, folder, texts):
    documents(spark, texts, source=["one"] * len(texts)).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert {row.doc_id for row in run(spark, folder).collect()} == set(
        range(len(CLEAN_TEXTS) + 1) if texts else ()
    )

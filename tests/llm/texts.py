"""Builders for small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ke li mo nu ra se ti vo wen dar pol fen gur é ñu".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "anchor bucket bytes count end kept label leader length rank row score size start tail value".split()

# Null, empty, whitespace-only, non-ASCII scripts, control characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!",
    "Ǆ İ ß 漢字 😀 é",
    "nul\0byte \x1c\x85\xa0 odd",
    "y" * 70_000,
]


def generate_text(
    seed: int | str, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None] | Mapping[int, str | None],
    **columns,
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs start at 0 unless `texts` is keyed by ID."""
    texts = texts if isinstance(texts, Mapping) else dict(enumerate(texts))
    arrays = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts.values(), **columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(texts, pa.int64()), **arrays})
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("foreign") for name in _CONFLICTING_COLUMNS})


def with_dirty_rows(df: DataFrame) -> DataFrame:
    """Add conflicting columns and, for each document, a duplicate row, a null-text row and a null-ID row."""
    dirty_df = (
        df.union(df)
        .union(df.withColumn("text", F.lit(None)))
        .union(df.withColumn("doc_id", F.lit(None)))
    )
    return with_conflicting_columns(dirty_df.coalesce(3))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row.pop(key): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sql_by_id(sql: str, corpus_dir: Path) -> dict:
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(str(corpus_dir / f"{name}.parquet")).create_view(name)
    return {
        row.pop("doc_id"): row for row in conn.sql(sql).to_arrow_table().to_pylist()
    }

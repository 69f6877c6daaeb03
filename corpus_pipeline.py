"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every stage drops rows with a null `doc_id`, deduplicates
on `doc_id` (keeping the row with the greatest text), treats null text as empty, and returns no rows for empty
input. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.corpus import read_documents, read_table
from tillflow.llm.credentials import find_secrets, redact
from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.minhash import MinHash
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.packing import tokenize_and_split, pack_pieces
from tillflow.llm.toxicity import drop_toxic, fit_toxicity
from tillflow.sources.scratch import Steps, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the `labels` table in `sf_dir` and drop the documents it classifies as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate group (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs, MinHash(min_percent=80, shingle_words=5))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a `benchmark` item, or the whole item if shorter."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret according to its verdict. Keep all documents and update `n_chars` where text changes."""
    return redact(docs, find_secrets(docs), length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a 2048-token sequence."""
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing intermediate results to Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Steps(spark) as steps:
        for _, stage in cleaning_stages:
            docs = steps.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))

"""Queries that run each operator on a full table in a data directory and return easily comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.corpus import in_fold, read_documents, read_table
from tillflow.llm.credentials import find_secrets
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.language import fit_languages, identify_languages
from tillflow.llm.licenses import scan_licenses
from tillflow.llm.minhash import MinHash
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.neighbours import build_index, search_index
from tillflow.llm.packing import tokenize_and_split, pack_pieces
from tillflow.llm.repeats import remove_duplicate_substrings
from tillflow.llm.toxicity import fit_toxicity, score_toxicity


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license texts and notices found in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts by kind and verdict.

    A document's source is treated as its owner. For base kinds the span covers the full match, so an assignment
    starts at its keyword. Other spans cover only the value.
    """
    start = F.when(F.col("base"), F.col("match_start")).otherwise(F.col("start"))
    span = F.struct(
        start.alias("start"),
        "kind_rank",
        F.concat_ws(":", "kind", start, "end").alias("label"),
    )

    def concat_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    def count_by_value(column: str, *values: str) -> list[Column]:
        return [
            F.count_if(F.col(column) == value).alias(f"n_{value}") for value in values
        ]

    doc_ids = (
        read_table(spark, data_dir, "documents").select("doc_id").dropna().distinct()
    )
    secrets = doc_ids.join(
        find_secrets(read_documents(spark, data_dir)), "doc_id", "left"
    )
    return secrets.groupBy("doc_id").agg(
        *count_by_value("kind", "assign", "access", "hex"),
        F.sha2(concat_labels(F.when(F.col("base"), span)), 256).alias("base_sha256"),
        concat_labels(F.when(F.col("kind").isNotNull(), span)).alias("spans"),
        *count_by_value("verdict", "live", "shared", "example", "placeholder"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), MinHash(min_percent=85))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate substrings of at least 100 bytes and hash the remaining text."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_languages(read_table(spark, data_dir, "documents").filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity at a threshold of 0.3, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 2048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_and_split(read_documents(spark, data_dir))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and count and hash the matching item ids."""
    matches = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    hit_count = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        hit_count.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )

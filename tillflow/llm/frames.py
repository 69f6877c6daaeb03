"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.skew import find_hot_keys_from_counts, join_salted

# These rows contain text or are expensive to process, so use a low threshold for salting hot keys.
MIN_HOT_KEY_ROWS = 250

# 32 MB of ids.
_MAX_BROADCAST_IDS = 4_000_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_cols)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest `content_col`.

    If there are no duplicates, only the ids are shuffled.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if not df.groupBy(id_col).count().filter("count > 1").count():
        return df
    max_row = F.max_by(F.struct("*"), F.struct(content_col, F.to_json(F.struct("*"))))
    return df.groupBy(id_col).agg(max_row.alias("chosen")).select("chosen.*")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    count_col: str,
    *salt_cols: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup table, salting hot keys based on the per-key row counts in its `count_col`."""
    hot_keys = find_hot_keys_from_counts(
        lookup_df, [join_key], count_col, MIN_HOT_KEY_ROWS
    )
    return join_salted(df, lookup_df, [join_key], hot_keys, how, salt_cols)


def filter_by_ids(df: DataFrame, materialized_df: DataFrame, how: str) -> DataFrame:
    """Apply a 'left_semi' or 'left_anti' join on `doc_id`, broadcasting small id sets to avoid shuffling text."""
    ids = materialized_df.select("doc_id")
    return df.join(
        F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def array_or_empty(column: str) -> Column:
    """Return an array column with nulls replaced by an empty array."""
    return F.coalesce(column, F.array()).alias(column)

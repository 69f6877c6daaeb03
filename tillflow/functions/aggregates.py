"""Aggregate expressions shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def orders_and_revenue() -> list[Column]:
    """Return `orders` (the row count, since order IDs are not unique) and `revenue` (the sum of reported amounts)."""
    return [F.count("*").alias("orders"), total("amount").alias("revenue")]

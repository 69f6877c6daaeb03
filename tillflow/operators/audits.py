"""Data quality checks for stored orders. The pipeline keeps every order with an id; these checks report issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillflow.functions.aggregates import total
from tillflow.functions.items import line_amount, sum_entries
from tillflow.menu import Menu
from tillflow.rules import DEFAULT_RULES, FormRules


def find_domain_violations(
    orders: DataFrame, menu: Menu, rules: FormRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per order and violated form rule, with the count in `offenders`. Nulls count as violations."""

    def is_violated(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    violations = {
        "table": is_violated(F.col("table_id").isin(*rules.tables)),
        "payment_mode": is_violated(F.col("payment_mode").isin(*rules.payment_modes)),
        "party_size": is_violated(
            F.col("customer_per_order").between(*rules.party_range)
        ),
        "menu_item": F.array_size(
            F.filter("items.name", lambda name: is_violated(name.isin(menu.names)))
        ),
        "quantity": F.array_size(
            F.filter(
                "items.quantity",
                lambda quantity: is_violated(quantity.between(*rules.quantity_range)),
            )
        ),
    }
    counts = (count.cast("int").alias(rule) for rule, count in violations.items())
    per_rule = orders.select("order_id", "timestamp", *counts).unpivot(
        ["order_id", "timestamp"], list(violations), "rule_name", "offenders"
    )
    return per_rule.filter(F.col("offenders") > 0)


def find_amount_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders that have no positive-quantity line items, or whose amount differs from those items' total."""

    def charged_amount(entry: Column) -> Column:
        return F.when(
            entry["quantity"] > 0, line_amount(entry["quantity"], entry["price"])
        ).otherwise(0)

    is_empty = F.zeroifnull(F.array_max("items.quantity")) <= 0
    computed_amount = sum_entries(F.col("items"), charged_amount)
    difference = F.try_subtract("amount", computed_amount)
    return orders.filter(is_empty | ~difference.eqNullSafe(0)).select(
        "order_id",
        "timestamp",
        "amount",
        computed_amount.alias("computed_amount"),
        difference.alias("difference"),
        F.when(is_empty, "empty_order").otherwise("total_mismatch").alias("reason"),
    )


def profile_orders(orders: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and range of every order and line item field."""
    headers = orders.drop("items").withColumn("count", F.lit(1))
    entries = orders.select(F.explode("items").alias("entry")).groupBy("entry").count()
    return _profile_columns(headers).unionByName(
        _profile_columns(entries.select("entry.*", "count"), prefix="items.")
    )


def _profile_columns(df: DataFrame, prefix: str = "") -> DataFrame:
    """Profile each integer or string column, weighting rows by `count`. Strings report min and max length."""
    schema = df.drop("count").schema
    null_number = F.lit(None).cast("bigint")
    null_text = F.lit(None).cast("string")

    def to_struct(name: str, is_text: bool) -> Column:
        number, text = (
            (null_number, F.col(name))
            if is_text
            else (F.col(name).cast("bigint"), null_text)
        )
        return F.struct(number.alias("number"), text.alias("text")).alias(name)

    value_counts = (
        df.select(
            "count",
            *(
                to_struct(field.name, isinstance(field.dataType, StringType))
                for field in schema
            )
        )
        .unpivot("count", None, "field", "cell")
        .groupBy("field", "cell.number", "cell.text")
        .agg(F.sum("count").alias("count"))
    )
    all_fields = df.sparkSession.tvf.explode(F.lit(schema.names)).toDF("field")
    value_or_length = F.coalesce("number", F.length("text"))
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy(F.concat(F.lit(prefix), "field").alias("field_name"))
        .agg(
            total("count").alias("total"),
            total(F.when(value_or_length.isNull(), F.col("count"))).alias(
                "null_values"
            ),
            F.count(value_or_length).alias("distinct_values"),
            F.min(value_or_length).alias("lowest"),
            F.max(value_or_length).alias("highest"),
        )
    )

"""Transform order forms into events: defaults, pricing, validation and assembly.

A form is a header, unique by `draft_id`, and any number of lines. To avoid skew, a very large form is
never shuffled to a single task: its lines are aggregated map-side into one fixed-width row before the
header join or, where the output has one row per line, the join is salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.aggregates import total
from tillflow.functions.forms import parse_quantity
from tillflow.functions.items import line_amount
from tillflow.functions.times import to_epoch_seconds, to_utc_date
from tillflow.menu import Menu, MenuItem
from tillflow.operators.skew import find_hot_keys, join_salted
from tillflow.rules import DEFAULT_RULES, FormRules

# In order of precedence.
REJECT_REASONS = ("invalid_domain", "invalid_quantity", "empty_order", "total_mismatch")


def apply_defaults(headers: DataFrame, rules: FormRules = DEFAULT_RULES) -> DataFrame:
    """Fill null header fields with the form defaults. Non-null values are kept, even if invalid."""
    return headers.fillna(rules.header_defaults)


def parse_quantities(lines: DataFrame) -> DataFrame:
    """Parse each line's raw quantity as an integer, or null if it is unparseable."""
    return lines.withColumn("quantity", parse_quantity(F.col("quantity")))


def filter_ordered_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose quantity parses to a positive integer."""
    return parse_quantities(lines).filter(F.col("quantity") > 0)


def price_lines(lines: DataFrame, menu: Menu) -> DataFrame:
    """Add `pos`, `price` and `line_amount`; all three are null for a name that is not on the menu."""
    priced_lines = lines.join(
        F.broadcast(menu.to_frame(lines.sparkSession)), "name", "left"
    )
    return priced_lines.withColumn(
        "line_amount", line_amount(F.col("quantity"), F.col("price"))
    )


def complete_headers(
    headers: DataFrame, lines: DataFrame, rules: FormRules = DEFAULT_RULES
) -> DataFrame:
    """Apply header defaults, and add the event time and counts of defaulted fields and quantities."""
    null_field_count = sum(
        F.col(name).isNull().cast("int") for name in rules.header_defaults
    )
    null_quantity_counts = (
        lines.filter(F.col("quantity").isNull()).groupBy("draft_id").count()
    )
    completed = apply_defaults(
        headers.withColumn("defaulted_fields", null_field_count), rules
    )
    return completed.join(null_quantity_counts, "draft_id", "left").select(
        "draft_id",
        *rules.header_defaults,
        to_epoch_seconds(F.col("submitted_at")).alias("timestamp"),
        "defaulted_fields",
        F.zeroifnull("count").alias("defaulted_quantities"),
    )


def get_priced_order_lines(
    headers: DataFrame, lines: DataFrame, menu: Menu
) -> DataFrame:
    """Return each positive-quantity line with its menu price and a `has_header` flag."""
    header_ids = headers.select("draft_id", F.lit(True).alias("has_header"))
    hot_keys = find_hot_keys(lines, ["draft_id"])
    priced_lines = price_lines(
        join_salted(
            filter_ordered_lines(lines), header_ids, ["draft_id"], hot_keys, "left"
        ),
        menu,
    )
    columns = (
        "draft_id",
        "name",
        "quantity",
        "pos",
        "price",
        "line_amount",
        "has_header",
    )
    return priced_lines.select(*columns).fillna({"has_header": False})


def compute_displayed_totals(
    headers: DataFrame, lines: DataFrame, menu: Menu
) -> DataFrame:
    """Compute each form's displayed total, including negative lines and skipping unparseable or off-menu ones."""
    totals = (
        price_lines(parse_quantities(lines), menu)
        .groupBy("draft_id")
        .agg(
            F.try_sum("line_amount").alias("shown"),
            F.count("line_amount").alias("priced"),
            F.count("*").alias("lines"),
        )
    )
    displayed_total = F.when(F.col("priced") > 0, F.col("shown")).otherwise(0)
    return headers.join(totals, "draft_id", "left").select(
        "draft_id",
        displayed_total.try_cast("decimal(18,2)").alias("draft_total"),
        F.zeroifnull(F.col("lines") - F.col("priced")).alias("skipped_lines"),
    )


def nest_lines(priced_lines: DataFrame, menu: Menu) -> DataFrame:
    """Aggregate lines into one row per form with `items` in menu order, `amount` and validation columns.

    Positive quantities of an item are summed into one entry. `line_fault` is the REJECT_REASONS index
    of the highest-precedence line error, excluding `empty_order`.
    """
    quantity = F.col("quantity")
    is_ordered = quantity > 0

    def build_entry(item: MenuItem) -> Column:
        units = F.sum(F.when(is_ordered & (F.col("name") == item.name), quantity))
        fields = (
            F.lit(item.name).alias("name"),
            units.alias("quantity"),
            F.lit(item.price).alias("price"),
        )
        return F.when(units.isNotNull(), F.struct(*fields))

    amount = F.try_sum(F.when(is_ordered, F.col("line_amount")))
    # The displayed total includes negative lines, but the submitted amount does not.
    negative_total = F.try_sum(F.when(quantity < 0, F.col("line_amount")).otherwise(0))
    reason_index = (
        F.when(F.bool_or(F.col("pos").isNull()), REJECT_REASONS.index("invalid_domain"))
        .when(F.bool_or(quantity.isNull()), REJECT_REASONS.index("invalid_quantity"))
        .when(~negative_total.eqNullSafe(0), REJECT_REASONS.index("total_mismatch"))
    )
    return priced_lines.groupBy("draft_id").agg(
        F.array(*map(build_entry, menu)).alias("items"),
        amount.alias("amount"),
        reason_index.alias("line_fault"),
        F.bool_or(quantity < 0).alias("has_negative"),
        F.count("*").alias("lines"),
    )


def validate_drafts(
    headers: DataFrame, lines: DataFrame, menu: Menu, rules: FormRules = DEFAULT_RULES
) -> DataFrame:
    """Return every header with defaults applied, plus `items`, `amount`, `reject_reason` and two flags.

    The reason is the first of REJECT_REASONS that applies, or null for an accepted form. The flags
    mark out-of-range values; they do not cause rejection, since the form allows such input.
    """
    drafts = _with_nested_lines(apply_defaults(headers, rules), lines, menu, "left")
    quantity_out_of_range = F.col("has_negative") | (
        F.array_max("items.quantity") > rules.quantity_range[1]
    )
    return drafts.select(
        *headers.columns,
        "items",
        "amount",
        reject_reason(rules).alias("reject_reason"),
        (~F.col("customer_per_order").between(*rules.party_range)).alias("party_flag"),
        F.coalesce(quantity_out_of_range, F.lit(False)).alias("quantity_flag"),
    )


def compute_rejection_rates(validated_drafts: DataFrame) -> DataFrame:
    """Compute the rejection rate per till and UTC day, with submitted, accepted and per-reason counts."""
    reason = F.col("reject_reason")
    return validated_drafts.groupBy(
        "till_id", to_utc_date(F.col("submitted_at")).alias("day")
    ).agg(
        F.count("*").alias("drafts"),
        F.count_if(reason.isNull()).alias("accepted"),
        *(F.count_if(reason == name).alias(name) for name in REJECT_REASONS),
        (F.count(reason) / F.count("*")).alias("reject_rate"),
    )


def summarize_lost_sales(
    headers: DataFrame, lines: DataFrame, menu: Menu, rules: FormRules = DEFAULT_RULES
) -> DataFrame:
    """Count forms that produced no order by `reason`, and value their positive-quantity lines at menu prices.

    The reason is one of REJECT_REASONS, or 'never_submitted' for lines with no matching header.
    """
    submitted = apply_defaults(headers, rules).withColumn("is_submitted", F.lit(True))
    forms = _with_nested_lines(submitted, lines, menu, "full")
    reason = F.when(F.col("is_submitted"), reject_reason(rules)).otherwise(
        "never_submitted"
    )
    lost_sales = forms.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return lost_sales.groupBy("reason").agg(
        F.count("*").alias("drafts"), total("amount").alias("ordered_value")
    )


def _with_nested_lines(
    headers: DataFrame, lines: DataFrame, menu: Menu, how: str
) -> DataFrame:
    nested = nest_lines(price_lines(parse_quantities(lines), menu), menu)
    return headers.join(nested, "draft_id", how).withColumn(
        "items", F.array_compact("items")
    )


def reject_reason(rules: FormRules) -> Column:
    """Return the first of REJECT_REASONS that applies, or null. Requires the header, `items` and `line_fault`."""
    is_valid_header = F.col("table_id").isin(*rules.tables) & F.col(
        "payment_mode"
    ).isin(*rules.payment_modes)
    reason_index = F.least(
        F.when(~is_valid_header, REJECT_REASONS.index("invalid_domain")),
        F.when(
            F.zeroifnull(F.array_size("items")) == 0,
            REJECT_REASONS.index("empty_order"),
        ),
        F.col("line_fault"),
    )
    return F.get(F.lit(list(REJECT_REASONS)), reason_index)

"""Track the outcome of each order form as its header and lines arrive across any number of batches.

Each outcome is a single row with a fixed schema, regardless of the number of lines. It stores the items
ordered so far and the most severe line error, which is all the line state needed to revalidate the form.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.forms import derive_order_id
from tillflow.functions.times import to_epoch_seconds
from tillflow.menu import Menu
from tillflow.operators.drafts import (
    apply_defaults,
    nest_lines,
    price_lines,
    parse_quantities,
    reject_reason,
)
from tillflow.operators.skew import find_hot_keys, join_salted
from tillflow.rules import DEFAULT_RULES, FormRules
from tillflow.schemas import DRAFT_ORDER, EVENT_SCHEMA

PUBLISHED = "published"

_JOIN_KEYS = ["draft_id"]


def update_form_outcomes(
    headers: DataFrame,
    lines: DataFrame,
    previous_outcomes: DataFrame | None,
    menu: Menu,
    rules: FormRules = DEFAULT_RULES,
    by_entry_time: bool = False,
) -> DataFrame:
    """Return updated outcomes for forms with a new header or new lines, given their `previous_outcomes`.

    `status` is 'published', a rejection reason, or null while the header is missing. `is_due` flags newly
    accepted forms. Lines that arrive after acceptance only increment `late_lines`.

    By default, a form is validated against all lines received. With `by_entry_time`, it is validated against
    the lines entered up to its submission, then revalidated on each new line while it remains rejected.
    """
    headers = apply_defaults(headers, rules)
    lines = parse_quantities(lines)
    if previous_outcomes is None:
        return _validate_forms(headers, lines, None, menu, rules, by_entry_time)

    is_published = F.col("status").eqNullSafe(PUBLISHED)
    published = previous_outcomes.filter(is_published)
    pending = previous_outcomes.filter(~is_published)
    submitted = pending.filter(F.col("status").isNotNull()).select(*DRAFT_ORDER)
    headers = submitted.unionByName(headers.join(submitted, _JOIN_KEYS, "left_anti"))
    pending_lines = pending.select("draft_id", F.inline("items")).drop("price")
    all_lines = lines.unionByName(pending_lines, allowMissingColumns=True)
    validated = _validate_forms(
        headers,
        all_lines,
        pending.select("draft_id", "line_fault"),
        menu,
        rules,
        by_entry_time,
    )

    late_line_updates = {
        "late_lines": F.col("late_lines") + F.col("count"),
        "is_due": F.lit(False),
    }
    updated_published = published.join(
        lines.groupBy(_JOIN_KEYS).count(), _JOIN_KEYS
    ).withColumns(late_line_updates)
    return validated.join(published, _JOIN_KEYS, "left_anti").unionByName(
        updated_published.select(validated.columns)
    )


def build_outcome_report(outcomes: DataFrame) -> DataFrame:
    """Return each submitted form's status, plus its event fields and late line count if it was published."""
    published_cols = (
        F.when(F.col("status") == PUBLISHED, F.col(name)).alias(name)
        for name in (*EVENT_SCHEMA, "late_lines")
    )
    return outcomes.filter(F.col("status").isNotNull()).select(
        "draft_id", "status", *published_cols
    )


def _validate_forms(
    headers: DataFrame,
    lines: DataFrame,
    known_faults: DataFrame | None,
    menu: Menu,
    rules: FormRules,
    by_entry_time: bool,
) -> DataFrame:
    forms = headers.withColumn("judged_at", F.col("submitted_at"))
    lines = price_lines(lines, menu)
    late_fault = F.lit(None)
    late_line_count = F.lit(0).cast("bigint")
    if by_entry_time:
        forms = _with_validation_time(headers, lines)
        lines_with_cutoff = join_salted(
            lines,
            forms.select("draft_id", "judged_at"),
            _JOIN_KEYS,
            find_hot_keys(lines, _JOIN_KEYS),
            "left",
        )
        is_late = (F.col("entered_at") > F.col("judged_at")).eqNullSafe(True)
        late_summary = nest_lines(lines_with_cutoff.filter(is_late), menu).select(
            "draft_id", F.struct("line_fault", "lines").alias("late")
        )
        forms = forms.join(late_summary, _JOIN_KEYS, "left")
        lines = lines_with_cutoff.filter(~is_late)
        late_fault = F.col("late.line_fault")
        late_line_count = F.zeroifnull("late.lines")

    forms = forms.join(nest_lines(lines, menu), _JOIN_KEYS, "full").withColumn(
        "items", F.array_compact("items")
    )
    if known_faults is not None:
        forms = forms.join(
            known_faults.withColumnRenamed("line_fault", "known_fault"),
            _JOIN_KEYS,
            "left",
        )
        forms = forms.withColumn("line_fault", F.least("line_fault", "known_fault"))
    is_submitted = F.col("submitted_at").isNotNull()
    is_due = F.col("is_due")
    forms = forms.withColumn("is_due", is_submitted & reject_reason(rules).isNull())
    forms = forms.withColumn(
        "line_fault", F.when(~is_due, F.least("line_fault", late_fault))
    )
    return forms.select(
        *DRAFT_ORDER,
        F.when(is_due, PUBLISHED)
        .when(is_submitted, reject_reason(rules))
        .alias("status"),
        "line_fault",
        "items",
        "amount",
        F.when(is_due, derive_order_id(F.col("draft_id"))).alias("order_id"),
        F.when(is_due, to_epoch_seconds(F.col("judged_at"))).alias("timestamp"),
        F.when(is_due, late_line_count).alias("late_lines"),
        "is_due",
    )


def _with_validation_time(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `judged_at`, the later of the submission time and the first entry time of a positive-quantity line.

    A new line never clears an error, so only a form rejected solely for being empty can pass revalidation.
    """
    entered_at = F.coalesce("entered_at", F.timestamp_micros(F.lit(-(2**62))))
    first_entry_times = (
        lines.filter(F.col("quantity") > 0)
        .groupBy(_JOIN_KEYS)
        .agg(F.min(entered_at).alias("first_ordered"))
    )
    return headers.join(first_entry_times, _JOIN_KEYS, "left").withColumn(
        "judged_at", F.greatest("submitted_at", "first_ordered")
    )

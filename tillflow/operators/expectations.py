"""Named data quality rules that drop failing rows and report passed and dropped counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillflow.functions.times import to_utc_date


@dataclass(frozen=True)
class Expectation:
    """A data quality rule defined by a SQL condition. A null result counts as a failure."""

    name: str
    condition: str

    @property
    def holds(self) -> Column:
        return F.coalesce(F.expr(self.condition), F.lit(False))


@dataclass(frozen=True)
class RuleCounts:
    passed: int = 0
    dropped: int = 0

    def __add__(self, other: RuleCounts) -> RuleCounts:
        return RuleCounts(self.passed + other.passed, self.dropped + other.dropped)


# Pipeline expectations for the silver and gold layers, respectively.
VALID_JSON_PARSE = Expectation("valid_json_parse", "order_id IS NOT NULL")
VALID_ORDER_ID = Expectation("valid_order_id", "order_id IS NOT NULL")


def expect_or_drop(
    df: DataFrame, rule: Expectation, observation: Observation | None = None
) -> DataFrame:
    """Keep the rows that pass, counting `passed` and `dropped` without a second scan.

    Streaming queries report the counts in their progress under the rule's name; batch queries use `observation`.
    """
    counts = F.count_if(rule.holds).alias("passed"), F.count_if(~rule.holds).alias(
        "dropped"
    )
    return df.observe(observation or rule.name, *counts).filter(rule.holds)


def daily_rule_counts(parsed: DataFrame, *rules: Expectation) -> DataFrame:
    """Count `checked` and `passed` per arrival day and rule. Each rule checks rows that passed all earlier rules."""
    passes_rules = F.lit(True)
    counts = []
    for rule in rules:
        checked = F.count_if(passes_rules).alias("checked")
        passes_rules = passes_rules & rule.holds
        passed = F.count_if(passes_rules).alias("passed")
        counts.append(F.struct(F.lit(rule.name).alias("rule_name"), checked, passed))
    by_day = parsed.groupBy(to_utc_date(F.col("record_time")).alias("day"))
    return by_day.agg(F.array(*counts).alias("rules")).select("day", F.inline("rules"))

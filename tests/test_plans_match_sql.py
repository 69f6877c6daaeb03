"""Compare each plan expressible in SQL with its reference query, run by DuckDB on the same files."""

import re
from importlib import import_module
from inspect import signature

import pytest

from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import reopen_with_new_catalog
from tests.work import SLOW_OPERATORS, ExecutionMetrics
from tillflow.cli import PLANS
from tillflow.plans import forms, forms_sql, gold


def get_reference_sql(plan_name: str) -> str | None:
    return getattr(
        import_module(f"{PLANS[plan_name].__module__}_sql"), plan_name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_sql_without_python_udfs_or_cross_joins(spark, data_dir, name):
    metrics = ExecutionMetrics(spark)
    assert_matches_sql(
        PLANS[name](spark, str(data_dir)), get_reference_sql(name), data_dir
    )
    assert not re.search(SLOW_OPERATORS, metrics.plans())


@pytest.mark.parametrize(
    "name", [name for name in PLANS if "warehouse" in signature(PLANS[name]).parameters]
)
def test_rerun_on_same_warehouse_is_idempotent(spark, awkward_dir, warehouse, name):
    first_result = to_multiset(PLANS[name](spark, str(awkward_dir), warehouse))
    assert (
        first_result
        and to_multiset(
            PLANS[name](spark, str(awkward_dir), reopen_with_new_catalog(warehouse))
        )
        == first_result
    )


def test_published_orders_match_sql_and_have_six_digit_ids(spark, data_dir):
    published_df = forms.order_publishing(spark, str(data_dir))
    assert_matches_sql(
        published_df.drop("order_id"), forms_sql.PUBLISHED_ORDER_CONTENTS, data_dir
    )
    assert all(100_000 <= row.order_id <= 999_999 for row in published_df.collect())


def test_live_outcomes_match_point_in_time_validation(spark, data_dir):
    outcomes_df = forms.live_order_publishing(spark, str(data_dir))
    assert_matches_sql(
        outcomes_df.drop("order_id"), forms_sql.LIVE_FORM_OUTCOMES, data_dir
    )
    assert outcomes_df.filter(
        "(status = 'published') != (order_id IS NOT NULL)"
    ).isEmpty()


def test_order_feed_sorts_by_timestamp_string_desc_nulls_last(spark, data_dir):
    timestamps = [
        row.timestamp_standard
        for row in gold.order_feed(spark, str(data_dir)).collect()
    ]
    assert None in timestamps
    assert timestamps == sorted(timestamps, key=lambda ts: ts or "", reverse=True)

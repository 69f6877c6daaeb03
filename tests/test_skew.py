"""Test that results remain correct when the key distribution is heavily skewed."""

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_datasets
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import LandingZone, make_header, make_line, order
from tillflow.operators.skew import (
    find_hot_keys_from_counts,
    find_hot_keys,
    join_salted,
)
from tillflow.plans import (
    audits,
    audits_sql,
    forms,
    forms_sql,
    live,
    live_sql,
    sales,
    sales_sql,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: keys 0, 1 and null each cover 25% of the rows; the remaining keys are unique."""
    key = F.expr("CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN NULL ELSE id END")
    return spark.range(0, 48_000, numPartitions=7).select(key.alias("key"))


def test_sketches_find_same_hot_keys_as_exact_counts(rows):
    hot_keys = find_hot_keys(rows, ["key"])
    assert len(hot_keys) == 3 and set(hot_keys) == set(
        find_hot_keys_from_counts(rows.groupBy("key").count(), ["key"], "count")
    )
    assert (
        find_hot_keys(rows.filter("key > 1"), ["key"])
        == find_hot_keys(rows.filter("key < 0"), ["key"])
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(0, 300, 3).selectExpr("id AS key", "-id AS value")
    joined_df = join_salted(rows, lookup_df, ["key"], find_hot_keys(rows, ["key"]), how)
    assert to_multiset(joined_df) == to_multiset(rows.join(lookup_df, "key", how))


@pytest.fixture(scope="module")
def stuck_sender_dir(spark, tmp_path_factory):
    """Write the edge-case datasets plus orders sharing one timestamp and two very large forms, one with no header."""
    skewed_datasets = {
        "order_events": [order(order_id=n % 5_000) for n in range(12_000)],
        "draft_orders": [make_header(1)],
        "draft_lines": [make_line(draft_id, "Tea", "2") for draft_id in (1, 2)]
        * 12_000,
    }
    landing_zone = LandingZone(spark, tmp_path_factory.mktemp("stuck"))
    for name, base_rows in generate_edge_case_datasets().items():
        for batch_index in range(3):
            landing_zone.deliver(
                name, (base_rows + skewed_datasets.get(name, []))[batch_index::3]
            )
    return landing_zone.path


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        pytest.param(
            sales.revenue_running_total,
            sales_sql.REVENUE_RUNNING_TOTAL,
            id="running_total",
        ),
        pytest.param(
            audits.resent_orders, audits_sql.RESENT_ORDERS, id="resent_orders"
        ),
        pytest.param(
            forms.draft_line_pricing, forms_sql.DRAFT_LINE_PRICING, id="line_pricing"
        ),
        pytest.param(
            live.live_kitchen_tickets,
            live_sql.LIVE_KITCHEN_TICKETS,
            id="kitchen_tickets",
        ),
    ],
)
def test_plans_with_salted_joins_match_sql(spark, stuck_sender_dir, plan, sql):
    assert_matches_sql(plan(spark, str(stuck_sender_dir)), sql, stuck_sender_dir)

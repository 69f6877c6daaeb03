"""Test approximate aggregations and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from tests.comparing import to_multiset, connect_duckdb
from tests.rows import (
    MONDAY_EPOCH_SECONDS,
    make_timestamp,
    delete_last_commit,
    order,
    record,
)
from tillflow import tables
from tillflow.menu import DEFAULT_MENU
from tillflow.operators.order_values import stratified_sample
from tillflow.operators.topic_health import find_frequent_order_ids
from tillflow.plans import audits, baskets, live, sales, topic
from tillflow.plans.common_sql import (
    EVENT_DAY,
    EVENT_WEEK,
    IS_DATED,
    TOPIC_ORDERS,
    units,
    utc_day,
)
from tillflow.streaming.monitors import track_delay_quantiles
from tillflow.streaming.sinks import await_streams


def assert_ranks_within(
    estimates, quantiles, values: list[int], rank_error: float
) -> None:
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert bisect_right(values, estimate) >= (quantile - rank_error) * len(values)
        assert bisect_left(values, estimate) <= (quantile + rank_error) * len(values)


def test_order_value_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT ({EVENT_WEEK}, table_id), list(amount ORDER BY amount)
        FROM order_events WHERE amount IS NOT NULL GROUP BY ALL
    """)
    amounts = dict(exact.fetchall())
    for row in sales.approx_order_value_quantiles(spark, str(data_dir)).collect():
        values = amounts.pop((row.week, row.table_id))
        assert row.orders == len(values)
        assert_ranks_within(row[3:], (0.5, 0.9, 0.99), values, 0.01)
    assert not amounts


def test_delay_quantiles_are_within_half_percent_rank_error(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH {TOPIC_ORDERS}
        SELECT {utc_day("record_time")}, list_sort(list(epoch_us(record_time) // 1000 - timestamp * 1000))
        FROM topic_orders WHERE {IS_DATED} GROUP BY ALL
    """)
    delays = dict(exact.fetchall())
    for row in live.approx_live_delay_quantiles(spark, str(data_dir)).collect():
        values = delays.pop(row.day)
        assert row.orders == len(values)
        assert_ranks_within(row[2:], (0.5, 0.95, 0.99), values, 0.005)
    assert not delays


def test_delay_quantiles_for_high_volume_day_survive_restarts(inbox, warehouse):
    delay_seconds = range(30_000)
    for batch in (delay_seconds[20_000:], delay_seconds[:20_000]):
        records = [
            record(
                order(timestamp=MONDAY_EPOCH_SECONDS - n),
                n,
                make_timestamp(MONDAY_EPOCH_SECONDS),
            )
            for n in batch
        ]
        inbox.deliver("topic_records", records)
        table = warehouse.table(tables.DELAY_QUANTILES)
        await_streams(track_delay_quantiles(inbox.stream("topic_records"), table))
        delete_last_commit(table)
    (row,) = table.read().collect()
    assert row.orders == len(delay_seconds)
    assert_ranks_within(
        row[2:], (0.5, 0.95, 0.99), [1_000 * n for n in delay_seconds], 0.005
    )


def test_approx_distinct_baskets_are_within_five_percent(spark, data_dir):
    basket_sql = ", ".join(units(repr(name)) for name in DEFAULT_MENU.names)
    exact = connect_duckdb(data_dir).sql(f"""
        WITH orders AS (SELECT {EVENT_DAY} AS day, [{basket_sql}] AS basket FROM order_events WHERE {IS_DATED})
        SELECT period, (count(*), count(DISTINCT basket))
        FROM orders, (VALUES (('day', day)), (('month', date_trunc('month', day)::DATE)), (('all', NULL)))
            AS periods(period)
        GROUP BY period
    """)
    counts = dict(exact.fetchall())
    for row in baskets.approx_distinct_baskets(spark, str(data_dir)).collect():
        order_count, distinct_count = counts.pop((row.grain, row.period_start))
        assert row.orders == order_count
        assert abs(row.baskets - distinct_count) <= max(2, 0.05 * distinct_count)
    assert not counts


def assert_frequent_ids(heavy_hitters, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {row.order_id for row in heavy_hitters} >= {
        key for key, n in exact_counts.items() if n >= 0.01 * total
    }
    for row in heavy_hitters:
        assert row.all_orders == total and exact_counts[row.order_id] >= 0.005 * total
        assert abs(row.estimated_orders - exact_counts[row.order_id]) <= 0.005 * total


def test_detects_heavy_hitter_order_ids(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"WITH {TOPIC_ORDERS} SELECT order_id, count(*) FROM topic_orders GROUP BY 1"
    )
    heavy_hitters = topic.approx_frequent_order_ids(spark, str(data_dir)).collect()
    assert heavy_hitters
    assert_frequent_ids(heavy_hitters, Counter(dict(exact.fetchall())))


def test_heavy_hitter_thresholds_hold_with_high_cardinality_ids(spark):
    # ID 1 appears in exactly 1% of orders, ID 2 in just under 0.5%, and every other ID once.
    order_id = F.expr(
        "CASE WHEN id % 100 = 0 THEN 1 WHEN id % 200 = 1 AND id > 1 THEN 2 ELSE id + 10 END"
    )
    payload = F.to_json(F.struct(order_id.alias("order_id"))).alias("record_value")
    heavy_hitters = find_frequent_order_ids(
        spark.range(0, 200_000, numPartitions=7).select(payload), 0.01
    ).collect()
    assert_frequent_ids(
        heavy_hitters, Counter({1: 2_000, 2: 999}) + Counter(range(10, 197_011))
    )


def test_audit_sample_draws_five_source_orders_per_stratum_without_bias(
    spark, data_dir
):
    population = connect_duckdb(data_dir).sql(f"""
        SELECT ({EVENT_DAY}, payment_mode), list((order_id, timestamp, table_id, amount))
        FROM order_events GROUP BY ALL
    """)
    samples_by_stratum: dict[tuple, list] = {}
    for row in audits.audit_sample(spark, str(data_dir)).collect():
        samples_by_stratum.setdefault((row.day, row.payment_mode), []).append(row)

    ranks: dict[int, list[float]] = {1: [], 3: []}
    for stratum, orders in population.fetchall():
        sample = samples_by_stratum.pop(stratum)
        assert sorted(row.draw_no for row in sample) == list(
            range(1, min(5, len(orders)) + 1)
        )
        assert {row.stratum_orders for row in sample} == {len(orders)}
        assert Counter(row[4:] for row in sample) <= Counter(orders)
        for field_index in ranks if len(orders) > 5 else ():
            stratum_values = [order_row[field_index] for order_row in orders]
            ranks[field_index] += [
                relative_rank(row[4 + field_index], stratum_values) for row in sample
            ]
    assert not samples_by_stratum
    assert all(
        0.43 <= mean(values) <= 0.57 for values in ranks.values() if len(values) >= 500
    )


def relative_rank(value: int | None, population: list[int | None]) -> float:
    keys = sorted((x is not None, x or 0) for x in population)
    key = (value is not None, value or 0)
    return (bisect_left(keys, key) + bisect_right(keys, key) - 1) / 2 / (len(keys) - 1)


def test_stratified_sample_draws_duplicates_independently_and_is_partition_invariant(
    spark,
):
    # In each of the 2,000 strata, 20 of the 30 rows are identical.
    df = spark.range(60_000).selectExpr(
        "id % 2000 AS stratum", "least(id div 2000, 10) AS n"
    )
    sample_df = stratified_sample(df, ["stratum"], 5)
    assert to_multiset(sample_df) == to_multiset(
        stratified_sample(df.repartition(7), ["stratum"], 5)
    )
    assert abs(sample_df.filter("n = 10").count() / 10_000 - 2 / 3) < 0.02

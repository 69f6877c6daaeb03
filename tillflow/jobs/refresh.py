"""Full refresh of the gold table, and the query that verifies it."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation

from tillflow.menu import DEFAULT_MENU, Menu
from tillflow.operators.expectations import VALID_ORDER_ID, RuleCounts, expect_or_drop
from tillflow.operators.gold import widen_orders
from tillflow.sources.warehouse import Table

log = logging.getLogger(__name__)


def refresh_gold(
    silver: DataFrame, gold: Table, menu: Menu = DEFAULT_MENU, time_zone: str = "UTC"
) -> RuleCounts:
    """Rebuild gold from a silver snapshot, switch readers over, and return the passed and dropped row counts.

    Settings apply retroactively: a new list price overwrites the item's `_P` column for all historical orders.
    """
    observation = Observation()
    wide_orders = widen_orders(
        silver, menu, time_zone, with_day=gold.spec.partition_by == "day"
    )
    gold.replace(expect_or_drop(wide_orders, VALID_ORDER_ID, observation))
    counts = RuleCounts(**observation.get)
    log.info(
        "%s: %d passed, %d dropped", VALID_ORDER_ID.name, counts.passed, counts.dropped
    )
    return counts


def read_order_feed(
    gold: Table, quantity_columns: Sequence[str] = ("Masala_Dosa_Q", "Coffee_Q")
) -> DataFrame:
    """Return the time, payment mode, amount and selected quantities of all published orders, newest first.

    Ties are broken by input partition ID. This avoids skew in the sort when a stuck clock gives many orders
    the same timestamp.
    """
    quantities_sql = "".join(
        f", `{name.replace('`', '``')}`" for name in quantity_columns
    )
    gold.attach()
    return gold.spark.sql(f"""
        SELECT timestamp_standard, payment_mode, amount{quantities_sql}
        FROM {gold.name}
        ORDER BY timestamp_standard DESC, spark_partition_id()
        """)

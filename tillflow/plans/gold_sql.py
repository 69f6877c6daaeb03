"""Expected results of the gold plans, as DuckDB SQL queries."""

from tillflow.menu import DEFAULT_MENU
from tillflow.plans.common_sql import (
    EVENT_DAY,
    entries,
    gold_columns,
    build_panels_query,
)

GOLD_REFRESH = f"SELECT {gold_columns()} FROM order_events"

ORDER_FEED = f"""
SELECT timestamp_standard, payment_mode, amount, Masala_Dosa_Q, Coffee_Q
FROM ({GOLD_REFRESH})
ORDER BY timestamp_standard DESC NULLS LAST
"""

GOLD_DASHBOARD = build_panels_query("order_events")

GOLD_INCREMENTAL_REFRESH = (
    f"SELECT {gold_columns()}, {EVENT_DAY} AS day FROM order_events"
)

# India has been 19,800 seconds ahead of UTC since 1945.
GOLD_MENU_CHANGE_REBUILD = f"""
SELECT {gold_columns(DEFAULT_MENU.with_prices({"Coffee": 18, "Millet Upma": 45}), 19_800)} FROM order_events
"""

MENU_DIMENSION = """
SELECT name, pos, price,
       replace(name, ' ', '_') || '_Q' AS quantity_column,
       replace(name, ' ', '_') || '_P' AS price_column,
       (3 + 2 * row_number() OVER (ORDER BY pos))::INT AS quantity_position
FROM menu
"""

ORDER_LINE_FACTS = f"""
SELECT order_id, "timestamp", table_id, entry_no, name, quantity, sold.price,
       quantity::BIGINT * sold.price AS line_amount, menu.price AS list_price
FROM {entries("order_events")} AS sold LEFT JOIN menu USING (name)
UNION ALL BY NAME
SELECT order_id, "timestamp", table_id FROM order_events WHERE coalesce(len(items), 0) = 0
"""

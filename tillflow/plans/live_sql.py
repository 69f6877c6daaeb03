"""Expected final contents of the streaming tables, expressed in DuckDB SQL."""

from tillflow.plans.common_sql import (
    EFFECTIVE_PRICES,
    EVENT_COLUMNS,
    EVENT_DAY,
    FORM_LINES,
    IS_DATED,
    POSITION_COLUMNS,
    REVENUE,
    TOPIC_ORDERS,
    entries,
    epoch_second,
    item_units,
    build_panels_query,
)

LIVE_DASHBOARD = f"WITH {TOPIC_ORDERS} {build_panels_query('topic_orders')}"

LIVE_TABLE_STATUS = f"""
WITH {TOPIC_ORDERS}
SELECT table_id, count(*) OVER (PARTITION BY table_id) AS orders,
       order_id, "timestamp", customer_per_order, payment_mode, amount
FROM topic_orders
WHERE table_id IS NOT NULL AND timestamp BETWEEN 0 AND {epoch_second("record_time")}
QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY (timestamp, record_time, {POSITION_COLUMNS}) DESC) = 1
"""

LIVE_REVENUE_PER_MINUTE = f"""
WITH {TOPIC_ORDERS}
SELECT timestamp // 60 * 60 AS minute_start, count(*) AS orders, {REVENUE} AS revenue
FROM topic_orders
WHERE {IS_DATED}
GROUP BY ALL
"""

LIVE_TRENDING_ITEMS = f"""
WITH {TOPIC_ORDERS}
SELECT (timestamp // 900 - back) * 900 AS window_start, name, count(*) AS orders, sum(units)::BIGINT AS units
FROM {item_units("topic_orders")}, range(4) AS steps(back)
WHERE {IS_DATED} AND units > 0
GROUP BY ALL
"""

LIVE_DAILY_SUMMARY_UPSERT = f"""
WITH {TOPIC_ORDERS}
SELECT {EVENT_DAY} AS day, table_id, payment_mode, count(*) AS orders, {REVENUE} AS revenue,
       max(amount) AS largest_amount, max(record_time) AS last_arrival
FROM topic_orders
GROUP BY ALL
"""

LIVE_DUPLICATE_REMOVAL = (
    f"WITH {TOPIC_ORDERS} SELECT DISTINCT {EVENT_COLUMNS} FROM topic_orders"
)

LIVE_TILL_SESSIONS = """
WITH pauses AS (
    SELECT *, epoch_us(submitted_at) - lag(epoch_us(submitted_at)) OVER by_till AS pause
    FROM draft_orders WHERE till_id IS NOT NULL
    WINDOW by_till AS (PARTITION BY till_id ORDER BY submitted_at)
),
numbered AS (
    SELECT *, sum(if(pause >= 1800000000, 1, 0)) OVER (PARTITION BY till_id ORDER BY submitted_at) AS spell
    FROM pauses
)
SELECT till_id, min(submitted_at) AS first_at, max(submitted_at) AS last_at, count(*) AS drafts,
       sum(coalesce(customer_per_order, 1))::BIGINT AS guests
FROM numbered
GROUP BY till_id, spell
"""

LIVE_KITCHEN_TICKETS = f"""
WITH {FORM_LINES}
SELECT draft_id, coalesce(table_id, 'T1') AS table_id, name, quantity, entered_at, submitted_at
FROM form_lines JOIN draft_orders USING (draft_id)
WHERE quantity > 0 AND entered_at BETWEEN submitted_at - INTERVAL 30 MINUTES AND submitted_at
"""

LIVE_PRICE_ALERTS = f"""
WITH {TOPIC_ORDERS}, {EFFECTIVE_PRICES},
sold AS (SELECT *, timestamp * 1000000 AS since FROM {entries("topic_orders")} WHERE {IS_DATED})
SELECT {POSITION_COLUMNS}, entry_no, order_id, name, price AS charged_price, due_price
FROM sold ASOF JOIN due_prices USING (name, since)
WHERE price <> due_price
"""

PRICE_HISTORY_MERGE = f"""
WITH {EFFECTIVE_PRICES},
steps AS (
    SELECT * FROM due_prices
    QUALIFY due_price IS DISTINCT FROM lag(due_price) OVER (PARTITION BY name ORDER BY since)
)
SELECT name, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY name ORDER BY since) AS valid_to, due_price AS price
FROM steps
QUALIFY due_price IS NOT NULL
"""

"""Expected results of the audit plans, as DuckDB SQL queries."""

from tillflow.plans.common_sql import (
    EFFECTIVE_PRICES,
    EVENT_COLUMNS,
    EVENT_DAY,
    IS_DATED,
    PAYMENT_MODES,
    TABLES,
    entries,
    epoch_second,
    item_units,
)

EVENT_DOMAIN_VIOLATIONS = f"""
WITH counted AS (
    SELECT order_id, "timestamp",
           (table_id IN {TABLES} IS NOT TRUE)::INT AS "table",
           (payment_mode IN {PAYMENT_MODES} IS NOT TRUE)::INT AS payment_mode,
           (customer_per_order BETWEEN 1 AND 10 IS NOT TRUE)::INT AS party_size,
           len([entry FOR entry IN items IF list_contains(names, entry.name) IS NOT TRUE])::INT AS menu_item,
           len([entry FOR entry IN items IF entry.quantity BETWEEN 0 AND 50 IS NOT TRUE])::INT AS quantity
    FROM order_events, (SELECT list(name) AS names FROM menu)
)
SELECT *
FROM counted UNPIVOT (offenders FOR rule_name IN ("table", payment_mode, party_size, menu_item, quantity))
WHERE offenders > 0
"""

EVENT_AMOUNT_RECONCILIATION = """
WITH charged AS (
    SELECT *, [entry.quantity::BIGINT * entry.price
               FOR entry IN coalesce(items, []) IF entry.quantity > 0] AS terms
    FROM order_events
)
SELECT order_id, "timestamp", amount,
       CASE WHEN list_count(terms) = len(terms)
            THEN coalesce(list_sum(terms), 0) END::BIGINT AS computed_amount,
       amount - computed_amount AS difference,
       CASE WHEN len(terms) = 0 THEN 'empty_order' ELSE 'total_mismatch' END AS reason
FROM charged
WHERE len(terms) = 0 OR difference IS DISTINCT FROM 0
"""


def _profile_field(field: str) -> str:
    prefix, _, column = field.rpartition(".")
    value_expr = (
        f"length({column})"
        if column in ("table_id", "payment_mode", "name")
        else f'"{column}"::BIGINT'
    )
    return f"""
    SELECT '{field}' AS field_name, count(*) AS total, count(*) - count({column}) AS null_values,
           count(DISTINCT {column}) AS distinct_values, min({value_expr}) AS lowest, max({value_expr}) AS highest
    FROM {entries("order_events") if prefix else "order_events"}
    """


_ORDER_FIELDS = (
    "order_id",
    "table_id",
    "customer_per_order",
    "payment_mode",
    "amount",
    "timestamp",
)
_ENTRY_FIELDS = ("items.name", "items.quantity", "items.price")

SILVER_COLUMN_PROFILE = "UNION ALL".join(
    map(_profile_field, _ORDER_FIELDS + _ENTRY_FIELDS)
)

REVENUE_BRIDGE = f"""
WITH terms AS (
    SELECT "timestamp", amount AS stated FROM order_events
    UNION ALL BY NAME
    SELECT "timestamp", units::BIGINT * price AS listed,
           list_sum([entry.quantity * (entry.price::BIGINT - price) FOR entry IN items IF entry.name = name])
               AS surcharge
    FROM {item_units("order_events")} WHERE units <> 0
    UNION ALL BY NAME
    SELECT "timestamp", quantity::BIGINT * price AS off_menu
    FROM {entries("order_events")} ANTI JOIN menu USING (name)
)
SELECT {EVENT_DAY} AS day,
       coalesce(sum(stated), 0)::BIGINT AS revenue,
       coalesce(sum(listed), 0)::BIGINT AS list_value,
       coalesce(sum(surcharge), 0)::BIGINT AS price_effect,
       coalesce(sum(off_menu), 0)::BIGINT AS off_menu_value,
       revenue - list_value - price_effect - off_menu_value AS unexplained
FROM terms
GROUP BY day
"""

# DuckDB's edit distance counts bytes. The menu is ASCII, so each non-ASCII character can be replaced with '?'.
OFF_MENU_ITEMS = rf"""
WITH sales AS (
    SELECT name, count(*) AS entries, count(DISTINCT order_no) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM {entries("(SELECT row_number() OVER () AS order_no, items FROM order_events)")}
    WHERE name NOT IN (SELECT name FROM menu)
    GROUP BY name
),
matches AS (
    SELECT sales.name, menu.name AS likely_item,
           levenshtein(lower(trim(regexp_replace(sales.name, '[^\x00-\x7F]', '?', 'g'), ' ')),
                       lower(menu.name))::INT AS distance
    FROM sales, menu
    QUALIFY row_number() OVER (PARTITION BY sales.name ORDER BY distance, pos) = 1 AND distance <= 2
)
SELECT * FROM sales LEFT JOIN matches USING (name)
"""

CHARGED_PRICE_AUDIT = f"""
WITH {EFFECTIVE_PRICES},
sold AS (
    SELECT *, timestamp * 1000000 AS since FROM {entries("order_events")}
    WHERE {IS_DATED} AND name IN (SELECT name FROM price_changes)
)
SELECT name, {EVENT_DAY} AS day, count(*) AS entries,
       count(*) FILTER (due_price IS NULL) AS unlisted,
       count(*) FILTER (price > due_price) AS overcharged,
       count(*) FILTER (price < due_price) AS undercharged,
       coalesce(sum(quantity * (price::BIGINT - due_price)), 0)::BIGINT AS net_difference
FROM sold ASOF LEFT JOIN due_prices USING (name, since)
GROUP BY ALL
"""

PRICE_ROLLOUT_LAG = f"""
WITH {EFFECTIVE_PRICES},
steps AS (
    SELECT *, lag(due_price) OVER (PARTITION BY name ORDER BY since) AS previous_price
    FROM due_prices
    QUALIFY previous_price IS DISTINCT FROM due_price
),
sold AS (SELECT *, timestamp * 1000000 AS since FROM {entries("order_events")} WHERE {IS_DATED})
SELECT name, effective_at AS valid_from, previous_price, due_price, count(*) AS entries,
       count(*) FILTER (price = previous_price) AS stale_entries,
       max(timestamp - {epoch_second("effective_at")}) FILTER (price = previous_price) AS lag_seconds,
       coalesce(sum(quantity * (due_price::BIGINT - price)) FILTER (price = previous_price), 0)::BIGINT
           AS lost_revenue
FROM sold ASOF JOIN steps USING (name, since)
GROUP BY name, effective_at, previous_price, due_price
HAVING count(previous_price + due_price) > 0
"""

ORDER_ID_COLLISIONS = f"""
SELECT order_id, count(*) AS events, count(DISTINCT ({EVENT_COLUMNS})) AS distinct_events,
       CASE distinct_events WHEN 1 THEN 'copies' WHEN events THEN 'collision' ELSE 'both' END AS kind,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM order_events
GROUP BY order_id
HAVING events > 1
"""

_CONTENT_COLUMNS = "table_id, customer_per_order, payment_mode, items, amount"

RESENT_ORDERS = f"""
WITH pauses AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY {_CONTENT_COLUMNS} ORDER BY timestamp) AS pause
    FROM order_events WHERE {IS_DATED}
),
numbered AS (
    SELECT *, sum(if(pause > 120, 1, 0)) OVER (PARTITION BY {_CONTENT_COLUMNS} ORDER BY timestamp) AS chain
    FROM pauses
)
SELECT table_id, payment_mode, amount, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(*) AS events, count(DISTINCT order_id) AS order_ids, amount * (order_ids - 1) AS suspect_revenue
FROM numbered
GROUP BY {_CONTENT_COLUMNS}, chain
HAVING order_ids > 1
"""

NET_REVENUE_BY_DAY = f"""
WITH parts AS (
    SELECT 'stated' AS part, "timestamp", amount FROM order_events
    UNION ALL SELECT 'distinct', "timestamp", amount FROM (SELECT DISTINCT {EVENT_COLUMNS} FROM order_events)
    UNION ALL SELECT 'resent', last_timestamp, suspect_revenue FROM ({RESENT_ORDERS})
)
SELECT {EVENT_DAY} AS day,
       coalesce(sum(amount) FILTER (part = 'stated'), 0)::BIGINT AS revenue,
       revenue - coalesce(sum(amount) FILTER (part = 'distinct'), 0)::BIGINT AS copied_revenue,
       coalesce(sum(amount) FILTER (part = 'resent'), 0)::BIGINT AS resent_revenue,
       revenue - copied_revenue - resent_revenue AS net_revenue
FROM parts
GROUP BY day
"""

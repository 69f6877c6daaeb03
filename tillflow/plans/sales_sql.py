"""Expected results of the sales plans, expressed in DuckDB SQL."""

from tillflow.plans.common_sql import (
    EVENT_DAY,
    EVENT_MONTH,
    EVENT_WEEK,
    IS_DATED,
    PARTY_SIZE,
    PAYMENT_MODES,
    REVENUE,
    TOPIC_ORDERS,
    item_units,
    json_integer,
    format_timestamp,
)

_REVENUE_METRICS = f"""
count(*) AS orders, count(amount) AS priced_orders, {REVENUE} AS revenue, avg(amount) AS average_amount
"""

TOTAL_REVENUE = f"SELECT {_REVENUE_METRICS} FROM order_events"

REVENUE_BY_DAY = (
    f"SELECT {EVENT_DAY} AS day, {_REVENUE_METRICS} FROM order_events GROUP BY day"
)

ITEM_POPULARITY = f"""
SELECT name, sum(units)::BIGINT AS units, count(*) FILTER (units > 0) AS orders,
       row_number() OVER (ORDER BY sum(units) DESC, name)::INT AS place
FROM {item_units("order_events")}
GROUP BY name
"""

BEST_SELLERS_BY_DAY = f"""
WITH sold AS (
    SELECT {EVENT_DAY} AS day, name, sum(units)::BIGINT AS units
    FROM {item_units("order_events")} WHERE {IS_DATED} GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY units DESC, name)::INT AS place, name, units
FROM sold
WHERE units > 0
QUALIFY place <= 3
"""

PAYMENT_SPLIT = f"""
SELECT payment_mode, count(*) AS orders, {REVENUE} AS revenue, count(*) / sum(count(*)) OVER () AS order_share
FROM order_events
GROUP BY payment_mode
"""

ITEM_REVENUE_SHARE = f"""
WITH sold AS (
    SELECT {EVENT_MONTH} AS month, name, pos, sum(units)::BIGINT AS units,
           sum(units::BIGINT * price)::BIGINT AS list_value
    FROM {item_units("order_events")} GROUP BY ALL
),
totals AS (SELECT *, nullif(sum(list_value) OVER (PARTITION BY month), 0) AS total FROM sold)
SELECT month, name, units, list_value, list_value / total AS value_share,
       sum(list_value) OVER (PARTITION BY month ORDER BY list_value DESC, pos) / total AS cumulative_share
FROM totals
"""

LATEST_ORDERS = f"""
SELECT row_number() OVER (ORDER BY timestamp DESC, order_id, amount, table_id, payment_mode)::INT AS place,
       {format_timestamp()} AS timestamp_standard, order_id, amount, table_id, payment_mode
FROM order_events
WHERE {IS_DATED}
QUALIFY place <= 100
"""

REVENUE_CUBE = f"""
SELECT grouping(month, table_id, payment_mode)::INT AS rolled_up, month, table_id, payment_mode,
       count(*) AS orders, {REVENUE} AS revenue
FROM (SELECT *, {EVENT_MONTH} AS month FROM order_events)
GROUP BY CUBE (month, table_id, payment_mode)
HAVING orders > 0
"""

REVENUE_RUNNING_TOTAL = f"""
SELECT order_id, "timestamp", amount,
       count(*) OVER same_day AS day_orders,
       sum(coalesce(amount, 0)) OVER same_day::BIGINT AS day_revenue,
       sum(coalesce(amount, 0)) OVER (ORDER BY timestamp)::BIGINT AS total_revenue
FROM order_events
WHERE {IS_DATED}
WINDOW same_day AS (PARTITION BY timestamp // 86400 ORDER BY timestamp)
"""

REVENUE_TREND = f"""
WITH days AS (SELECT {EVENT_DAY} AS day, {REVENUE} AS revenue FROM order_events WHERE {IS_DATED} GROUP BY day)
SELECT today.day, today.revenue,
       sum(other.revenue) FILTER (today.day - other.day < 7) / 7 AS average_7d,
       sum(other.revenue) FILTER (other.day >= date_trunc('month', today.day))::BIGINT AS month_to_date,
       coalesce(sum(other.revenue) FILTER (today.day - other.day = 7), 0)::BIGINT AS week_before,
       today.revenue / nullif(week_before, 0) AS week_ratio
FROM days AS today JOIN days AS other ON other.day BETWEEN today.day - 31 AND today.day
GROUP BY today.day, today.revenue
"""

PAYMENT_TREND = f"""
WITH paid AS (
    SELECT {EVENT_WEEK} AS week, amount,
           CASE WHEN payment_mode IN {PAYMENT_MODES} THEN payment_mode ELSE 'OTHER' END AS paid_by
    FROM order_events WHERE {IS_DATED}
),
shares AS (
    SELECT week, mode_group, count(*) FILTER (paid_by = mode_group) AS orders,
           coalesce(sum(amount) FILTER (paid_by = mode_group), 0)::BIGINT AS revenue,
           orders / count(*) AS order_share
    FROM paid, (VALUES ('CASH'), ('CARD'), ('UPI'), ('OTHER')) AS modes(mode_group)
    GROUP BY week, mode_group
)
SELECT shares.*, earlier.order_share AS previous_share
FROM shares
LEFT JOIN shares AS earlier ON earlier.week = shares.week - 7 AND earlier.mode_group = shares.mode_group
"""

PEAK_HOURS = f"""
WITH local AS (
    SELECT *, make_timestamp((timestamp + 19800) * 1000000) AS clock FROM order_events WHERE {IS_DATED}
)
SELECT day_no::INT AS weekday, hour_no::INT AS local_hour, count(clock) AS orders,
       coalesce(sum({PARTY_SIZE}), 0)::BIGINT AS guests, {REVENUE} AS revenue,
       orders > 0 AND orders = max(orders) OVER (PARTITION BY day_no) AS is_peak
FROM (SELECT day_no, unnest(range(24)) AS hour_no FROM range(1, 8) AS days(day_no))
LEFT JOIN local ON isodow(clock) = day_no AND hour(clock) = hour_no
GROUP BY day_no, hour_no
"""

HOURLY_ORDER_ANOMALIES = f"""
WITH placed AS (
    SELECT {EVENT_DAY} AS day, timestamp % 86400 // 3600 AS utc_hour, order_id
    FROM order_events WHERE {IS_DATED}
),
hours AS (
    SELECT day, utc_hour::INT AS utc_hour, count(order_id) AS orders,
           median(orders) OVER (PARTITION BY isodow(day), utc_hour) AS usual
    FROM (SELECT day, unnest(range(24)) AS utc_hour FROM (SELECT DISTINCT day FROM placed))
    LEFT JOIN placed USING (day, utc_hour)
    GROUP BY day, utc_hour
),
spreads AS (
    SELECT *, median(abs(orders - usual)) OVER (PARTITION BY isodow(day), utc_hour) AS spread FROM hours
)
SELECT *, CASE WHEN abs(orders - usual) <= 5 * greatest(spread, 1) THEN 'normal'
               WHEN orders > usual THEN 'high' ELSE 'low' END AS verdict
FROM spreads
"""

TABLE_PERFORMANCE = f"""
SELECT table_id, {PARTY_SIZE} AS party_size, count(*) AS orders, {REVENUE} AS revenue,
       revenue / nullif(party_size * count(amount), 0) AS spend_per_guest,
       orders / sum(orders) OVER (PARTITION BY table_id) AS table_share
FROM order_events
GROUP BY table_id, party_size
"""

TABLE_SITTINGS = f"""
WITH pauses AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY table_id ORDER BY timestamp) AS pause
    FROM order_events WHERE {IS_DATED} AND table_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(pause >= 2700, 1, 0)) OVER (PARTITION BY table_id ORDER BY timestamp) AS sitting
    FROM pauses
)
SELECT table_id, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, count(*) AS orders,
       {REVENUE} AS revenue, max({PARTY_SIZE}) AS largest_party
FROM numbered
GROUP BY table_id, sitting
"""

ORDER_VALUE_PERCENTILES = f"""
WITH sorted AS (
    SELECT {EVENT_MONTH} AS month, payment_mode, count(*) AS orders, list(amount ORDER BY amount) AS amounts
    FROM order_events WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT month, payment_mode, orders, amounts[1] AS lowest,
       amounts[(50 * orders + 99) // 100] AS p50,
       amounts[(90 * orders + 99) // 100] AS p90,
       amounts[(99 * orders + 99) // 100] AS p99,
       amounts[orders] AS highest
FROM sorted
"""

REVENUE_CONCENTRATION = f"""
WITH ranked AS (
    SELECT amount,
           (1 + 10 * (row_number() OVER (ORDER BY amount DESC) - 1) // count(*) OVER ())::INT AS decile
    FROM order_events WHERE amount IS NOT NULL
)
SELECT decile, count(*) AS orders, min(amount) AS lowest, max(amount) AS highest, {REVENUE} AS revenue,
       sum(revenue) OVER (ORDER BY decile) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY decile
"""

TIPS_BY_CHANNEL = f"""
WITH {TOPIC_ORDERS},
tipped AS (SELECT *, {json_integer("document", "tip")} AS tip FROM topic_orders)
SELECT {EVENT_MONTH} AS month, json_extract_string(document, '$.channel') AS channel,
       count(*) AS orders, {REVENUE} AS revenue, count(*) FILTER (tip > 0) AS tipped_orders,
       coalesce(sum(tip) FILTER (tip > 0), 0)::BIGINT AS tips, tips / nullif(revenue, 0) AS tip_rate
FROM tipped
GROUP BY month, channel
"""

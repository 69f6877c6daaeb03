"""Expected results of the topic monitoring plans, expressed in DuckDB SQL."""

from tillflow.plans.common_sql import (
    EVENT_COLUMNS,
    EVENT_DAY,
    IS_DATED,
    POSITION_COLUMNS,
    REVENUE,
    TOPIC_ORDERS,
    epoch_second,
    utc_day,
)

OFFSET_GAPS = """
SELECT topic, record_partition,
       lag(record_offset) OVER in_order + 1 AS first_missing,
       record_offset - 1 AS last_missing,
       record_offset - lag(record_offset) OVER in_order - 1 AS missing,
       lag(record_time) OVER in_order AS time_before,
       record_time AS time_after
FROM topic_records
WINDOW in_order AS (PARTITION BY topic, record_partition ORDER BY record_offset)
QUALIFY missing > 0
"""

PARTITION_LOAD = f"""
WITH sized AS (
    SELECT *, coalesce(octet_length(record_value), 0) AS size,
           count(*) OVER (PARTITION BY topic, record_partition, floor({epoch_second("record_time")} / 60))
               AS in_minute
    FROM topic_records
)
SELECT topic, record_partition, count(*) AS records, sum(size)::BIGINT AS payload_bytes,
       max(size) AS largest_payload, max(record_offset) + 1 AS next_offset, max(in_minute) AS peak_per_minute,
       records / avg(records) OVER (PARTITION BY topic) AS load_ratio
FROM sized
GROUP BY topic, record_partition
"""

ARRIVAL_DELAY = f"""
WITH {TOPIC_ORDERS},
delays AS (
    SELECT {utc_day("record_time")} AS day,
           CASE WHEN {IS_DATED} THEN {epoch_second("record_time")} - timestamp END AS delay
    FROM topic_orders
)
SELECT day, count(*) AS orders,
       count(*) FILTER (delay IS NULL) AS undated,
       count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay BETWEEN 0 AND 59) AS under_minute,
       count(*) FILTER (delay BETWEEN 60 AND 3599) AS under_hour,
       count(*) FILTER (delay BETWEEN 3600 AND 86399) AS under_day,
       count(*) FILTER (delay >= 86400) AS later,
       max(delay) AS max_delay
FROM delays
GROUP BY day
"""

OUT_OF_ORDER_EVENTS = f"""
WITH {TOPIC_ORDERS}
SELECT {POSITION_COLUMNS}, order_id, "timestamp", amount,
       max(timestamp) OVER (PARTITION BY topic, record_partition ORDER BY record_offset) AS newest_before,
       newest_before - timestamp AS seconds_behind
FROM topic_orders
WHERE timestamp BETWEEN 0 AND {epoch_second("record_time")}
QUALIFY seconds_behind > 0
"""

LATENESS_LIMIT_LOSSES = f"""
WITH {TOPIC_ORDERS},
lags AS (
    SELECT amount, max(sound) OVER earlier - sound AS behind, max(timestamp) OVER earlier - timestamp AS behind_any
    FROM (SELECT *, CASE WHEN timestamp <= {epoch_second("record_time")} THEN timestamp END AS sound
          FROM topic_orders WHERE {IS_DATED})
    WINDOW earlier AS (
        PARTITION BY topic ORDER BY epoch_us(record_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT limit_seconds, count(*) FILTER (behind > limit_seconds) AS lost_orders,
       coalesce(sum(amount) FILTER (behind > limit_seconds), 0)::BIGINT AS lost_revenue,
       count(*) FILTER (behind_any > limit_seconds) AS lost_orders_unguarded,
       coalesce(sum(amount) FILTER (behind_any > limit_seconds), 0)::BIGINT AS lost_revenue_unguarded
FROM (VALUES (0), (60), (600), (3600), (86400), (604800)) AS limits(limit_seconds) LEFT JOIN lags ON true
GROUP BY limit_seconds
"""

SECOND_DELIVERIES = f"""
WITH {TOPIC_ORDERS},
deliveries AS (
    SELECT *, row_number() OVER copies AS delivery_no, first(record_time) OVER copies AS first_time
    FROM topic_orders
    WINDOW copies AS (PARTITION BY {EVENT_COLUMNS} ORDER BY record_time)
)
SELECT {utc_day("first_time")} AS day, count(*) FILTER (delivery_no = 2) AS repeated_orders,
       count(*) AS extra_deliveries, {REVENUE} AS extra_revenue,
       max({epoch_second("record_time")} - {epoch_second("first_time")}) AS max_seconds_apart
FROM deliveries
WHERE delivery_no > 1
GROUP BY day
"""

EVENT_TIME_REPAIR = f"""
WITH {TOPIC_ORDERS},
arrivals AS (
    SELECT *, {epoch_second("record_time")} AS arrival,
           arrival - 30 * 86400 AS earliest, arrival + 900 AS latest
    FROM topic_orders
)
SELECT {POSITION_COLUMNS}, order_id, "timestamp",
       CASE WHEN timestamp IS NULL THEN 'missing'
            WHEN timestamp < earliest THEN 'behind'
            WHEN timestamp // 1000 BETWEEN earliest AND latest THEN 'milliseconds'
            ELSE 'ahead' END AS fault,
       CASE fault WHEN 'milliseconds' THEN timestamp // 1000 ELSE arrival END AS repaired_timestamp
FROM arrivals
WHERE (timestamp BETWEEN earliest AND latest) IS NOT TRUE
"""

TOPIC_SILENCES = """
SELECT topic, lag(record_time) OVER (PARTITION BY topic ORDER BY record_time) AS silent_from,
       record_time AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM topic_records
QUALIFY silent_seconds >= 1800
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH {TOPIC_ORDERS},
members AS (
    SELECT {POSITION_COLUMNS}, record_time, unnest(json_keys(document)) AS field_name,
           unnest(json_extract(document, '$.*')) AS member,
           generate_subscripts(json_keys(document), 1) AS place
    FROM parsed WHERE json_type(document) = 'OBJECT'
),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(member::VARCHAR, '-?[0-9]+') THEN 'integer'
                   WHEN json_type(member) = 'DOUBLE' THEN 'fraction'
                   WHEN json_type(member) = 'VARCHAR' THEN 'string'
                   ELSE coalesce(lower(json_type(member)), 'null') END AS kind
    FROM members
    QUALIFY place = max(place) OVER (PARTITION BY {POSITION_COLUMNS}, field_name)
)
SELECT field_name, kind AS json_type, count(*) AS records,
       min(record_time) AS first_seen, max(record_time) AS last_seen,
       field_name IN ('order_id', 'table_id', 'customer_per_order', 'payment_mode', 'items', 'amount',
                      'timestamp') AS in_schema
FROM typed
GROUP BY field_name, kind
"""

TOPIC_SILVER_RECONCILIATION = f"""
WITH {TOPIC_ORDERS},
kept AS (SELECT {EVENT_COLUMNS} FROM order_events),
sent AS (SELECT {EVENT_COLUMNS} FROM topic_orders),
sides AS (
    SELECT 'both' AS side, * FROM (FROM kept INTERSECT ALL FROM sent)
    UNION ALL SELECT 'stored', * FROM (FROM kept EXCEPT ALL FROM sent)
    UNION ALL SELECT 'topic', * FROM (FROM sent EXCEPT ALL FROM kept)
)
SELECT {EVENT_DAY} AS day,
       count(*) FILTER (side = 'both') AS "matched",
       count(*) FILTER (side = 'stored') AS only_stored,
       count(*) FILTER (side = 'topic') AS only_topic,
       coalesce(sum(amount) FILTER (side = 'topic'), 0)::BIGINT AS missing_revenue
FROM sides
GROUP BY day
"""

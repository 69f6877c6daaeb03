"""Expected results of the ingestion plans, expressed in DuckDB SQL."""

from tillflow.plans.common_sql import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    POSITION_COLUMNS,
    TOPIC_ORDERS,
    gold_columns,
    json_integer,
    build_panels_query,
    strict_json,
    utc_day,
)

ORDER_FLOW_END_TO_END = f"WITH {TOPIC_ORDERS} SELECT {gold_columns()} FROM topic_orders"

BRONZE_LANDING = f"""
SELECT {POSITION_COLUMNS}, record_key, record_value, record_time, record_time_type FROM topic_records
"""

SILVER_PARSING = f"WITH {TOPIC_ORDERS} SELECT {EVENT_COLUMNS} FROM topic_orders"

SILVER_REPLAY_NEW_FIELDS = f"""
WITH {TOPIC_ORDERS}
SELECT {POSITION_COLUMNS}, {EVENT_COLUMNS},
       {json_integer("document", "tip")} AS tip,
       json_extract_string(document, '$.channel') AS channel,
       json_extract_string(document, '$.note') AS note
FROM topic_orders
"""

SILVER_BACKFILL_MERGE = f"""
WITH {TOPIC_ORDERS}
SELECT {EVENT_COLUMNS}, 'stored' AS origin FROM order_events
UNION ALL
SELECT *, 'replay'
FROM (SELECT {EVENT_COLUMNS} FROM topic_orders EXCEPT ALL SELECT {EVENT_COLUMNS} FROM order_events)
"""

EXPECTATION_METRICS = f"""
WITH {TOPIC_ORDERS},
checks AS (
    SELECT 'valid_json_parse' AS rule_name, record_time, order_id FROM parsed
    UNION ALL
    SELECT 'valid_order_id', record_time, order_id FROM topic_orders
),
grid AS (
    SELECT DISTINCT {utc_day("record_time")} AS day,
           unnest(['valid_json_parse', 'valid_order_id']) AS rule_name
    FROM topic_records
)
SELECT day, grid.rule_name, count(record_time) AS checked, count(order_id) AS passed,
       checked - passed AS failed, failed / nullif(checked, 0) AS fail_rate
FROM grid LEFT JOIN checks ON day = {utc_day("record_time")} AND grid.rule_name = checks.rule_name
GROUP BY day, grid.rule_name
"""

PAYLOAD_QUARANTINE = rf"""
WITH {TOPIC_ORDERS}
SELECT {POSITION_COLUMNS}, record_time, record_value,
       CASE WHEN record_value IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'no_payload'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(document, '$.order_id'), 'NULL') = 'NULL' THEN 'id_missing'
            ELSE 'id_mistyped' END AS reason
FROM parsed
WHERE order_id IS NULL
"""

QUARANTINE_REPAIR = rf"""
WITH {TOPIC_ORDERS},
dropped AS (SELECT *, json_extract_string(document, '$') AS content FROM parsed WHERE order_id IS NULL),
unwrapped AS (
    SELECT {POSITION_COLUMNS},
           CASE WHEN json_type(document) = 'VARCHAR' THEN {strict_json("content")}
                WHEN json_array_length(document) = 1 THEN json_extract(document, '$[0]')
                ELSE document END AS document
    FROM dropped
),
with_id AS (
    SELECT *, CASE WHEN json_type(document, '$.order_id') <> 'NULL' THEN json_extract(document, '$.order_id')
                   ELSE json_extract(document, '$.ORDER_ID') END::VARCHAR AS written
    FROM unwrapped
)
SELECT {POSITION_COLUMNS}, try_cast(regexp_extract(written, '-?[0-9]+') AS INT) AS order_id, {EVENT_FIELDS}
FROM with_id
WHERE regexp_full_match(written, '-?[0-9]+(\.0+)?|"[0-9]+"') AND order_id IS NOT NULL
"""

BRONZE_ARCHIVE = f"""
SELECT {utc_day("record_time")} AS day,
       CASE WHEN max(day) OVER () - day > 30 THEN 'archive' ELSE 'bronze' END AS store,
       count(*) AS records,
       count(*) - count(record_value) AS null_payloads,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS payload_bytes
FROM topic_records
GROUP BY day
"""

REBUILD_FROM_ARCHIVE = f"""
WITH {TOPIC_ORDERS},
days AS (
    SELECT {utc_day("record_time")} AS day, count(*) AS records, count(order_id) AS orders,
           coalesce(sum(amount) FILTER (order_id IS NOT NULL), 0)::BIGINT AS revenue
    FROM parsed GROUP BY day
)
SELECT day, CASE WHEN max(day) OVER () - day > 30 THEN 'archive' ELSE 'bronze' END AS store, records, orders, revenue,
       (sum(orders) OVER ())::BIGINT AS gold_rows, (sum(revenue) OVER ())::BIGINT AS gold_revenue
FROM days
"""

# CTEs for the pipeline's silver table after each stage: topic parsing, quarantine recovery and backfill.
_REPAIR_STAGES = f"""
after_flow AS MATERIALIZED ({SILVER_PARSING}),
after_recovery AS MATERIALIZED (
    SELECT * FROM after_flow UNION ALL SELECT {EVENT_COLUMNS} FROM ({QUARANTINE_REPAIR})
),
after_backfill AS MATERIALIZED (
    SELECT * FROM after_recovery
    UNION ALL (SELECT {EVENT_COLUMNS} FROM order_events EXCEPT ALL SELECT * FROM after_recovery)
)"""

REPAIRS_TO_GOLD = f"WITH {_REPAIR_STAGES} SELECT {gold_columns()} FROM after_backfill"

GOLD_DASHBOARD_POLLING = f"""
WITH {_REPAIR_STAGES}
SELECT 1 AS poll_no, * FROM ({build_panels_query("after_flow")})
UNION ALL SELECT 2, * FROM ({build_panels_query("after_recovery")})
UNION ALL SELECT 3, * FROM ({build_panels_query("after_backfill")})
"""

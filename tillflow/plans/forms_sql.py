"""Expected results of the order form plans, as DuckDB SQL queries."""

from tillflow.plans.common_sql import (
    FORM_LINES,
    PAYMENT_MODES,
    TABLES,
    epoch_second,
    utc_day,
)

_HEADERS = f"""headers AS (
    SELECT draft_id, till_id, coalesce(table_id, 'T1') AS table_id,
           coalesce(customer_per_order, 1) AS customer_per_order,
           coalesce(payment_mode, 'CASH') AS payment_mode,
           {epoch_second("submitted_at")} AS "timestamp", {utc_day("submitted_at")} AS day
    FROM draft_orders
)"""

_VALIDATED_DRAFTS = f"""{_HEADERS}, {FORM_LINES},
form_entries AS (
    SELECT draft_id, pos, name, price, sum(quantity)::BIGINT AS quantity
    FROM form_lines WHERE quantity > 0 AND pos IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT *,
           CASE WHEN table_id NOT IN {TABLES} OR payment_mode NOT IN {PAYMENT_MODES}
                     OR draft_id IN (SELECT draft_id FROM form_lines WHERE pos IS NULL)
                THEN 'invalid_domain'
                WHEN draft_id IN (SELECT draft_id FROM form_lines WHERE quantity IS NULL)
                THEN 'invalid_quantity'
                WHEN draft_id NOT IN (SELECT draft_id FROM form_entries) THEN 'empty_order'
                WHEN draft_id IN (SELECT draft_id FROM form_lines WHERE quantity < 0 AND price > 0)
                THEN 'total_mismatch' END AS reject_reason,
           customer_per_order NOT BETWEEN 1 AND 10 AS party_flag,
           draft_id IN (SELECT draft_id FROM form_lines WHERE quantity < 0
                        UNION SELECT draft_id FROM form_entries WHERE quantity > 50) AS quantity_flag
    FROM headers
),
sent AS (
    SELECT judged.*,
           list({{'name': name, 'quantity': quantity, 'price': price}} ORDER BY pos) AS items,
           sum(quantity * price)::BIGINT AS amount,
           sum(try_cast(quantity AS INT)) AS units
    FROM judged JOIN form_entries USING (draft_id)
    WHERE reject_reason IS NULL
    GROUP BY ALL
)"""

DRAFT_DEFAULTS = f"""
WITH {_HEADERS}
SELECT draft_id, headers.table_id, headers.customer_per_order, headers.payment_mode, "timestamp",
       (given.table_id IS NULL)::INT + (given.customer_per_order IS NULL)::INT
           + (given.payment_mode IS NULL)::INT AS defaulted_fields,
       (SELECT count(*) FROM draft_lines WHERE draft_id = given.draft_id AND quantity IS NULL)
           AS defaulted_quantities
FROM headers JOIN draft_orders AS given USING (draft_id)
"""

DRAFT_LINE_PRICING = f"""
WITH {FORM_LINES}
SELECT draft_id, name, quantity, pos, price, quantity::BIGINT * price AS line_amount,
       draft_id IN (SELECT draft_id FROM draft_orders) AS has_header
FROM form_lines
WHERE quantity > 0
"""

DRAFT_TOTALS = f"""
WITH {FORM_LINES}
SELECT draft_orders.draft_id,
       coalesce(sum(quantity::BIGINT * price), 0)::DECIMAL(18, 2) AS draft_total,
       count(form_lines.draft_id) FILTER (quantity IS NULL OR price IS NULL) AS skipped_lines
FROM draft_orders LEFT JOIN form_lines ON draft_orders.draft_id = form_lines.draft_id
GROUP BY ALL
"""

DRAFT_VALIDATION = f"WITH {_VALIDATED_DRAFTS} SELECT draft_id, reject_reason, party_flag, quantity_flag FROM judged"

TILL_REJECTION_RATES = f"""
WITH {_VALIDATED_DRAFTS}
SELECT till_id, day, count(*) AS drafts,
       count(*) FILTER (reject_reason IS NULL) AS accepted,
       count(*) FILTER (reject_reason = 'invalid_domain') AS invalid_domain,
       count(*) FILTER (reject_reason = 'invalid_quantity') AS invalid_quantity,
       count(*) FILTER (reject_reason = 'empty_order') AS empty_order,
       count(*) FILTER (reject_reason = 'total_mismatch') AS total_mismatch,
       (drafts - accepted) / drafts AS reject_rate
FROM judged
GROUP BY till_id, day
"""

# The published events, excluding their order ids, which are arbitrary.
PUBLISHED_ORDER_CONTENTS = f"""
WITH {_VALIDATED_DRAFTS} SELECT table_id, customer_per_order, payment_mode, items, amount, "timestamp" FROM sent
"""

# Each form is validated at submission and after every later line. Order ids are arbitrary, so they are excluded.
LIVE_FORM_OUTCOMES = f"""
WITH {_HEADERS}, {FORM_LINES},
moments AS (
    SELECT draft_id, submitted_at AS moment FROM draft_orders
    UNION SELECT draft_id, entered_at FROM draft_lines JOIN draft_orders USING (draft_id)
    WHERE entered_at > submitted_at
),
so_far AS (SELECT * FROM moments JOIN form_lines USING (draft_id) WHERE entered_at IS NULL OR entered_at <= moment),
line_checks AS (
    SELECT draft_id, moment, bool_or(pos IS NULL) AS off_menu, bool_or(quantity IS NULL) AS unreadable,
           bool_or(quantity > 0) AS ordered, bool_or(quantity < 0 AND price > 0) AS mismatch, count(*) AS lines
    FROM so_far GROUP BY ALL
),
verdicts AS (
    SELECT *, CASE WHEN table_id NOT IN {TABLES} OR payment_mode NOT IN {PAYMENT_MODES} OR off_menu
                   THEN 'invalid_domain'
                   WHEN unreadable THEN 'invalid_quantity'
                   WHEN ordered IS NOT TRUE THEN 'empty_order'
                   WHEN mismatch THEN 'total_mismatch' END AS reason
    FROM moments JOIN headers USING (draft_id) LEFT JOIN line_checks USING (draft_id, moment)
),
accepted AS (SELECT * FROM verdicts WHERE reason IS NULL QUALIFY moment = min(moment) OVER (PARTITION BY draft_id)),
form_entries AS (
    SELECT draft_id, moment, pos, name, price, sum(quantity)::BIGINT AS quantity
    FROM so_far WHERE quantity > 0 GROUP BY ALL
),
sent AS (
    SELECT draft_id, table_id, customer_per_order, payment_mode,
           list({{'name': name, 'quantity': quantity, 'price': price}} ORDER BY pos) AS items,
           sum(quantity * price)::BIGINT AS amount, {epoch_second("moment")} AS "timestamp",
           all_lines - lines AS late_lines
    FROM accepted JOIN form_entries USING (draft_id, moment)
    JOIN (SELECT draft_id, count(*) AS all_lines FROM draft_lines GROUP BY ALL) USING (draft_id)
    GROUP BY ALL
)
SELECT draft_id, CASE WHEN items IS NULL THEN reason ELSE 'published' END AS status,
       table_id, customer_per_order, payment_mode, items, amount, "timestamp", late_lines
FROM (SELECT draft_id, arg_max(reason, moment) AS reason FROM verdicts GROUP BY ALL) LEFT JOIN sent USING (draft_id)
"""

DRAFTS_TO_DASHBOARD = f"""
WITH {_VALIDATED_DRAFTS}
SELECT day, payment_mode, count(*) AS orders,
       coalesce(sum(try_cast(amount AS INT)), 0)::BIGINT AS revenue,
       coalesce(sum(units), 0)::BIGINT AS units
FROM sent
GROUP BY ALL
"""

LOST_SALES = f"""
WITH {_VALIDATED_DRAFTS},
lost AS (
    SELECT draft_id, reject_reason AS reason FROM judged WHERE reject_reason IS NOT NULL
    UNION SELECT draft_id, 'never_submitted' FROM draft_lines ANTI JOIN draft_orders USING (draft_id)
)
SELECT reason, count(DISTINCT draft_id) AS drafts, coalesce(sum(quantity * price), 0)::BIGINT AS ordered_value
FROM lost LEFT JOIN form_entries USING (draft_id)
GROUP BY reason
"""

"""Expected result of price elasticity, the only ML plan with an exact result, expressed in DuckDB SQL."""

from tillflow.plans.common_sql import EFFECTIVE_PRICES, IS_DATED, item_units

PRICE_ELASTICITY = f"""
WITH {EFFECTIVE_PRICES},
sold AS (
    SELECT name, (timestamp // 86400 * 86400 + 43200) * 1000000 AS since, avg(units) AS per_order
    FROM {item_units("order_events")} WHERE {IS_DATED} GROUP BY ALL
),
points AS (
    SELECT name, ln(due_price) AS x, ln(per_order) AS y
    FROM sold ASOF JOIN due_prices USING (name, since)
    WHERE per_order > 0 AND due_price > 0
)
SELECT name, count(x) AS days, count(DISTINCT x) AS prices,
       CASE WHEN prices > 1 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN prices > 1 THEN regr_intercept(y, x) END AS intercept
FROM menu LEFT JOIN points USING (name)
GROUP BY name
"""

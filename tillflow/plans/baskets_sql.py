"""Expected results of the basket plans, as DuckDB SQL queries."""

from tillflow.plans.common_sql import REVENUE, entries, item_units

ITEM_PAIRS = f"""
WITH members AS MATERIALIZED (
    SELECT DISTINCT order_no, name
    FROM {entries("(SELECT row_number() OVER () AS order_no, items FROM order_events)")}
    WHERE quantity > 0 AND name IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY name) AS orders FROM members)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS together, a.orders AS orders_a, b.orders AS orders_b,
       together * (SELECT count(DISTINCT order_no) FROM members) / (a.orders * b.orders) AS lift
FROM counted AS a JOIN counted AS b ON a.order_no = b.order_no AND a.name < b.name
GROUP BY a.name, b.name, a.orders, b.orders
"""

TOP_BASKETS = f"""
WITH labelled AS (
    SELECT order_no, customer_per_order AS party_size, amount,
           string_agg(name || ' x' || units, ', ' ORDER BY pos) AS basket
    FROM {item_units("order_events")}
    WHERE units > 0 AND customer_per_order BETWEEN 1 AND 10
    GROUP BY ALL
)
SELECT party_size, row_number() OVER (PARTITION BY party_size ORDER BY count(*) DESC, basket)::INT AS place,
       basket, count(*) AS orders, {REVENUE} AS revenue
FROM labelled
GROUP BY party_size, basket
QUALIFY place <= 10
"""

# Baskets and itemsets are encoded as bitmasks over the menu positions.
_BASKETS = f"""
baskets AS (
    SELECT basket, count(*) AS weight
    FROM (SELECT bit_or(1 << pos) AS basket
          FROM {item_units("order_events")} WHERE units > 0 GROUP BY order_no)
    GROUP BY basket
)"""

_ITEM_SETS = f"""{_BASKETS},
named_sets AS (
    SELECT mask, string_agg(name, ' + ' ORDER BY pos) AS item_set, count(*)::INT AS set_size
    FROM range(1, 1024) AS masks(mask) JOIN menu ON mask & (1 << pos) > 0
    GROUP BY mask
),
item_sets AS (
    SELECT mask, item_set, set_size, sum(weight)::BIGINT AS orders,
           orders / (SELECT sum(weight) FROM baskets) AS support
    FROM named_sets JOIN baskets ON basket & mask = mask
    GROUP BY mask, item_set, set_size
    HAVING 100 * orders >= (SELECT sum(weight) FROM baskets)
)"""

FREQUENT_ITEM_SETS = (
    f"WITH {_ITEM_SETS} SELECT item_set, set_size, orders, support FROM item_sets"
)

COMBO_RULES = f"""
WITH {_ITEM_SETS}
SELECT premise.item_set AS if_items, added.item_set AS then_item, whole.orders,
       whole.orders / premise.orders AS confidence, confidence / added.support AS lift
FROM item_sets AS premise
JOIN item_sets AS added ON added.set_size = 1 AND added.mask & premise.mask = 0
JOIN item_sets AS whole ON whole.mask = premise.mask + added.mask
WHERE 2 * whole.orders >= premise.orders
"""

MENU_REACH = f"""
WITH RECURSIVE {_BASKETS},
picks(pick_no, name, new_orders, chosen) AS (
    SELECT 0, NULL::VARCHAR, 0::BIGINT, 0::BIGINT
    UNION ALL (
        SELECT pick_no + 1, menu.name,
               (SELECT coalesce(sum(weight), 0) FROM baskets
                WHERE basket & chosen = 0 AND basket & (1 << pos) > 0)::BIGINT AS gain,
               chosen | (1 << pos)
        FROM picks JOIN menu ON chosen & (1 << pos) = 0
        ORDER BY gain DESC, pos
        LIMIT 1
    )
)
SELECT pick_no, name, new_orders,
       sum(new_orders) OVER (ORDER BY pick_no) / (SELECT sum(weight) FROM baskets) AS reach
FROM picks
WHERE pick_no > 0
"""

"""Output table specifications. SQL users and dashboards depend on these table names."""

from tillflow.sources.warehouse import TableSpec

# The medallion layers of the order pipeline.
BRONZE = TableSpec("kafka_raw_bronze", "Every record of the order topic, unparsed.")
SILVER = TableSpec(
    "sales_raw_delta",
    "Typed, nested orders: the payloads that carry an order id.",
    writers=("parsed", "recovered", "backfilled"),
)
GOLD = TableSpec(
    "sales_transformed_mv",
    "One flat row per order, with a quantity and a price per menu item.",
)

GOLD_BY_DAY = TableSpec("sales_by_day", "Gold, stored by the order's UTC day.", "day")
SILVER_EXTENDED = TableSpec(
    "orders_extended", "Orders with their record position, tip, channel and note."
)
SILVER_DISTINCT = TableSpec(
    "orders_distinct", "Orders without second deliveries.", "day", "timestamp"
)
SILVER_BACKFILLED = TableSpec(
    "orders_backfilled", "Stored orders and those added by a replay of the topic."
)
SILVER_RECOVERED = TableSpec(
    "orders_recovered", "Orders recovered from dropped payloads, with their records."
)
ORDER_LINES = TableSpec(
    "order_lines", "One row per order entry, with its charged and its list price."
)

QUARANTINE = TableSpec("quarantine", "The records that silver drops, with the reason.")
QUARANTINE_UNREPAIRED = TableSpec(
    "quarantine_unrepaired", "Dropped records that hold no recoverable order."
)

FORM_OUTCOMES = TableSpec(
    "form_outcomes",
    "Each order form with its status: published, the reason for its rejection, or null without a header.",
    partition_by="shelf",
    partition_type="integer",
    sort_by="draft_id",
    query="SELECT form.* FROM (SELECT max_by(struct(*), revision) AS form FROM {rows} GROUP BY draft_id)",
)

BRONZE_BY_DAY = TableSpec(
    BRONZE.name, "Recent records of the order topic, by arrival day.", "day"
)
BRONZE_ARCHIVE = TableSpec(
    "records_archive", "Old records of the order topic, by arrival day.", "day"
)

MENU_DIMENSION = TableSpec(
    "menu_items", "Menu items with their list price and gold columns."
)
PRICE_LOG = TableSpec("price_log", "The price changes received so far.")
PRICE_HISTORY = TableSpec(
    "price_history", "The periods in which each dish had each price."
)
PAYMENT_WEIGHTS = TableSpec(
    "payment_weights", "The payment model's weight per mode and feature."
)
PARTY_WEIGHTS = TableSpec("party_weights", "The party size model's weight per feature.")

DASHBOARD = TableSpec("dashboard", "The current revenue, item and payment panels.")
TABLE_STATUS = TableSpec(
    "table_status", "Each restaurant table's order count and latest order."
)
DELAY_QUANTILES = TableSpec(
    "delay_quantiles", "Median and tail delay from till to topic per arrival day."
)
PRICE_ALERTS = TableSpec(
    "price_alerts", "Entries charged at another price than the one in force."
)
KITCHEN_TICKETS = TableSpec(
    "kitchen_tickets", "Freshly typed form lines with their table.", "day"
)
KITCHEN_WAITING = TableSpec(
    "kitchen_waiting",
    "Form headers, and lines that came before theirs.",
    "day",
    "draft_id",
)

# Summary tables: each batch appends partial aggregates, which the table's query merges into one row per key.
QUALITY_LOG = TableSpec(
    "quality_log",
    "Rows checked and passed per arrival day and rule.",
    query="SELECT day, rule_name, sum(checked) AS checked, sum(passed) AS passed FROM {rows} GROUP BY ALL",
)
REVENUE_PER_MINUTE = TableSpec(
    "revenue_per_minute",
    "Orders and revenue per event minute.",
    sort_by="minute_start",
    query="SELECT minute_start, sum(orders) AS orders, sum(revenue) AS revenue FROM {rows} GROUP BY ALL",
)
TRENDING_ITEMS = TableSpec(
    "trending_items",
    "Units per menu item and sliding window.",
    sort_by="window_start",
    query="SELECT window_start, name, sum(orders) AS orders, sum(units) AS units FROM {rows} GROUP BY ALL",
)
DAILY_SUMMARY = TableSpec(
    "daily_summary",
    "Orders and revenue per day, table and payment mode.",
    sort_by="day",
    query="""SELECT day, table_id, payment_mode, sum(orders) AS orders, sum(revenue) AS revenue,
        max(largest_amount) AS largest_amount, max(last_arrival) AS last_arrival FROM {rows} GROUP BY ALL""",
)
BASKET_SKETCHES = TableSpec(
    "basket_sketches",
    "One sketch of distinct baskets per UTC day.",
    query="SELECT day, sum(orders) AS orders, hll_union_agg(sketch) AS sketch FROM {rows} GROUP BY ALL",
)
TILL_SESSIONS = TableSpec(
    "till_sessions",
    "Each till's spells of activity, by last day.",
    partition_by="last_day",
    query="""SELECT till_id, first_at, last_at, drafts, guests, last_day FROM {rows}
        GROUP BY ALL HAVING sum(change) > 0""",
)

ALL_TABLES = tuple(
    spec
    for spec in dict(vars()).values()
    if isinstance(spec, TableSpec) and spec is not BRONZE_BY_DAY
)

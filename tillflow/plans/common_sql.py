"""DuckDB SQL fragments shared by the expected-result queries. Each dataset is read from a view of the same name."""

from tillflow.menu import DEFAULT_MENU, Menu

EVENT_COLUMNS = (
    'order_id, table_id, customer_per_order, payment_mode, items, amount, "timestamp"'
)
POSITION_COLUMNS = "topic, record_partition, record_offset"

IS_DATED = "timestamp BETWEEN 0 AND 253402300799"
EVENT_DAY = (
    f"CASE WHEN {IS_DATED} THEN DATE '1970-01-01' + (timestamp // 86400)::INT END"
)
EVENT_WEEK = f"date_trunc('week', {EVENT_DAY})::DATE"
EVENT_MONTH = f"date_trunc('month', {EVENT_DAY})::DATE"
REVENUE = "coalesce(sum(amount), 0)::BIGINT"
PARTY_SIZE = "CASE WHEN customer_per_order BETWEEN 1 AND 10 THEN customer_per_order END"
TABLES = "('T1', 'T2', 'T3', 'T4', 'T5', 'T6', 'T7', 'T8', 'T9', 'T10')"
PAYMENT_MODES = "('CASH', 'CARD', 'UPI')"


def utc_day(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def epoch_second(timestamp_expr: str) -> str:
    return f"floor(epoch_us({timestamp_expr}) / 1000000)::BIGINT"


def units(name_expr: str) -> str:
    """Build SQL for an order's total quantity of the item named by the SQL expression `name_expr`."""
    return f"""coalesce(list_reduce(
        [entry.quantity::BIGINT FOR entry IN items IF entry.name = {name_expr}],
        lambda so_far, quantity: try_cast(so_far + quantity AS INT)::BIGINT, 0::BIGINT), 0)::INT"""


def format_timestamp(offset_seconds: int = 0) -> str:
    local_ts = f"make_timestamp((timestamp + {offset_seconds}) * 1000000)"
    return f"""CASE WHEN timestamp BETWEEN -9000000000000 AND 9000000000000 THEN
        CASE WHEN year({local_ts}) > 9999 THEN '+' WHEN year({local_ts}) < 0 THEN '-' ELSE '' END
        || printf('%04d', abs(year({local_ts}))) || strftime({local_ts}, '-%m-%d %H:%M:%S') END"""


def gold_columns(menu: Menu = DEFAULT_MENU, offset_seconds: int = 0) -> str:
    item_columns = ", ".join(
        f"{units(repr(item.name))} AS {item.quantity_column}, {item.price} AS {item.price_column}"
        for item in menu
    )
    return f"""order_id, table_id, customer_per_order, payment_mode, {item_columns}, amount,
        {format_timestamp(offset_seconds)} AS timestamp_standard"""


def json_integer(document: str, key: str, sql_type: str = "INT") -> str:
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({document}, '$.{key}') AS {sql_type}) END"""


def strict_json(text: str) -> str:
    """Build SQL that parses the leading JSON value in `text` (null if none), converting single quotes to double."""
    token_pattern = r"""(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"''{}\[\]]+|."""
    tokens_expr = f"regexp_extract_all(ltrim({text}, chr(32) || chr(9) || chr(10) || chr(13)), '{token_pattern}')"
    return rf"""CASE WHEN json_valid({text}) THEN {text}::JSON ELSE try_cast(list_reduce(
        [{{'json': CASE WHEN token LIKE '''%'''
                        THEN '"' || replace(replace(token[2:-2], '\''', ''''), '"', '\"') || '"'
                        ELSE token END,
           'depth': (token IN ('{{', '['))::INT - (token IN ('}}', ']'))::INT}}
         FOR token IN {tokens_expr} || ['']],
        lambda head, next: CASE WHEN head.depth = 0 THEN head
                                ELSE {{'json': head.json || next.json, 'depth': head.depth + next.depth}} END
    ).json AS JSON) END"""


# Regexes over hex-encoded bytes: a well-formed UTF-8 sequence, and the longest prefix of an incomplete one.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = f"E0[AB].|E[1-9A-CEF]{_CONTINUATION_BYTE}|ED[89]."
_FOUR_BYTE_PREFIX = f"F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48."
_VALID_UTF8_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.|{_THREE_BYTE_PREFIX}|(?:{_FOUR_BYTE_PREFIX}){_CONTINUATION_BYTE}){_CONTINUATION_BYTE}"
_INVALID_UTF8_SEQUENCE = (
    f"{_THREE_BYTE_PREFIX}|(?:{_FOUR_BYTE_PREFIX})(?:{_CONTINUATION_BYTE})?|.."
)

# All event fields except `order_id`, extracted from the JSON column `document`.
EVENT_FIELDS = f"""
    json_extract_string(document, '$.table_id') AS table_id,
    {json_integer("document", "customer_per_order")} AS customer_per_order,
    json_extract_string(document, '$.payment_mode') AS payment_mode,
    CASE WHEN json_type(document, '$.items') = 'ARRAY'
              AND list_has_all(['OBJECT', 'NULL'], json_type(document, '$.items[*]')) THEN [
        CASE WHEN json_type(entry) = 'OBJECT' THEN {{
            'name': json_extract_string(entry, '$.name'),
            'quantity': {json_integer("entry", "quantity")},
            'price': {json_integer("entry", "price")}
        }} END FOR entry IN json_extract(document, '$.items[*]')
    ] END AS items,
    {json_integer("document", "amount")} AS amount,
    {json_integer("document", "timestamp", "BIGINT")} AS "timestamp"
"""

# `parsed` holds every record with its decoded payload, JSON and fields; `topic_orders` only those valid for silver.
TOPIC_ORDERS = f"""
texts AS MATERIALIZED (
    SELECT *, coalesce(try(decode(record_value)), decode(unhex(array_to_string(
        [CASE WHEN regexp_full_match(piece, '{_VALID_UTF8_SEQUENCE}') THEN piece ELSE 'EFBFBD' END
         FOR piece IN regexp_extract_all(hex(record_value), '{_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}')], ''
    )))) AS payload
    FROM topic_records
),
payload_values AS MATERIALIZED (SELECT *, {strict_json("payload")} AS document FROM texts),
parsed AS (SELECT *, {json_integer("document", "order_id")} AS order_id, {EVENT_FIELDS} FROM payload_values),
topic_orders AS (SELECT * FROM parsed WHERE order_id IS NOT NULL)"""


def item_units(orders: str) -> str:
    """Build a subquery with one row per order (keyed by `order_no`) and menu item, with the quantity in `units`."""
    return f"""(SELECT *, {units("menu.name")} AS units
        FROM (SELECT row_number() OVER () AS order_no, * FROM {orders}), menu)"""


def build_panels_query(orders: str) -> str:
    """Build the query for the dashboard's revenue, item and payment panels over an orders table."""
    return f"""
SELECT 'revenue' AS panel, NULL::VARCHAR AS label, count(*) AS orders, {REVENUE} AS revenue,
       NULL::BIGINT AS units, NULL::DOUBLE AS order_share
FROM {orders}
UNION ALL
SELECT 'item', name, NULL, NULL, sum(units)::BIGINT, NULL FROM {item_units(orders)} GROUP BY name
UNION ALL
SELECT 'payment', payment_mode, count(*), {REVENUE}, NULL, count(*) / sum(count(*)) OVER ()
FROM {orders} GROUP BY payment_mode
"""


def entries(orders: str) -> str:
    """Build a subquery that explodes `items` into one row per entry: `entry_no`, `name`, `quantity` and `price`."""
    return f"""(SELECT *, entry.name, entry.quantity, entry.price
        FROM (SELECT *, unnest(items) AS entry, generate_subscripts(items, 1)::INT AS entry_no
              FROM {orders}))"""


# The latest price change per item and effective time; `since` is that time in epoch microseconds.
EFFECTIVE_PRICES = """due_prices AS (
    SELECT name, effective_at, epoch_us(effective_at) AS since, price AS due_price
    FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY name, effective_at ORDER BY change_id DESC) = 1
)"""

# Every form line with its parsed quantity (null if unparseable), menu position and price.
FORM_LINES = r"""form_lines AS (
    SELECT draft_id, name, entered_at, pos, price,
           CASE WHEN quantity IS NULL THEN 0
                WHEN regexp_full_match(quantity, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trunc(try_cast(quantity AS DOUBLE)) AS INT) END AS quantity
    FROM draft_lines LEFT JOIN menu USING (name)
)"""

"""DuckDB SQL fragments shared across queries."""


def trim(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"


def upper(expr: str) -> str:
    """Trim and uppercase. DuckDB's case mapping is one-to-one, so expand the sharp s explicitly."""
    return f"upper(replace({trim(expr)}, 'ß', 'SS'))"


def lower(expr: str) -> str:
    return f"lower(replace({trim(expr)}, 'İ', 'i' || chr(775)))"


def exact_sum(amount: str) -> str:
    return f"sum(CAST(CAST({amount} AS VARCHAR) AS DECIMAL(28, 9)))"


def round_to_cents(total: str) -> str:
    return f"CAST(round({total}, 2) AS DOUBLE)"


def money_sum(amount: str) -> str:
    return round_to_cents(exact_sum(amount))


def money_sum_or_zero(amount: str) -> str:
    return f"coalesce({money_sum(amount)}, 0)"


def money_mean(amount: str) -> str:
    """Compute the mean with integer arithmetic, because DuckDB divides decimals as doubles."""
    scaled_sum = f"CAST({exact_sum(amount)} * 1000000000 AS HUGEINT)"
    count = f"count({amount})"
    return f"sign({scaled_sum}) * ((abs({scaled_sum}) + 5000000 * {count}) // (10000000 * {count})) / 100"


def strict_cast(expr: str, pattern: str, type_name: str) -> str:
    is_valid_format = (
        f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_valid_format} THEN TRY_CAST({expr} AS {type_name}) END"


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def utc_month(timestamp: str) -> str:
    return f"strftime({utc_date(timestamp)}, '%Y-%m')"


def format_iso_timestamp(timestamp: str) -> str:
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%dT%H:%M:%S.%f')"


def latest(rows: str, key: str, *order_cols: str) -> str:
    order_by = ", ".join(f"{column} DESC" for column in order_cols)
    row_number = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    return f"(SELECT * FROM {rows} QUALIFY {row_number} = 1)"


def check_result_row(name: str, violations_sql: str, label_sql: str = "") -> str:
    """Build a quality report row. ``label_sql`` is an optional first column, ending in a comma."""
    return f"""
        SELECT {label_sql} '{name}' AS check_name, n AS violations, n = 0 AS passed
        FROM (SELECT CAST(({violations_sql}) AS BIGINT) AS n)"""


def repeated(rows: str, key: str) -> str:
    return f"SELECT count(*) FROM (SELECT 1 FROM {rows} GROUP BY {key} HAVING count(*) > 1)"


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

IS_DELIVERED = "status IN ('COMPLETED', 'SHIPPED')"
DELIVERED_AMOUNT = f"CASE WHEN {IS_DELIVERED} THEN amount END"
REVENUE = money_sum_or_zero(DELIVERED_AMOUNT)
CUSTOMER_KEY = f"nullif({lower('customer_email')}, '')"
ORDER_COLUMNS = (
    "order_id, customer_name, customer_email, category, amount, payment_method, status,"
    " order_timestamp, ingested_at"
)

ORDER_TIMESTAMP_TEXT = strict_cast(
    "order_timestamp",
    rf"{_DATE_PATTERN} {_TIME_PATTERN} (UTC|[+-]\d\d:\d\d)",
    "VARCHAR",
)
ORDER_TIMESTAMP = f"try_strptime(replace({ORDER_TIMESTAMP_TEXT}, 'UTC', '+00:00'), '%Y-%m-%d %H:%M:%S %z')"
TYPED_BATCHES = f"""(
    SELECT order_id, customer_name, customer_email, category, amount, payment_method, status,
        {ORDER_TIMESTAMP} AS order_timestamp, received_at AS ingested_at, record_id
    FROM order_batches)"""
ALL_ORDER_ROWS = f"(FROM bronze_orders UNION ALL FROM {TYPED_BATCHES})"


def orders(rows: str = "bronze_orders") -> str:
    return latest(rows, "order_id", "ingested_at", "record_id")


CLEAN_ORDER_COLUMNS = f"""order_id, {upper("customer_name")} AS customer_name,
    {upper("category")} AS category, amount, payment_method, status,
    {IS_DELIVERED} AS is_delivered, order_timestamp"""


def order_kpis(rows: str, counted: str = "true") -> str:
    return f"""
        SELECT {upper("category")} AS category,
            count(*) FILTER ({counted}) AS total_orders,
            count(*) FILTER ({counted} AND {IS_DELIVERED}) AS successful_orders,
            {money_sum(f"CASE WHEN {counted} THEN if({IS_DELIVERED}, amount, 0) END")}
                AS total_revenue,
            {money_mean(f"CASE WHEN {counted} THEN {DELIVERED_AMOUNT} END")} AS avg_order_value
        FROM {rows} GROUP BY 1"""


SHEET_DATE = strict_cast(trim("order_date"), _DATE_PATTERN, "DATE")
IS_INVALID_SHEET_DATE = f"order_date IS NOT NULL AND {SHEET_DATE} IS NULL"


def latest_sheet_rows(
    rows: str = "sheet_orders", timestamp_col: str = "ingested_at"
) -> str:
    return latest(rows, "order_id", timestamp_col, "file_path", "sheet_row")


def sheet_silver(rows: str = "sheet_orders", timestamp_col: str = "ingested_at") -> str:
    """Deduplicate orders, keep positive amounts and trim strings. The date is left unparsed."""
    string_cols = ("order_id", "customer_name", "category", "city")
    trimmed_cols = ", ".join(f"{trim(name)} AS {name}" for name in string_cols)
    return f"(SELECT * REPLACE ({trimmed_cols}) FROM {latest_sheet_rows(rows, timestamp_col)} WHERE amount > 0)"


def sheet_kpis(rows: str) -> str:
    return f"""
        SELECT category, count(*) AS total_orders, {money_sum("amount")} AS total_sales,
            {money_mean("amount")} AS avg_order_value, max(city) AS top_city
        FROM {rows} GROUP BY category"""


PAGES = """(
    SELECT *, json_extract(if(is_array, payload, NULL), '$[*]') AS elements
    FROM (
        SELECT *, http_status = 200 AND json_type(if(json_valid(payload), payload, NULL)) = 'ARRAY'
            AS is_array
        FROM user_payloads))"""
PAGE_ELEMENTS = f"""(
    SELECT payload_id, fetched_at, unnest(elements) AS element,
        CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS element_index
    FROM {PAGES})"""


def json_kind(value: str) -> str:
    return f"""CASE json_type({value})
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""


def _extract_user_field(path: str) -> str:
    is_scalar = f"json_type(element, '$.{path}') NOT IN ('NULL', 'OBJECT', 'ARRAY')"
    return f"CASE WHEN {is_scalar} THEN json_extract_string(element, '$.{path}') END"


PAGE_FIELDS = rf"""(
    SELECT payload_id, element_index, coalesce(json_type(element) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(element, '$.id') = 'BIGINT'
                OR regexp_full_match(json_extract_string(element, '$.id'), '\d+')
            THEN TRY_CAST(json_extract_string(element, '$.id') AS BIGINT) END AS id,
        {_extract_user_field("name")} AS name, {_extract_user_field("username")} AS username,
        {_extract_user_field("email")} AS email, {_extract_user_field("address.city")} AS address_city,
        {_extract_user_field("company.name")} AS company_name, fetched_at
    FROM {PAGE_ELEMENTS})"""
PAGE_USERS = f"""(
    SELECT payload_id, element_index, coalesce(id, 0) AS id, coalesce(name, '') AS name,
        coalesce(username, '') AS username, coalesce(email, '') AS email,
        coalesce(address_city, '') AS city, coalesce(company_name, '') AS company_name,
        {format_iso_timestamp("fetched_at")} AS ingested_at, fetched_at
    FROM {PAGE_FIELDS} WHERE is_object)"""
LATEST_PAGE_USERS = latest(
    PAGE_USERS, "id", "fetched_at", "payload_id", "element_index"
)

USER_ROWS = "(FROM raw_users WHERE id IS NOT NULL)"
LATEST_USERS = latest(USER_ROWS, "id", "ingested_at", "record_id")
USER_LOAD_TIME = strict_cast(
    "ingested_at", rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d{{1,6}})?", "TIMESTAMP"
)
CLEAN_USER_COLUMNS = f"""id AS user_id, {trim("name")} AS full_name, {lower("email")} AS email_address,
    {trim("city")} AS city, {trim("company_name")} AS company_name"""
CITY_COUNTS = f"""{trim("city")} AS city, count(*) AS total_users,
    count(DISTINCT {trim("company_name")}) AS unique_companies"""


def timestamp_literal(timestamp: object) -> str:
    return f"TIMESTAMPTZ '{timestamp}'"


def rows_as_of(timestamp: object = "infinity") -> str:
    """Reconstruct the table snapshot as of ``timestamp`` from ``order_log``."""
    is_committed = f"committed_at <= {timestamp_literal(timestamp)}"
    return f"""(
        SELECT row_id, {ORDER_COLUMNS} FROM order_log
        WHERE row_op = 'insert' AND {is_committed} AND row_id NOT IN (
            SELECT row_id FROM order_log WHERE row_op = 'delete' AND {is_committed}))"""


REQUESTS = "(SELECT DISTINCT * FROM access_requests)"
RULE_APPLIES = " AND ".join(
    [
        "r.kind IN ('catalog', if(q.table_name IS NULL, 'schema', 'table'))",
        *(
            f"coalesce(regexp_full_match(coalesce(q.{name}_name, ''), r.{name}_pattern), true)"
            for name in ("user", "catalog", "schema", "table")
        ),
    ]
)


def decisions(rule_set: str = "current", requests: str = REQUESTS) -> str:
    return f"""(
        SELECT d.*,
            coalesce(list_contains(c.rights, 'ALL') AND list_contains(o.rights, d.privilege), false)
                AS allowed
        FROM (
            SELECT q.*, min(r.rule_id) FILTER (r.kind = 'catalog') AS catalog_rule_id,
                min(r.rule_id) FILTER (r.kind <> 'catalog') AS object_rule_id
            FROM {requests} q
            LEFT JOIN (FROM access_rules WHERE rule_set = '{rule_set}') r ON {RULE_APPLIES}
            GROUP BY ALL) d
        LEFT JOIN access_rules c ON c.rule_id = d.catalog_rule_id
        LEFT JOIN access_rules o ON o.rule_id = d.object_rule_id)"""

"""Table definitions for the three main jobs."""

from pyspark.sql.types import StructType

from smeltery import schemas
from smeltery.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    columns,
)
from smeltery.tables.plain import Table

LOAD_ID = "load_id"


def load_partitioned_table(layer: str, name: str, schema: StructType) -> Table:
    """Define a table partitioned by load ID, so a run adds a partition and a retry replaces it."""
    return Table(layer, name, columns(schema, load_id=STRING), partition_by=LOAD_ID)


BRONZE_ORDERS = load_partitioned_table("bronze", "orders", schemas.BRONZE_ORDERS)
CLEAN_ORDER = columns(
    order_id=STRING,
    customer_name=STRING,
    category=STRING,
    amount=DOUBLE,
    payment_method=STRING,
    status=STRING,
    is_delivered=BOOLEAN,
    order_timestamp=TIMESTAMP,
)
SILVER_ORDERS = Table(
    "silver", "orders_cleaned", columns(CLEAN_ORDER, transformed_at=TIMESTAMP)
)
ORDER_KPIS = columns(
    category=STRING,
    total_orders=BIGINT,
    successful_orders=BIGINT,
    total_revenue=DOUBLE,
    avg_order_value=DOUBLE,
)
GOLD_ORDER_KPIS = Table(
    "gold", "sales_financial_kpis", columns(ORDER_KPIS, last_calculated_at=TIMESTAMP)
)
UNREADABLE_ORDER_TIME = columns(
    record_id=BIGINT, order_id=STRING, received_at=TIMESTAMP, timestamp_text=STRING
)
UNREADABLE_ORDER_TIMES = load_partitioned_table(
    "audit", "unreadable_order_times", UNREADABLE_ORDER_TIME
)
QUARANTINED_ORDERS = Table(
    "audit", "quarantined_orders", columns(schemas.BRONZE_ORDERS, reason=STRING)
)

BRONZE_SHEETS = Table(
    "bronze",
    "excel_orders",
    columns(
        columns(file_path=STRING, sheet_row=INT),
        schemas.SHEET_COLUMNS,
        ingested_at=TIMESTAMP,
        uploaded_at=TIMESTAMP,
    ),
)
CLEAN_SHEET_ORDER = columns(
    schemas.SHEET_COLUMNS, order_date=DATE, processed_at=TIMESTAMP
)
SHEET_ORIGIN = columns(
    source_order_id=STRING,
    unreadable_date=STRING,
    uploaded_at=TIMESTAMP,
    file_path=STRING,
    sheet_row=INT,
)
SILVER_SHEETS = Table(
    "silver",
    "excel_orders_cleaned",
    columns(CLEAN_SHEET_ORDER, SHEET_ORIGIN, city_key=STRING),
    partition_by="city_key",
    sort_by="source_order_id",
)
# Entries without a positive amount. Each acts as a tombstone for earlier entries of its order.
WITHDRAWN_SHEET_ENTRIES = Table("audit", "withdrawn_sheet_entries", SHEET_ORIGIN)
SHEET_KPIS = columns(
    category=STRING,
    total_orders=BIGINT,
    total_sales=DOUBLE,
    avg_order_value=DOUBLE,
    top_city=STRING,
)
GOLD_SHEET_KPIS = Table(
    "gold", "excel_sales_kpis", columns(SHEET_KPIS, calculated_at=TIMESTAMP)
)
REJECTED_WORKBOOK = columns(
    file_path=STRING, uploaded_at=TIMESTAMP, outcome=STRING, problem=STRING
)
REJECTED_WORKBOOKS = load_partitioned_table(
    "audit", "rejected_workbooks", REJECTED_WORKBOOK
)
UNREADABLE_SHEET_DATES = Table("audit", "unreadable_sheet_dates", SHEET_ORIGIN)

PAGE_USER = columns(columns(payload_id=BIGINT, element_index=INT), schemas.USER_RECORD)
BRONZE_USERS = load_partitioned_table("bronze", "raw_users", PAGE_USER)
SILVER_USERS = Table("silver", "stg_users")
CITY_USERS = columns(city=STRING, total_users=BIGINT, unique_companies=BIGINT)
GOLD_USERS = Table(
    "gold", "dim_users_summary", columns(CITY_USERS, calculated_at=TIMESTAMP)
)
REJECTED_PAGE = columns(
    payload_id=BIGINT, fetched_at=TIMESTAMP, http_status=INT, problem=STRING
)
REJECTED_PAGES = load_partitioned_table("audit", "rejected_pages", REJECTED_PAGE)
USER_MODEL_TESTS = Table("audit", "user_model_tests")

ACCESS_OUTCOMES = Table("audit", "access_outcomes")

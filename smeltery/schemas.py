"""Input schemas and helpers for validating and conforming DataFrames to them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a DataFrame or stored table does not match the expected schema."""


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from ``base_schemas``, then ``field_types``; repeats override the type."""
    inherited = {
        field.name: field.dataType for schema in base_schemas for field in schema
    }
    return StructType(
        [StructField(*field) for field in (inherited | field_types).items()]
    )


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Raise ``SchemaError`` for missing columns, which Spark would otherwise fill with nulls."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaError(f"{source_name}: missing columns {', '.join(missing_cols)}")


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select columns by name, then reorder and cast them to match ``schema``."""
    require_columns(df, schema.names, source_name)
    return df.to(schema)


ORDER_STATE = columns(
    order_id=STRING,
    customer_name=STRING,
    customer_email=STRING,
    category=STRING,
    amount=DOUBLE,
    payment_method=STRING,
    status=STRING,
    order_timestamp=TIMESTAMP,
)
BRONZE_ORDERS = columns(ORDER_STATE, ingested_at=TIMESTAMP, record_id=BIGINT)
ORDER_BATCHES = columns(
    ORDER_STATE, order_timestamp=STRING, received_at=TIMESTAMP, record_id=BIGINT
)

LOG_ENTRY = columns(
    row_id=BIGINT,
    row_op=STRING,
    snapshot_id=BIGINT,
    committed_at=TIMESTAMP,
    operation=STRING,
)
LOGGED_ORDER = columns(ORDER_STATE, ingested_at=TIMESTAMP)
ORDER_LOG = columns(LOG_ENTRY, LOGGED_ORDER)

WORKBOOK_FILES = columns(file_path=STRING, uploaded_at=TIMESTAMP, file_bytes=BINARY)
SHEET_COLUMNS = columns(
    order_id=STRING,
    customer_name=STRING,
    category=STRING,
    amount=DOUBLE,
    order_date=STRING,
    city=STRING,
)
SHEET_ORDERS = columns(
    SHEET_COLUMNS, ingested_at=TIMESTAMP, file_path=STRING, sheet_row=INT
)

USER_PAYLOADS = columns(
    payload_id=BIGINT, fetched_at=TIMESTAMP, http_status=INT, payload=STRING
)
USER_RECORD = columns(
    id=BIGINT,
    name=STRING,
    username=STRING,
    email=STRING,
    city=STRING,
    company_name=STRING,
    ingested_at=STRING,
)
RAW_USERS = columns(USER_RECORD, record_id=BIGINT)

ACCESS_REQUESTS = columns(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    user_name=STRING,
    catalog_name=STRING,
    schema_name=STRING,
    table_name=STRING,
    privilege=STRING,
)
ACCESS_RULES = columns(
    rule_id=BIGINT,
    rule_set=STRING,
    kind=STRING,
    user_pattern=STRING,
    catalog_pattern=STRING,
    schema_pattern=STRING,
    table_pattern=STRING,
    rights=ArrayType(STRING),
)
ACCOUNT_ROLES = columns(user_name=STRING, role_name=STRING)
COLUMN_TESTS = columns(
    test_id=BIGINT, table_name=STRING, column_name=STRING, test_kind=STRING
)
SQL_SCRIPTS = columns(script_id=BIGINT, statement_no=INT, text=STRING)

INPUTS = {
    "bronze_orders": BRONZE_ORDERS,
    "order_batches": ORDER_BATCHES,
    "order_log": ORDER_LOG,
    "workbook_files": WORKBOOK_FILES,
    "sheet_orders": SHEET_ORDERS,
    "user_payloads": USER_PAYLOADS,
    "raw_users": RAW_USERS,
    "access_requests": ACCESS_REQUESTS,
    "access_rules": ACCESS_RULES,
    "account_roles": ACCOUNT_ROLES,
    "column_tests": COLUMN_TESTS,
    "sql_scripts": SQL_SCRIPTS,
}

"""User models: three silver variants, their quality checks, and gold summaries by city."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_lower, trim_text
from smeltery.functions.times import parse_local_time, add_audit_timestamp
from smeltery.operators.dedup import dedup_latest
from smeltery.operators.quality import (
    Check,
    check_not_null,
    check_surplus_rows,
    check_unique,
)
from smeltery.sources.payloads import DEFAULT_ID

# ingested_at is an ISO string, so it sorts chronologically. Ties are broken by record id for
# earlier loads, and by page and position for API rows.
RECORD_ORDER = ("ingested_at", "record_id")
PAGE_ORDER = ("ingested_at", "payload_id", "element_index")

ATTRIBUTES = ("full_name", "email_address", "city", "company_name")


def has_valid_id() -> Column:
    """Return a predicate for bronze rows whose id is neither null nor the default."""
    return F.col("id") != DEFAULT_ID


def drop_null_ids(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.where(F.isnotnull("id"))


def get_latest_users(
    bronze_df: DataFrame, order_by: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Return the latest raw record for each non-null id."""
    return dedup_latest(drop_null_ids(bronze_df), ["id"], order_by)


def clean_users(bronze_df: DataFrame) -> DataFrame:
    """Drop rows with a null id, trim text, and lowercase email addresses and usernames."""
    return drop_null_ids(bronze_df).withColumns(
        {
            "user_id": F.col("id"),
            "full_name": trim_text("name"),
            "username": normalize_lower("username"),
            "email_address": normalize_lower("email"),
            "city": trim_text("city"),
            "company_name": trim_text("company_name"),
        }
    )


def silver_users_all_loads(
    bronze_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return one cleaned row per user and load."""
    return add_audit_timestamp(
        clean_users(bronze_df).select("user_id", *ATTRIBUTES),
        "transformed_at",
        run_time,
    )


def silver_users(
    bronze_df: DataFrame,
    order_by: Sequence[str] = RECORD_ORDER,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return one cleaned row per user, taking every attribute from the latest record."""
    return silver_users_all_loads(get_latest_users(bronze_df, order_by), run_time)


def silver_users_detailed(
    bronze_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return one cleaned row per user and load, with the username and parsed ingestion time."""
    detailed_df = clean_users(bronze_df).select(
        "user_id",
        "full_name",
        "username",
        "email_address",
        "city",
        "company_name",
        parse_local_time("ingested_at").alias("ingested_at"),
    )
    return add_audit_timestamp(detailed_df, "transformed_at", run_time)


def silver_checks() -> list[Check]:
    """Return the quality gate checks for the users job."""
    return [
        check_surplus_rows("surplus_rows", "user_id"),
        check_not_null("null_emails", "email_address"),
    ]


def model_tests() -> list[Check]:
    """Return the column tests for the detailed model."""
    return [
        check_unique("user_id_unique", "user_id", skip_nulls=True),
        check_not_null("user_id_not_null", "user_id"),
        check_not_null("email_address_not_null", "email_address"),
    ]


def gold_users_summary(
    silver_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Count users and distinct companies per city."""
    return add_audit_timestamp(
        silver_df.groupBy("city").agg(*_city_counts()), "calculated_at", run_time
    )


def gold_users_summary_detailed(
    silver_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Summarize the detailed model by city.

    Includes the row count, distinct company count, and first and last ingestion times.
    """
    summary_df = silver_df.groupBy("city").agg(
        *_city_counts(),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return add_audit_timestamp(summary_df, "calculated_at", run_time)


def _city_counts() -> list[Column]:
    return [
        F.count("user_id").alias("total_users"),
        F.count_distinct("company_name").alias("unique_companies"),
    ]

"""User pipeline queries, from API pages or historical loads to per-city summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import from_micros
from smeltery.models import users as model
from smeltery.plans import users as job
from smeltery.plans.incremental import IncrementalSilverUsers
from smeltery.plans.runs import Run, gate_may_fail
from smeltery.queries import sql_parts as sql
from smeltery.session import create_literal_df
from smeltery.sources import payloads
from smeltery.sources.inputs import read_input
from smeltery.sources.payloads import read_pages
from smeltery.tables.declared import GOLD_USERS, LOAD_ID, SILVER_USERS
from smeltery.tables.lake import Lake


def payload_elements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each valid page into one row per array element, extracting the declared fields."""
    return payloads.parse_pages(
        read_pages(spark, input_dir), payloads.API_USER
    ).elements()


PAYLOAD_ELEMENTS_SQL = f"SELECT * EXCLUDE fetched_at FROM {sql.PAGE_FIELDS}"


def flattened_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the fetched pages into user rows without writing them."""
    return payloads.parse_pages(read_pages(spark, input_dir)).users()


FLATTENED_USERS_SQL = f"SELECT * EXCLUDE fetched_at FROM {sql.PAGE_USERS}"


def ingest_user_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Append users from the fetched pages to an empty bronze table and read it back."""
    pages = read_pages(spark, input_dir)
    return job.load_pages(Lake.scratch(spark), pages, Run().id).drop(LOAD_ID)


INGEST_USER_PAYLOADS_SQL = FLATTENED_USERS_SQL


def payload_load_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report failed or unreadable pages and default-filled ids and emails per fetch run."""
    return payloads.parse_pages(read_pages(spark, input_dir)).load_report()


PAYLOAD_LOAD_REPORT_SQL = f"""
    SELECT fetched_at, pages, failed_pages, unreadable_pages, coalesce(users, 0) AS users,
        elements - coalesce(users, 0) AS skipped_elements, coalesce(ids, 0) AS default_ids,
        coalesce(emails, 0) AS default_emails
    FROM (
        SELECT fetched_at, count(*) AS pages,
            count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_pages,
            count(*) FILTER (http_status = 200 AND elements IS NULL) AS unreadable_pages,
            CAST(coalesce(sum(len(elements)), 0) AS BIGINT) AS elements
        FROM {sql.PAGES} GROUP BY fetched_at)
    LEFT JOIN (
        SELECT fetched_at, count(*) AS users, count(*) FILTER (id = 0) AS ids,
            count(*) FILTER (email = '') AS emails
        FROM {sql.PAGE_USERS} GROUP BY fetched_at) USING (fetched_at)"""


def payload_field_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect schema drift by listing each fetch run's fields and JSON types, flagging new ones."""
    return payloads.detect_schema_drift(read_pages(spark, input_dir))


PAYLOAD_FIELD_DRIFT_SQL = f"""
    WITH RECURSIVE fields AS (
        SELECT fetched_at, payload_id, element_index, NULL::VARCHAR AS path, element AS value
        FROM {sql.PAGE_ELEMENTS}
        UNION ALL
        SELECT fetched_at, payload_id, element_index,
            concat_ws('.', path, unnest(json_keys(value))), unnest(json_extract(value, '$.*'))
        FROM fields WHERE json_type(value) = 'OBJECT')
    SELECT *, fetched_at = min(fetched_at) OVER (PARTITION BY field_path, json_type) AS is_new
    FROM (
        SELECT fetched_at, path AS field_path, {sql.json_kind("value")} AS json_type,
            count(DISTINCT (payload_id, element_index)) AS occurrences
        FROM fields WHERE path IS NOT NULL GROUP BY 1, 2, 3)"""


def users_to_gold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the users job and return its per-city summary, or no rows if the quality gate fails."""
    lake = Lake.scratch(spark)
    with gate_may_fail():
        job.run_users_job(lake, input_dir)
    return lake.read(GOLD_USERS)


USERS_TO_GOLD_SQL = f"SELECT {sql.CITY_COUNTS} FROM {sql.LATEST_PAGE_USERS} GROUP BY 1"


def users_to_gold_all_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the users job per fetch without deduplication; report when the quality gate blocks gold."""
    lake = Lake.scratch(spark)
    pages = read_pages(spark, input_dir)
    fetch_times = (
        pages.select(F.unix_micros("fetched_at").alias("micros"))
        .distinct()
        .orderBy("micros")
    )
    rows = []
    for (micros,) in fetch_times.toLocalIterator():
        fetched_at = from_micros(micros)
        job.load_pages(
            lake, pages.where(F.col("fetched_at") == fetched_at), f"fetch-{micros}"
        )
        silver_count = job.build_silver(lake, deduplicate=False).count()
        with gate_may_fail() as violations:
            job.check_silver(lake)
            job.publish_gold(lake)
        gold_user_count = (
            lake.read(GOLD_USERS).agg(F.zeroifnull(F.sum("total_users"))).first()[0]
        )
        violation_counts = violations["surplus_rows"], violations["null_emails"]
        rows.append(
            (
                fetched_at,
                silver_count,
                *violation_counts,
                not violations,
                gold_user_count,
            )
        )
    return create_literal_df(
        spark,
        rows,
        "fetched_at timestamp, silver_rows bigint, surplus_rows bigint, null_emails bigint,"
        " passed boolean, gold_users bigint",
    )


USERS_TO_GOLD_ALL_LOADS_SQL = f"""
    SELECT *, surplus_rows + null_emails = 0 AS passed,
        max(if(surplus_rows + null_emails = 0, silver_rows, 0)) OVER (ORDER BY fetched_at)
            AS gold_users
    FROM (
        SELECT run.fetched_at, count(id) AS silver_rows,
            count(id) - count(DISTINCT id) AS surplus_rows, count(id) - count(email) AS null_emails
        FROM (SELECT DISTINCT fetched_at FROM user_payloads) run
        LEFT JOIN {sql.PAGE_USERS} loaded ON loaded.fetched_at <= run.fetched_at
        GROUP BY run.fetched_at)"""


def silver_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Overwrite silver with the latest cleaned record for each user and read it back."""
    silver = model.silver_users(read_input(spark, input_dir, "raw_users"))
    return Lake.scratch(spark).replace(SILVER_USERS, silver)


SILVER_USERS_SQL = f"SELECT {sql.CLEAN_USER_COLUMNS} FROM {sql.LATEST_USERS}"


def silver_users_all_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all user records with a non-null id, cleaned but not deduplicated."""
    raw_users = read_input(spark, input_dir, "raw_users")
    return model.silver_users_all_loads(raw_users).drop("transformed_at")


SILVER_USERS_ALL_LOADS_SQL = f"SELECT {sql.CLEAN_USER_COLUMNS} FROM {sql.USER_ROWS}"


def silver_users_detailed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Overwrite silver with all cleaned records, with username and load time, and read it back."""
    silver = model.silver_users_detailed(read_input(spark, input_dir, "raw_users"))
    return Lake.scratch(spark).replace(SILVER_USERS, silver)


SILVER_USERS_DETAILED_SQL = f"""
    SELECT user_id, full_name, username, email_address, city, company_name, ingested_at
    FROM (
        SELECT {sql.CLEAN_USER_COLUMNS}, {sql.lower("username")} AS username,
            {sql.USER_LOAD_TIME} AS ingested_at
        FROM {sql.USER_ROWS})"""


def gold_users_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count users and distinct companies per city, using each user's latest record."""
    silver = model.silver_users(read_input(spark, input_dir, "raw_users"))
    return model.gold_users_summary(silver).drop("calculated_at")


GOLD_USERS_SUMMARY_SQL = f"SELECT {sql.CITY_COUNTS} FROM {sql.LATEST_USERS} GROUP BY 1"


def user_models_build_and_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the detailed silver and gold summary models, then test silver and return the summary."""
    lake = Lake.scratch(spark)
    gold = job.build_models(lake, read_input(spark, input_dir, "raw_users"))
    job.run_model_tests(lake)
    return gold


USER_MODELS_BUILD_AND_TEST_SQL = f"""
    SELECT {sql.CITY_COUNTS}, min({sql.USER_LOAD_TIME}) AS first_ingested_at,
        max({sql.USER_LOAD_TIME}) AS last_ingested_at
    FROM {sql.USER_ROWS} GROUP BY 1"""


def silver_users_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert the fetched users into silver and return each user with its merge action."""
    pipeline = IncrementalSilverUsers(Lake.scratch(spark))
    pipeline.apply_history("history", read_input(spark, input_dir, "raw_users"))
    pipeline.apply("pages", read_pages(spark, input_dir))
    return pipeline.merge_actions("pages")


_USER_VERSIONS = f"""(
    SELECT {sql.CLEAN_USER_COLUMNS}, ingested_at, false AS is_fetched FROM {sql.LATEST_USERS}
    UNION ALL SELECT {sql.CLEAN_USER_COLUMNS}, ingested_at, true FROM {sql.LATEST_PAGE_USERS})"""
_IS_USER_UNCHANGED = " AND ".join(
    f"old.{attr} IS NOT DISTINCT FROM new.{attr}" for attr in model.ATTRIBUTES
)
SILVER_USERS_UPSERT_SQL = f"""
    SELECT new.* EXCLUDE (ingested_at, is_fetched),
        CASE WHEN old.user_id IS NULL THEN 'inserted' WHEN {_IS_USER_UNCHANGED} THEN 'unchanged'
            ELSE 'changed' END AS merge_action
    FROM {sql.latest(_USER_VERSIONS, "user_id", "ingested_at", "is_fetched")} new
    LEFT JOIN ({SILVER_USERS_SQL}) old ON old.user_id = new.user_id"""

"""Users jobs: flatten API pages into bronze, clean, run quality checks and aggregate by city."""

from pyspark.sql import DataFrame

from smeltery.models import users
from smeltery.operators.quality import enforce_quality_gate, run_checks
from smeltery.plans.runs import Run
from smeltery.session import run_in_parallel
from smeltery.sources.payloads import parse_pages, read_pages
from smeltery.tables.declared import (
    BRONZE_USERS,
    GOLD_USERS,
    REJECTED_PAGES,
    SILVER_USERS,
    USER_MODEL_TESTS,
)
from smeltery.tables.lake import Lake


def run_users_job(
    lake: Lake,
    input_dir: str,
    run: Run | None = None,
    folder: str | None = None,
    deduplicate: bool = True,
) -> DataFrame:
    """Load the fetched API pages and return the updated per-city summary.

    Raises ``QualityGateError`` if the quality gate fails, leaving silver updated and gold
    unchanged. With ``deduplicate=False``, the gate fails once any user has been loaded twice.
    """
    run = run or Run()
    pages = read_pages(lake.spark, input_dir, folder)
    lake.ensure(BRONZE_USERS, GOLD_USERS)
    run.execute(
        lake,
        "users",
        {
            "bronze": lambda: load_pages(lake, pages, run.id),
            "silver": lambda: build_silver(lake, deduplicate),
            "gate": lambda: check_silver(lake),
            "gold": lambda: publish_gold(lake),
        },
    )
    return lake.read(GOLD_USERS)


def load_pages(lake: Lake, pages: DataFrame, load_id: str) -> DataFrame:
    """Append parsed users to bronze as one load, and record pages with no users as rejected."""
    parsed = parse_pages(pages)
    run_in_parallel(
        lake.spark,
        lambda: lake.put_partition(BRONZE_USERS, load_id, parsed.users()),
        lambda: lake.put_partition(REJECTED_PAGES, load_id, parsed.rejected_pages()),
    )
    return lake.read(BRONZE_USERS)


def build_silver(lake: Lake, deduplicate: bool = True) -> DataFrame:
    bronze = lake.read(BRONZE_USERS)
    if deduplicate:
        return lake.replace(SILVER_USERS, users.silver_users(bronze, users.PAGE_ORDER))
    return lake.replace(SILVER_USERS, users.silver_users_all_loads(bronze))


def check_silver(lake: Lake) -> dict[str, int]:
    return enforce_quality_gate(
        lake.read(SILVER_USERS), users.silver_checks(), str(SILVER_USERS)
    )


def publish_gold(lake: Lake) -> DataFrame:
    return lake.replace(GOLD_USERS, users.gold_users_summary(lake.read(SILVER_USERS)))


def build_models(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Build the detailed silver model and its gold summary, without a quality gate."""
    silver = lake.replace(SILVER_USERS, users.silver_users_detailed(bronze))
    return lake.replace(GOLD_USERS, users.gold_users_summary_detailed(silver))


def run_model_tests(lake: Lake) -> DataFrame:
    """Run the model tests on the silver table and write the report. Failures are non-blocking."""
    return lake.replace(
        USER_MODEL_TESTS, run_checks(lake.read(SILVER_USERS), users.model_tests())
    )

"""Run a queue of user SQL scripts and persist each statement's result."""

import logging
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.plans.sql_scripts import ScriptRunner
from smeltery.schemas import BIGINT, INT, STRING, columns
from smeltery.session import new_scratch_path, create_literal_df
from smeltery.tables.plain import PlainLake, Table

log = logging.getLogger(__name__)

_STATEMENT_KEY_SCHEMA = columns(script_id=BIGINT, statement_no=INT)
_OUTCOME_SCHEMA = columns(_STATEMENT_KEY_SCHEMA, outcome=STRING, problem=STRING)
_RESULT_SCHEMA = columns(_STATEMENT_KEY_SCHEMA, row_order=BIGINT, result_row=STRING)
SCRIPT_RESULTS = Table(
    "audit", "script_results", columns(_OUTCOME_SCHEMA, _RESULT_SCHEMA)
)


def run_script_queue(lake: PlainLake, scripts: DataFrame) -> DataFrame:
    """Run the statements ``(script_id, statement_no, text)`` in order and store their results.

    A statement's ``outcome`` is ``done``, ``failed`` (with the error in ``problem``), or
    ``skipped`` after a failure in the same script; later scripts still run. Each result row is
    stored as JSON in ``result_row`` with a monotonically increasing ``row_order``. Both columns
    are null if the statement returns no rows.
    """
    runner = ScriptRunner(lake)
    results_path = new_scratch_path(lake.spark, "script-results")
    create_literal_df(lake.spark, [], _RESULT_SCHEMA).write.parquet(results_path)
    sorted_df = scripts.orderBy(*_STATEMENT_KEY_SCHEMA.names).select(
        *_STATEMENT_KEY_SCHEMA.names, "text"
    )
    outcomes = []
    for _, statements in groupby(
        sorted_df.toLocalIterator(), key=lambda row: row.script_id
    ):
        for script_id, statement_no, sql in statements:
            try:
                _write_statement_result(
                    runner.execute(sql), script_id, statement_no, results_path
                )
                outcomes.append((script_id, statement_no, "done", None))
            except (PySparkException, Py4JJavaError, LookupError, ValueError) as error:
                message = str(error).strip().partition("\n")[0]
                log.warning(
                    "statement %d of script %d failed: %s",
                    statement_no,
                    script_id,
                    message,
                )
                outcomes.append((script_id, statement_no, "failed", message))
                outcomes += [
                    (script_id, row.statement_no, "skipped", None) for row in statements
                ]
    results_df = lake.spark.read.schema(_RESULT_SCHEMA).parquet(results_path)
    report = create_literal_df(lake.spark, outcomes, _OUTCOME_SCHEMA).join(
        results_df, _STATEMENT_KEY_SCHEMA.names, "left"
    )
    return lake.refresh(SCRIPT_RESULTS, report)


def _write_statement_result(
    df: DataFrame, script_id: int, statement_no: int, path: str
) -> None:
    if df.columns:
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        row_order = F.monotonically_increasing_id()
        output_df = df.select(
            F.lit(script_id), F.lit(statement_no), row_order, row_json
        )
        output_df.toDF(*_RESULT_SCHEMA.names).to(_RESULT_SCHEMA).write.parquet(
            path, mode="append"
        )

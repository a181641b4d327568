"""Test streaming recovery when a micro-batch fails after writing only some of its tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from smeltery.files import HadoopFileSystem
from smeltery.plans import incremental
from smeltery.plans.sql_scripts import ScriptRunner
from smeltery.session import generate_unique_name
from smeltery.streaming.denials import DenialBurstDetector
from smeltery.streaming.follow import replay
from smeltery.streaming.jobs import (
    LIVE_TABLES,
    ORDERS_REPLICA,
    STREAMING_JOBS,
    start_streaming_job,
)
from smeltery.streaming.replica import LogReplica
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_api_user,
    make_arrow_table,
    batch_record,
    order,
    make_page,
    rule,
    make_upload,
)
from tests.support.workbooks import workbook


@pytest.fixture
def deliver(lake, tmp_path, monkeypatch):
    """Write rows to a job's landing directory and run the job until it has processed them.

    If ``stop_at`` is set, the job fails just before committing to that table and is restarted.
    """
    write_text = HadoopFileSystem.write_text

    def run_job(job: str, rows: list[dict], stop_at: str | None = None) -> None:
        name = STREAMING_JOBS[job].input_name
        landing_dir = tmp_path / f"{name}.parquet"
        landing_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            landing_dir / f"{generate_unique_name()}.parquet",
        )

        def write_or_fail(fs, path, text):
            if stop_at in Path(path).parts:
                raise ConnectionError("stopped for the test")
            write_text(fs, path, text)

        if stop_at:
            with monkeypatch.context() as patch:
                patch.setattr(HadoopFileSystem, "write_text", write_or_fail)
                with pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    start_streaming_job(lake, str(tmp_path), job).awaitTermination()
        start_streaming_job(lake, str(tmp_path), job).awaitTermination()

    return run_job


@pytest.mark.parametrize("files", [1, 3])
def test_replay_delivers_rows_exactly_once_in_contiguous_batches(
    spark, tmp_path, files
):
    (folder := tmp_path / "bronze_orders.parquet").mkdir()
    rows = make_arrow_table("bronze_orders", [order(n // 2, "a") for n in range(90)])
    batches = []
    for index, part in enumerate(rows.to_batches(90 // files)):
        pq.write_table(pa.table(part), folder / f"{index}.parquet")

    def collect_record_ids(_, batch_df) -> None:
        batches.append(sorted(row.record_id for row in batch_df.collect()))

    replay(spark, str(tmp_path), "bronze_orders", collect_record_ids)
    assert sorted(batches) == [
        [n // 2 for n in range(start, start + 30)] for start in (0, 30, 60)
    ]


def test_order_records_are_deduplicated(lake, deliver):
    first_record = batch_record(1, "a", order_timestamp="soon")
    deliver("bronze-orders", [first_record, first_record])
    deliver(
        "bronze-orders", [batch_record(2, "a"), first_record], stop_at="live_orders"
    )
    pipeline = incremental.IncrementalBronzeOrders(lake)
    stored_df = pipeline.bronze.read().select("record_id", "order_timestamp")
    assert collect_sorted_rows(stored_df) == [(1, None), (2, DAY_1)]
    assert collect_sorted_rows(pipeline.unreadable.read()) == [(1, "a", DAY_2, "soon")]


def test_kpis_retract_superseded_records_and_ignore_stale_updates(lake, deliver):
    gold = incremental.IncrementalOrderKpis.GOLD
    deliver("order-kpis", [order(1, "a", 0.1, category="Toys"), order(5, None, 0.2)])
    assert collect_sorted_rows(lake.read(gold)) == [
        ("BOOKS", 1, 1, 0.2, 0.2),
        ("TOYS", 1, 1, 0.1, 0.1),
    ]
    changes = [order(2, "a", 7.0, status="CANCELLED"), order(4, None, 99.0)]
    deliver("order-kpis", changes, stop_at="live_revenue_sums")
    assert collect_sorted_rows(lake.read(gold)) == [("BOOKS", 2, 1, 0.2, 0.2)]


def test_newer_upload_removes_order_despite_out_of_order_arrival(
    lake, deliver, monkeypatch
):
    def make_workbook(*orders):
        return workbook(
            [[key, "Odo", "Books", amount, None, city] for key, amount, city in orders]
        )

    decode_calls = []
    decode = incremental.decode_workbooks
    monkeypatch.setattr(
        incremental, "decode_workbooks", lambda df: decode_calls.append(1) or decode(df)
    )
    deliver(
        "workbooks",
        [
            make_upload(
                "new", make_workbook(("a", 0, "Yew"), ("b", 5, "Zelkova")), DAY_2
            )
        ],
    )
    late_uploads = [
        make_upload("old", make_workbook(("a", 9, "Yew")), DAY_1),
        make_upload("newest", make_workbook(("b", 6, "Alder")), DAY_3),
        make_upload("broken", b"PK"),
    ]
    deliver("workbooks", late_uploads, stop_at="live_excel_sales_sums")

    pipeline = incremental.IncrementalSheetKpis(lake)
    assert collect_sorted_rows(lake.read(pipeline.GOLD)) == [
        ("Books", 1, 6.0, 6.0, "Alder")
    ]
    assert (
        pipeline.bronze.rows().count(),
        pipeline.rejected.rows().count(),
        len(decode_calls),
    ) == (4, 1, 2)


def test_city_summary_retracts_relocated_users_and_companies(lake, deliver):
    deliver(
        "users",
        [
            make_page(
                2, [make_api_user(1, "Birch"), make_api_user(2, company="Bolt")], DAY_2
            )
        ],
    )
    updated = make_page(3, [make_api_user(1), make_api_user(2)], DAY_3)
    stale = make_page(1, [make_api_user(1, "Old")], DAY_1)
    pages = [updated, stale, make_page(4, "[")]
    deliver("users", pages, stop_at="live_user_sums")
    pipeline = incremental.IncrementalUsersSummary(lake)
    assert collect_sorted_rows(lake.read(pipeline.GOLD)) == [("Alder", 2, 1, DAY_3)]
    assert pipeline.rejected.rows().count() == 1


def test_replica_applies_delete_that_arrives_before_insert(lake, deliver):
    def make_log_entry(row_id: int, row_op: str) -> dict:
        return order(0, "a", row_id=row_id, row_op=row_op)

    deliver(
        "replica",
        [
            make_log_entry(1, "delete"),
            make_log_entry(2, "insert"),
            make_log_entry(3, "insert"),
        ],
    )
    deliver(
        "replica",
        [make_log_entry(1, "insert"), make_log_entry(2, "delete")],
        stop_at="orders_replica",
    )
    replica = LogReplica(lake, ORDERS_REPLICA).read()
    assert collect_sorted_rows(replica.select("row_id", "order_id")) == [(3, "a")]


def test_alerts_include_late_requests_and_ignore_duplicates(lake, tmp_path, deliver):
    rules = [rule(1, "catalog", ["ALL"]), rule(2, "schema", ["SELECT"])]
    pq.write_table(
        make_arrow_table("access_rules", rules), tmp_path / "access_rules.parquet"
    )

    def make_requests(ids, privilege="DELETE") -> list[dict]:
        return [
            {"request_id": n, "requested_at": DAY_1, "privilege": privilege}
            for n in ids
        ]

    alerts = DenialBurstDetector(lake).alerts
    deliver("denials", make_requests([1, 2, 3, 4, 5, 5]))
    assert collect_sorted_rows(alerts.read()) == [(None, DAY_1, 5, 5)]
    deliver(
        "denials",
        make_requests([1, 6]) + make_requests([7], "SELECT"),
        stop_at="denial_alerts",
    )
    sql_df = ScriptRunner(lake, views=LIVE_TABLES).execute("TABLE audit.denial_alerts")
    assert (
        collect_sorted_rows(alerts.read())
        == collect_sorted_rows(sql_df)
        == [(None, DAY_1, 6, 7)]
    )


def test_live_tables_are_empty_before_first_run(lake):
    assert all(read(lake).isEmpty() for read in LIVE_TABLES.values())


def test_streams_one_raw_file_per_micro_batch(lake, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    for number in (1, 2):
        (folder / f"{number}.json").write_text(
            make_page(number, [make_api_user(number)])["payload"]
        )
    query = start_streaming_job(
        lake, "unused", "users", max_files=1, folder=str(folder)
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert lake.read(incremental.IncrementalUsersSummary.GOLD).first().total_users == 2

import pytest

from smeltery.cli import EXIT_CHECKS_FAILED, main
from smeltery.tables.declared import BRONZE_SHEETS, GOLD_SHEET_KPIS, SILVER_SHEETS
from tests.support.inputs import (
    SAMPLE_SHEET_ROWS,
    make_api_user,
    batch_record,
    make_page,
    make_sample_orders,
    make_upload,
    write_inputs,
)
from tests.support.workbooks import workbook


@pytest.fixture
def place(lake) -> list[str]:
    return ["--lake", lake.root, "--prefix", lake.prefix]


def test_run_can_be_stopped_resumed_and_queried(place, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path / "in", order_batches=make_sample_orders(batch_record)
    )
    job_args = ["orders", "--input", input_dir, "--run-id", "night", *place]
    assert main([*job_args, "--stop-after", "bronze"]) == 0
    assert "ELECTRONICS" not in capsys.readouterr().out
    assert main(job_args) == 0
    assert "ELECTRONICS" in capsys.readouterr().out

    (tmp_path / "total.sql").write_text("SELECT sum(amount) FROM bronze.orders")
    assert main(["sql", str(tmp_path / "total.sql"), *place]) == 0
    assert "5405.5" in capsys.readouterr().out


def test_invalid_load_can_be_reverted_with_sql(place, tmp_path, capsys):
    valid_dir = write_inputs(
        tmp_path / "good", order_batches=make_sample_orders(batch_record)
    )
    invalid_dir = write_inputs(
        tmp_path / "bad", order_batches=[batch_record(99, "W-0", -1.0)]
    )
    load_only_args = ["--stop-after", "bronze"]
    assert main(["orders", "--input", valid_dir, *load_only_args, *place]) == 0
    assert (
        main(["orders", "--input", invalid_dir, "--run-id", "bad", *place])
        == EXIT_CHECKS_FAILED
    )

    (tmp_path / "undo.sql").write_text("""
        DELETE FROM bronze.orders WHERE load_id = 'bad';
        SELECT sum(amount) FROM bronze.orders FOR VERSION AS OF 2""")
    assert main(["sql", str(tmp_path / "undo.sql"), *place]) == 0
    assert "5404.5" in capsys.readouterr().out
    for command in (["order-models"], ["mart", "daily_category_revenue"]):
        assert main([*command, *place]) == 0
        assert "4580.0" in capsys.readouterr().out


def test_duplicate_user_load_can_be_rolled_back_and_expired(place, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path / "in", user_payloads=[make_page(1, [make_api_user(1)])]
    )
    load_cmd = ["users", "--input", input_dir, "--stop-after", "bronze"]
    check_cmds = [["build-user-models"], ["test-user-models"]]
    commands = [
        load_cmd,
        load_cmd,
        *check_cmds,
        ["rollback", "raw_users", "1"],
        *check_cmds,
    ]
    assert [main([*command, *place]) for command in commands] == [
        0,
        0,
        0,
        EXIT_CHECKS_FAILED,
        0,
        0,
        0,
    ]
    assert main(["expire", "raw_users", "2999-01-01", *place]) == 0
    assert capsys.readouterr().out.count("no longer needed") == 3


def test_quality_gate_failure_sets_exit_code(place, tmp_path, caplog):
    input_dir = write_inputs(tmp_path / "in", order_batches=[batch_record(1, "a", 0.0)])
    assert main(["orders", "--input", input_dir, *place]) == EXIT_CHECKS_FAILED
    assert "nonpositive_amounts=1" in caplog.text


def test_query_result_can_be_written_to_parquet(spark, awkward_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "latest_snapshots" in capsys.readouterr().out
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "latest_snapshots",
                "--input",
                awkward_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 5


def test_time_travel_restores_deleted_rows_in_all_layers(place, lake, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", workbook_files=[make_upload("a", workbook(SAMPLE_SHEET_ROWS))]
    )
    from_clause = "FROM bronze.excel_orders {} WHERE category = 'Electronics'"
    restore_sql = f"INSERT INTO bronze.excel_orders SELECT * {from_clause.format('FOR VERSION AS OF 1')}"

    def count_orders_by_layer() -> list[int]:
        gold_count = sum(
            row.total_orders for row in lake.read(GOLD_SHEET_KPIS).collect()
        )
        return [
            lake.read(BRONZE_SHEETS).count(),
            lake.read(SILVER_SHEETS).count(),
            gold_count,
        ]

    assert main(["workbooks", "--input", input_dir, *place]) == 0
    assert count_orders_by_layer() == [10, 10, 10]
    for script, expected_count in [
        (f"DELETE {from_clause.format('')}", 6),
        (restore_sql, 10),
    ]:
        (tmp_path / "step.sql").write_text(script)
        assert main(["sql", str(tmp_path / "step.sql"), *place]) == 0
        assert main(["sheet-models", *place]) == 0
        assert count_orders_by_layer() == [expected_count] * 3
    assert [table.name for table in lake.tables("silver")] == ["excel_orders_cleaned"]

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltery.operators.changelog import (
    UnknownSnapshotError,
    diff_versions,
    table_history,
)
from smeltery.plans.recovery import (
    RecoveryError,
    compute_step_totals,
    run_recovery_drill,
)
from smeltery.schemas import BRONZE_ORDERS, STRING, columns
from smeltery.session import create_literal_df
from smeltery.tables.declared import load_partitioned_table
from smeltery.tables.lake import Lake
from smeltery.tables.plain import Table
from smeltery.tables.versioned import Commit, VersionedTable
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.inputs import table, make_sample_orders

LETTERS = Table("bronze", "letters", columns(letter=STRING))


def letters(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], LETTERS.schema)


def content(versioned: VersionedTable, version=None) -> list:
    return [
        letter
        for (letter,) in collect_sorted_rows(versioned.read(version).drop("row_id"))
    ]


def is_letter_a():
    return F.col("letter") == "a"


@pytest.fixture
def versioned(lake):
    versioned = VersionedTable(lake, LETTERS)
    versioned.append(letters(lake.spark, None, "a", "a", "b"))
    return versioned


def test_recovery_drill_reports_totals_for_sample_orders(lake):
    orders = VersionedTable(lake, Table("bronze", "orders", BRONZE_ORDERS))
    orders.append(table(lake.spark, "bronze_orders", make_sample_orders()))
    delete_condition = F.col("category") == "Electronics"
    drill = run_recovery_drill(orders, delete_condition)
    baseline, after_delete = (10, 5405.5), (6, 825.5)
    assert drill.report.collect() == [
        (1, *baseline),
        (2, *after_delete),
        (3, *baseline),
        (4, *baseline),
    ]
    assert (drill.delete, drill.restore) == (Commit(2, 0, 4), Commit(3, 4, 0))

    orders.restore_rows(1, delete_condition)
    assert compute_step_totals(orders.read(), "twice").collect() == [
        ("twice", 14, 9985.5)
    ]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(values=st.lists(st.sampled_from([None, "a", "A", "a "]), min_size=4))
def test_delete_and_restore_round_trip_preserves_rows(spark, values):
    versioned = VersionedTable(Lake.scratch(spark), LETTERS)
    first_commit = versioned.append(letters(spark, *values))
    run_recovery_drill(versioned, is_letter_a(), amount=F.length("letter"))
    assert collect_sorted_rows(versioned.read().drop("row_id")) == sort_rows(
        [value] for value in values
    )
    assert diff_versions(versioned.log(), first_commit.snapshot_id).isEmpty()


def test_recovery_drill_detects_incomplete_restore(versioned, monkeypatch):
    monkeypatch.setattr(versioned, "restore_rows", lambda *_: Commit(None, 0, 0))
    with pytest.raises(RecoveryError, match="should have 4 rows"):
        run_recovery_drill(versioned, is_letter_a(), amount=F.length("letter"))


def test_delete_keeps_nulls_and_commits_only_when_rows_match(versioned):
    assert versioned.delete_where(F.col("letter") != "b") == Commit(2, 0, 2)
    assert versioned.delete_where(F.col("letter") != "b") == Commit(None, 0, 0)
    assert content(versioned) == [None, "b"]
    assert [(s.snapshot_id, s.operation) for s in versioned.snapshots().collect()] == [
        (2, "delete"),
        (1, "append"),
    ]


def test_restore_missing_rows_inserts_only_missing_duplicates(spark, versioned):
    versioned.delete_where(is_letter_a())
    versioned.append(letters(spark, "a"))
    assert versioned.restore_missing_rows(1, is_letter_a()) == Commit(4, 1, 0)
    assert versioned.restore_missing_rows(1, is_letter_a()) == Commit(None, 0, 0)
    assert content(versioned) == [None, "a", "a", "b"]
    row_ids = (
        versioned.log().where(F.col("row_op") == "insert").select("row_id").collect()
    )
    assert len(set(row_ids)) == len(row_ids) == 6


def test_rollback_commits_single_overwrite_and_preserves_history(lake, versioned):
    versioned.overwrite(letters(lake.spark, "c"))
    reopened = VersionedTable(lake, Table("bronze", "letters"))
    reopened.rollback(1)
    assert content(reopened) == content(reopened, 1) == [None, "a", "a", "b"]
    assert content(reopened, 2) == ["c"]
    assert collect_sorted_rows(table_history(reopened.log()).drop("committed_at")) == [
        (1, None, "append", 4, 0, 4),
        (2, 1, "overwrite", 1, 4, 1),
        (3, 2, "overwrite", 4, 1, 4),
    ]


def test_failed_commit_is_not_visible_to_readers(spark, versioned):
    failing_expr = F.when(
        F.col("id") == 7, F.raise_error("lost for the test")
    ).otherwise("x")
    with pytest.raises(Exception, match="lost for the test"):
        versioned.overwrite(spark.range(8).select(failing_expr.alias("letter")))
    assert content(versioned) == [None, "a", "a", "b"]
    assert versioned.append(letters(spark, "c")) == Commit(2, 1, 0)


def test_rejects_unknown_and_expired_versions(spark, versioned):
    first_commit_time = versioned.last_commit_time()
    assert content(versioned, first_commit_time - timedelta(microseconds=1)) == []
    assert versioned.expire_snapshots(first_commit_time - timedelta(days=1)) is None

    versioned.delete_where(F.lit(True))
    cutoff = versioned.last_commit_time()
    versioned.append(letters(spark, "c"))
    assert versioned.expire_snapshots(cutoff) == versioned.expire_snapshots(cutoff) == 2

    assert versioned.log().count() == 1
    assert (content(versioned, 2), content(versioned, 3)) == ([], ["c"])
    for version in (1, first_commit_time, 99):
        with pytest.raises(UnknownSnapshotError):
            versioned.read(version)
    with pytest.raises(UnknownSnapshotError):
        versioned.rollback(first_commit_time)
    assert versioned.append(letters(spark, "d")).snapshot_id == 4


def test_new_table_requires_schema_and_from_log_rejects_existing_history(
    lake, versioned
):
    with pytest.raises(LookupError, match="no versioned table"):
        VersionedTable(lake, Table("bronze", "other"))
    with pytest.raises(ValueError, match="history already"):
        VersionedTable.from_log(lake, LETTERS, versioned.log())


def test_versioned_lake_records_bronze_writes_as_commits(spark):
    lake = Lake.scratch(spark)
    loads_table = load_partitioned_table("bronze", "loads", LETTERS.schema)
    for load_id, letter in [("one", "a"), ("two", "b"), ("two", "c")]:
        lake.put_partition(loads_table, load_id, letters(spark, letter))
    assert collect_sorted_rows(lake.read(loads_table)) == [("a", "one"), ("c", "two")]

    lake.append(LETTERS, letters(spark, "a"))
    assert collect_sorted_rows(lake.refresh(LETTERS, letters(spark, "b"))) == [("b",)]
    assert content(VersionedTable(lake, LETTERS), 1) == ["a"]
    assert [str(t) for t in lake.tables("bronze")] == ["bronze.letters", "bronze.loads"]


def test_snapshot_expiry_purges_compacted_deletes(versioned, capsys):
    versioned.delete_where(is_letter_a())
    assert versioned.snapshot_before_last() == 1
    versioned.expire_snapshots(versioned.last_commit_time())
    versioned.read().explain()
    assert "Join" not in capsys.readouterr().out and content(versioned) == [None, "b"]
    with pytest.raises(UnknownSnapshotError):
        versioned.snapshot_before_last()

from contextlib import contextmanager, suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from smeltery.files import HadoopFileSystem
from smeltery.functions.money import TOTAL_SCHEMA, exact_total, round_total
from smeltery.operators import combine
from smeltery.schemas import BIGINT, STRING, SchemaError, columns
from smeltery.session import create_literal_df, generate_unique_name
from smeltery.tables.batched import ConcurrentWriteError
from smeltery.tables.incremental import (
    UpsertTable,
    DeduplicatedTable,
    TotalsTable,
    open_batched_table,
)
from smeltery.tables.lake import Lake
from smeltery.tables.maintenance import compact_files, get_data_file_stats
from smeltery.tables.plain import PlainLake, Table, UnknownTableError
from tests.support.compare import collect_sorted_rows

SCHEMA = columns(number=BIGINT, key=STRING)
UNPARTITIONED_TABLE = Table("bronze", "things", SCHEMA)
PARTITIONED_TABLE = Table(
    "silver", "things", SCHEMA, partition_by="key", sort_by="number"
)


@pytest.fixture
def things(spark):
    return lambda *rows: create_literal_df(spark, rows, SCHEMA)


@pytest.fixture
def stop_before_marker(monkeypatch):
    """Fail writes between the data files and the commit marker. Return a function to undo this."""

    def fail_write(*_):
        raise ConnectionError("stopped for the test")

    monkeypatch.setattr(HadoopFileSystem, "write_text", fail_write)
    return monkeypatch.undo


class TestPlainLake:
    @pytest.fixture
    def lake(self, lake):
        return PlainLake(lake.spark, lake.root, lake.prefix)

    def test_ensure_registers_empty_table_with_declared_schema(self, lake):
        lake.ensure(UNPARTITIONED_TABLE)
        stored_df = lake.spark.table(f"{lake.prefix}bronze.things")
        assert (stored_df.schema, stored_df.count()) == (SCHEMA, 0)
        assert [str(table) for table in lake.tables("bronze")] == ["bronze.things"]

    def test_append_adds_rows_and_refresh_overwrites_them(self, lake, things):
        lake.append(UNPARTITIONED_TABLE, things((1, "a")))
        lake.append(
            UNPARTITIONED_TABLE,
            things((1, "a")).select("key", F.lit(0).alias("extra"), "number"),
        )
        assert collect_sorted_rows(lake.read(UNPARTITIONED_TABLE)) == [
            (1, "a"),
            (1, "a"),
        ]
        assert collect_sorted_rows(
            lake.refresh(UNPARTITIONED_TABLE, things((2, "b")))
        ) == [(2, "b")]

    def test_refresh_with_missing_column_leaves_table_unchanged(self, lake, things):
        lake.append(UNPARTITIONED_TABLE, things((1, "a")))
        with pytest.raises(SchemaError, match="missing columns key"):
            lake.refresh(UNPARTITIONED_TABLE, things((2, "b")).drop("key"))
        assert collect_sorted_rows(lake.read(UNPARTITIONED_TABLE)) == [(1, "a")]

    def test_replace_overwrites_schema(self, lake, things):
        lake.append(UNPARTITIONED_TABLE, things((1, "a")))
        assert collect_sorted_rows(
            lake.replace(UNPARTITIONED_TABLE, things((2, "b")).drop("number"))
        ) == [("b",)]

    def test_refresh_drops_stale_partitions_in_dynamic_overwrite_mode(
        self, lake, things, settings
    ):
        settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
        lake.refresh(PARTITIONED_TABLE, things((1, "a"), (2, "b")))
        assert collect_sorted_rows(
            lake.refresh(PARTITIONED_TABLE, things((3, "b")))
        ) == [(3, "b")]
        assert lake.files.names(
            lake.location(lake.declaration(PARTITIONED_TABLE).folder)
        ) == ["key=b"]

    @pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
    def test_failed_refresh_preserves_existing_rows(self, lake, things, table):
        failing_expr = F.when(
            F.col("id") == 7, F.raise_error("lost for the test")
        ).otherwise("x")
        failing_df = lake.spark.range(8).select(
            F.col("id").alias("number"), failing_expr.alias("key")
        )
        for df in (failing_df, things((1, "a")), failing_df):
            with suppress(SparkRuntimeException):
                lake.refresh(table, df)
        reopened = PlainLake(lake.spark, lake.root, f"later_{lake.prefix}")
        assert (
            collect_sorted_rows(lake.read(table))
            == collect_sorted_rows(reopened.read(table))
            == [(1, "a")]
        )

    def test_self_referencing_refresh_is_visible_to_other_sessions(self, lake, things):
        other_lake = PlainLake(lake.spark, lake.root, f"other_{lake.prefix}")
        original_df = lake.refresh(UNPARTITIONED_TABLE, things((1, "a"), (2, "b")))
        original_folder = lake.location(lake.declaration(UNPARTITIONED_TABLE).folder)
        assert other_lake.read(UNPARTITIONED_TABLE).count() == 2
        lake.refresh(UNPARTITIONED_TABLE, original_df.where("number = 2"))
        assert collect_sorted_rows(other_lake.read(UNPARTITIONED_TABLE)) == [(2, "b")]
        assert lake.obsolete_folders(UNPARTITIONED_TABLE) == [original_folder]

    def test_new_session_discovers_tables_from_storage(self, spark, tmp_path, things):
        root = str(tmp_path / "it's my lake")
        Lake(spark, root, f"a{generate_unique_name()}").refresh(
            PARTITIONED_TABLE, things((1, "007"), (2, "08"))
        )
        reopened = Lake(spark, root, f"b{generate_unique_name()}")
        (table,) = reopened.tables("silver")
        assert collect_sorted_rows(reopened.read(table)) == [(1, "007"), (2, "08")]
        reopened.put_partition(PARTITIONED_TABLE, "08", things((3, "ignored")))
        assert collect_sorted_rows(reopened.read(PARTITIONED_TABLE)) == [
            (1, "007"),
            (3, "08"),
        ]

    def test_new_session_loads_schema_of_table_without_data_files(self, lake):
        lake.ensure(PARTITIONED_TABLE)
        lake.files.write_text(lake.location("silver", "notes.txt"), "not a table")
        reopened = Lake(lake.spark, lake.root, f"later_{lake.prefix}")
        assert [reopened.read(table).schema for table in reopened.tables("silver")] == [
            SCHEMA
        ]
        with pytest.raises(UnknownTableError):
            reopened.read(Table("gold", "things"))

    def test_external_files_are_readable_but_require_adoption_to_overwrite(
        self, lake, things
    ):
        things((1, "a")).write.parquet(lake.location("bronze", "things"))
        assert collect_sorted_rows(lake.read(UNPARTITIONED_TABLE)) == [(1, "a")]
        for overwrite in (lake.refresh, lake.replace):
            with pytest.raises(FileExistsError, match="files from elsewhere"):
                overwrite(UNPARTITIONED_TABLE, things())
        lake.adopt(UNPARTITIONED_TABLE)
        assert collect_sorted_rows(
            lake.refresh(UNPARTITIONED_TABLE, things((2, "b")))
        ) == [(2, "b")]

    def test_unregister_rejects_managed_table_and_preserves_data(self, lake, things):
        lake.ensure_layer("bronze")
        things((1, "a")).write.saveAsTable(lake.qualified_name(UNPARTITIONED_TABLE))
        with pytest.raises(FileExistsError, match="Spark manages"):
            lake.unregister(UNPARTITIONED_TABLE)
        assert collect_sorted_rows(lake.read(UNPARTITIONED_TABLE)) == [(1, "a")]

    def test_rejects_root_path_with_glob_characters(self, spark, tmp_path):
        with pytest.raises(ValueError, match="as a pattern"):
            Lake(spark, str(tmp_path / "{my} lake"))

    def test_rejects_database_owned_by_another_lake(self, lake, tmp_path):
        lake.ensure(UNPARTITIONED_TABLE)
        with pytest.raises(ValueError, match="another prefix"):
            Lake(lake.spark, str(tmp_path / "elsewhere"), lake.prefix).ensure(
                UNPARTITIONED_TABLE
            )


class TestBatchedTable:
    def test_batch_write_is_atomic_and_idempotent(
        self, lake, things, stop_before_marker
    ):
        table = open_batched_table(lake, UNPARTITIONED_TABLE)
        with pytest.raises(ConnectionError):
            table.add("one", things((1, "a")))
        assert table.is_empty() and collect_sorted_rows(table.rows()) == []

        stop_before_marker()
        table.add("one", things((1, "a")))
        table.add("one", things((1, "a")))
        assert collect_sorted_rows(table.rows()) == [(1, "a")]
        assert [Path(folder).name for folder in table.obsolete_folders()] == [
            "00000001.batch.one"
        ]

    def test_write_fails_if_concurrent_writer_commits_first(self, lake, things):
        table = open_batched_table(lake, UNPARTITIONED_TABLE)

        def commit_concurrent_batch() -> dict:
            open_batched_table(lake, UNPARTITIONED_TABLE).add("one", things((1, "a")))
            return {}

        with pytest.raises(ConcurrentWriteError):
            table.add("one", things((1, "a")), note=commit_concurrent_batch)
        assert collect_sorted_rows(table.rows()) == [(1, "a")]

    def test_rewrite_fails_on_concurrent_append_without_losing_rows(self, lake, things):
        table = open_batched_table(lake, UNPARTITIONED_TABLE)
        table.add("one", things((1, "a")))
        paths, df = table.live_paths(), table.rows()
        table.add("two", things((2, "b")))
        with pytest.raises(ConcurrentWriteError):
            table.rewrite(df, paths)
        assert collect_sorted_rows(table.rows()) == [(1, "a"), (2, "b")]

    def test_rejects_path_traversal_in_batch_name(self, lake, things):
        with pytest.raises(ValueError, match="batch name"):
            open_batched_table(lake, UNPARTITIONED_TABLE).add("../other", things())


class TestCompaction:
    ROWS = [(number % 7, "crowded") for number in range(600)] + [(1, None)] * 40

    @pytest.fixture
    def table(self, lake, things):
        table = open_batched_table(lake, PARTITIONED_TABLE)
        table.add("tidy", things((1, "tidy")).coalesce(1))
        table.add("scattered", things(*self.ROWS).repartition(12))
        return table

    @staticmethod
    def files_by_key(table) -> dict:
        return dict(
            get_data_file_stats(table.rows(), by="key").groupBy("key").count().collect()
        )

    def test_rewrites_only_fragmented_partitions(self, table):
        original_rows = collect_sorted_rows(table.rows())
        unfragmented_files = table.batch_rows("tidy").inputFiles()
        assert compact_files(table)
        assert collect_sorted_rows(table.rows()) == original_rows
        assert self.files_by_key(table) == {"crowded": 1, "tidy": 1, None: 1}
        assert set(unfragmented_files) < set(table.rows().inputFiles())
        assert not compact_files(table)

    def test_target_size_determines_file_count(self, table):
        file_stats = get_data_file_stats(table.rows(), by="key").where(
            F.col("key") == "crowded"
        )
        compact_files(
            table, target_bytes=file_stats.agg(F.sum("file_bytes")).first()[0] // 3 + 1
        )
        assert self.files_by_key(table)["crowded"] == 3

    def test_merges_adjacent_batches_into_same_file(self, lake, things):
        table = open_batched_table(lake, UNPARTITIONED_TABLE)
        for number in range(4):
            table.add(f"load-{number}", things((number, "a")).coalesce(1))
        total_bytes = (
            get_data_file_stats(table.rows()).agg(F.sum("file_bytes")).first()[0]
        )
        compact_files(table, target_bytes=total_bytes // 2 + 1)
        file_stats = get_data_file_stats(
            table.rows(), F.min("number"), F.max("number")
        ).collect()
        assert sorted(row[-2:] for row in file_stats) == [(0, 1), (2, 3)]

    def test_duplicate_rows_do_not_cause_task_skew(self, lake):
        table = open_batched_table(lake, UNPARTITIONED_TABLE)
        constants = {"number": F.lit(1), "key": F.lit("a")}
        table.add(
            "copies", lake.spark.range(100_000, numPartitions=8).withColumns(constants)
        )
        assert compact_files(table, target_bytes=100_000)
        row_counts = [
            file.row_count for file in get_data_file_stats(table.rows()).collect()
        ]
        assert sum(row_counts) == 100_000 and max(row_counts) < 26_000

    def test_failure_does_not_lose_or_duplicate_rows(
        self, table, things, stop_before_marker
    ):
        original_rows = collect_sorted_rows(table.rows())
        with pytest.raises(ConnectionError):
            compact_files(table)
        assert collect_sorted_rows(table.rows()) == original_rows

        stop_before_marker()
        assert compact_files(table)
        table.add("later", things((99, "crowded")))
        assert collect_sorted_rows(table.rows()) == [*original_rows, (99, "crowded")]


def test_deduplicates_records_within_and_across_batches(lake, things):
    table = DeduplicatedTable(lake, UNPARTITIONED_TABLE, "number")
    table.add("one", things((1, "a"), (1, "a"), (5, "b")))
    assert collect_sorted_rows(table.add("nothing", things())) == []
    assert collect_sorted_rows(table.add("two", things((1, "a"), (3, "c")))) == [
        (3, "c")
    ]
    assert collect_sorted_rows(table.add("two", things((1, "a"), (3, "c")))) == [
        (3, "c")
    ]
    assert collect_sorted_rows(table.read()) == [(1, "a"), (3, "c"), (5, "b")]


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_upsert_writes_only_latest_records_and_compaction_preserves_them(
    lake, things, monkeypatch, filter_words
):
    monkeypatch.setattr(combine, "BROADCAST_ROWS", filter_words)
    table = UpsertTable(lake, UNPARTITIONED_TABLE, ["key"], ["number"], fold_after=2)
    table.merge("one", things((5, "a"), (5, None), (5, "b"), (5, "untouched")))
    updates_df = things((4, "a"), (6, None), (7, None), (5, "b"), (1, "c"))
    table.merge("two", updates_df)
    table.merge("same-rows-again", updates_df)

    assert collect_sorted_rows(table.changes("two")) == [
        (1, "c", 1),
        (5, None, -1),
        (7, None, 1),
    ]
    assert collect_sorted_rows(table.changes("same-rows-again")) == []
    assert collect_sorted_rows(table.read()) == [
        (1, "c"),
        (5, "a"),
        (5, "b"),
        (5, "untouched"),
        (7, None),
    ]
    assert len(table.batches.obsolete_folders()) == 2


def test_totals_drop_fully_retracted_keys(lake, things):
    table = TotalsTable(lake, UNPARTITIONED_TABLE, ["key"], "number", fold_after=2)
    table.adjust("one", things((2, "a"), (1, None)))
    table.adjust("two", things((-2, "a"), (4, "b")))
    table.adjust("two", things((-2, "a"), (4, "b")))
    table.adjust("three", things((1, None)))
    assert collect_sorted_rows(table.read()) == [(None, 2), ("b", 4)]
    assert collect_sorted_rows(table.read_touched_by("three")) == [(None, 2)]


def test_partial_compaction_preserves_amount_only_adjustments(lake):
    schema = columns(key=BIGINT, size=BIGINT, amount=TOTAL_SCHEMA)
    table = TotalsTable(
        lake, Table("gold", "sums", schema), ["key"], "size", fold_after=3
    )

    def adjust_totals(batch_name: str, num_keys: int, size_delta: int) -> None:
        grouped = lake.spark.range(num_keys).groupBy(F.xxhash64("id").alias("key"))
        deltas_df = grouped.agg(
            F.lit(size_delta).alias("size"), exact_total(F.lit(0.1)).alias("amount")
        )
        table.adjust(batch_name, deltas_df)

    adjust_totals("first", 5000, 1)
    for number in range(3):
        adjust_totals(f"change-{number}", 1, 0)
    assert Path(table.batches.live_paths()[-1]).name == "00000001.batch.first"
    assert collect_sorted_rows(table.read().groupBy(round_total("amount")).count()) == [
        (0.1, 4999),
        (0.4, 1),
    ]


class TestIncrementalDataSkipping:
    @pytest.fixture
    def many(self, spark, as_on_a_cluster, monkeypatch):
        monkeypatch.setattr(combine, "WORTH_SKIPPING_BYTES", 0)
        return spark.range(40_000).selectExpr(
            "id AS number", "format_string('k%05d', id) AS key"
        )

    @staticmethod
    @contextmanager
    def middle_files_unreadable(folder: str):
        """Temporarily corrupt all but the first and last files, preserving footer statistics."""
        files = sorted(Path(folder.removeprefix("file:")).glob("*.parquet"))[1:-1]
        original_contents = {file: file.read_bytes() for file in files}
        assert len(files) == 6
        for file, content in original_contents.items():
            file.with_name(f".{file.name}.crc").unlink()
            data_end = len(content) - pq.read_metadata(file).serialized_size - 8
            file.write_bytes(
                content[:4] + b"\xff" * (data_end - 4) + content[data_end:]
            )
        yield
        for file, content in original_contents.items():
            file.write_bytes(content)

    def test_merges_neither_read_nor_rewrite_unaffected_files(self, lake, things, many):
        table = UpsertTable(
            lake, UNPARTITIONED_TABLE, ["key"], ["number"], fold_after=3
        )
        table.merge("first", many)
        (base_path,) = table.batches.live_paths()
        with self.middle_files_unreadable(base_path):
            for number in (5, 9, 7):
                table.merge(
                    f"few-{number}", things((number, "k00006"), (number, "new"))
                )
        assert (
            table.batches.live_paths()[-1] == base_path
            and table.batches.obsolete_folders()
        )
        assert collect_sorted_rows(table.read().exceptAll(many)) == [
            (9, "k00006"),
            (9, "new"),
        ]
        assert table.read().count() == 40_001

    def test_large_key_set_pushes_down_single_range_filter(
        self, lake, things, many, capsys
    ):
        table = UpsertTable(lake, UNPARTITIONED_TABLE, ["key"], ["number"])
        table.merge("first", many.union(things((0, None), (0, ""))))
        keys_df = many.where("number >= 30000").union(things((1, None))).select("key")
        matched_df = combine.filter_by_key_ranges(
            table.read(), "key", keys_df.union(keys_df)
        )
        matched_df.explain("formatted")
        plan = capsys.readouterr().out
        assert (
            "GreaterThanOrEqual(key,k30000)" in plan
            and plan.count("GreaterThanOrEqual") == 1
        )
        assert collect_sorted_rows(matched_df.select("key")) == collect_sorted_rows(
            keys_df
        )

    def test_small_key_set_uses_narrow_ranges_despite_duplicates(self, things, many):
        stored_df = many.union(things((0, None), (0, "")))
        expected_df = things((0, None), (0, ""), (6, "k00006"), (39_999, "k39999"))
        duplicate_keys_df = (
            expected_df.select("key").crossJoin(many.select()).coalesce(1)
        )
        assert collect_sorted_rows(
            combine.filter_by_key_ranges(stored_df, "key", duplicate_keys_df)
        ) == collect_sorted_rows(expected_df)
        assert (
            collect_sorted_rows(
                combine.filter_by_key_ranges(stored_df, "key", things().select("key"))
            )
            == []
        )

    def test_large_batch_upserts_null_empty_and_duplicate_keys(
        self, lake, things, many
    ):
        table = UpsertTable(lake, UNPARTITIONED_TABLE, ["key"], ["number"])
        table.merge("first", many.union(things((0, None), (0, ""))))
        updates_df = many.union(
            things((1, None), (2, None), (1, ""), (40_000, "k39999"), (0, "k00006"))
        )
        table.merge("late", updates_df.union(updates_df))
        assert collect_sorted_rows(table.changes("late")) == [
            (0, None, -1),
            (0, "", -1),
            (1, "", 1),
            (2, None, 1),
            (39_999, "k39999", -1),
            (40_000, "k39999", 1),
        ]

    def test_deduplication_uses_range_lookups_and_compacts_batches(
        self, lake, things, many
    ):
        table = DeduplicatedTable(lake, UNPARTITIONED_TABLE, "number", fold_after=3)
        table.add("first", many)
        with self.middle_files_unreadable(table.batches.live_paths()[0]):
            for number in (40_000, 40_001, 40_000):
                table.add(
                    f"few-{generate_unique_name()}",
                    things((6, "k00006"), (number, "new")),
                )
        assert len(table.batches.live_paths()) == 3
        assert collect_sorted_rows(table.read().exceptAll(many)) == [
            (40_000, "new"),
            (40_001, "new"),
        ]

import pytest
from pyspark.errors import AnalysisException, PySparkException

from smeltery.plans.script_queue import run_script_queue
from smeltery.plans.sql_scripts import ScriptRunner
from smeltery.plans.statements import split_statements
from smeltery.schemas import BRONZE_ORDERS
from smeltery.tables.plain import Table
from smeltery.tables.versioned import VersionedTable
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import table, make_sample_orders


@pytest.fixture
def run(lake):
    """Run a script against the ten sample orders (versioned in bronze, unversioned in silver)."""
    orders = table(lake.spark, "bronze_orders", make_sample_orders()).coalesce(1)
    VersionedTable(lake, Table("bronze", "orders", BRONZE_ORDERS)).append(orders)
    lake.replace(Table("silver", "orders"), orders)
    return lambda script: [
        collect_sorted_rows(result) for result in ScriptRunner(lake).run(script)
    ]


def test_split_ignores_semicolons_in_quotes_and_comments():
    script = """-- it's a start; really
        SELECT 'a;--\\'', `b;` /* ; ' */ FROM t;; SELECT /*+ COALESCE(1) */ ";" -- end"""
    assert split_statements(script) == [
        "-- it's a start; really\n        SELECT 'a;--\\'', `b;` /* ; ' */ FROM t",
        'SELECT /*+ COALESCE(1) */ ";" -- end',
    ]


def test_time_travel_sql_restores_deleted_rows(run):
    totals = "SELECT count(*) AS n, sum(amount) AS total FROM bronze.orders"
    assert (
        run(f"""
        delete from bronze.orders where orders.category = 'Electronics';
        {totals};
        {totals} FOR VERSION AS OF 1;
        INSERT INTO bronze.orders (FROM bronze.orders VERSION AS OF 1 SELECT * WHERE amount > 400);
        {totals};
        SELECT snapshot_id, operation FROM bronze."orders$snapshots";
        SELECT parent_id, total_rows FROM bronze."orders$history";
        SELECT sum(row_count) FROM bronze."orders$files";
        SELECT count(*) FROM bronze.orders FOR TIMESTAMP AS OF TIMESTAMP '2001-01-01 00:00:00 UTC'
    """)
        == [
            [(2, 0, 4)],
            [(6, 825.5)],
            [(10, 5405.5)],
            [(3, 4, 0)],
            [(10, 5405.5)],
            [(1, "append"), (2, "delete"), (3, "append")],
            [(None, 10), (1, 6), (2, 10)],
            [(18,)],
            [(0,)],
        ]
    )


def test_table_names_in_string_literals_are_not_rewritten(run):
    script = """
        INSERT INTO bronze.orders (order_id, amount) VALUES ('bronze.orders {x}', 1.5);
        SELECT order_id, amount, status, '{y}' FROM bronze.orders WHERE order_id LIKE 'bronze.o%'"""
    assert run(script)[-1] == [("bronze.orders {x}", 1.5, None, "{y}")]


def test_plain_tables_support_delete_ctas_and_insert(run):
    results = run("""
        DELETE FROM silver.orders WHERE amount > (SELECT avg(amount) FROM bronze.orders);
        DELETE FROM silver.orders WHERE nullif(category, 'Books') = 'Apparel';
        CREATE TABLE gold.counts USING parquet AS
            SELECT category, count(*) AS n FROM silver.orders GROUP BY category;
        INSERT INTO gold.counts VALUES ('Toys', 0);
        DELETE FROM silver.orders;
        SELECT * FROM gold.counts""")
    assert [results[step] for step in (0, 1, 4)] == [[(None, 0, n)] for n in (3, 2, 5)]
    assert results[-1] == [
        ("Books", 2),
        ("Electronics", 1),
        ("Home & Kitchen", 2),
        ("Toys", 0),
    ]


def test_time_travel_rejects_unversioned_tables_and_unknown_snapshots(run):
    with pytest.raises(ValueError, match="not a versioned table"):
        run("SELECT * FROM silver.orders FOR VERSION AS OF 1")
    with pytest.raises(LookupError, match="snapshot 9"):
        run("SELECT * FROM bronze.orders FOR VERSION AS OF 9")


@pytest.mark.parametrize("name", ['"bronze"."orders"', "`SILVER`.Orders"])
def test_identifiers_quotes_and_aliases_follow_spark_semantics(run, name):
    results = run(f"""
        DELETE FROM {name} AS o /* WHERE true */ WHERE "category" <> 'Books' AND o.amount > 400 -- x
        ;SELECT count(o.amount) FROM {name} o;
        SELECT max(orders.amount), min('it''s') FROM {name}""")
    assert [results[0][0][1:], *results[1:]] == [(0, 4), [(6,)], [(320.0, "it's")]]


def test_versioned_tables_are_listed_and_support_time_travel_in_subqueries(run):
    assert (
        run("""
        SHOW TABLES IN bronze;
        DELETE FROM bronze.orders
        WHERE amount = (SELECT max(orders.amount) FROM bronze.orders VERSION AS OF 1);
        WITH old AS (SELECT '🙂', d.amount FROM bronze.orders for version as of 1 AS d)
        SELECT max(amount) - (SELECT max(amount) FROM bronze.orders) FROM old""")
        == [
            [("bronze", "orders", False)],
            [(2, 0, 1)],
            [(850.0,)],
        ]
    )


@pytest.mark.parametrize("layer", ["bronze", "silver"])
def test_table_can_be_dropped_and_recreated(run, lake, layer):
    run(f"DROP TABLE {layer}.orders")
    assert lake.tables(layer) == []
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run(f"SELECT * FROM {layer}.orders")
    for number in (1, 2):
        create_sql = f"CREATE TABLE {layer}.orders AS SELECT {number} AS n"
        run(f"DROP TABLE IF EXISTS {layer}.orders; {create_sql}")
        assert collect_sorted_rows(lake.read(Table(layer, "orders"))) == [(number,)]
    run(f"INSERT INTO {layer}.orders VALUES (3)")
    assert collect_sorted_rows(lake.read(Table(layer, "orders"))) == [(2,), (3,)]


def test_rename_table_preserves_rows_and_files(run, lake):
    run("ALTER TABLE silver.orders RENAME TO silver.sales")
    assert [(t.name, lake.read(t).count()) for t in lake.tables("silver")] == [
        ("sales", 10)
    ]
    assert lake.obsolete_folders(Table("silver", "orders")) == []


def test_failed_statement_leaves_table_unchanged(run, lake):
    runner = ScriptRunner(lake)
    for name in ("bronze.orders", "silver.orders"):
        for statement in (
            f"INSERT INTO {name} (amount) SELECT CAST(order_id AS DOUBLE) FROM bronze.orders",
            f"INSERT OVERWRITE {name} (amount) SELECT CAST(order_id AS DOUBLE) FROM bronze.orders",
            f"DELETE FROM {name} WHERE CAST(order_id AS INT) > 0",
            f"DELETE FROM {name} WHERE amount IN (0,",
            f"UPDATE {name} SET amount = 0",
        ):
            with pytest.raises((PySparkException, ValueError)):
                runner.execute(statement)
        totals = runner.execute(f"SELECT count(*), sum(amount) FROM {name}")
        assert collect_sorted_rows(totals) == [(10, 5405.5)]


def test_script_queue_preserves_result_order_and_isolates_failures(run, lake):
    statements = {
        (2, 2): "DELETE FROM silver.orders",
        (2, 1): "SELECT * FROM bronze.orders FOR VERSION AS OF 9",
        (3, 1): "SELECT count(*) AS n FROM silver.orders",
        (1, 1): "SELECT amount FROM bronze.orders WHERE amount > 1000 ORDER BY 1 DESC",
        (1, 2): "CREATE SCHEMA IF NOT EXISTS gold",
    }
    rows = [
        {"script_id": s, "statement_no": n, "text": sql}
        for (s, n), sql in statements.items()
    ]
    report = run_script_queue(lake, table(lake.spark, "sql_scripts", rows))
    sorted_report = report.orderBy("script_id", "statement_no", "row_order").drop(
        "row_order"
    )
    assert sorted_report.collect() == [
        (1, 1, "done", None, '{"amount":2100.0}'),
        (1, 1, "done", None, '{"amount":1250.0}'),
        (1, 2, "done", None, None),
        (2, 1, "failed", "snapshot 9 is unknown or has expired", None),
        (2, 2, "skipped", None, None),
        (3, 1, "done", None, '{"n":10}'),
    ]

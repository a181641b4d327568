"""Test input builders. All names, addresses, accounts and malformed payloads are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from smeltery.schemas import INPUTS
from tests.support.workbooks import HEADERS, Cell, workbook


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


DAY_1 = utc_timestamp("2026-03-01")
DAY_2 = utc_timestamp("2026-03-02")
DAY_3 = utc_timestamp("2026-03-03")


def make_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUTS[name]))


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Build an input DataFrame from dictionaries. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUTS[name])


def write_inputs(folder: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUTS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def order(
    record_id: int, order_id: str | None, amount: float | None = 10.0, **values
) -> dict:
    return {
        "record_id": record_id,
        "order_id": order_id,
        "customer_name": " Odo D'Arc ",
        "customer_email": "odo@shop.example",
        "category": "Books",
        "amount": amount,
        "payment_method": "card",
        "status": "COMPLETED",
        "order_timestamp": DAY_1,
        "ingested_at": DAY_1,
        **values,
    }


def batch_record(record_id: int, order_id: str | None, amount=10.0, **values) -> dict:
    defaults = {"order_timestamp": "2026-03-01 00:00:00 UTC", "received_at": DAY_2}
    return order(record_id, order_id, amount, **(defaults | values))


def sheet_entry(sheet_row: int, order_id: str | None, amount=10.0, **values) -> dict:
    return {
        "sheet_row": sheet_row,
        "order_id": order_id,
        "customer_name": "Odo",
        "category": "Books",
        "amount": amount,
        "order_date": "2026-03-01",
        "city": "Alder",
        "ingested_at": DAY_1,
        "file_path": "a.xlsx",
        **values,
    }


def make_upload(path: str, content: bytes, uploaded_at: datetime = DAY_1) -> dict:
    return {"file_path": path, "uploaded_at": uploaded_at, "file_bytes": content}


def make_page(
    payload_id: int, content, fetched_at: datetime = DAY_1, http_status=200
) -> dict:
    payload = json.dumps(content) if isinstance(content, list) else content
    return {
        "payload_id": payload_id,
        "fetched_at": fetched_at,
        "http_status": http_status,
        "payload": payload,
    }


def make_api_user(user_id, city="Alder", company="Acme", **values) -> dict:
    nested = {"address": {"city": city}, "company": {"name": company}}
    return {
        "id": user_id,
        "name": "Odo",
        "email": "odo@shop.example",
        **nested,
        **values,
    }


def rule(rule_id: int, kind: str, rights, rule_set="current", **patterns) -> dict:
    pattern_columns = {f"{name}_pattern": pattern for name, pattern in patterns.items()}
    return {
        "rule_id": rule_id,
        "rule_set": rule_set,
        "kind": kind,
        "rights": rights,
        **pattern_columns,
    }


# Ten valid orders with known KPIs and recovery totals, as (category, amount, status).
SAMPLE_ORDERS = [
    ("Electronics", 1250.0, "COMPLETED"),
    ("Apparel", 85.5, "COMPLETED"),
    ("Electronics", 450.0, "SHIPPED"),
    ("Home & Kitchen", 320.0, "COMPLETED"),
    ("Books", 42.0, "COMPLETED"),
    ("Apparel", 195.0, "CANCELLED"),
    ("Electronics", 2100.0, "SHIPPED"),
    ("Home & Kitchen", 115.0, "RETURNED"),
    ("Books", 68.0, "COMPLETED"),
    ("Electronics", 780.0, "COMPLETED"),
]


def make_sample_orders(row_factory=order) -> list[dict]:
    return [
        row_factory(index, f"W-{index}", amount, category=category, status=status)
        for index, (category, amount, status) in enumerate(SAMPLE_ORDERS)
    ]


# Ten valid spreadsheet orders with known KPIs, as (category, amount, city).
SAMPLE_SHEET_ORDERS = [
    ("Electronics", 2500, "Istanbul"),
    ("Home", 350.5, "Ankara"),
    ("Electronics", 1800, "Izmir"),
    ("Apparel", 120, "Bursa"),
    ("Books", 75, "Antalya"),
    ("Electronics", 3200, "Istanbul"),
    ("Home", 450, "Izmir"),
    ("Apparel", 210, "Ankara"),
    ("Books", 95, "Istanbul"),
    ("Electronics", 1450, "Bursa"),
]
SAMPLE_SHEET_ROWS = [
    [f"D-{index}", "Odo", category, amount, "2026-09-10", city]
    for index, (category, amount, city) in enumerate(SAMPLE_SHEET_ORDERS)
]

_NAMES = [
    "Ana Bel",
    " ana bel\t",
    "Anna Bel",
    "Ana Bell",
    "Ana Bol",
    "Straße",
    "Ёж",
    "a",
    "",
    None,
]
_CATEGORIES = ["Electronics"] * 4 + [
    "electronics ",
    "Books",
    " Books",
    "Straße",
    " ",
    "",
    None,
]
_CITIES = [
    *["Alder"] * 6,
    *[
        " Alder\r\n",
        "alder",
        "a/b:c%20'd=e",
        "Caf\xe9",
        "Cafe\u0301",
        "\uffee",
        "\U0001f3d9",
    ],
    *[
        "1E999999",
        "__HIVE_DEFAULT_PARTITION__",
        "none",
        "x" * 400,
        "x" * 401,
        " ",
        "",
        None,
    ],
]
_AMOUNTS = [1.005, 0.005, 0.01, 2.675, 10.0, 19.99, 19.994, 123456.78, 9e9, None]
_STATUSES = [
    "COMPLETED",
    "SHIPPED",
    "CANCELLED",
    "RETURNED",
    "PENDING",
    " shipped",
    "",
    None,
]
# Includes the cutoff dates used by queries and a time that falls in a daylight saving gap.
_TIMES = [
    utc_timestamp(text)
    for text in (
        "2026-01-31T23:59:59.999999",
        "2026-02-01",
        "2026-03-08T02:30:00",
        "2026-06-01",
        "2026-06-30",
        "2026-07-01",
        "2026-08-12",
        "2026-09-01",
        "2026-09-25",
        "2026-09-25T00:00:00.000001",
        "2026-09-30T06:00:00",
    )
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small input tables with nulls, extra whitespace, ties, duplicates and hot keys."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        return {
            "bronze_orders": self.with_copies([self.order(n) for n in range(300)]),
            "order_batches": self.with_copies(
                [self.batch_record(n) for n in range(300, 400)]
            ),
            "order_log": self.order_log(),
            "sheet_orders": self.with_copies([self.sheet_entry(n) for n in range(250)]),
            "workbook_files": self.uploads(),
            "user_payloads": self.pages(),
            "raw_users": self.with_copies([self.raw_user(n) for n in range(250)]),
            "access_requests": self.with_copies([self.request(n) for n in range(400)]),
            "access_rules": [self.rule(n) for n in self.sample(range(-5, 500), 36)],
            "account_roles": [
                {"user_name": user, "role_name": role}
                for user in ("ada", "ada\n", "adam", "bob", "")
                for role in self.sample(["admin", "engineer", "analyst", "auditor"], 2)
            ],
            "column_tests": [
                {
                    "test_id": test_id,
                    "table_name": self.choice(
                        ["bronze_orders", "sheet_orders", "raw_users", "x"]
                    ),
                    "column_name": self.choice(
                        ["order_id", "amount", "id", "city", "CITY", "`"]
                    ),
                    "test_kind": self.choice(
                        ["unique", "not_null", "positive", "unique "]
                    ),
                }
                for test_id in range(80)
            ],
            "sql_scripts": [
                {
                    "script_id": 1,
                    "statement_no": 1,
                    "text": "SELECT * FROM bronze.logged_orders",
                }
            ],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=30) + [rows[0]] * 40
        self.shuffle(rows)
        return rows

    def order_id(self) -> str | None:
        edge_case = self.choice([None, "", " ", "hot", " HOT", "W-1\t"])
        return self.choices(["HOT", edge_case, f"W-{self.randrange(90)}"], [3, 1, 5])[0]

    def amount(self) -> float | None:
        edge_case = self.choice([*_AMOUNTS, 0.0, -1.005])
        return self.choice([edge_case, self.randrange(1, 9000) / 100])

    def email(self) -> str | None:
        edge_case = self.choice(
            [None, "", "None", " HOT@shop.example", "hot@shop.example"]
        )
        return self.choice([edge_case, f"user{self.randrange(60)}@shop.example"])

    def order(self, record_id: int) -> dict:
        ingested_at = self.choice(_TIMES)
        delay = timedelta(
            seconds=self.choice([0, -5, 0.5, 86400, 86400.000001, 200000])
        )
        return order(
            record_id,
            self.order_id(),
            self.amount(),
            customer_name=self.choice(_NAMES),
            customer_email=self.email(),
            category=self.choice(_CATEGORIES),
            payment_method=self.choice(["card", "CARD", "cash", "", None]),
            status=self.choice(_STATUSES),
            order_timestamp=self.choice(
                [ingested_at - delay] * 6 + [None, utc_timestamp("1969-12-31T23:59:59")]
            ),
            ingested_at=ingested_at,
        )

    def batch_record(self, record_id: int) -> dict:
        raw_timestamps = [
            "2026-03-08 02:30:00 UTC",
            *("2026-10-01 01:00:00 +05:30", "2026-10-01 23:00:00 -03:00"),
            *(
                "2026-02-30 00:00:00 UTC",
                "2026-10-01 24:00:00 UTC",
                "2026-10-01 01:00:00 UTC\n",
            ),
            *("2026-10-01 01:00:00", "0000-01-01 00:00:00 UTC", "", None),
        ]
        received_at = self.choice(
            [
                _TIMES[0],
                _TIMES[-1],
                utc_timestamp("2026-10-15"),
                utc_timestamp("2026-10-20"),
            ]
        )
        batch_fields = {
            "order_timestamp": self.choice(raw_timestamps),
            "received_at": received_at,
        }
        return self.order(record_id) | batch_fields

    def order_log(self) -> list[dict]:
        log, live_rows, all_deleted = [], [], []
        for committed_at in _TIMES:
            operation = (
                self.choice(["append", "delete", "overwrite"])
                if live_rows
                else "append"
            )
            commit = {
                "snapshot_id": self.randrange(10**12),
                "committed_at": committed_at,
            }
            commit["operation"] = operation
            if operation != "append":
                self.shuffle(live_rows)
                deleted, live_rows = live_rows[::2], live_rows[1::2]
                log += [row | commit | {"row_op": "delete"} for row in deleted]
                all_deleted += deleted
            if operation != "delete":
                for row in (
                    [self.order(0) for _ in range(25)]
                    + all_deleted[-8:]
                    + all_deleted[-3:]
                ):
                    live_rows.append(
                        row | commit | {"row_id": len(log), "row_op": "insert"}
                    )
                    log.append(live_rows[-1])
        return log

    def sheet_entry(self, index: int) -> dict:
        dates = ["2026-02-28", " 2026-02-28\n", None]
        dates += ["2026-02-29", "2026-2-3", "2026-02", "nan", ""]
        return sheet_entry(
            index // 3,
            self.order_id(),
            self.amount(),
            customer_name=self.choice(_NAMES),
            category=self.choice(_CATEGORIES),
            order_date=self.choice(dates),
            city=self.choice(_CITIES),
            ingested_at=self.choice(_TIMES),
            file_path=("a b.xlsx", "\uffee.xlsx", "\U0001f4c4.xlsx")[index % 3],
        )

    def uploads(self) -> list[dict]:
        def make_row(index: int) -> list:
            entry = self.sheet_entry(index)
            edge_cases = [
                date(2026, 5, 4),
                17,
                "-12.50",
                "1,5",
                Cell('t="e"', "<v>#N/A</v>"),
            ]
            return [
                self.choice(edge_cases) if self.random() < 0.15 else entry[h]
                for h in HEADERS
            ]

        workbooks = [
            workbook(
                [*map(make_row, range(15)), None, make_row(0)],
                inline=n % 2 == 1,
                second_tab=n == 2,
            )
            for n in range(5)
        ]
        workbooks += [
            workbooks[0],
            workbooks[1][:-30],
            b"",
            b"",
            workbook([]),
            workbook([["x"]], HEADERS[1:]),
        ]
        return [
            make_upload(f"{n}.xlsx", content, self.choice(_TIMES[:3]))
            for n, content in enumerate(workbooks)
        ]

    def pages(self) -> list[dict]:
        def make_element():
            user = make_api_user(
                self.choice(
                    [self.randrange(25)] * 5 + ["007", "x", "-3", -3, 2**63, 1.5, None]
                ),
                self.choice([*_CITIES, 5]),
                self.choice(["Acme", " Acme", "", None, ["Acme"]]),
                email=self.email(),
                username=self.choice(
                    ["Odo", 12, 2.5, True, {"a": {"b": {"c": 1}}, "a.b": {}}]
                ),
            )
            malformed = [user | {"company": "Acme"}, {"ID": 4}, {}, None, "{}", []]
            return self.choice([user] * 6 + malformed)

        contents = [[make_element() for _ in range(12)] for _ in range(6)]
        contents += [
            contents[0],
            [],
            None,
            '[{"id": 1}',
            '{"id": 1}',
            '[{"id": 1}] x',
            "<html>",
        ]
        fetch_times = [
            _TIMES[1],
            _TIMES[2],
            utc_timestamp("2026-10-05T01:02:03.000400"),
        ]
        pages = [
            make_page(n, content, self.choice(fetch_times))
            for n, content in enumerate(contents)
        ]
        return pages + [
            make_page(90, contents[1], _TIMES[0], 500),
            make_page(91, None, _TIMES[0], None),
        ]

    def raw_user(self, record_id: int) -> dict:
        times = [time.replace(tzinfo=None).isoformat() for time in _TIMES]
        edge_case_id = self.choice([0, None, -3, 2**40])
        return {
            "record_id": record_id,
            "id": self.choices([7, edge_case_id, self.randrange(70)], [3, 1, 5])[0],
            "name": self.choice(_NAMES),
            "username": self.choice(_NAMES),
            "email": self.email(),
            "city": self.choice(_CITIES),
            "company_name": self.choice(["Acme", " Acme", "acme", "", None]),
            "ingested_at": self.choice(
                [*times, "2026-03-08T02:30:00.000000", "2026-02-01", ""]
            ),
        }

    def request(self, request_id: int) -> dict:
        offset = timedelta(seconds=self.choice([0, -0.000001, 599, 600, 7000]))
        return {
            "request_id": request_id,
            "requested_at": _TIMES[2] + offset,
            "user_name": self.choice(
                ["ada", "ada", "ada\n", "adam", "Ada", "bob", "", None]
            ),
            "catalog_name": self.choice(["shop", "shop", "shops", None]),
            "schema_name": self.choice(["bronze", "silver", "gold", "gold_eu", None]),
            "table_name": self.choice(["orders", "pay_private", "", None]),
            "privilege": self.choice(
                ["SELECT", "SELECT", "INSERT", "OWNERSHIP", "select", None]
            ),
        }

    def rule(self, rule_id: int) -> dict:
        kind = self.choice(["catalog", "schema", "table"])
        grants = [
            ["SELECT"],
            ["UPDATE", "SELECT", "INSERT"] * 2,
            ["OWNERSHIP", None],
            ["ALL"],
        ]
        return rule(
            rule_id,
            kind,
            self.choice([[]] + ([["ALL"]] * 4 if kind == "catalog" else grants)),
            self.choice(["current", "proposed"]),
            user=self.choice([None, "ada|bob", "ada.*", ".*", "", "nobody"]),
            catalog=self.choice([None, None, "shop"]),
            schema=self.choice([None, None, "gold(_.+)?", "bronze|silver"]),
            table=self.choice([None, None, None, ".*_private", ".+"]),
        )

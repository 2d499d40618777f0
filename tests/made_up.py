"""Small synthetic bronze tables for the tests.

The fuzzed tables sample from small sets of edge-case values, so that ties, duplicates, nulls, padded ids, cycles,
overlapping versions and hot keys occur frequently.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from shelfline.functions.dates import utc
from shelfline.operators.versions import END, START
from shelfline.plans import accounts
from shelfline.plans.transactions import DECLARED_COLUMNS, EXPECTED_COLUMNS
from shelfline.sources.bronze import (
    ACCOUNTS,
    INVENTORY,
    PRODUCTS,
    TRANSACTIONS,
    UPLOADS,
)
from shelfline.streaming.ingest import LINEAGE_COLUMNS

_SPAN = {START: "timestamp", END: "timestamp"}
_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "price": pa.decimal128(10, 2),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SCHEMAS = {
    UPLOADS: {
        "upload_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp",
        "content": "string",
    },
    TRANSACTIONS: {**EXPECTED_COLUMNS, **LINEAGE_COLUMNS},
    INVENTORY: {
        **dict.fromkeys(("inventory_id", "product_id", "store_id"), "string"),
        "stock_quantity": "int",
        "reorder_level": "int",
        "warehouse_location": "string",
        "last_stock_update": "timestamp",
    },
    PRODUCTS: {
        **dict.fromkeys(
            ("product_id", "product_name", "category", "subcategory", "brand"), "string"
        ),
        "unit_price": "price",
        "supplier_name": "string",
        "launch_date": "date",
        "is_active": "boolean",
        "updated_at": "timestamp",
        **_SPAN,
    },
    ACCOUNTS: {
        **dict(
            list(accounts.SCHEMA.items())[: list(accounts.SCHEMA).index("account_tier")]
        ),
        "AnnualRevenue": "string",
        "NumberOfEmployees": "string",
        **_SPAN,
    },
}

# Default column values that tests can override; all other columns default to null.
_VALID_DEFAULTS = {
    UPLOADS: {"uploaded_at": utc("2024-01-05")},
    TRANSACTIONS: {
        "quantity": 1,
        "ingestion_timestamp": utc("2024-01-01"),
        "source_file": "/landing/a.csv",
    },
    INVENTORY: {
        "inventory_id": "I",
        "product_id": "P",
        "store_id": "S",
        "stock_quantity": 5,
        "reorder_level": 2,
    },
    PRODUCTS: {
        "product_id": "P",
        "product_name": "tea",
        "unit_price": Decimal(5),
        START: utc("2023-01-01"),
    },
    ACCOUNTS: {"Id": "A", "Name": "firm", "IsDeleted": False, START: utc("2023-01-01")},
}


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema({name: _TYPES[dtype] for name, dtype in SCHEMAS[table].items()})
    return pa.Table.from_pylist(
        [{**_VALID_DEFAULTS[table], **row} for row in rows], schema
    )


def bronze_rows(spark, table: str, rows: Iterable[Mapping]):
    return spark.createDataFrame(arrow_table(table, rows))


def write_tables(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all five bronze tables as Parquet; tables missing from ``tables`` are written empty."""
    directory.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), directory / f"{table}.parquet"
        )
    return str(directory)


def write_fuzzed_tables(directory: Path, seed: int) -> str:
    generator = _FuzzGenerator(seed)
    tables = {
        TRANSACTIONS: [generator.transaction() for _ in range(1500)],
        INVENTORY: [generator.reading() for _ in range(600)],
        PRODUCTS: [generator.product() for _ in range(150)],
        ACCOUNTS: [generator.account() for _ in range(300)],
    }
    with_duplicates = {
        table: rows + generator.sample(rows, len(rows) // 10)
        for table, rows in tables.items()
    }
    return write_tables(
        directory,
        {**with_duplicates, UPLOADS: [generator.upload(i) for i in range(30)]},
    )


class _FuzzGenerator(Random):
    def one(self, *values):
        return self.choice(values)

    def key(
        self, prefix: str, cardinality: int, missing_rate: float = 0.06
    ) -> str | None:
        """Return one of ``cardinality`` ids, sometimes padded or missing. About a third share one hot key."""
        if self.random() < missing_rate:
            return self.one(None, "", "\N{NO-BREAK SPACE}\t")
        index = 0 if self.random() < 1 / 3 else self.randrange(cardinality)
        return self.one("{}", "{}", "{}", " {}", "{}\N{IDEOGRAPHIC SPACE}\n").format(
            f"{prefix}{index}"
        )

    def text(self) -> str | None:
        return self.one(
            None,
            "",
            " ",
            "o'neil & SONS",
            " O'Neil & Sons\x1f",
            "3m spaß",
            "ÉCOLE  d'été",
            "箱 a",
        )

    def number(self) -> str | None:
        return self.one(
            None,
            "",
            "NaN",
            "60f",
            "1,200",
            "49",
            " 50.0 ",
            "62.5",
            ".5",
            "5.",
            "5e3",
            "+1e7",
            "3e9",
        )

    def time(self, missing_rate: float = 0.05):
        """Return a timestamp on or near a report cutoff date, or None with probability ``missing_rate``."""
        if self.random() < missing_rate:
            return None
        day = self.one(
            "1969-12-31",
            "2020-01-01",
            "2023-02-01",
            "2023-07-01",
            "2023-10-01",
            "2023-12-01",
            "2024-01-01",
        )
        return utc(day) + timedelta(
            days=self.one(0, 0, 1, 2, 7), microseconds=self.one(0, 0, 0, -1)
        )

    def span(self) -> dict:
        return {START: self.time(0), END: self.time(0.5)}

    def transaction(self) -> dict:
        rescued_payloads = (
            '{"amount_cents":"1e3","discount_pct":"12.5%","quantity":"2.0","transaction_ts":"13/10/2023 19:21:57"}',
            '{"amount_cents":"$3.00","discount_pct":"5%%","quantity":"2.5","transaction_ts":"31/02/2023 19:21:57"}',
            '{"quantity":"99999999999","other":"1","transaction_ts":"2023-10-13 19:21:57"}',
            '["quantity"]',
            "not json",
        )
        return {
            "transaction_id": self.key("T", 3000),
            "account_id": self.key("A", self.one(2, 70), 0.15),
            "product_id": self.key("P", self.one(4, 35)),
            "store_id": self.key("S", self.one(1, 6)),
            "quantity": self.one(None, -1, 0, 1, 1, 2, 2, 2**31 - 1),
            "amount_cents": self.one(
                None, -250, 0, 999, 999, 5000, 2**31 - 1, -(2**31)
            ),
            "discount_pct": self.one(None, 0.0, 12.5, float("nan")),
            "payment_method": self.one(None, "card", "CARD "),
            "transaction_ts": self.time(),
            "_rescued_data": self.one(None, None, None, *rescued_payloads),
            "ingestion_timestamp": self.time(0),
            "source_file": f"/landing/{self.randrange(5)}.csv",
        }

    def reading(self) -> dict:
        return {
            "inventory_id": self.key("I", 40),
            "product_id": self.key("P", self.one(4, 35)),
            "store_id": self.key("S", 9),
            "stock_quantity": self.one(
                None, -1, 0, 0, 0, 1, 10, 11, 30, 31, 45, 2**31 - 1
            ),
            "reorder_level": self.one(None, -1, 0, 10, 10, 10, 10, 32, 2**31 - 1),
            "warehouse_location": self.text(),
            "last_stock_update": self.time(),
        }

    def product(self) -> dict:
        validity = self.span()
        prices = (
            "-1",
            "0",
            "0.01",
            "9.99",
            "10",
            "49.99",
            "50",
            "199.99",
            "200",
            "99999999.99",
        )
        return {
            **{
                name: self.text()
                for name, dtype in SCHEMAS[PRODUCTS].items()
                if dtype == "string"
            },
            "product_id": self.key("P", 30, 0.1 if validity[END] else 0),
            "unit_price": self.one(None, *map(Decimal, prices)),
            "launch_date": self.one(
                None, date(2019, 12, 31), date(2020, 1, 1), date(2024, 2, 2)
            ),
            "is_active": self.one(None, False, True, True),
            **validity,
        }

    def account(self) -> dict:
        validity = self.span()
        website = self.one(
            "HTTP://www.{}.example//",
            " {}.example",
            "www.www.{}.example",
            "https://",
            "all.example",
        )
        return {
            **{
                name: self.text()
                for name, dtype in SCHEMAS[ACCOUNTS].items()
                if dtype == "string"
            },
            "Id": self.key("A", 80, 0.1 if validity[END] else 0),
            "IsDeleted": self.one(None, True, True, False, False, False, False),
            "MasterRecordId": self.one(
                None, *(f"A{self.randrange(80)}" for _ in range(4))
            ),
            "ParentId": self.one(None, *(f"A{self.randrange(30)}" for _ in range(8))),
            "OwnerId": self.key("U", 4, 0.2),
            "Phone": self.one(
                None, "000-000-0000", "123456", f"+999 (0) {self.randrange(100, 112)}"
            ),
            "Website": website.format(self.randrange(15)),
            "AnnualRevenue": self.number(),
            "NumberOfEmployees": self.number(),
            "CreatedDate": self.time(),
            "LastModifiedDate": self.time(),
            "LastActivityDate": self.one(
                None, date(2023, 11, 2), date(2023, 11, 3), date(2024, 3, 1)
            ),
            **validity,
        }

    def upload(self, upload_id: int) -> dict:
        columns = self.sample(
            [*DECLARED_COLUMNS, "odd. `name`", "source_file", "quantity"],
            self.randint(1, 12),
        )
        values = (
            "",
            '""',
            "007",
            "+2",
            "2.0",
            " 3",
            "1e3",
            "3000000000",
            "NULL",
            "#1",
            "a\\b",
            '"a,""b"""',
            "T1",
        )
        values += ("2024-01-31 23:59:59", "2024-01-32 10:00:00", "é箱")
        lines = [
            ",".join(
                self.one(name, name.upper(), f" {name}\t", f'"{name}"')
                for name in columns
            )
        ]
        for _ in range(self.randrange(8)):
            lines.append(
                ",".join(
                    self.choices(values, k=len(columns) + self.one(0, 0, 0, -1, 2))
                )
            )
        for extra_line in ("", "   ", lines[0]):
            lines.insert(self.randint(0, len(lines)), extra_line)
        line_ending = self.one("\n", "\r\n", "\r")
        content = (
            self.one("", "\N{BYTE ORDER MARK}")
            + line_ending.join(lines)
            + self.one("", line_ending)
        )
        file_name = self.one(
            "tx_{}.csv", "_a b+%20[{}]é:.csv", "../{}.csv", "{}.gz", ""
        )
        return {
            "upload_id": upload_id,
            "file_name": file_name.format(self.randrange(6)),
            "uploaded_at": utc(
                self.one("2024-01-10 23:59:59", "2024-01-11", "2024-01-21")
            ),
            "content": content if self.random() < 0.9 else self.one("", " \n"),
        }

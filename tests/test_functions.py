"""Test column functions against Python string methods, NumPy and business-rule edge cases."""

import math
import sys
from datetime import date
from decimal import Decimal

import numpy as np
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from shelfline.functions.dates import age_in_days, utc
from shelfline.functions.numbers import percentage, to_integer, to_number
from shelfline.functions.retail import (
    account_tier,
    needs_reorder,
    price_tier,
    stock_status,
)
from shelfline.functions.text import WHITE_SPACE, clean_id, strip, strip_upper, title

ALPHABET = [chr(code) for code in range(0x180)] + list(
    "ǆǅǄﬁΑΒαβДЕде岡𐐀𐐨😀" + WHITE_SPACE
)


def evaluate(spark, column_fn, schema: str, inputs: list) -> list:
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()]


def check(spark, column_fn, schema: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_fn, schema, list(cases)), strict=True))
        == cases
    )


def test_whitespace_matches_python_isspace():
    assert WHITE_SPACE == "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text(st.sampled_from(ALPHABET), max_size=10), min_size=100, max_size=150
    )
)
@example(
    [
        "o'neil-smith",
        "mcDONALD's",
        "3m co",
        "USA",
        "ßa straße",
        "ΟΔΟΣ ΟΔΟΣ",
        "a\x01 b\x01c\x01",
        "a  b",
    ]
)
@example([f"{char}{char}x-{char}" for char in ALPHABET])
def test_text_cleaning_matches_python(spark, texts):
    cleaned = evaluate(
        spark,
        lambda col: array(strip(col), title(col), strip_upper(col)),
        "t string",
        texts,
    )
    assert cleaned == [
        [text.strip(), text.title(), text.strip().upper()] for text in texts
    ]


def test_title_handles_long_strings(spark):
    text = "o'neil-SMITH " * 20_000
    assert evaluate(spark, title, "t string", [text, None]) == [text.title(), None]


def test_blank_ids_are_null(spark):
    check(
        spark,
        clean_id,
        "t string",
        {"\ta 1\xa0": "a 1", "": None, " \x85": None, None: None},
    )


def test_lenient_number_parsing(spark):
    valid_cases = {"50.0": 50.0, " .5 ": 0.5, "1e7": 1e7, "-2.E+1": -20.0, "+3": 3.0}
    invalid_cases = dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "60f",
            "1d",
            "1,200",
            "1_000",
            "0x1p3",
            "",
            ".",
            "5\n",
            "٣",
            None,
        ]
    )
    check(spark, to_number, "t string", valid_cases | invalid_cases)
    check(spark, to_number, "n double", {1e21: 1e21, math.nan: None})
    check(spark, to_number, "n decimal(10, 2)", {Decimal("12.50"): 12.5})


def test_lenient_integer_parsing(spark):
    valid_cases = {
        "50.0": 50,
        "5e3": 5000,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    check(
        spark,
        to_integer,
        "t string",
        valid_cases | dict.fromkeys(["62.5", "2147483648", "1e999", "many"]),
    )


def test_percentage_rounding_matches_numpy(spark):
    ratios_df = spark.range(400 * 400).selectExpr(
        "int(id div 400) AS part", "int(id % 400 + 1) AS whole"
    )
    result = (
        ratios_df.withColumn("percent", percentage(F.col("part"), F.col("whole")))
        .toArrow()
        .to_pandas()
    )
    assert np.array_equal(
        result["percent"], np.round(result["part"] / result["whole"] * 100, 2)
    )


def test_stock_metrics(spark):
    def compute_metrics(quantity, level):
        return struct(
            needs_reorder(quantity, level),
            stock_status(quantity, level),
            percentage(quantity, level),
        )

    cases = {
        (0, 10): (True, "OUT_OF_STOCK", 0.0),
        (10, 10): (True, "LOW_STOCK", 100.0),
        (30, 10): (False, "NORMAL", 300.0),
        (31, 10): (False, "OVERSTOCKED", 310.0),
        (1, 32): (True, "LOW_STOCK", 3.12),
        (5, 0): (False, "OVERSTOCKED", math.inf),
        (0, 0): (True, "OUT_OF_STOCK", None),
        (-1, 0): (True, "NORMAL", -math.inf),
        (-1, 10): (True, "NORMAL", -10.0),
        (0, -1): (False, "OVERSTOCKED", 0.0),
        (None, 10): (False, "NORMAL", None),
        (0, None): (False, "OUT_OF_STOCK", None),
        (2**31 - 1, 2**31 - 1): (True, "LOW_STOCK", 100.0),
    }
    check(spark, compute_metrics, "quantity int, level int", cases)


def test_price_tiers(spark):
    tiers = {"-5": "Budget", "9.99": "Budget", "10": "Standard", "49.99": "Standard"}
    tiers |= {"50": "Premium", "199.99": "Premium", "200": "Luxury"}
    cases = {Decimal(price): tier for price, tier in tiers.items()} | {None: "Standard"}
    check(spark, price_tier, "price decimal(10, 2)", cases)


def test_account_tiers(spark):
    cases = {
        (999_999.99, 49): "Small",
        (None, None): "Small",
        (1e6, None): "Medium",
        (None, 50): "Medium",
        (1e7, 1): "Large",
        (0.0, 500): "Large",
        (1e8, 1): "Enterprise",
        (None, 5000): "Enterprise",
    }
    check(spark, account_tier, "revenue double, employees int", cases)


def test_age_in_days_counts_full_24_hour_periods(spark):
    def compute_age(timestamp):
        return age_in_days(timestamp, lit(utc("2024-02-01 12:00")))

    cases = {
        "2024-01-31 18:00": 0,
        "2024-01-31 12:00": 1,
        "2024-01-31 12:00:00.000001": 0,
        "2024-02-01 18:00": -1,
    }
    check(
        spark,
        compute_age,
        "t timestamp",
        {utc(ts): days for ts, days in cases.items()} | {None: None},
    )
    check(
        spark,
        compute_age,
        "d date",
        {date(2024, 1, 31): 1, date(2024, 2, 1): 0, date(2024, 2, 2): -1},
    )

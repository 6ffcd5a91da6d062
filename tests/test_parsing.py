"""Tests for parsing raw strings into typed values. The malformed inputs are synthetic."""

import itertools
import re
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from ordermill.functions.money import amount_per_unit
from ordermill.functions.parsing import parse_date, parse_integer, parse_money
from ordermill.functions.text import (
    clean_code,
    clean_text,
    fields_to_json,
    json_to_fields,
)
from ordermill.functions.times import as_utc

_INTEGER_CASES = {
    "7": 7,
    "007": 7,
    " 7 ": 7,
    "+7": 7,
    "7.": 7,
    "2.5": 3,
    "-2.5": -3,
    ".4": 0,
    "0.4" + "9" * 60: 0,
    "1e3": 1000,
    "25E-1": 3,
    "1e-99999999": 0,
    "0e99999999999": 0,
    "0" * 60 + "1": 1,
    "9007199254740993": 2**53 + 1,
    "9223372036854775807.4": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    **dict.fromkeys(["9223372036854775808", "9223372036854775807.5", "1e99999999"]),
    **dict.fromkeys(
        [None, "", " ", "X7", "7\t", "7\n", "1_000", "٧", "0x7", "7d", "NaN", "."]
    ),
}
_AMOUNT_CASES = {
    "19.99": Decimal("19.99"),
    "10.005": Decimal("10.01"),
    "-0.004": Decimal("0.00"),
    "-0.005": Decimal("-0.01"),
    "9999999999.994": Decimal("9999999999.99"),
    **dict.fromkeys(["9999999999.995", "1e10", "$5", "5,00", "Infinity"]),
}
_DATE_CASES = {
    **dict.fromkeys(
        ["2024-01-05", " 2024-1-5 ", "1/5/2024", "05-jAN-2024"], date(2024, 1, 5)
    ),
    "2024-02-29": date(2024, 2, 29),
    "10/10/1582": date(1582, 10, 10),
    **dict.fromkeys(
        ["2023-02-29", "2/30/2024", "31-Apr-2024", "13/1/2024", "2/29/1500"]
    ),
    **dict.fromkeys(
        ["2024", "2024-01", "2024/01/05", "1/5/24", "5-January-2024", "5-Abc-2024"]
    ),
    **dict.fromkeys(["2024-01-05 junk", "2024-01-05T00", "2024-01-05\t", "0000-01-01"]),
}


def _apply_parser(spark, parser, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return dict(df.select("text", parser(col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (parse_integer, _INTEGER_CASES),
        (parse_money, _AMOUNT_CASES),
        (parse_date, _DATE_CASES),
        (clean_text, {" a  b ": "a  b", "\t": "\t", "  ": None, "": None, None: None}),
        (clean_code, {" Île ": "ÎLE", "straße": "STRASSE", " ": None}),
    ],
)
def test_parsers_return_expected_values(spark, configure, ansi, parse, expected):
    configure({"spark.sql.ansi.enabled": ansi})
    assert _apply_parser(spark, parse, list(expected)) == expected


@pytest.mark.parametrize(
    ("parse", "unit", "limit"),
    [(parse_integer, "1", 2**63), (parse_money, "0.01", 10**10)],
)
def test_numeric_parsers_match_decimal_reference_on_short_strings(
    spark, parse, unit, limit
):
    def parse_with_decimal(text):
        if not re.fullmatch(r" *-?(\d+\.?\d*|\.\d+)(e-?\d+)? *", text):
            return None
        with localcontext(prec=2000):
            value = Decimal(text).quantize(Decimal(unit), ROUND_HALF_UP)
        return value if abs(value) < limit else None

    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("045-.e ", repeat=n)
    ]
    assert _apply_parser(spark, parse, texts) == {
        text: parse_with_decimal(text) for text in texts
    }


def test_parse_date_accepts_custom_formats(spark):
    def parse_dotted_date(column):
        return parse_date(column, {"d.M.yyyy": r"\d+\.\d+\.\d{4}"})

    expected = {"5.1.2024": date(2024, 1, 5), "1/5/2024": None}
    assert _apply_parser(spark, parse_dotted_date, list(expected)) == expected


def test_json_round_trip_preserves_fields(spark):
    def round_trip(column):
        return json_to_fields(fields_to_json(struct(column.alias("a"))), ["a"])["a"]

    texts = ['"', "\\", "a\tb\n", "\x01", " é😀 ", "", "null", None]
    assert _apply_parser(spark, round_trip, texts) == {text: text for text in texts}


def test_json_to_fields_requires_single_valid_object(spark):
    invalid_inputs = [
        "[]",
        '[{"a":"1"}]',
        '{"a":"1"',
        '{"a":"1"} x',
        "{'a':'1'}",
        '{"a":"1"},{}',
        "",
    ]
    expected = {
        '{"a":7}': "7",
        ' {"b":1,"a":"x"} ': "x",
        **dict.fromkeys(invalid_inputs),
    }
    assert (
        _apply_parser(
            spark, lambda column: json_to_fields(column, ["a"])["a"], list(expected)
        )
        == expected
    )


def test_unit_prices_round_half_away_from_zero(spark):
    sales_df = spark.sql("VALUES (0.05, 2L), (-0.05, 2L), (0.01, 3L), (1.00, 0L)").toDF(
        "amount", "n"
    )
    prices = [
        price for (price,) in sales_df.select(amount_per_unit("amount", "n")).collect()
    ]
    assert prices == [Decimal("0.03"), Decimal("-0.03"), 0, None]


def test_as_utc_normalizes_timestamps_to_naive_utc():
    naive_utc = datetime(2025, 1, 1, 6)
    paris_time = datetime(2025, 1, 1, 7, tzinfo=timezone(timedelta(hours=1)))
    assert (
        as_utc(naive_utc)
        == as_utc(naive_utc.replace(tzinfo=UTC))
        == as_utc(paris_time)
        == naive_utc
    )

"""Tests for parsing and formatting raw text values. The malformed inputs are synthetic."""

from __future__ import annotations

import datetime
from itertools import product

from pyspark.sql import functions as F

from launchcurve.functions import text


def parse_values(spark, parser, raw_values) -> dict:
    df = spark.createDataFrame([(value,) for value in raw_values], "value STRING")
    return dict(df.select("value", parser("value")).collect())


def test_parse_number_handles_valid_and_invalid_inputs(spark):
    valid_cases = {
        "12": 12,
        " 12.7\t": 12.7,
        "+5": 5,
        "-63": -63,
        "120e-1": 12,
        ".5": 0.5,
        "5.": 5,
        "0" * 20 + "7": 7,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "-",
        "NaN",
        "inf",
        "12d",
        "0x10",
        "1,234",
        "１２",
        "1e15",
        "-1e999",
        "7\x85",
        "\x007",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert parse_values(spark, text.parse_number, expected) == expected


def test_parse_date_matches_python_reference(spark):
    def parse_date_in_python(value: str) -> datetime.date | None:
        digits = value.strip(" \t\n\r\f\v").replace("-", "")
        try:
            return (
                datetime.date(int(digits[:4]), int(digits[4:6]), int(digits[6:]))
                if len(digits) == 8
                else None
            )
        except ValueError:
            return None

    years = ("0000", "0001", "1582", "1900", "2023", "2024", "9999")
    months = ("00", "02", "04", "10", "13")
    days = ("00", "1", "10", "28", "29", "31", "32")
    templates = ("{}{}{}", "{}-{}-{}", "\t{}-{}{} ", "-{}{}--{}\n")
    date_strings = [
        template.format(*parts)
        for template, *parts in product(templates, years, months, days)
    ]
    assert parse_values(spark, text.parse_date, date_strings) == {
        value: parse_date_in_python(value) for value in date_strings
    }


def test_parse_archived_date_strips_float_suffix_and_rejects_hyphens(spark):
    expected_date = datetime.date(2024, 1, 31)
    expected = {
        "20240131.0": expected_date,
        "\t20240131 ": expected_date,
        "2024-01-31": None,
        "20240131 .0": None,
        None: None,
    }
    assert parse_values(spark, text.parse_archived_date, expected) == expected


def test_format_plain_decimal_avoids_scientific_notation_and_extra_zeros(spark):
    expected = {
        "1e-4": "0.0001",
        "2.5e-9": "0.0000000025",
        "0": "0.0",
        "0.002": "0.002",
        "12345": "12345.0",
    }
    assert (
        parse_values(
            spark,
            lambda col_name: text.format_plain_decimal(F.col(col_name).cast("double")),
            expected,
        )
        == expected
    )

"""Parse and format the numbers and dates in raw feed text. Malformed input yields null, never an error."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes at or above this limit are data entry errors, and summing them as doubles would lose precision.
NUMBER_LIMIT = "1e15"

_PLAIN_INTEGER = r"r'\A-?\d{1,15}\z'"
_DECIMAL = r"r'\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z'"
_EIGHT_DIGITS = r"r'\A(?!0000)\d{8}\z'"
_ALWAYS_VALID_COMPACT_DATE = r"r'\A[12]\d{3}(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])\z'"
_ISO_DATE = r"r'\A[12]\d{3}-\d\d-\d\d\z'"

# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 324


def _trim_sql(text: str) -> str:
    return f"btrim({text}, '{string.whitespace}')"


def _parse_date_digits(text: str, digits: str, fast_path_clause: str = "") -> Column:
    """Parse ``digits`` as a yyyyMMdd date. Well-formed ``text`` values bypass the much slower pattern parser."""
    return F.expr(f"""
        CASE WHEN {text} RLIKE {_ALWAYS_VALID_COMPACT_DATE}
             THEN make_date(int(int({text}) DIV 10000), int(int({text}) DIV 100 % 100), int({text}) % 100)
             {fast_path_clause}
             WHEN {digits} RLIKE {_EIGHT_DIGITS} THEN try_to_date({digits}, 'yyyyMMdd')
        END""")


def trim_whitespace(text: str) -> Column:
    """Strip leading and trailing ASCII whitespace. The built-in ``trim`` would leave tabs and line breaks."""
    return F.expr(_trim_sql(text))


def parse_number(text: str) -> Column:
    """Parse an ASCII decimal string as a double. A plain cast would also accept 'NaN', 'inf' and '12d'."""
    return F.expr(f"""
        CASE WHEN {text} RLIKE {_PLAIN_INTEGER} THEN double(bigint({text}))
             WHEN {text} RLIKE {_DECIMAL} AND abs(try_cast({text} AS DOUBLE)) < {NUMBER_LIMIT}
             THEN try_cast({text} AS DOUBLE)
        END""")


def parse_date(text: str) -> Column:
    """Parse a yyyyMMdd date, ignoring surrounding whitespace and all hyphens."""
    iso_clause = f"WHEN {text} RLIKE {_ISO_DATE} THEN try_cast({text} AS DATE)"
    return _parse_date_digits(text, f"replace({_trim_sql(text)}, '-')", iso_clause)


def parse_compact_date(text: str) -> Column:
    """Parse a date in strict yyyyMMdd format."""
    return _parse_date_digits(text, text)


def parse_archived_date(text: str) -> Column:
    """Parse a yyyyMMdd date that may be padded, or end in '.0' from having been stored as a float."""
    return _parse_date_digits(text, f"substring_index({_trim_sql(text)}, '.', 1)")


def format_compact_date(date: str) -> Column:
    """Format a date as a yyyyMMdd string."""
    return F.expr(f"replace(string({date}), '-')")


def month_label(text: str) -> Column:
    """Return the month of a date string, such as '2014-07', or 'undated' if ``parse_date`` cannot parse it."""
    return F.coalesce(
        F.substring(parse_date(text).cast("string"), 1, 7), F.lit("undated")
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a number as the shortest string with a decimal point and no exponent: 0.0001 where a cast gives 1.0E-4."""
    return F.call_function("format_number", number, F.lit(_PLAIN_DECIMAL_FORMAT))


def period_label(year: str, month: str = "NULL") -> Column:
    """Label each level of a year/month rollup, such as '2014-07', '2014' or 'all'."""
    return F.expr(f"""
        CASE WHEN {year} IS NULL THEN 'all'
             WHEN {month} IS NULL THEN string({year})
             ELSE format_string('%d-%02d', {year}, {month})
        END""")

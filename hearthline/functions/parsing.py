"""Parse numbers and dates from string columns.

Spark's casts are too permissive (``12d`` as a number, ``2024`` as a date), so values must first match a pattern.
Unparseable values become null, whether or not the session runs in ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.text import WHITESPACE_PATTERN, quoted, trim_whitespace

# A decimal number with an optional exponent.
_NUMBER_PATTERN = r"([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)"
# An ISO 8601 date with an optional time. A trailing Z is only allowed after a time, and is ignored.
_TIMESTAMP_PATTERN = (
    r"((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?+|(?!Z)))Z?+"
)


def _extract_and_cast(col_name: str, pattern: str, data_type: str) -> Column:
    anchored_pattern = rf"r'\A{WHITESPACE_PATTERN}*+{pattern}{WHITESPACE_PATTERN}*+\z'"
    return F.expr(
        f"try_cast(regexp_extract({quoted(col_name)}, {anchored_pattern}, 1) AS {data_type})"
    )


def parse_number(col_name: str) -> Column:
    """Parse a string column as a double. Values that overflow become infinity; see `finite_or_null`."""
    return _extract_and_cast(col_name, _NUMBER_PATTERN, "DOUBLE")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return F.expr(
        f"IF(abs({quoted(col_name)}) < double('infinity'), {quoted(col_name)}, NULL)"
    )


def parse_timestamp(col_name: str, formats: Sequence[str] = ()) -> Column:
    """Parse a string column as a timestamp without time zone, trying ISO 8601 and then each of `formats` in order."""
    iso = _extract_and_cast(col_name, _TIMESTAMP_PATTERN, "TIMESTAMP_NTZ")
    return (
        F.coalesce(iso, *(_parse_with_format(col_name, fmt) for fmt in formats))
        if formats
        else iso
    )


def _parse_with_format(col_name: str, fmt: str) -> Column:
    """Parse the entire trimmed string with one datetime pattern. As with ISO 8601, years before 1 are rejected."""
    # Using Unicode noncharacters as the separator and quote makes the CSV parser treat the value as one unquoted field.
    options = {"timestampNTZFormat": fmt, "sep": "\ufdd0", "quote": "\ufdd1"}
    parsed = F.from_csv(trim_whitespace(quoted(col_name)), "at TIMESTAMP_NTZ", options)[
        "at"
    ]
    return F.when(F.year(parsed) > 0, parsed)

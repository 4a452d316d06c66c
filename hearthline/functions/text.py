"""Helpers for trimming, normalising and quoting text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any Unicode whitespace. Spark's built-in `trim` only removes plain spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can safely contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def equals_trimmed(text: Column | str, expected: str) -> Column:
    """Check whether the trimmed text equals `expected`. Returns null for null input."""
    return F.rlike(
        text, F.lit(rf"\A{WHITESPACE_PATTERN}*+\Q{expected}\E{WHITESPACE_PATTERN}*+\z")
    )


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase the text, collapsing consecutive whitespace into a single space."""
    return F.lower(F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}++", " ")))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def fill_null(value: Column | str, default: str) -> Column:
    """Replace nulls with `default`."""
    return F.coalesce(value, F.lit(default))


def postal_area(postal_code: Column | str) -> Column:
    """Return the five-character prefix of a ZIP or ZIP+4 code."""
    return F.substring(trim_whitespace(postal_code), 1, 5)

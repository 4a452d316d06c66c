"""Type casting for raw string fields, with audits of the values that fail to parse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import DATE_FIELDS, NUMBER_FIELDS
from hearthline.functions.parsing import finite_or_null, parse_number, parse_timestamp
from hearthline.operators.frames import (
    aggregate_per_label,
    select_present,
    with_absent_as_null,
    with_columns_evaluated_once,
)

_AUDIT_COLUMNS = ("column_name", "column_exists", "non_null_before")
DATE_AUDIT_COLUMNS = (
    *_AUDIT_COLUMNS,
    "invalid_or_missing_after_parse",
    "min_date",
    "max_date",
)
NUMBER_AUDIT_COLUMNS = (
    *_AUDIT_COLUMNS,
    "non_null_after",
    "missing_after_parse",
    "dtype_after",
)


def cast_fields(
    df: DataFrame,
    dates: Sequence[str] = DATE_FIELDS,
    numbers: Sequence[str] = NUMBER_FIELDS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Cast date fields to ``timestamp_ntz`` and numeric fields to finite doubles.

    Unparseable values become null, missing columns are skipped and columns of the target type are not recast.
    `date_formats` are Spark datetime patterns to try on dates that are not ISO 8601.
    """
    dtypes = dict(df.dtypes)
    dates = [
        name for name in dates if dtypes.get(name, "timestamp_ntz") != "timestamp_ntz"
    ]
    numbers = [name for name in numbers if name in dtypes]
    casts = {
        name: (
            parse_timestamp(name, date_formats)
            if dtypes[name] == "string"
            else F.col(name).cast("timestamp_ntz")
        )
        for name in dates
    } | {
        name: (
            parse_number(name)
            if dtypes[name] == "string"
            else F.col(name).cast("double")
        )
        for name in numbers
        if dtypes[name] != "double"
    }
    return with_columns_evaluated_once(df, casts).withColumns(
        {name: finite_or_null(name) for name in numbers}
    )


def normalize_dates_to_iso(raw: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Convert date strings that match one of `date_formats` to ISO 8601, leaving other values unchanged."""
    if not date_formats:
        return raw

    def normalize_date(name: str) -> Column:
        iso_string = parse_timestamp(name, date_formats).cast("string")
        return F.coalesce(F.when(parse_timestamp(name).isNull(), iso_string), name)

    return with_columns_evaluated_once(
        raw, {name: normalize_date(name) for name in DATE_FIELDS if name in raw.columns}
    )


def date_cast_audit(
    raw: DataFrame,
    fields: Sequence[str] = DATE_FIELDS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Report each date field's non-null count before parsing, and its null count and date range after."""
    return cast_audit(raw, fields, (), date_formats).select(*DATE_AUDIT_COLUMNS)


def number_cast_audit(
    raw: DataFrame, fields: Sequence[str] = NUMBER_FIELDS
) -> DataFrame:
    """Report each numeric field's non-null count before parsing, and its non-null and null counts after."""
    return cast_audit(raw, (), fields).select(*NUMBER_AUDIT_COLUMNS)


def cast_audit(
    raw: DataFrame,
    dates: Sequence[str] = DATE_FIELDS,
    numbers: Sequence[str] = NUMBER_FIELDS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Compute the date and numeric audits in one pass, with one row per field and ``is_date`` marking its type."""

    def build_metrics(name: str) -> dict[str, Column]:
        column_exists = F.lit(name in raw.columns)
        null_count = F.when(column_exists, F.count("*") - F.count(name))
        date_col = F.col(name) if name in dates else F.lit(None).cast("timestamp_ntz")
        return {
            "is_date": F.lit(name in dates),
            "column_exists": column_exists,
            "non_null_before": F.count(f"{name}_filled"),
            "invalid_or_missing_after_parse": null_count,
            "min_date": F.min(date_col),
            "max_date": F.max(date_col),
            "non_null_after": F.count(name),
            "missing_after_parse": null_count,
            "dtype_after": F.when(column_exists, "double"),
        }

    fields = [*dates, *numbers]
    selected_df = select_present(with_absent_as_null(raw, fields), fields)
    flagged_df = selected_df.selectExpr(
        "*", *(f"IF({name} IS NULL, NULL, true) AS {name}_filled" for name in fields)
    )
    typed_df = cast_fields(flagged_df, dates, numbers, date_formats)
    return aggregate_per_label(
        typed_df, "column_name", {name: build_metrics(name) for name in fields}
    )

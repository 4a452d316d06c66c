"""Audit reports for the monthly files: coverage, line counts, duplicate column conflicts and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.errors import raise_or_warn
from hearthline.functions.arithmetic import null_as_false
from hearthline.operators.cleaning import is_residential
from hearthline.operators.frames import literal_frame, stack
from hearthline.runtime.scratch import checkpoint
from hearthline.sources.monthly_files import MonthlyFiles


def check_month_coverage(files: MonthlyFiles, strict: bool) -> None:
    """Report every month that has no file, as an error if `strict` and as a warning otherwise."""
    if files.missing_months:
        raise_or_warn(
            f"no {files.dataset.name} file for {', '.join(files.missing_months)}",
            strict,
        )


def build_coverage_calendar(files: MonthlyFiles, strict: bool = False) -> DataFrame:
    """Return each requested month's file, non-empty line count and status (``missing``, ``empty`` or ``present``)."""
    check_month_coverage(files, strict)
    file_name_by_month = {
        layout.year_month: layout.file_name for layout in files.layouts
    }
    calendar = literal_frame(
        files.source.spark,
        [(month, file_name_by_month.get(month)) for month in files.months],
        "year_month STRING, file_name STRING",
    )
    counts = files.lines.filter(F.col("line") != "").groupBy("file_name").count()
    status = (
        F.when(F.col("file_name").isNull(), "missing")
        .when(F.col("count").isNull(), "empty")
        .otherwise("present")
    )
    return calendar.join(counts, "file_name", "left").select(
        "year_month",
        "file_name",
        F.coalesce("count", F.lit(0)).alias("line_count"),
        status.alias("status"),
    )


def count_lines_by_status(files: MonthlyFiles) -> DataFrame:
    """Count each file's lines by parse status in a single pass. The reports below take the result as `line_counts`.

    The output columns are ``file_name, status, is_residential``, ``conflicts`` (whether each duplicate column differs
    from its first occurrence), ``malformed_line`` (the raw text, for malformed lines only) and ``lines`` (the count).
    """
    lines = files.cells(
        property_type=lambda layout: [layout.columns.get("PropertyType")],
        copies=lambda layout: layout.repeats,
        originals=lambda layout: map(layout.header.index, layout.repeats.values()),
    )
    return checkpoint(
        lines.groupBy(
            "file_name",
            "status",
            null_as_false(is_residential(F.col("property_type")[0])).alias(
                "is_residential"
            ),
            F.expr(
                "zip_with(copies, originals, (copy, original) -> NOT copy <=> original)"
            ).alias("conflicts"),
            F.when(F.col("status") == "malformed", F.col("line")).alias(
                "malformed_line"
            ),
        ).agg(F.count("*").alias("lines"))
    )


def _count_lines_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("lines")).otherwise(0))


def malformed_lines(line_counts: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine: ``file_name, line`` and ``copies`` (occurrences in the file)."""
    return line_counts.filter("status = 'malformed'").selectExpr(
        "file_name", "malformed_line AS line", "lines AS copies"
    )


def ingest_audit(files: MonthlyFiles, line_counts: DataFrame) -> DataFrame:
    """Report column and line counts per file, before and after the residential filter, plus an ``ALL`` total row."""
    headers = literal_frame(
        files.source.spark,
        [
            (
                layout.file_name,
                len(layout.header),
                len(layout.header) - len(layout.columns),
            )
            for layout in files.layouts
        ],
        "file_name STRING, header_columns INT, dropped_columns INT",
    )
    status = F.col("status")
    residential_flag = F.col("is_residential")
    counts = line_counts.groupBy("file_name", status, residential_flag).agg(
        F.sum("lines").alias("lines")
    )
    return (
        headers.join(counts, "file_name", "left")
        .groupingSets([headers.columns, []], *headers.columns)
        .agg(
            _count_lines_where(status == "empty").alias("empty_lines"),
            _count_lines_where(status == "malformed").alias("malformed_lines"),
            _count_lines_where(status == "record").alias("record_count"),
            _count_lines_where((status == "record") & residential_flag).alias(
                "residential_rows"
            ),
            _count_lines_where((status == "record") & ~residential_flag).alias(
                "removed_rows"
            ),
        )
        .fillna({"file_name": "ALL"})
    )


def recompute_total_row(audit: DataFrame) -> DataFrame:
    """Recompute the ``ALL`` row of a saved, string-typed `ingest_audit` report from its per-file rows."""
    count_cols = (
        "empty_lines",
        "malformed_lines",
        "record_count",
        "residential_rows",
        "removed_rows",
    )
    per_file = audit.filter(F.col("file_name") != "ALL")
    sums = [
        F.sum(F.col(name).cast("bigint")).cast("string").alias(name)
        for name in count_cols
    ]
    return stack(
        [
            per_file,
            per_file.groupBy("dataset").agg(F.lit("ALL").alias("file_name"), *sums),
        ]
    )


def header_conflicts(files: MonthlyFiles, line_counts: DataFrame) -> DataFrame:
    """For each duplicate column in a file, count the records where it differs from the first column with that name."""
    duplicate_columns = literal_frame(
        files.source.spark,
        [
            (layout.file_name, position + 1, name, duplicate_index)
            for layout in files.layouts
            for duplicate_index, (position, name) in enumerate(layout.repeats.items())
        ],
        "file_name STRING, cell_no INT, column_name STRING, repeat_no INT",
    )
    return (
        duplicate_columns.join(
            line_counts.filter("status = 'record'"), "file_name", "left"
        )
        .groupBy("file_name", "cell_no", "column_name")
        .agg(
            _count_lines_where(F.col("lines").isNotNull()).alias("record_count"),
            _count_lines_where(F.get("conflicts", "repeat_no")).alias("mismatch_count"),
        )
    )


def report_schema_drift(files: MonthlyFiles) -> DataFrame:
    """Report each column's presence across files and the number of records where it is missing, null or populated."""
    column_presence = literal_frame(
        files.source.spark,
        [
            (
                layout.file_name,
                layout.year_month,
                name,
                column_index,
                name in layout.columns,
            )
            for column_index, name in enumerate(files.columns)
            for layout in files.layouts
        ],
        "file_name STRING, year_month STRING, column_name STRING, column_no INT, has_column BOOLEAN",
    )
    counts_sql = ", ".join(
        f"count(get(fields, {column_index}))"
        for column_index in range(len(files.columns))
    )
    counts = (
        files.cells(fields=lambda layout: map(layout.columns.get, files.columns))
        .filter("status = 'record'")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"CAST(array({counts_sql}) AS ARRAY<BIGINT>)").alias("filled"),
        )
    )
    has_column = F.col("has_column")
    non_null_count = F.coalesce(F.sum(F.get("filled", "column_no")), F.lit(0))
    return (
        column_presence.join(counts, "file_name", "left")
        .fillna({"lines": 0})
        .groupBy("column_name")
        .agg(
            F.count_if(has_column).alias("files_with"),
            F.count_if(~has_column).alias("files_without"),
            F.min(F.when(has_column, F.col("year_month"))).alias("first_month"),
            F.max(F.when(has_column, F.col("year_month"))).alias("last_month"),
            _count_lines_where(~has_column).alias("absent_rows"),
            (_count_lines_where(has_column) - non_null_count).alias("null_rows"),
            non_null_count.alias("filled_rows"),
        )
    )

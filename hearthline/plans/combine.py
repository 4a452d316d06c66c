"""Combine monthly CSV files into a single table of residential records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.errors import DataQualityError, SchemaError, raise_or_warn, log
from hearthline.months import MonthRange
from hearthline.operators.cleaning import residential
from hearthline.operators.frames import literal_frame, stack, prepend_literal_columns
from hearthline.runtime.concurrency import run_concurrently
from hearthline.runtime.scratch import checkpoint
from hearthline.sinks.outputs import Output
from hearthline.sources import file_audits
from hearthline.sources.monthly_files import (
    FILLED_COLUMNS,
    MonthlyFiles,
    file_manifest,
    is_file_of,
)


def combine_monthly_files(
    files: MonthlyFiles, output: Output, strict: bool = False
) -> DataFrame:
    """Write the residential records in `files` to the ``combined`` table as strings, preserving unknown columns.

    Malformed lines are quarantined in the ``malformed_lines`` table. A month with no file, or a filled file missing
    its extra columns, logs a warning. If `strict` is set, the job instead fails before anything is written.
    """
    _check_coverage(files, strict)
    if "PropertyType" not in files.columns:
        raise SchemaError(f"no {files.dataset.name} file has the column PropertyType")
    residential_df = residential(files.records())
    combined_df, expected_count = run_concurrently(
        output.spark,
        lambda: output.write_table("combined", residential_df),
        lambda: _audit_files(files, output),
    )
    _check_saved_row_count(combined_df, expected_count)
    return combined_df


def upsert_combined_month(
    files: MonthlyFiles, months: MonthRange, output: Output
) -> DataFrame:
    """Upsert one month's file, if present in `files`, into the ``combined`` table, the quarantine and the reports.

    Existing data for that month is replaced, after which the outputs cover `months`. No other source file is read.
    """
    _check_coverage(files, strict=False)
    month = files.months.first
    line_counts = file_audits.count_lines_by_status(files)
    in_month = is_file_of(files.dataset, month)
    existing_df, quarantine_df = (
        output.read_table(name).filter(~in_month)
        for name in ("combined", "malformed_lines")
    )
    columns = list(
        dict.fromkeys([*existing_df.drop("file_name").columns, *files.columns])
    )
    combined_df = output.write_table(
        "combined", stack([existing_df, residential(files.records(columns))])
    )
    _check_saved_row_count(
        combined_df.filter(in_month), _count_residential_records(files, line_counts)
    )
    output.write_table(
        "malformed_lines",
        stack([quarantine_df, file_audits.malformed_lines(line_counts)]),
    )

    # Predicates for the rows to replace in each report. All other rows keep their stored values.
    replace_where = {
        "file_manifest": ~F.col("file_month").isin(
            [other.replace("-", "") for other in months if other != month]
        ),
        "ingest_audit": in_month,
        "header_conflicts": in_month,
        "missing_months": F.col("year_month") == month,
    }
    reports = {}
    for name, report_df in _file_reports(files, line_counts).items():
        stored_df = output.read_report(name)
        new_df = prepend_literal_columns(
            report_df.drop("dataset"), dataset=files.dataset.name
        ).to(stored_df.schema)
        reports[name] = checkpoint(
            stack(
                [
                    stored_df.filter(~replace_where[name]),
                    new_df.filter(replace_where[name]),
                ]
            )
        )
    output.write_reports(
        reports
        | {"ingest_audit": file_audits.recompute_total_row(reports["ingest_audit"])}
    )
    return combined_df


def _check_coverage(files: MonthlyFiles, strict: bool) -> None:
    file_audits.check_month_coverage(files, strict)
    if incomplete_files := [
        layout.file_name for layout in files.layouts if layout.lacks_filled_columns
    ]:
        raise_or_warn(
            f"{' or '.join(FILLED_COLUMNS)} is absent from {', '.join(incomplete_files)}",
            strict,
        )


def _check_saved_row_count(saved_df: DataFrame, expected_count: int) -> None:
    if (saved_count := saved_df.count()) != expected_count:
        raise DataQualityError(
            f"the files hold {expected_count} residential records but {saved_count} were saved"
        )


def _audit_files(files: MonthlyFiles, output: Output) -> int:
    """Write the quarantine table and the reports, and return the number of residential records in the files."""
    line_counts = file_audits.count_lines_by_status(files)
    return run_concurrently(
        output.spark,
        lambda: _count_residential_records(files, line_counts),
        lambda: output.write_table(
            "malformed_lines", file_audits.malformed_lines(line_counts)
        ),
        lambda: output.write_reports(_file_reports(files, line_counts)),
    )[0]


def _file_reports(files: MonthlyFiles, line_counts: DataFrame) -> dict[str, DataFrame]:
    manifest = file_manifest(
        files.source.names(), files.months, [files.dataset]
    ).filter(F.col("dataset").isNotNull())
    return {
        "file_manifest": manifest,
        "ingest_audit": file_audits.ingest_audit(files, line_counts),
        "header_conflicts": file_audits.header_conflicts(files, line_counts),
        "missing_months": literal_frame(
            files.source.spark, zip(files.missing_months), "year_month STRING"
        ).coalesce(1),
    }


def _count_residential_records(files: MonthlyFiles, line_counts: DataFrame) -> int:
    """Count the residential records in the files, and log a warning if duplicate columns have conflicting values."""
    totals_df = line_counts.filter("status = 'record'").selectExpr(
        "coalesce(sum(IF(is_residential, lines, 0)), 0)",
        "sum(IF(array_contains(conflicts, true), lines, 0))",
    )
    residential_count, conflict_count = totals_df.first()
    if conflict_count:
        dataset_name = files.dataset.name
        log.warning(
            "a repeated column differs from its first copy in %d %s records",
            conflict_count,
            dataset_name,
        )
    return residential_count

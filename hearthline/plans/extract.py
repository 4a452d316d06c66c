"""Export landed feed pages as monthly CSV extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import Dataset
from hearthline.months import MonthRange
from hearthline.runtime.concurrency import run_concurrently
from hearthline.runtime.filesystem import exists, list_directory, write_marker
from hearthline.runtime.scratch import checkpoint
from hearthline.sinks.outputs import Output
from hearthline.sinks.partitions import overwrite_partitions, read_or_empty
from hearthline.sources.feed import (
    answers_request,
    bad_pages,
    decode_pages,
    deduplicate_pages,
    filter_latest_pulls,
    page_records,
)

MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def export_monthly_extracts(
    pages: DataFrame, extract_dir: str, output: Output, months: MonthRange | None = None
) -> DataFrame:
    """Write one CSV extract with a header per pulled month to `extract_dir`, and return the exported records.

    Only each board's latest pull is used, filtered to the records that match its request. Each extract overwrites the
    previous one for its month, even if it is now empty. Other months are untouched. Use `ExtractFolder` to read the
    extracts. Bad pages and export counts are written to `output`, also partitioned by month. If `months` is omitted,
    every month with at least one page is extracted. Yes/no fields are cast to booleans in the returned records.
    """
    dataset = output.dataset
    selected_df = pages.filter(F.col("dataset") == dataset.name)
    if months is not None:
        selected_df = selected_df.filter(F.col("request_month").isin(*months))
    decoded_df = output.write_table(
        "decoded_pages",
        decode_pages(
            deduplicate_pages(filter_latest_pulls(selected_df)), dataset.fields
        ),
    )
    records_df = page_records(decoded_df).filter(answers_request(dataset))
    report_df = checkpoint(_export_report(decoded_df, records_df))
    monthly_counts = report_df.filter(
        F.col("request_month").rlike(MONTH_PATTERN)
    ).collect()

    def write_extracts() -> None:
        file_name = F.concat(
            F.lit(dataset.file_prefix),
            F.replace("request_month", F.lit("-")),
            F.lit(".csv"),
        )
        empty_months = [
            row.request_month.replace("-", "")
            for row in monthly_counts
            if not row.exported_rows
        ]
        empty_files = [f"{dataset.file_prefix}{month}.csv" for month in empty_months]
        extracts_df = records_df.select(file_name.alias("file_name"), *dataset.fields)
        overwrite_partitions(
            extracts_df, extract_dir, "file_name", empty_files, file_format="csv"
        )

    def write_quarantine() -> None:
        path = output.table_path("bad_pages")
        partition_dirs = (
            set(list_directory(output.spark, path))
            if exists(output.spark, path)
            else set()
        )
        clean_months = sorted(
            row.request_month for row in monthly_counts if not row.bad_pages
        )
        # Always write at least one partition so that an empty quarantine table still has a schema.
        empty_months = {
            *clean_months[:1],
            *(m for m in clean_months if f"request_month={m}" in partition_dirs),
        }
        overwrite_partitions(bad_pages(decoded_df), path, "request_month", empty_months)
        if monthly_counts:
            write_marker(output.spark, f"{path}/_SUCCESS", None)

    def write_counts() -> None:
        overwrite_partitions(report_df, output.table_path("exports"), "request_month")
        all_months_df = read_or_empty(
            output.spark, output.table_path("exports"), report_df.schema
        )
        output.write_report(
            "exports", all_months_df.select(report_df.columns).orderBy("request_month")
        )

    run_concurrently(output.spark, write_extracts, write_quarantine, write_counts)
    return page_records(decoded_df, typed_yes_no=True).filter(answers_request(dataset))


def pulled_months(pages: DataFrame, dataset: Dataset) -> MonthRange | None:
    """Return the range from the earliest to the latest month pulled for `dataset`, or None if there are no pulls."""
    selected_df = pages.filter(
        (F.col("dataset") == dataset.name) & F.col("request_month").rlike(MONTH_PATTERN)
    )
    first_month, last_month = selected_df.agg(
        F.min("request_month"), F.max("request_month")
    ).first()
    return first_month and MonthRange(first_month, last_month)


def _export_report(decoded_df: DataFrame, records_df: DataFrame) -> DataFrame:
    page_counts = decoded_df.groupBy("request_month").agg(
        F.count("*").alias("page_count"),
        F.count_if(~F.col("is_good")).alias("bad_pages"),
    )
    record_counts = records_df.groupBy("request_month").agg(
        F.count("*").alias("exported_rows")
    )
    return page_counts.join(record_counts, "request_month", "left").fillna(
        {"exported_rows": 0}
    )

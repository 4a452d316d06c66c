"""Housing-market analytics on Apache Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hearthline.datasets import DATASETS, Dataset
from hearthline.errors import DataQualityError, HearthlineError, log
from hearthline.months import STUDY_MONTHS, MonthRange
from hearthline.operators.frames import union_datasets
from hearthline.operators.market import MARKET_LEVELS
from hearthline.operators.rates import monthly_rates
from hearthline.plans.extract import export_monthly_extracts
from hearthline.plans.incremental import CurrentListings, SalesStore
from hearthline.plans.new_month import add_month_to_rebuild
from hearthline.plans.preflight import preflight
from hearthline.plans.profile import profile_dataset
from hearthline.plans.progress import STAGES
from hearthline.plans.rebuild import Rebuild
from hearthline.plans.stages import AnalysisConfig
from hearthline.queries.catalog import all_queries
from hearthline.runtime.session import build_session
from hearthline.sinks.outputs import Output, write_csv
from hearthline.sources.boundaries import read_layer
from hearthline.sources.extracts import ExtractFolder
from hearthline.sources.feed import read_pages
from hearthline.sources.monthly_files import MonthlyFiles
from hearthline.sources.rates import rate_observations, read_weekly_rates
from hearthline.sources.tables import read_parquet
from hearthline.streaming.files import FileIngest, watch_folder

MAX_PRINTED_ROWS = 100

_OPTIONS = {
    "--pages": {"help": "feed pages: a .parquet table or a folder of JSON files"},
    "--extracts": {"help": "the folder of monthly CSV files"},
    "--rates": {"help": "the weekly mortgage rates: CSV or .parquet"},
    "--boundaries": {"help": "the school districts: GeoJSON or .parquet"},
    "--records": {"help": "a Parquet table of raw sold records"},
    "--data": {"help": "the folder of landed Parquet tables"},
    "--out": {"help": "the folder for the job's tables, reports and progress"},
    "--months": {
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "default": (STUDY_MONTHS.first, STUDY_MONTHS.last),
        "help": "the months, as yyyy-MM (default: %(default)s)",
    },
    "--dataset": {
        "choices": [dataset.name for dataset in DATASETS],
        "help": "only this dataset",
    },
    "--file-prefix": {
        "default": "",
        "help": "text that comes before Listing or Sold in the file names",
    },
    "--date-format": {
        "action": "append",
        "default": [],
        "metavar": "PATTERN",
        "help": "a further layout of the dates in the monthly files, such as M/d/yyyy; may be repeated",
    },
    "--sparse-pct": {
        "type": float,
        "default": AnalysisConfig.sparse_pct,
        "help": "drop columns with more nulls than this",
    },
    "--outlier-fields": {
        "nargs": "+",
        "default": AnalysisConfig.outlier_fields,
        "metavar": "FIELD",
        "help": "screen these",
    },
    "--outlier-reach": {
        "type": float,
        "default": AnalysisConfig.outlier_reach,
        "help": "the fences, in interquartile ranges",
    },
    "--level": {
        "action": "append",
        "nargs": "+",
        "metavar": ("NAME", "COLUMN"),
        "help": "a summary level and its columns, instead of the usual four; may be repeated",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a missing month, a bad key date or a gap in the rates",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the stages that an earlier start finished",
    },
    "--until": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "the last stage to run",
    },
    "--load-id": {
        "type": int,
        "help": "the number under which this load's rejects are filed",
    },
}
_SELECTION_OPTIONS = "--months --dataset --file-prefix"
_FILE_OPTIONS = f"{_SELECTION_OPTIONS} --date-format"
_STAGE_OPTIONS = f"--boundaries --strict {_FILE_OPTIONS} --sparse-pct --outlier-fields --outlier-reach --level"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "months" in options:
        try:
            options.months = MonthRange(*options.months)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.run(build_session(), options)
    except HearthlineError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(MAX_PRINTED_ROWS, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                option, required=option in required.split(), **_OPTIONS[option]
            )
        subparser.set_defaults(run=handler)
        return subparser

    queries = all_queries()
    add_command("extract", _extract, "--pages --extracts --out", _SELECTION_OPTIONS)
    add_command(
        "preflight", _preflight, "--extracts --rates", f"--boundaries {_FILE_OPTIONS}"
    )
    add_command("profile", _profile, "--extracts --out", _FILE_OPTIONS)
    add_command(
        "rebuild",
        _rebuild,
        "--extracts --rates --out",
        f"--resume --until {_STAGE_OPTIONS}",
    )
    stage_parser = add_command(
        "stage", _stage, "--out", f"--extracts --rates {_STAGE_OPTIONS}"
    )
    stage_parser.add_argument("name", choices=STAGES)
    add_month_parser = add_command(
        "add-month",
        _add_month,
        "--extracts --rates --out",
        "--boundaries --dataset --file-prefix",
    )
    add_month_parser.add_argument(
        "month", type=_parse_month, help="the month to add, as yyyy-MM"
    )
    add_command("export", _export, "--out", "--dataset").add_argument(
        "table", help="a saved table, such as features"
    )
    add_command("stack", _stack, "--out").add_argument(
        "reports", nargs="+", help="written reports, such as outlier_impact"
    )
    add_command("merge-sales", _merge_sales, "--records --out")
    add_command("merge-listings", _merge_listings, "--pages --load-id --out")
    add_command("watch", _watch, "--extracts --out", _FILE_OPTIONS)
    stream_parser = add_command("stream", _stream, "--data --out")
    stream_parser.add_argument(
        "name", choices=[name for name in queries if name.startswith("stream_")]
    )
    query_parser = add_command("query", _query, "--data", "--out")
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query_fn)}" for name, query_fn in queries.items()
    )
    return parser


def _parse_month(text: str) -> str:
    try:
        return MonthRange(text, text).first
    except ValueError:
        raise argparse.ArgumentTypeError(f"{text} is not a yyyy-MM month") from None


def _resolve_datasets(options: argparse.Namespace) -> list[Dataset]:
    prefix = getattr(options, "file_prefix", "")
    formats = tuple(getattr(options, "date_format", ()))
    selected = (
        dataset for dataset in DATASETS if options.dataset in (None, dataset.name)
    )
    return [
        replace(dataset, file_prefix=prefix + dataset.file_prefix, date_formats=formats)
        for dataset in selected
    ]


def _files(
    spark: SparkSession, options: argparse.Namespace, dataset: Dataset
) -> MonthlyFiles:
    return MonthlyFiles.choose(
        ExtractFolder(spark, options.extracts), dataset, options.months
    )


def _configure_rebuild(spark: SparkSession, options: argparse.Namespace) -> Rebuild:
    levels = {name: columns for name, *columns in options.level or ()} or MARKET_LEVELS
    return Rebuild(
        spark,
        options.out,
        extracts=ExtractFolder(spark, options.extracts) if options.extracts else None,
        weekly_rates=read_weekly_rates(spark, options.rates) if options.rates else None,
        boundaries=(
            read_layer(spark, options.boundaries) if options.boundaries else None
        ),
        months=options.months,
        datasets=_resolve_datasets(options),
        strict=options.strict,
        rules=AnalysisConfig(
            options.sparse_pct, options.outlier_fields, options.outlier_reach, levels
        ),
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert landed feed pages to monthly CSV extracts."""
    pages = read_pages(spark, options.pages)
    for dataset in _resolve_datasets(options):
        export_monthly_extracts(
            pages, options.extracts, Output(spark, options.out, dataset), options.months
        )


def _preflight(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the validation checks of a strict rebuild and exit with status 1 if any fails."""
    check_results = preflight(
        spark,
        [_files(spark, options, dataset) for dataset in _resolve_datasets(options)],
        monthly_rates(rate_observations(read_weekly_rates(spark, options.rates))),
        read_layer(spark, options.boundaries) if options.boundaries else None,
    )
    check_results.show(MAX_PRINTED_ROWS, truncate=False)
    if failed_count := check_results.filter("NOT passed").count():
        raise DataQualityError(f"{failed_count} of the checks failed")


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write data profiling reports for the raw monthly files."""

    def run_profile(dataset: Dataset) -> DataFrame:
        output = Output(spark, options.out, dataset)
        return profile_dataset(
            output.write_table("raw", _files(spark, options, dataset).records()), output
        )

    return union_datasets(spark, run_profile, _resolve_datasets(options))


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run every stage from the monthly files to the market summaries. Districts are skipped if no boundaries are given."""
    return _configure_rebuild(spark, options).run(options.until, options.resume)


def _stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one rebuild stage on the saved output of the previous stage."""
    _configure_rebuild(spark, options).run_stage(options.name)


def _add_month(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add a newly landed month to a completed rebuild using its saved config, and show the changes to the summaries."""
    extracts = ExtractFolder(spark, options.extracts)
    rates = read_weekly_rates(spark, options.rates)
    boundaries = read_layer(spark, options.boundaries) if options.boundaries else None
    return add_month_to_rebuild(
        options.out,
        options.month,
        extracts,
        rates,
        boundaries,
        _resolve_datasets(options),
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a saved table to the reports folder as CSV, for tools that do not read Parquet."""
    Rebuild(spark, options.out, datasets=_resolve_datasets(options)).export(
        options.table
    )


def _stack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Union the sold and listings versions of each report and write the result under OUT/stacked_reports."""
    for name in options.reports:
        Rebuild(spark, options.out).stack_report(name)


def _merge_sales(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert late-arriving and corrected sales into a stored table and refresh the affected monthly summaries."""
    records = read_parquet(spark, options.records, "sold records")
    return (
        SalesStore(spark, options.out)
        .merge_and_reconcile(records)
        .orderBy("year_month")
    )


def _merge_listings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert feed pages into a stored table with one current row per listing."""
    return CurrentListings(spark, options.out).merge(
        read_pages(spark, options.pages), options.load_id
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest the monthly files that have landed since the last run into the combined tables."""
    folder = ExtractFolder(spark, options.extracts)
    ingest = FileIngest(folder, options.out, options.months, _resolve_datasets(options))
    ingest.catch_up(watch_folder(folder))
    return ingest.summary().orderBy("dataset", "file_month")


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the data that has landed since its last run."""
    return all_queries()[options.name](spark, options.data, options.out)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query on the landed tables and print the first rows, or write all rows to OUT/reports/NAME."""
    result = all_queries()[options.name](spark, options.data)
    if not options.out:
        return result
    write_csv(result, f"{options.out}/reports/{options.name}/all")
    return None

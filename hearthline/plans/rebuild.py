"""The end-to-end pipeline from monthly files to market summaries, with a table written after every stage."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.datasets import DATASETS, Dataset
from hearthline.errors import MissingInputError, log
from hearthline.months import STUDY_MONTHS, MonthRange
from hearthline.operators.frames import stack, prepend_literal_columns
from hearthline.operators.rates import monthly_rates
from hearthline.operators.spatial import PolygonIndex
from hearthline.plans import stages
from hearthline.plans.combine import combine_monthly_files
from hearthline.plans.preflight import preflight
from hearthline.plans.progress import OPTIONAL_STAGE, STAGE_TABLES, STAGES, Progress
from hearthline.runtime.concurrency import map_concurrently, run_concurrently
from hearthline.runtime.scratch import checkpoint
from hearthline.sinks.outputs import Output, write_csv
from hearthline.sources.boundaries import extract_unified_shapes
from hearthline.sources.extracts import ExtractSource
from hearthline.sources.monthly_files import MonthlyFiles
from hearthline.sources.rates import rate_observations

# Audit reports, by stage, that are also unioned across all datasets into a single report.
STACKED_AUDITS = {
    "rates": ("rate_coverage", "rates_in_use", "rate_merge_audit"),
    "clean": (
        "date_conversion",
        "number_conversion",
        "cleaning_shape",
        "dropped_columns",
        "quality_flags",
        "row_removal",
        "starter_null_profile",
        "cleaned_null_profile",
    ),
    "districts": ("district_coverage", "top_districts"),
    "outliers": ("outlier_thresholds", "outlier_impact", "outlier_flags"),
    "features": ("feature_completeness",),
}


@dataclass
class Rebuild:
    """A single rebuild run under `root`. Each input is required only by the stage that reads it.

    Attributes:
        spark: The Spark session.
        root: The output directory; see `Output` for its layout.
        extracts: The source of the monthly files.
        weekly_rates: The mortgage-rate series.
        boundaries: The school-district layer. If omitted, the district stage is skipped.
        months: The months that must have a file.
        datasets: The datasets to rebuild.
        strict: Whether gaps in files, dates or rates fail the run instead of being reported.
        rules: The thresholds, outlier fields and summary levels.
    """

    spark: SparkSession
    root: str
    extracts: ExtractSource | None = None
    weekly_rates: DataFrame | None = None
    boundaries: DataFrame | None = None
    months: MonthRange = STUDY_MONTHS
    datasets: Sequence[Dataset] = DATASETS
    strict: bool = False
    rules: stages.AnalysisConfig = stages.AnalysisConfig()

    def run(self, until: str = STAGES[-1], resume: bool = False) -> DataFrame:
        """Run the stages up to and including `until`. With `resume`, skip stages finished by a previous run.

        Returns one row per saved table: ``dataset, stage, row_count, reused``.
        """
        self._check_inputs()
        selected_stages = STAGES[: STAGES.index(until) + 1]
        trackers, table_entries = self._progress(selected_stages), []
        for stage in selected_stages:
            if stage == OPTIONAL_STAGE and self.boundaries is None:
                for tracker in trackers:
                    if tracker.is_finished(stage):
                        tracker.mark_stale_from(stage)
                continue
            pending = [
                tracker
                for tracker in trackers
                if not (resume and tracker.is_finished(stage))
            ]
            self._run_stage(stage, pending)
            table_entries += [
                (t.output, table, t not in pending)
                for t in trackers
                for table in STAGE_TABLES[stage]
            ]
        self.stack_audits(selected_stages)
        return stack(_table_size(*entry) for entry in table_entries)

    def run_stage(self, stage: str) -> None:
        """Run a single stage on the saved upstream table. Downstream stages become stale."""
        self._run_stage(stage, self._progress([stage]))
        self.stack_audits([stage])

    def output(self, dataset: Dataset) -> Output:
        """Return the output location for a dataset's tables and reports."""
        return Output(self.spark, self.root, dataset)

    def export(self, table: str) -> None:
        """Export a saved table as a CSV report. Raises if a later run has made the table stale."""
        for output in map(self.output, self.datasets):
            output.write_report(table, Progress(output).current_table(table))

    def stack_report(self, name: str) -> None:
        """Union the named report across datasets and write it to ``<root>/stacked_reports/<name>``."""
        reports = (self.output(dataset).read_report(name) for dataset in self.datasets)
        write_csv(stack(reports), f"{self.root}/stacked_reports/{name}")

    def stack_audits(self, selected_stages: Sequence[str] = STAGES) -> None:
        """Union the audit reports of the selected stages that all datasets have finished. No-op for one dataset."""
        if len(self.datasets) < 2:
            return
        trackers = [Progress(self.output(dataset)) for dataset in self.datasets]
        finished_stages = [
            stage
            for stage in selected_stages
            if all(t.is_finished(stage) for t in trackers)
        ]
        report_names = [
            name for stage in finished_stages for name in STACKED_AUDITS.get(stage, ())
        ]
        map_concurrently(self.spark, self.stack_report, report_names)

    def _check_inputs(self) -> None:
        """Load all provided inputs up front so that an invalid one fails fast instead of hours into the run."""
        if self.strict:
            preflight(
                self.spark,
                list(self._files.values()),
                self._monthly,
                self.boundaries,
                strict=True,
            )
        loaders = [
            (self.extracts, lambda: self._files),
            (self.weekly_rates, lambda: self._monthly),
            (self.boundaries, lambda: self._unified),
        ]
        run_concurrently(
            self.spark, *(loader for source, loader in loaders if source is not None)
        )

    def _progress(self, selected_stages: Sequence[str]) -> list[Progress]:
        trackers = [Progress(self.output(dataset)) for dataset in self.datasets]
        for tracker in trackers:
            settings = {
                "clean": float(self.rules.sparse_pct),
                "outliers": [
                    self.rules.outlier_fields,
                    float(self.rules.outlier_reach),
                ],
                "summaries": dict(self.rules.levels),
            }
            if self.extracts is not None:
                settings["combine"] = [
                    self.months.first,
                    self.months.last,
                    tracker.output.dataset.date_formats,
                ]
            for stage in settings.keys() & selected_stages:
                tracker.configure(stage, settings[stage])
        return trackers

    def _run_stage(self, stage: str, trackers: Sequence[Progress]) -> None:
        if not trackers:
            return
        job = self._job(stage)
        is_first_stage = stage == STAGES[0]
        inputs = {
            t: self._files[t.output.dataset] if is_first_stage else t.input_of(stage)
            for t in trackers
        }

        def run_for_dataset(tracker: Progress) -> None:
            tracker.mark_stale_from(stage)
            job(inputs[tracker], output=tracker.output)
            tracker.mark_finished(stage)
            log.info("finished stage '%s' of %s", stage, tracker.output.dataset.name)

        map_concurrently(self.spark, run_for_dataset, trackers)

    def _job(self, stage: str) -> Callable[..., object]:
        """Return a callable that runs the stage, given its input and an `Output`."""
        match stage:
            case "combine":
                return partial(combine_monthly_files, strict=self.strict)
            case "rates":
                return partial(
                    stages.enrich_with_rates, monthly=self._monthly, strict=self.strict
                )
            case "clean":
                return partial(stages.clean_dataset, rules=self.rules)
            case "districts":
                return partial(stages.map_districts, unified=self._unified)
            case "outliers":
                return partial(stages.screen_outliers, rules=self.rules)
            case "features":
                return stages.derive_features
            case "summaries":
                return partial(stages.publish_summaries, rules=self.rules)
        raise ValueError(f"unknown stage '{stage}'; the stages are {', '.join(STAGES)}")

    @cached_property
    def _files(self) -> dict[Dataset, MonthlyFiles]:
        select_files = partial(
            MonthlyFiles.choose,
            _require_input(self.extracts, "monthly files"),
            months=self.months,
        )
        return dict(
            zip(
                self.datasets,
                map_concurrently(self.spark, select_files, self.datasets),
                strict=True,
            )
        )

    @cached_property
    def _monthly(self) -> DataFrame:
        return checkpoint(
            monthly_rates(
                rate_observations(_require_input(self.weekly_rates, "weekly rates"))
            )
        )

    @cached_property
    def _unified(self) -> PolygonIndex:
        return PolygonIndex(
            extract_unified_shapes(
                _require_input(self.boundaries, "district boundaries")
            )
        )


def _require_input[Input](value: Input | None, input_name: str) -> Input:
    if value is None:
        raise MissingInputError(f"no {input_name} were given")
    return value


def _table_size(output: Output, table: str, reused: bool) -> DataFrame:
    # With an empty schema no columns are read, so the count comes from the Parquet footers.
    table_df = output.spark.read.schema(StructType()).parquet(output.table_path(table))
    row_count_df = table_df.agg(
        F.count("*").alias("row_count"), F.lit(reused).alias("reused")
    )
    return prepend_literal_columns(
        row_count_df, dataset=output.dataset.name, stage=table
    )

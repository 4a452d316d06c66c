"""Incrementally add a month to a completed rebuild, without rereading earlier files or repeating their spatial join."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import (
    COORDINATES,
    DATASETS,
    DISTRICT,
    DISTRICT_COUNTY,
    Dataset,
)
from hearthline.errors import MissingInputError, log
from hearthline.functions.arithmetic import any_of
from hearthline.months import MonthRange
from hearthline.operators import market, outliers
from hearthline.operators.districts import add_district
from hearthline.operators.features import add_features
from hearthline.operators.frames import stack, union_datasets, with_absent_as_null
from hearthline.operators.joins import lookup_join
from hearthline.operators.quantiles import median, summarize
from hearthline.operators.rates import RATE_COLUMNS, monthly_rates
from hearthline.operators.spatial import PolygonIndex
from hearthline.plans import stages
from hearthline.plans.combine import upsert_combined_month
from hearthline.plans.progress import OPTIONAL_STAGE, Progress
from hearthline.plans.rebuild import Rebuild
from hearthline.runtime.scratch import checkpoint, materialize, scratch_scope
from hearthline.sinks.outputs import Output
from hearthline.sources.boundaries import extract_unified_shapes
from hearthline.sources.extracts import ExtractSource
from hearthline.sources.monthly_files import MonthlyFiles, is_file_of
from hearthline.sources.rates import rate_observations

# These tables are rewritten from their own existing rows, which must be materialized before the overwrite.
_UPSERTED_TABLES = ("combined", "malformed_lines")


def add_month_to_rebuild(
    root: str,
    month: str,
    extracts: ExtractSource,
    weekly_rates: DataFrame,
    boundaries: DataFrame | None = None,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Update the rebuild under `root` to match a full rebuild that includes `month`, and return `month_impact`.

    The month must be within or adjacent to the stored range. The rebuild's original date formats and rules are reused.
    If it has districts, `boundaries` is required and should be the layer it was built with. Dropped columns and outlier
    fences are recomputed over all months. Adding a month whose file is already loaded is a no-op. An interrupted
    update can be retried, unless it left a table partially written, which requires a full rebuild.
    """
    spark = extracts.spark
    updates = {
        dataset: _Update.plan(Output(spark, root, dataset), extracts, month)
        for dataset in datasets
    }
    monthly_rates_df, district_index = (
        checkpoint(monthly_rates(rate_observations(weekly_rates))),
        None,
    )
    if any(OPTIONAL_STAGE in update.built_stages for update in updates.values()):
        if boundaries is None:
            raise MissingInputError(
                f"the rebuild under {root} has districts, but no district boundaries were given"
            )
        district_index = PolygonIndex(extract_unified_shapes(boundaries))
    impact_df = union_datasets(
        spark,
        lambda dataset: updates[dataset].run(monthly_rates_df, district_index),
        datasets,
    )
    Rebuild(spark, root, datasets=datasets).stack_audits()
    return impact_df


def month_impact(
    flagged_df: DataFrame,
    dataset: Dataset,
    month: str,
    rules: stages.AnalysisConfig = stages.AnalysisConfig(),
) -> DataFrame:
    """Compare each summary group's non-outlier row count and median price before and after loading `month`.

    The change in row count is broken down into new rows, former outliers that fall inside the refitted fences, and
    former inliers that fall outside them. The price is the close price for sales and the list price for listings.
    """
    is_new = is_file_of(dataset, month)
    is_inlier = ~F.col(outliers.ANY_OUTLIER_FLAG)
    previous_fences = outliers.fit_fences(
        flagged_df.filter(~is_new), rules.outlier_fields, rules.outlier_reach
    )
    was_inlier = ~is_new & ~outliers.is_outlier(previous_fences)
    price = "ClosePrice" if dataset.closed_deals else "ListPrice"
    df = with_absent_as_null(flagged_df, [price], "double").filter(
        was_inlier | is_inlier
    )
    status = (
        F.when(is_new, "new")
        .when(~was_inlier, "readmitted")
        .when(~is_inlier, "excluded")
        .otherwise("stayed")
    )
    classified_df = df.withColumns(
        {
            "_fate": status,
            "_price_before": F.when(was_inlier, F.col(price)),
            "_price_after": F.when(is_inlier, F.col(price)),
        }
    )

    def count_with_status(*statuses: str) -> Column:
        return F.count_if(F.col("_fate").isin(*statuses))

    aggregates = {
        "rows_before": count_with_status("stayed", "excluded"),
        "rows_new": count_with_status("new"),
        "rows_readmitted": count_with_status("readmitted"),
        "rows_excluded": count_with_status("excluded"),
        "rows_after": count_with_status("stayed", "new", "readmitted"),
        "median_price_before": median("_price_before"),
        "median_price_after": median("_price_after"),
    }
    expanded_df = market.expand_grouping_levels(
        add_features(classified_df, dataset), rules.levels
    )
    return summarize(expanded_df, market.level_keys(rules.levels), aggregates)


@dataclass(frozen=True)
class _IncrementalOutput(Output):
    """An `Output` that appends only the rows from one month's file when a table's existing rows are still valid.

    It falls back to a full overwrite if the schema has changed, the stored rates differ from `monthly`, or the table
    already contains rows from that month's file.
    """

    month: str
    monthly: DataFrame | None = None

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        if self.can_append(name, df):
            return self.append_table(
                name, df.filter(is_file_of(self.dataset, self.month))
            )
        return super().write_table(
            name, materialize(df) if name in _UPSERTED_TABLES else df
        )

    def can_append(self, name: str, df: DataFrame) -> bool:
        if (
            not self.has_table(name)
            or (stored_df := self.read_table(name)).dtypes != df.dtypes
        ):
            return False
        stale_conditions = [is_file_of(self.dataset, self.month)]
        if self.monthly is not None:
            stale_conditions += [
                ~F.col(c).eqNullSafe(F.col("_now")[c])
                for c in RATE_COLUMNS
                if c in stored_df.columns
            ]
            current_rates_df = self.monthly.select(
                "year_month", F.struct(*RATE_COLUMNS).alias("_now")
            )
            stored_df = stored_df.join(
                F.broadcast(current_rates_df), "year_month", "left"
            )
        return stored_df.filter(any_of(stale_conditions)).isEmpty()


@dataclass(frozen=True)
class _Update:
    """A one-month update of one dataset. `files` holds that month's file, if any, and `months` is the full range."""

    progress: Progress
    built_stages: Sequence[str]
    files: MonthlyFiles
    months: MonthRange

    @classmethod
    def plan(cls, output: Output, extracts: ExtractSource, month: str) -> "_Update":
        progress = Progress(output)
        added_range = MonthRange(month, month)
        built_stages = progress.stages_to_extend(month)
        first, last, date_formats = progress.settings("combine")
        months = MonthRange(min(first, month), max(last, month))
        if len(months) > len(MonthRange(first, last)) + 1:
            raise MissingInputError(
                f"the rebuild covers {first} to {last}: add the months up to {month} first"
            )
        dataset = replace(output.dataset, date_formats=tuple(date_formats))
        return cls(
            progress,
            built_stages,
            MonthlyFiles.choose(extracts, dataset, added_range),
            months,
        )

    @property
    def month(self) -> str:
        return self.files.months.first

    @property
    def output(self) -> Output:
        return self.progress.output

    def run(self, monthly: DataFrame, unified: PolygonIndex | None) -> DataFrame:
        output, rules = self.output, self.progress.rules()
        if self._is_loaded():
            return month_impact(
                output.read_table("flagged"), output.dataset, self.month, rules
            )

        self.progress.start_extending(self.month, self.built_stages)
        sink = _IncrementalOutput(
            output.spark, output.root, output.dataset, self.month, monthly
        )
        with scratch_scope():
            combined_df = upsert_combined_month(
                self.files, self.months, replace(sink, monthly=None)
            )
            df = stages.clean_dataset(
                stages.enrich_with_rates(combined_df, monthly, sink), sink, rules
            )
            if OPTIONAL_STAGE in self.built_stages:
                df = stages.report_districts(
                    self._extend_mapped(df, unified, sink), output
                )
            flagged_df = stages.screen_outliers(df, output, rules=rules)
            stages.publish_summaries(
                stages.derive_features(output.read_table("filtered"), output),
                output,
                rules,
            )
            impact_df = output.write_table(
                "month_impact",
                month_impact(flagged_df, output.dataset, self.month, rules),
            )
        output.write_report(
            "month_impact", impact_df.orderBy(*market.level_keys(rules.levels))
        )
        self.progress.finish_extending(self.months)
        log.info("added %s to %s", self.month, output.dataset.name)
        return impact_df

    def _is_loaded(self) -> bool:
        """Return whether the rebuild is complete, covers the month and ingested the file currently selected for it."""
        first, last, _ = self.progress.settings("combine")
        if not (self.progress.is_finished("combine") and first <= self.month <= last):
            return False
        audit_df = self.output.read_report("ingest_audit").filter(
            is_file_of(self.output.dataset, self.month)
        )
        return {layout.file_name for layout in self.files.layouts} <= {
            row.file_name for row in audit_df.collect()
        }

    def _extend_mapped(
        self, cleaned_df: DataFrame, unified: PolygonIndex, sink: _IncrementalOutput
    ) -> DataFrame:
        """Assign districts to the new rows and write them to the ``mapped`` table.

        If the table needs a full overwrite, existing rows reuse the district already stored for their coordinates.
        """
        is_new = is_file_of(self.output.dataset, self.month)
        new_df = add_district(cleaned_df.filter(is_new), unified)
        if sink.can_append("mapped", new_df):
            return self.output.append_table("mapped", new_df)
        districts_df = (
            self.output.read_table("mapped")
            .select(*COORDINATES, DISTRICT, DISTRICT_COUNTY)
            .distinct()
        )
        existing_df = lookup_join(
            cleaned_df.filter(~is_new).drop(DISTRICT, DISTRICT_COUNTY),
            districts_df,
            COORDINATES,
        )
        return self.output.write_table("mapped", stack([new_df, existing_df]))

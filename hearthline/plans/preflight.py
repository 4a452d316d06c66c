"""Read-only preflight validation that runs every check that would fail a strict rebuild."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import RATE
from hearthline.errors import raise_or_warn
from hearthline.operators.casting import normalize_dates_to_iso
from hearthline.operators.cleaning import is_residential
from hearthline.operators.frames import literal_frame
from hearthline.operators.rates import add_monthly_rate
from hearthline.runtime.concurrency import map_concurrently
from hearthline.sources.boundaries import is_unified
from hearthline.sources.monthly_files import MonthlyFiles


@dataclass(frozen=True)
class Finding:
    """The result of one check, with violation counts by month or file."""

    dataset: str
    check_name: str
    offenders: Mapping[str, int]

    @property
    def violations(self) -> int:
        """The total number of violations."""
        return sum(self.offenders.values())

    def __str__(self) -> str:
        return f"{self.dataset} {self.check_name}: {self.violations} in {', '.join(sorted(self.offenders))}"


def preflight(
    spark: SparkSession,
    file_sets: Sequence[MonthlyFiles],
    monthly: DataFrame,
    boundaries_df: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all checks and return ``dataset, check_name, violations, passed, offenders``.

    A failed check does not stop the others. With `strict`, any failure raises after all checks have run.
    """
    findings_by_dataset = map_concurrently(
        spark, lambda files: _check_files(files, monthly), file_sets
    )
    findings = [
        finding
        for dataset_findings in findings_by_dataset
        for finding in dataset_findings
    ]
    if boundaries_df is not None:
        no_unified = boundaries_df.filter(is_unified()).isEmpty()
        findings.append(
            Finding(
                "districts",
                "no_unified_district",
                {"the boundary layer": 1} if no_unified else {},
            )
        )

    if failures := [str(finding) for finding in findings if finding.violations]:
        raise_or_warn("preflight checks failed: " + "; ".join(failures), strict)
    return literal_frame(
        spark,
        [
            (
                f.dataset,
                f.check_name,
                f.violations,
                not f.violations,
                sorted(f.offenders),
            )
            for f in findings
        ],
        "dataset STRING, check_name STRING, violations BIGINT, passed BOOLEAN, offenders ARRAY<STRING>",
    )


def _check_files(files: MonthlyFiles, monthly: DataFrame) -> list[Finding]:
    violations = {"missing_months": Counter(files.missing_months)}
    if files.dataset.closed_deals:
        violations["filled_columns"] = Counter(
            file.file_name for file in files.layouts if file.lacks_filled_columns
        )
    violations |= {
        "malformed_lines": Counter(),
        "bad_key_dates": Counter(),
        "rows_without_rate": Counter(),
    }
    for check_name, file_or_month, count in _line_violations(files, monthly).collect():
        violations[check_name][file_or_month] = count
    return [
        Finding(files.dataset.name, check_name, counts)
        for check_name, counts in violations.items()
    ]


def _line_violations(files: MonthlyFiles, monthly: DataFrame) -> DataFrame:
    """Run the three row-level checks in a single scan, returning at most one row per check and file or month."""
    key_date = files.dataset.key_date
    lines_df = files.cells(
        fields=lambda file: map(file.columns.get, ["PropertyType", key_date])
    ).selectExpr(
        "file_name", "status", "fields[0] AS PropertyType", f"fields[1] AS {key_date}"
    )
    check_name = (
        F.when(F.col("status") == "malformed", "malformed_lines")
        .when(is_residential() & F.col("year_month").isNull(), "bad_key_dates")
        .when(is_residential() & F.col(RATE).isNull(), "rows_without_rate")
    )
    offender = F.when(
        F.col("check_name") == "rows_without_rate", F.col("year_month")
    ).otherwise(F.col("file_name"))
    return (
        add_monthly_rate(
            normalize_dates_to_iso(lines_df, files.dataset.date_formats),
            monthly,
            files.dataset,
        )
        .withColumn("check_name", check_name)
        .filter(F.col("check_name").isNotNull())
        .groupBy("check_name", offender.alias("offender"))
        .count()
    )

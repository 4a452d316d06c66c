"""Pruning of all-null and sparse columns. Core fields, flags and lineage columns are never dropped."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import CORE_FIELDS, Dataset, data_fields
from hearthline.functions.text import quoted
from hearthline.operators.casting import cast_fields
from hearthline.operators.cleaning import (
    FLAG_SUFFIX,
    QUALITY_RULES,
    is_unusable,
    removal_rules,
    rule_inputs,
)
from hearthline.operators.frames import literal_frame, select_present

HIGH_MISSING_PCT = 90.0


@dataclass(frozen=True)
class PruningPlan:
    """The columns to drop from a table during cleaning, with the supporting counts.

    Attributes:
        fields: The table's columns, excluding lineage columns.
        row_count: The total number of input rows.
        usable_count: The number of rows left after applying the removal rules.
        empty: All-null columns, which are dropped before any row is removed.
        sparse: Other columns above the threshold, mapped to their null percentage among the usable rows.
        threshold: The maximum null percentage a column can have without being dropped.
    """

    fields: Sequence[str]
    row_count: int
    usable_count: int
    empty: Sequence[str]
    sparse: Mapping[str, float]
    threshold: float

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one ``dropped_column, reason, missing_pct`` row per dropped column."""
        sparse_reason = f"non-core column above {self.threshold:g}% missing"
        rows = [(name, "all null", 100.0) for name in self.empty]
        rows += [
            (name, sparse_reason, missing_pct)
            for name, missing_pct in self.sparse.items()
        ]
        return literal_frame(
            spark, rows, "dropped_column STRING, reason STRING, missing_pct DOUBLE"
        )

    def as_rules(self, spark: SparkSession) -> DataFrame:
        """Return the sparse columns as ``rule, missing_pct`` rows, to append after the row removal rules."""
        rows = [
            (f"dropped_column: {name}", missing_pct)
            for name, missing_pct in self.sparse.items()
        ]
        return literal_frame(spark, rows, "rule STRING, missing_pct DOUBLE")

    def shape_summary(self, spark: SparkSession) -> DataFrame:
        """Return one row that reconciles the row and column counts of the input, starter and final tables."""
        starter_column_count = len(
            {*self.fields, *(rule.flag for rule in QUALITY_RULES)}
        ) - len(self.empty)
        counts = {
            "rows_before BIGINT": self.row_count,
            "starter_rows_after BIGINT": self.row_count,
            "final_rows_after BIGINT": self.usable_count,
            "rows_removed_in_final_pass BIGINT": self.row_count - self.usable_count,
            "columns_before INT": len(self.fields),
            "starter_columns_after INT": starter_column_count,
            "final_columns_after INT": starter_column_count - len(self.sparse),
            "columns_dropped_as_all_null INT": len(self.empty),
            "additional_columns_dropped_in_final_pass INT": len(self.sparse),
        }
        return literal_frame(spark, [list(counts.values())], ", ".join(counts))


def plan_pruning(
    df: DataFrame,
    dataset: Dataset,
    threshold: float = HIGH_MISSING_PCT,
    protected_fields: Sequence[str] = CORE_FIELDS,
) -> PruningPlan:
    """Determine which columns to drop by counting non-null values in usable and unusable rows in one pass."""
    fields = data_fields(df.columns)
    droppable_fields = [
        name
        for name in fields
        if name not in protected_fields and not name.endswith(FLAG_SUFFIX)
    ]
    typed_df = cast_fields(
        select_present(df, [*droppable_fields, *rule_inputs(removal_rules(dataset))])
    )
    counts_sql = ", ".join(
        f"count({name})" for name in ["*", *map(quoted, droppable_fields)]
    )
    counts_by_unusable = dict(
        typed_df.groupBy(is_unusable(typed_df, dataset))
        .agg(F.expr(f"array({counts_sql})"))
        .collect()
    )

    zero_counts = [0] * (len(droppable_fields) + 1)
    usable_count, *usable_field_counts = counts_by_unusable.get(False, zero_counts)
    unusable_count, *unusable_field_counts = counts_by_unusable.get(True, zero_counts)
    empty_fields, sparse_fields = [], {}
    for name, usable_non_null, unusable_non_null in zip(
        droppable_fields, usable_field_counts, unusable_field_counts, strict=True
    ):
        if usable_non_null + unusable_non_null == 0:
            empty_fields.append(name)
        elif 100 * (usable_count - usable_non_null) > threshold * usable_count:
            sparse_fields[name] = 100 * (usable_count - usable_non_null) / usable_count
    return PruningPlan(
        fields,
        usable_count + unusable_count,
        usable_count,
        empty_fields,
        sparse_fields,
        threshold,
    )

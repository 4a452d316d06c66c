"""Residential filtering and data quality rules for flagging suspect rows and dropping invalid ones."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import COORDINATES, Dataset
from hearthline.errors import require_columns
from hearthline.functions.arithmetic import percent
from hearthline.functions.text import quoted, sql_text, equals_trimmed
from hearthline.operators.casting import cast_fields
from hearthline.operators.frames import count_conditions, select_present

RESIDENTIAL = "Residential"
FLAG_SUFFIX = "_flag"


@dataclass(frozen=True)
class Rule:
    """A named data quality check on typed rows. Its result is never null.

    Attributes:
        name: The rule name used in reports.
        inputs: The columns that `condition` reads.
        condition: A SQL predicate that is true for a violation. Null is treated as false.
        if_absent: The result for every row when an input column is missing.
    """

    name: str
    inputs: tuple[str, ...]
    condition: str
    if_absent: bool = False

    @property
    def flag(self) -> str:
        """The name of the rule's flag column."""
        return self.name + FLAG_SUFFIX

    def sql(self, columns: Iterable[str]) -> str:
        """Build the rule's SQL predicate for a table with the given columns."""
        return (
            f"coalesce({self.condition}, false)"
            if set(self.inputs) <= set(columns)
            else str(self.if_absent)
        )


INVALID_CLOSE_PRICE = Rule("invalid_close_price", ("ClosePrice",), "ClosePrice <= 0")
INVALID_MEASURE_RULES = (
    Rule("invalid_living_area", ("LivingArea",), "LivingArea <= 0"),
    Rule("invalid_days_on_market", ("DaysOnMarket",), "DaysOnMarket < 0"),
    Rule("invalid_bedrooms", ("BedroomsTotal",), "BedroomsTotal < 0"),
    Rule("invalid_bathrooms", ("BathroomsTotalInteger",), "BathroomsTotalInteger < 0"),
)
DATE_ORDER_RULES = (
    Rule(
        "listing_after_close",
        ("ListingContractDate", "CloseDate"),
        "ListingContractDate > CloseDate",
    ),
    Rule(
        "purchase_after_close",
        ("PurchaseContractDate", "CloseDate"),
        "PurchaseContractDate > CloseDate",
    ),
    Rule(
        "negative_timeline",
        ("PurchaseContractDate", "ListingContractDate"),
        "PurchaseContractDate < ListingContractDate",
    ),
)

# California's bounding box, in degrees.
IN_CALIFORNIA = "Latitude BETWEEN 32 AND 42.5 AND Longitude BETWEEN -125 AND -114"
COORDINATE_RULES = (
    Rule(
        "missing_coordinates",
        COORDINATES,
        "Latitude IS NULL OR Longitude IS NULL",
        if_absent=True,
    ),
    Rule("zero_coordinates", COORDINATES, "Latitude = 0 OR Longitude = 0"),
    Rule("positive_longitude", COORDINATES, "Longitude > 0"),
    Rule(
        "implausible_ca_coordinates",
        COORDINATES,
        f"Latitude IS NOT NULL AND Longitude IS NOT NULL AND NOT ({IN_CALIFORNIA})",
    ),
)
QUALITY_RULES = (
    INVALID_CLOSE_PRICE,
    *INVALID_MEASURE_RULES,
    *DATE_ORDER_RULES,
    *COORDINATE_RULES,
)

MISSING_CLOSE_DATE = Rule(
    "missing_close_date", ("CloseDate",), "CloseDate IS NULL", if_absent=True
)
MISSING_LISTING_DATE = Rule(
    "missing_listing_contract_date",
    ("ListingContractDate",),
    "ListingContractDate IS NULL",
    if_absent=True,
)


def removal_rules(dataset: Dataset) -> tuple[Rule, ...]:
    """Return the rules for dropping rows. A listing need not have closed, and a null number never drops a row."""
    closing_rules = (
        (INVALID_CLOSE_PRICE, MISSING_CLOSE_DATE) if dataset.closed_deals else ()
    )
    return (*INVALID_MEASURE_RULES, *closing_rules, MISSING_LISTING_DATE)


def rule_inputs(rules: Iterable[Rule]) -> list[str]:
    """Return the distinct columns that the rules read."""
    return list(dict.fromkeys(name for rule in rules for name in rule.inputs))


def any_violation_sql(rules: Iterable[Rule], columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true when a row violates at least one of the rules."""
    return "(" + " OR ".join(rule.sql(columns) for rule in rules) + ")"


def is_unusable(typed_df: DataFrame, dataset: Dataset) -> Column:
    """Check whether a row violates any removal rule."""
    return F.expr(any_violation_sql(removal_rules(dataset), typed_df.columns))


def is_residential(property_type: Column | str = "PropertyType") -> Column:
    """Check whether the trimmed property type is exactly ``Residential``, excluding leases, land and businesses."""
    return equals_trimmed(property_type, RESIDENTIAL)


def residential(df: DataFrame) -> DataFrame:
    """Filter to residential rows, leaving their values unchanged."""
    require_columns(df, ["PropertyType"], "the input")
    return df.filter(is_residential())


def add_quality_flags(
    typed_df: DataFrame, rules: Sequence[Rule] = QUALITY_RULES
) -> DataFrame:
    """Add a boolean flag column for each rule."""
    return typed_df.withColumns(
        {rule.flag: F.expr(rule.sql(typed_df.columns)) for rule in rules}
    )


def drop_invalid_rows(typed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop the rows that violate a removal rule."""
    return typed_df.filter(~is_unusable(typed_df, dataset))


def clean_rows(
    raw: DataFrame, dataset: Dataset, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return valid, typed residential rows. If `columns` is given, only those and the rule inputs are parsed."""
    residential_df = residential(raw)
    if columns is None:
        return drop_invalid_rows(cast_fields(residential_df), dataset)
    selected_df = select_present(
        residential_df, [*columns, *rule_inputs(removal_rules(dataset))]
    )
    return select_present(drop_invalid_rows(cast_fields(selected_df), dataset), columns)


def flag_summary(flagged_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count flagged rows per flag column, over all rows (stage ``starter``) and valid rows (stage ``final``)."""
    flags = [
        name
        for name, dtype in flagged_df.dtypes
        if name.endswith(FLAG_SUFFIX) and dtype == "boolean"
    ]

    def build_counts_sql(stage: str, predicate: str) -> str:
        counts = ", ".join(
            f"{sql_text(flag)}, count(IF({predicate} AND {quoted(flag)}, 1, NULL))"
            for flag in flags
        )
        return f"struct('{stage}' AS stage, count(IF({predicate}, 1, NULL)) AS total, map({counts}) AS counts)"

    return (
        flagged_df.withColumn("_usable", ~is_unusable(flagged_df, dataset))
        .selectExpr(
            f"array({build_counts_sql('starter', 'true')}, {build_counts_sql('final', '_usable')}) AS tallies"
        )
        .select(F.inline("tallies"))
        .select("stage", "total", F.explode("counts").alias("flag", "flagged_rows"))
        .select(
            "stage",
            "flag",
            "flagged_rows",
            percent(F.col("flagged_rows"), F.col("total")).alias("flagged_pct"),
        )
    )


def removal_audit(typed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count removed rows in total and per rule. A row counts under every rule that it violates."""
    rules = removal_rules(dataset)
    conditions = {
        "total_unique_rows_removed": any_violation_sql(rules, typed_df.columns)
    }
    conditions |= {rule.name: rule.sql(typed_df.columns) for rule in rules}
    return count_conditions(typed_df, conditions).selectExpr(
        "name AS rule", "matches AS rows_matching_rule"
    )

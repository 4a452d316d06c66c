"""Brokerage market share across the listing and buyer sides of sales, with typo correction for office names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.text import WHITESPACE_PATTERN, null_if_empty
from hearthline.operators.joins import lookup_join
from hearthline.operators.market import county
from hearthline.operators.ranking import with_preceding_aggregate
from hearthline.runtime.scratch import materialize

# The office and agent columns for each side of a sale.
AGENT_FIELD_BY_OFFICE_FIELD = {
    "ListOfficeName": "ListAgentLastName",
    "BuyerOfficeName": "BuyerAgentLastName",
}
INPUT_FIELDS = (
    "CountyOrParish",
    "CloseDate",
    "ClosePrice",
    *AGENT_FIELD_BY_OFFICE_FIELD,
    *AGENT_FIELD_BY_OFFICE_FIELD.values(),
)

# A name is only corrected to one that appears on at least this many times as many sides.
TYPO_FREQUENCY_RATIO = 10

_MARKET_KEYS = ("CountyOrParish", "close_year")


def compute_brokerage_shares(
    sales: DataFrame, commoner_by: float = TYPO_FREQUENCY_RATIO
) -> DataFrame:
    """Compute each brokerage's sales volume, market share and rank per county and year.

    `sales` has one cleaned row per sale, with `INPUT_FIELDS`. Each priced sale has a listing side and a buyer side,
    both credited with the full price. A side with no office counts towards market volume but produces no output row.
    Equal volumes share a rank.
    """
    sides = materialize(_aggregate_side_totals(sales))
    named_sides = sides.filter(F.col("name").isNotNull())
    brokerage_volumes = materialize(
        lookup_join(
            named_sides, find_misspelled_names(named_sides, commoner_by), ["name"]
        )
        .groupBy(county(), "close_year", F.coalesce("meant", "name").alias("brokerage"))
        .agg(F.sum("sides").alias("side_count"), F.sum("volume").alias("sales_volume"))
    )
    ranked = with_preceding_aggregate(
        brokerage_volumes,
        _MARKET_KEYS,
        [F.desc("sales_volume"), "brokerage"],
        F.sum,
        F.lit(1),
        "ahead",
    )
    rank = (
        F.min(F.coalesce("ahead", F.lit(0))).over(
            Window.partitionBy(*_MARKET_KEYS, "sales_volume")
        )
        + 1
    )
    market_volumes = sides.groupBy(county(), "close_year").agg(
        F.sum("volume").alias("market_volume")
    )
    return lookup_join(ranked, market_volumes, _MARKET_KEYS).select(
        *brokerage_volumes.columns,
        (F.col("sales_volume") / F.col("market_volume")).alias("volume_share"),
        rank.cast("int").alias("volume_rank"),
    )


def normalise_office_name(office: Column | str) -> Column:
    """Lowercase the name and strip periods, commas, extra whitespace and trailing LLC or Inc. Return null if empty."""
    cleaned = F.trim(
        F.regexp_replace(
            F.translate(F.lower(office), ".,", ""), f"{WHITESPACE_PATTERN}++", " "
        )
    )
    return null_if_empty(F.regexp_replace(cleaned, r"(?: llc| inc)++\z", ""))


def find_misspelled_names(
    sides: DataFrame, commoner_by: float = TYPO_FREQUENCY_RATIO
) -> DataFrame:
    """Map each misspelled ``name`` to its correction, ``meant``, given rows of ``name, CountyOrParish, agent, sides``.

    A correction differs by one inserted, deleted or substituted non-digit character, has at least `commoner_by` times
    as many sides, and shares an agent within a county. The most frequent candidate is chosen, with ties broken by
    name. Each name is resolved independently, so corrections are not transitive.

    Two names are one such edit apart exactly when they share the prefix and suffix around a gap of zero or one
    non-digit characters. Using that as a blocking key (``hole``) finds matches without pairwise comparison.
    """
    if commoner_by <= 1:
        raise ValueError("commoner_by must be above 1")
    name_id = F.unhex(F.md5("name")).alias("name_id")
    gap_widths = (
        sides.groupBy("name")
        .agg(F.sum("sides").alias("total"))
        .withColumn("width", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("around", F.length("name") - F.col("width"))
    )
    blocking_keys = (
        _filter_by_frequency_ratio(materialize(gap_widths), "around", commoner_by)
        .select("*", name_id)
        .withColumn("at", F.explode(F.sequence(F.lit(0), "around")))
        .filter("NOT substr(name, at + 1, width) RLIKE '[0-9]'")
        .selectExpr(
            "name_id",
            "total",
            "unhex(md5(at || ':' || left(name, at) || substr(name, at + width + 1))) hole",
        )
    )
    office_agents = sides.dropna(subset=["CountyOrParish", "agent"]).select(
        "name", name_id, "CountyOrParish", "agent"
    )
    shared_keys = _filter_by_frequency_ratio(
        materialize(blocking_keys), "hole", commoner_by
    )
    candidates = materialize(
        lookup_join(office_agents, shared_keys, ["name_id"], "inner")
    )

    join_keys = ["hole", "CountyOrParish", "agent"]
    by_frequency = F.struct((-F.col("total")).alias("rarity"), "name", "total")
    return (
        lookup_join(
            candidates,
            candidates.groupBy(*join_keys).agg(F.min(by_frequency).alias("best")),
            join_keys,
            "inner",
        )
        .filter(F.col("best.total") >= commoner_by * F.col("total"))
        .groupBy("name")
        .agg(F.min("best")["name"].alias("meant"))
    )


def _filter_by_frequency_ratio(
    names: DataFrame, key: str, min_ratio: float
) -> DataFrame:
    """Keep rows whose ``total`` is at least `min_ratio` times larger or smaller than another with the same `key`."""
    total_ranges = names.groupBy(key).agg(
        F.min("total").alias("least"), F.max("total").alias("most")
    )
    min_total = F.col("least")
    total = F.col("total")
    max_total = F.col("most")
    joined = lookup_join(
        names, total_ranges.filter(max_total >= min_ratio * min_total), [key], "inner"
    )
    return joined.filter(
        (max_total >= min_ratio * total) | (total >= min_ratio * min_total)
    ).select(*names.columns)


def _aggregate_side_totals(sales: DataFrame) -> DataFrame:
    side_structs = [
        F.struct(
            normalise_office_name(office).alias("name"), F.col(agent).alias("agent")
        )
        for office, agent in AGENT_FIELD_BY_OFFICE_FIELD.items()
    ]
    return (
        sales.filter(F.col("ClosePrice").isNotNull())
        .select(
            "CountyOrParish",
            F.year("CloseDate").alias("close_year"),
            "ClosePrice",
            F.inline(F.array(*side_structs)),
        )
        .groupBy(*_MARKET_KEYS, "name", "agent")
        .agg(F.count("*").alias("sides"), F.sum("ClosePrice").alias("volume"))
    )

"""Brokerage office market share and entity resolution of office names."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import null_if_empty, normalise_text, trim_whitespace
from hearthline.operators.frames import stack
from hearthline.operators.joins import lookup_join
from hearthline.operators.market import county
from hearthline.operators.ranking import top_per_group
from hearthline.runtime.scratch import materialize

TOP_OFFICES = 10

# Legal entity suffixes, ignored when matching because they do not identify a firm.
LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "inc",
    "incorporated",
    "llc",
    "llp",
    "lp",
    "ltd",
    "pc",
)
# Accented letters and their ASCII equivalents, matched by position.
ACCENTED_LETTERS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
UNACCENTED_LETTERS = "aaaaaaceeeeiiiinoooooouuuuyy"


@dataclass(frozen=True)
class TypoRule:
    """Thresholds for treating a name as a misspelling of another name one edit away.

    The name must have at least `least_letters` characters, because one edit to a shorter name often gives a different
    valid name. The other name must have the same digits and be at least `commoner_by` times as frequent. The fraction of
    mentions by agents who also appear under the other name in the same county must exceed `shared_staff`.
    """

    least_letters: int = 8
    commoner_by: float = 10
    shared_staff: float = 0.5


def compute_market_share(sales: DataFrame, top_n: int = TOP_OFFICES) -> DataFrame:
    """Rank the listing offices with the largest sales volume in each county and year.

    Sales without an office count towards the total market volume but are not ranked.
    """
    market_keys = ["CountyOrParish", "close_year"]
    office_volumes = materialize(
        sales.filter(F.col("ClosePrice").isNotNull())
        .groupBy(
            county(),
            F.year("CloseDate").alias("close_year"),
            F.lower(trim_whitespace("ListOfficeName")).alias("office"),
        )
        .agg(
            F.count("*").alias("sales_count"), F.sum("ClosePrice").alias("sales_volume")
        )
    )
    named_offices = office_volumes.filter(F.col("office") != "")
    top_offices = top_per_group(
        named_offices,
        market_keys,
        [F.desc("sales_volume"), "office"],
        top_n,
        "volume_rank",
    )
    market_totals = office_volumes.groupBy(*market_keys).agg(
        F.sum("sales_volume").alias("market_volume")
    )
    share = F.col("sales_volume") / F.col("market_volume")
    return top_offices.join(market_totals, market_keys).select(
        *market_keys,
        "volume_rank",
        "office",
        "sales_count",
        "sales_volume",
        share.alias("volume_share"),
    )


def office_key(name: Column | str) -> Column:
    """Build a lowercase match key from an office name, removing accents, punctuation, a leading "The" and legal suffixes."""
    normalised = F.translate(
        F.replace(F.lower(name), F.lit("&"), F.lit(" and ")),
        ACCENTED_LETTERS + ".",
        UNACCENTED_LETTERS,
    )
    words = F.trim(F.regexp_replace(normalised, r"[^\p{L}\p{N}]++", " "))
    match_key = F.regexp_replace(
        words, rf"\Athe |(?: (?:{'|'.join(LEGAL_FORMS)})\b)++\z| ", ""
    )
    return F.coalesce(null_if_empty(match_key), name)


def resolve_brokerages(
    tables: Iterable[DataFrame], typo_rule: TypoRule = TypoRule()
) -> DataFrame:
    """Map each raw office name to a brokerage, using the most frequent spelling as the canonical name.

    Spellings with the same `office_key` belong to one brokerage. A key that `typo_rule` flags as a misspelling is merged
    into the correct key. A misspelling is never a merge target, so matches are not transitive.

    The output columns are ``office_name, brokerage, mentions, brokerage_mentions, brokerage_spellings``.
    """
    agent_mentions = materialize(
        stack(map(_explode_offices, tables))
        .groupBy("office_name", "agent", "county")
        .agg(F.count("*").alias("mentions"))
        .filter(trim_whitespace("office_name") != "")
        .withColumn("key", office_key("office_name"))
        .withColumns(
            {name: null_if_empty(normalise_text(name)) for name in ("agent", "county")}
        )
    )
    name_counts = agent_mentions.groupBy("office_name", "key").agg(
        F.sum("mentions").alias("mentions")
    )
    with_corrections = lookup_join(
        name_counts, _find_misspellings(agent_mentions, typo_rule), ["key"]
    )
    resolved = materialize(
        with_corrections.select(
            "office_name", "mentions", F.coalesce("meant", "key").alias("firm")
        )
    )
    brokerages = resolved.groupBy("firm").agg(
        trim_whitespace(
            F.min_by("office_name", F.struct(-F.col("mentions"), "office_name"))
        ).alias("brokerage"),
        F.sum("mentions").alias("brokerage_mentions"),
        F.count("*").alias("brokerage_spellings"),
    )
    return lookup_join(resolved, brokerages, ["firm"]).select(
        "office_name",
        "brokerage",
        "mentions",
        "brokerage_mentions",
        "brokerage_spellings",
    )


def _explode_offices(records: DataFrame) -> DataFrame:
    office_structs = [
        F.struct(
            F.col(f"{side}OfficeName").alias("office_name"),
            F.concat(f"{side}AgentFirstName", F.lit(" "), f"{side}AgentLastName").alias(
                "agent"
            ),
        )
        for side in ("List", "Buyer")
    ]
    return records.select(
        F.inline(F.array(*office_structs)), F.col("CountyOrParish").alias("county")
    )


def _find_misspellings(agent_mentions: DataFrame, rule: TypoRule) -> DataFrame:
    """Return each ``key`` that `rule` flags as a misspelling, with its correction in ``meant``.

    Uses symmetric delete matching: keys that differ by one insertion, deletion, substitution or adjacent transposition
    share a variant with at most one character deleted from each. Grouping by variant avoids pairwise comparisons.
    """
    key_totals = agent_mentions.groupBy("key").agg(F.sum("mentions").alias("total"))
    eligible = agent_mentions.filter(F.length("key") >= rule.least_letters).dropna(
        subset=["agent", "county"]
    )
    agent_groups = lookup_join(eligible, key_totals, ["key"]).groupBy(
        "key", "total", "agent", "county"
    )
    variant_sql = (
        "concat_ws('|', agent, county, digits, left(key, at) || substr(key, at + 2))"
    )
    variants = materialize(
        agent_groups.agg(F.sum("mentions").alias("mentions"))
        .withColumn("digits", F.regexp_replace("key", r"\P{N}++", ""))
        .selectExpr("*", "md5(key) AS id")
        .selectExpr(
            "*",
            f"explode(transform(sequence(0, length(key)), at -> unhex(md5({variant_sql})))) AS variant",
        )
        .select("id", "total", "agent", "county", "mentions", "variant")
    )
    most_frequent = (
        variants.groupBy("variant")
        .agg(
            F.max(F.struct("total", "id")).alias("best"), F.min("total").alias("rarest")
        )
        .filter(F.col("best.total") >= rule.commoner_by * F.col("rarest"))
    )
    matches = materialize(
        lookup_join(variants, most_frequent, ["variant"], "inner")
        .filter(
            (F.col("best.total") >= rule.commoner_by * F.col("total"))
            & (F.col("best.id") != F.col("id"))
        )
        .dropDuplicates(["id", "best", "agent", "county"])
        .groupBy("id", "total", "best")
        .agg(F.sum("mentions").alias("shared"))
        .filter(F.col("shared") > rule.shared_staff * F.col("total"))
        .groupBy("id")
        .agg(F.max("best")["id"].alias("meant_id"))
    )
    direct_matches = matches.join(
        matches.select(F.col("id").alias("meant_id")), "meant_id", "left_anti"
    )
    key_lookup = key_totals.select(F.md5("key").alias("id"), "key")
    return (
        direct_matches.join(key_lookup, "id")
        .join(key_lookup.toDF("meant_id", "meant"), "meant_id")
        .select("key", "meant")
    )

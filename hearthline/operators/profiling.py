"""Data profiling reports for raw records, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import MARKET_FIELDS, MISSING, data_fields
from hearthline.functions.arithmetic import null_as_false, percent
from hearthline.functions.text import fill_null, quoted, sql_text, trim_whitespace
from hearthline.operators.casting import cast_fields
from hearthline.operators.cleaning import (
    DATE_ORDER_RULES,
    any_violation_sql,
    rule_inputs,
)
from hearthline.operators.frames import (
    count_conditions,
    unpivot_metrics,
    with_absent_as_null,
)
from hearthline.operators.pruning import HIGH_MISSING_PCT
from hearthline.operators.quantiles import median, summarize
from hearthline.operators.ranking import top_per_group
from hearthline.runtime.scratch import checkpoint

# Metric names for the date consistency report, in the same order as DATE_ORDER_RULES.
_DATE_ISSUE_METRICS = (
    "listing_after_close_count",
    "purchase_after_close_count",
    "purchase_before_listing_count",
)


def _select_and_cast(raw_df: DataFrame, *fields: str) -> DataFrame:
    return cast_fields(with_absent_as_null(raw_df, fields).select(*fields))


def property_type_share(raw_df: DataFrame) -> DataFrame:
    """Report row count and percentage per trimmed property type, most frequent first. Null counts as ``Missing``."""
    counts_df = checkpoint(
        raw_df.groupBy("PropertyType")
        .count()
        .groupBy(
            fill_null(trim_whitespace("PropertyType"), MISSING).alias("PropertyType")
        )
        .agg(F.sum("count").alias("row_count"))
    )
    total_rows = counts_df.agg(F.sum("row_count")).first()[0] or 0
    shares_df = counts_df.withColumn(
        "share_pct", percent(F.col("row_count"), F.lit(total_rows))
    )
    return shares_df.orderBy(F.desc("row_count"), "PropertyType")


def null_profile(df: DataFrame) -> DataFrame:
    """Report each field's null count and percentage, high-missing flag, field group and type, most nulls first."""
    dtypes = dict(df.dtypes)
    fields = data_fields(df.columns)
    dtype_entries_sql = ", ".join(
        f"{sql_text(name)}, {sql_text(dtypes[name])}" for name in fields
    )
    is_market_field = F.expr(f"name IN ({', '.join(map(sql_text, MARKET_FIELDS))})")
    missing_pct = percent(F.col("matches"), F.col("total"))
    return (
        count_conditions(df, {name: f"{quoted(name)} IS NULL" for name in fields})
        .select(
            F.col("name").alias("column_name"),
            F.col("matches").alias("missing_count"),
            missing_pct.alias("missing_pct"),
            null_as_false(missing_pct > HIGH_MISSING_PCT).alias("high_missing"),
            F.when(is_market_field, "market_analysis")
            .otherwise("metadata_or_support")
            .alias("field_group"),
            F.expr(f"map({dtype_entries_sql})[name]").alias("dtype"),
        )
        .orderBy(F.desc("missing_count"), "column_name")
    )


def high_missing_columns(profile_df: DataFrame) -> DataFrame:
    """Filter a null profile to the columns above `HIGH_MISSING_PCT`, including core fields."""
    return profile_df.filter("high_missing")


def field_group_counts(profile_df: DataFrame) -> DataFrame:
    """Count the columns in each field group of a null profile."""
    return profile_df.groupBy("field_group").agg(F.count("*").alias("column_count"))


def date_consistency(sales_df: DataFrame) -> DataFrame:
    """Count the sales whose listing, contract and close dates are out of order, as ``metric, value`` rows."""
    typed_df = _select_and_cast(sales_df, *rule_inputs(DATE_ORDER_RULES))
    violation_exprs = (rule.sql(typed_df.columns) for rule in DATE_ORDER_RULES)
    conditions = dict(zip(_DATE_ISSUE_METRICS, violation_exprs, strict=True))
    conditions["rows_with_any_date_issue"] = any_violation_sql(
        DATE_ORDER_RULES, typed_df.columns
    )
    return count_conditions(typed_df, conditions).selectExpr(
        "name AS metric", "matches AS value"
    )


def sale_to_list(sales_df: DataFrame) -> DataFrame:
    """Count sales above, below and at list price in one row, among those with a close price and positive list price."""
    close_price = F.col("ClosePrice")
    list_price = F.col("ListPrice")
    valid_df = _select_and_cast(sales_df, "ClosePrice", "ListPrice").filter(
        close_price.isNotNull() & (list_price > 0)
    )
    measures = [F.count("*").alias("valid_price_comparison_rows")]
    for label, condition in {
        "above": close_price > list_price,
        "below": close_price < list_price,
        "at": close_price == list_price,
    }.items():
        measures.append(F.count_if(condition).alias(f"sold_{label}_list_count"))
        measures.append(
            percent(F.count_if(condition), F.count("*")).alias(f"sold_{label}_list_pct")
        )
    return valid_df.agg(*measures)


def days_on_market_metrics(numeric_profile_df: DataFrame) -> DataFrame:
    """Unpivot a numeric profile's ``DaysOnMarket`` row into ``metric, value`` rows. The count is 0 if it is absent."""
    report_df = numeric_profile_df.filter(F.col("field") == "DaysOnMarket").agg(
        F.coalesce(F.first("non_null_count"), F.lit(0)).alias(
            "valid_days_on_market_rows"
        ),
        *(
            F.first(name).alias(name)
            for name in ("min", "p25", "median", "mean", "p75", "p95", "p99", "max")
        ),
    )
    return unpivot_metrics(report_df)


def county_prices(sales_df: DataFrame) -> DataFrame:
    """Compute the sales count and the median and mean close price per county, ignoring null counties and prices."""
    valid_df = _select_and_cast(sales_df, "CountyOrParish", "ClosePrice").dropna()
    counts_df = checkpoint(
        valid_df.groupBy("CountyOrParish", "ClosePrice").agg(
            F.count("*").alias("weight")
        )
    )
    measures = {
        "sold_count": F.sum("weight"),
        "median_close_price": median("ClosePrice"),
        "average_close_price": F.sum(F.col("ClosePrice") * F.col("weight"))
        / F.sum("weight"),
    }
    return summarize(counts_df, ["CountyOrParish"], measures, weight="weight")


def top_counties_by_price(
    prices_df: DataFrame, count: int = 10, min_sales: int = 100
) -> DataFrame:
    """Rank the top counties from `county_prices` by median price, requiring `min_sales` for a reliable median."""
    eligible_df = prices_df.filter(F.col("sold_count") >= min_sales)
    ranked_df = top_per_group(
        eligible_df,
        [],
        [F.desc("median_close_price"), "CountyOrParish"],
        count,
        "price_rank",
    )
    return ranked_df.select("price_rank", *prices_df.columns)

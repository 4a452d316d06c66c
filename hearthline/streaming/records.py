"""Streaming jobs over raw sale and listing records. No rows are dropped for arriving late."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.datasets import (
    COORDINATES,
    DATE_FIELDS,
    DISTRICT,
    NUMBER_FIELDS,
    RATE,
    SOLD,
    Dataset,
)
from hearthline.functions.arithmetic import null_as_false
from hearthline.functions.dates import days
from hearthline.functions.geometry import is_valid_point
from hearthline.operators import cleaning
from hearthline.operators.casting import cast_fields
from hearthline.operators.districts import add_district, district_label
from hearthline.operators.frames import literal_frame, select_present, stack
from hearthline.operators.market import county
from hearthline.operators.outliers import OUTLIER_FIELDS, Fence, fit_fences
from hearthline.operators.ranking import RECENCY_COLUMNS, latest_per_listing
from hearthline.operators.rates import add_month, add_monthly_rate
from hearthline.operators.spatial import PolygonIndex
from hearthline.runtime.concurrency import run_concurrently
from hearthline.runtime.filesystem import read_marker, write_marker
from hearthline.runtime.scratch import materialize
from hearthline.sinks.partitions import append_batch, read_or_empty
from hearthline.sinks.versions import (
    KeyedTable,
    RunningTotals,
    Store,
    get_replaced_rows,
)
from hearthline.streaming.runner import (
    append_to_table,
    upsert_aggregate,
    process_batches,
)

# A record is late if it was extracted more than this many days after its key date.
LATE_AFTER_DAYS = 60

WINDOW_DAYS = 28


def track_monthly_sales(sales: DataFrame, root: str) -> DataFrame:
    """Maintain sales metrics per month and county in ``<root>/summary``, using only the latest version of each sale.

    A correction must retract the previous version from its group, which a streaming aggregate cannot do. Each sale's
    aggregation inputs are therefore stored in ``<root>/sales``, and each batch subtracts the versions it supersedes.
    """
    fields = ["CountyOrParish", "ClosePrice", "ListPrice", "DaysOnMarket"]

    def prepare_sales(raw_sales: DataFrame) -> DataFrame:
        cleaned = cleaning.clean_rows(
            raw_sales, SOLD, ["ListingKey", *RECENCY_COLUMNS, SOLD.key_date, *fields]
        )
        return add_month(cleaned, SOLD).drop(SOLD.key_date)

    store = Store(sales.sparkSession, root)
    empty_sales = prepare_sales(literal_frame(sales.sparkSession, [], sales.schema))
    sales_table = KeyedTable(store, "sales", empty_sales.schema, ["ListingKey"])
    totals = RunningTotals(
        store,
        "summary",
        _county_month_deltas(empty_sales, 1),
        ["year_month", "CountyOrParish"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        upserts = sales_table.winners(
            latest_per_listing(materialize(prepare_sales(batch))),
            RECENCY_COLUMNS,
            ["year_month", *fields],
        )
        deltas = _county_month_deltas(upserts, 1).union(
            _county_month_deltas(get_replaced_rows(upserts), -1)
        )
        with store.load():
            run_concurrently(
                store.spark,
                lambda: sales_table.change(upserts, get_replaced_rows(upserts)),
                lambda: totals.add(deltas, batch_id),
            )

    process_batches(sales, process_batch, f"{root}/checkpoint")
    return totals.read().select(
        "year_month",
        "CountyOrParish",
        F.col("row_count").alias("sales_count"),
        _total("ClosePrice").alias("total_close_price"),
        _average("ClosePrice").alias("average_close_price"),
        _average("DaysOnMarket").alias("average_days_on_market"),
        (F.col("above_list") / F.col("row_count")).alias("pct_sold_above_list"),
    )


def _county_month_deltas(sales: DataFrame, sign: int) -> DataFrame:
    return sales.select(
        "year_month",
        county(),
        F.lit(sign).alias("row_count"),
        F.when(F.col("ClosePrice") > F.col("ListPrice"), sign)
        .otherwise(0)
        .alias("above_list"),
        *_running_total_deltas("ClosePrice", sign),
        *_running_total_deltas("DaysOnMarket", sign),
    )


def _running_total_deltas(name: str, sign: int = 1) -> list[Column]:
    """Return a column's count and sum deltas. Decimals keep retractions exact; overflowing values are summed separately."""
    decimal_value = F.col(name).try_cast("decimal(28, 12)")
    return [
        F.when(F.col(name).isNotNull(), sign).alias(f"{name}_count"),
        (decimal_value if sign > 0 else -decimal_value).alias(f"{name}_sum"),
        F.when(decimal_value.isNull(), sign * F.col(name)).alias(f"{name}_huge_sum"),
    ]


def _total(name: str) -> Column:
    return F.expr(
        f"IF({name}_count > 0, coalesce(double({name}_sum), 0) + coalesce({name}_huge_sum, 0), NULL)"
    )


def _average(name: str) -> Column:
    return F.try_divide(_total(name), f"{name}_count")


def track_district_sales(
    sales: DataFrame, unified: PolygonIndex, monthly: DataFrame, root: str
) -> DataFrame:
    """Maintain and return school district metrics in ``<root>/windows``, over four-week windows starting every Monday.

    Cleaned sales are enriched with their district and rate and appended to ``<root>/enriched``. The spatial join runs per
    batch so that, when the index is too large to broadcast, skewed cells can be counted and split across tasks.
    """
    spark = sales.sparkSession

    def enrich(cleaned: DataFrame) -> DataFrame:
        return add_monthly_rate(add_district(cleaned, unified), monthly, SOLD)

    def compute_window_deltas(enriched: DataFrame) -> DataFrame:
        # Windows are aligned to 1970-01-01, a Thursday, so a four-day offset makes them start on Mondays.
        window_start = F.window("CloseDate", f"{WINDOW_DAYS} days", "7 days", "4 days")[
            "start"
        ].alias("window_start")
        deltas = (
            F.lit(1).alias("row_count"),
            *_running_total_deltas("ClosePrice"),
            *_running_total_deltas(RATE),
        )
        return enriched.select(district_label(), window_start, *deltas)

    read_schema = (
        f"CloseDate TIMESTAMP_NTZ, ClosePrice DOUBLE, {DISTRICT} STRING, {RATE} DOUBLE"
    )
    store = Store(spark, root)
    empty_deltas = compute_window_deltas(literal_frame(spark, [], read_schema))
    totals = RunningTotals(store, "windows", empty_deltas, [DISTRICT, "window_start"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(enrich(batch), f"{root}/enriched", batch_id)
        enriched = read_or_empty(
            spark, f"{root}/enriched/batch_id={batch_id}", read_schema
        )
        with store.load():
            totals.add(compute_window_deltas(enriched), batch_id)

    # Filters on a micro-batch are not pushed down to the scan, so clean the stream itself.
    process_batches(_clean_sales(sales), process_batch, f"{root}/checkpoint")
    return totals.read().select(
        DISTRICT,
        "window_start",
        (F.col("window_start") + days(WINDOW_DAYS)).alias("window_end"),
        "row_count",
        _average("ClosePrice").alias("average_close_price"),
        _average(RATE).alias("average_mortgage_rate"),
    )


def _clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Clean sales, keeping all fields. Fields not used by a removal rule are parsed only after filtering.

    Parsing every field of such a wide row in one step would also generate a method too large for the JVM to compile.
    """
    rule_columns = cleaning.rule_inputs(cleaning.removal_rules(SOLD))
    dates, numbers = (
        [name for name in fields if name in rule_columns]
        for fields in (DATE_FIELDS, NUMBER_FIELDS)
    )
    return cleaning.clean_rows(cast_fields(raw_sales, dates, numbers), SOLD)


def monitor_quality(streams: Mapping[Dataset, DataFrame], root: str) -> DataFrame:
    """Maintain data quality counts per dataset and extraction day in ``<root>/daily_quality``.

    Counts residential rows that are unusable, lack valid coordinates, have out-of-order dates or arrived late.
    """
    flags = stack(
        _compute_quality_flags(records, dataset) for dataset, records in streams.items()
    )
    keys = ["dataset", "extract_day"]
    counts = [
        F.count_if(name).alias(name) for name in flags.columns if name not in keys
    ]
    daily_counts = flags.groupBy(*keys).agg(F.count("*").alias("row_count"), *counts)
    return upsert_aggregate(daily_counts, keys, root, "daily_quality")


def _compute_quality_flags(records: DataFrame, dataset: Dataset) -> DataFrame:
    rule_columns = cleaning.rule_inputs(
        [*cleaning.removal_rules(dataset), *cleaning.DATE_ORDER_RULES]
    )
    typed = cast_fields(
        select_present(
            records, ["extracted_at", "PropertyType", *COORDINATES, *rule_columns]
        )
    )
    issue_flags = {
        "unusable_rows": cleaning.is_unusable(typed, dataset),
        "no_point_rows": ~is_valid_point(),
        "date_issue_rows": F.expr(
            cleaning.any_violation_sql(cleaning.DATE_ORDER_RULES, typed.columns)
        ),
        "late_rows": null_as_false(
            F.col("extracted_at") > F.col(dataset.key_date) + days(LATE_AFTER_DAYS)
        ),
    }
    return typed.withColumn(
        "residential_rows", null_as_false(cleaning.is_residential())
    ).select(
        F.lit(dataset.name).alias("dataset"),
        F.to_date("extracted_at").alias("extract_day"),
        "residential_rows",
        *(
            (F.col("residential_rows") & flag).alias(name)
            for name, flag in issue_flags.items()
        ),
    )


def alert_on_outliers(sales: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """Append one row to ``<root>/alerts`` per incoming sale and field outside its outlier fence, and return the table.

    The fences are fitted on the raw `history` during the first run and persisted for reuse by later runs.
    """
    fences = _load_or_fit_fences(history, f"{root}/fences.json")
    checks = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("value"),
            F.lit(fence.lower).cast("double").alias("lower_bound"),
            F.lit(fence.upper).cast("double").alias("upper_bound"),
        )
        for field, fence in fences.items()
    ]
    side = F.when(F.col("value") < F.col("lower_bound"), "low").when(
        F.col("value") > F.col("upper_bound"), "high"
    )
    alerts = (
        cleaning.clean_rows(sales, SOLD, ["record_id", *fences])
        .select("record_id", F.inline(F.array(*checks)))
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
    )
    return append_to_table(alerts, f"{root}/alerts")


def _load_or_fit_fences(history: DataFrame, path: str) -> dict[str, Fence]:
    if saved := read_marker(history.sparkSession, path):
        return {field: Fence(**values) for field, values in saved.items()}
    fences = fit_fences(materialize(cleaning.clean_rows(history, SOLD, OUTLIER_FIELDS)))
    write_marker(
        history.sparkSession,
        path,
        {field: asdict(fence) for field, fence in fences.items()},
    )
    return fences

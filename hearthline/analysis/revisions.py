"""Revisions to previously published monthly metrics caused by late-arriving and corrected sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.dates import month_key
from hearthline.operators.frames import literal_frame
from hearthline.operators.market import county
from hearthline.operators.quantiles import median, summarize
from hearthline.operators.ranking import RECENCY_COLUMNS
from hearthline.runtime.scratch import materialize

INPUT_FIELDS = (
    "ListingKey",
    "CountyOrParish",
    "CloseDate",
    "ClosePrice",
    *RECENCY_COLUMNS,
)

_GROUP_KEYS = ("CountyOrParish", "year_month")


def build_revision_history(sales: DataFrame) -> DataFrame:
    """Compute each county's monthly sales count and median price as of the end of every extraction month.

    `sales` are cleaned rows with `INPUT_FIELDS`; rows with a null key are dropped. A newer version of a sale retracts the
    older one from its county and month. A group has a row for every ``as_of_month`` from its first sale onwards, even if
    its count drops to zero. The two revision columns are deltas from the group's previous row, and null in its first.

    To avoid duplicating every sale per month, versions are converted to signed count deltas per price, and only those
    counts are carried forward. Each window partition and the broadcast calendar hold at most one row per calendar month.
    """
    versions = materialize(_get_latest_version_per_month(sales))
    months = sorted(
        row.as_of_month for row in versions.select("as_of_month").distinct().collect()
    )
    calendar = F.broadcast(
        literal_frame(
            sales.sparkSession, enumerate(months), "step INT, as_of_month STRING"
        )
    )

    intervals = materialize(
        _build_price_intervals(versions.join(calendar, "as_of_month"), len(months))
    )
    snapshots = intervals.withColumn("step", F.explode(F.sequence("step", "last_step")))
    measures = {
        "sales_count": F.sum("sales"),
        "median_close_price": median("ClosePrice"),
    }
    summary = summarize(snapshots, [*_GROUP_KEYS, "step"], measures, weight="sales")

    group_window = Window.partitionBy(*_GROUP_KEYS).orderBy("step")
    revision_sources = {
        "count_revision": "sales_count",
        "median_revision": "median_close_price",
    }
    revisions = [
        (F.col(column) - F.lag(column).over(group_window)).alias(name)
        for name, column in revision_sources.items()
    ]
    return summary.join(calendar, "step").select(
        *_GROUP_KEYS, "as_of_month", *measures, *revisions
    )


def _get_latest_version_per_month(sales: DataFrame) -> DataFrame:
    sale = F.struct(county(), month_key("CloseDate").alias("year_month"), "ClosePrice")
    return (
        sales.filter(F.col("ListingKey").isNotNull())
        .groupBy("ListingKey", month_key("extracted_at").alias("as_of_month"))
        .agg(F.max_by(sale, F.struct(*RECENCY_COLUMNS)).alias("sale"))
        .select("ListingKey", "as_of_month", "sale.*")
    )


def _build_price_intervals(versions: DataFrame, num_steps: int) -> DataFrame:
    """Count ``sales`` per group and price, valid from ``step`` to ``last_step``. Intervals with no sales have a null price."""
    replaced_at = F.lead("step").over(Window.partitionBy("ListingKey").orderBy("step"))
    deltas = (
        versions.withColumn("replaced_at", replaced_at)
        .selectExpr(
            *_GROUP_KEYS,
            "ClosePrice",
            "stack(2, step, 1, replaced_at, -1) AS (step, change)"
        )
        .filter(F.col("step").isNotNull())
        .groupBy(*_GROUP_KEYS, "ClosePrice", "step")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
    price_window = Window.partitionBy(*_GROUP_KEYS, "ClosePrice").orderBy("step")
    intervals = deltas.withColumns(
        {
            "sales": F.sum("change").over(price_window),
            "last_step": F.lead("step", 1, num_steps).over(price_window) - 1,
        }
    )
    return intervals.withColumn(
        "ClosePrice", F.when(F.col("sales") > 0, F.col("ClosePrice"))
    ).drop("change")

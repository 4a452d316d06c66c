"""Housing inventory and time-to-contract metrics. The input is typed rows, one per listing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.arithmetic import ratio
from hearthline.functions.dates import month_number
from hearthline.months import STUDY_MONTHS, MonthRange
from hearthline.operators.frames import stack
from hearthline.operators.market import county, county_calendar
from hearthline.runtime.scratch import checkpoint

# The statuses of a listing with an accepted offer.
UNDER_CONTRACT_STATUSES = ("Pending", "ActiveUnderContract", "Closed")
CURVE_DAYS = (7, 14, 30, 60, 90)

# Longer than the span of all four-digit years. Capping a listing's duration at this value leaves active listing
# counts unchanged and prevents its end timestamp from overflowing.
_OPEN_ENDED_DURATION_DAYS = 3_700_000


def summarise_supply_and_sales(
    listings: DataFrame, sales: DataFrame, months: MonthRange = STUDY_MONTHS
) -> DataFrame:
    """Compute new listings, month-end active listings, closed sales and their ratios per county and month.

    A listing enters the inventory in the month it is listed and exits in the month its days on market end, so
    the inventory is a running sum of two events per listing.
    """
    duration = F.least("DaysOnMarket", F.lit(_OPEN_ENDED_DURATION_DAYS)) * F.expr(
        "INTERVAL 1 DAY"
    )
    start_month = month_number("ListingContractDate")
    end_month = month_number(F.col("ListingContractDate") + duration)
    has_duration = F.col("DaysOnMarket").isNotNull().cast("int")
    listing_events = F.array(
        F.struct(
            start_month.alias("month"),
            F.lit(1).alias("new_listings"),
            has_duration.alias("inventory_change"),
        ),
        F.struct(
            end_month.alias("month"),
            F.lit(0).alias("new_listings"),
            (-has_duration).alias("inventory_change"),
        ),
    )
    events = stack(
        [
            listings.select(county(), F.inline(listing_events)),
            sales.select(
                county(),
                month_number("CloseDate").alias("month"),
                F.lit(1).alias("closed_sales"),
            ),
        ]
    )
    count_columns = ["new_listings", "inventory_change", "closed_sales"]
    keys = ["CountyOrParish", "month"]
    monthly_counts = checkpoint(
        events.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_columns))
    )

    cumulative_window = Window.partitionBy("CountyOrParish").orderBy("month")
    return (
        county_calendar(monthly_counts, months)
        .join(monthly_counts, keys, "full")
        .fillna(0, count_columns)
        .withColumn(
            "active_listings", F.sum("inventory_change").over(cumulative_window)
        )
        .filter(F.col("year_month").isNotNull())
        .select(
            "CountyOrParish",
            "year_month",
            "new_listings",
            "active_listings",
            "closed_sales",
            ratio(F.col("active_listings"), F.col("closed_sales")).alias(
                "months_of_supply"
            ),
            ratio(F.col("closed_sales"), F.col("new_listings")).alias(
                "sales_to_new_ratio"
            ),
        )
    )


def compute_time_to_contract_curve(
    listings: DataFrame, horizon_days: Sequence[int] = CURVE_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of listings not yet under contract, per county and horizon.

    A listing that is not under contract is right-censored at its days on market.
    """
    # Cap durations: beyond the last horizon, it only matters that the listing was still at risk.
    duration = F.least("DaysOnMarket", F.lit(max(horizon_days) + 1))
    event_counts = checkpoint(
        listings.filter(F.col("DaysOnMarket").isNotNull())
        .groupBy(county(), F.ceil(duration).alias("day"), duration.alias("time"))
        .agg(
            F.count("*").alias("ended"),
            F.count_if(F.col("MlsStatus").isin(*UNDER_CONTRACT_STATUSES)).alias(
                "contracts"
            ),
        )
    )

    # Count the risk set in two steps (later days, then within the day) so no window partition holds all of a county's durations.
    daily_window = Window.partitionBy("CountyOrParish").orderBy(F.desc("day"))
    later_day_counts = (
        event_counts.groupBy("CountyOrParish", "day")
        .agg(F.sum("ended").alias("ended"))
        .select(
            "CountyOrParish",
            "day",
            (F.sum("ended").over(daily_window) - F.col("ended")).alias("ended_later"),
        )
    )
    intraday_window = Window.partitionBy("CountyOrParish", "day").orderBy(
        F.desc("time")
    )
    at_risk = F.col("ended_later") + F.sum("ended").over(intraday_window)

    is_within_horizon = F.col("time") <= F.col("after_days")
    return (
        event_counts.join(later_day_counts, ["CountyOrParish", "day"])
        .withColumn("still_waiting", 1 - F.col("contracts") / at_risk)
        .withColumn("after_days", F.explode(F.lit(list(horizon_days))))
        .groupBy("CountyOrParish", "after_days")
        .agg(
            F.sum("ended").alias("listing_count"),
            F.sum(F.when(is_within_horizon, F.col("contracts")).otherwise(0)).alias(
                "contracts"
            ),
            F.product(
                F.when(is_within_horizon, F.col("still_waiting")).otherwise(1.0)
            ).alias("share_without_contract"),
        )
    )

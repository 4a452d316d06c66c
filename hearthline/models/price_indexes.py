"""Price trends adjusted for changes in the mix of homes sold. The input is typed, filtered sales."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hearthline.analysis.identity import home_address_key
from hearthline.datasets import RATE, SOLD
from hearthline.functions.dates import month_number
from hearthline.models.least_squares import fit_per_group
from hearthline.months import STUDY_MONTHS, MonthRange
from hearthline.operators.frames import literal_frame
from hearthline.operators.rates import add_monthly_rate

MIN_SALES_FOR_FIT = 30


def _filter_sales_in_months(sales: DataFrame, months: MonthRange) -> DataFrame:
    df = sales.withColumn("month", month_number("CloseDate"))
    return df.filter(
        F.col("month").between(months.numbers[0], months.numbers[-1])
        & F.col("ClosePrice").isNotNull()
    )


def fit_county_price_regressions(
    sales: DataFrame, monthly: DataFrame, months: MonthRange = STUDY_MONTHS
) -> DataFrame:
    """Regress log price on log area, room counts, rate and month for each county with enough complete sales."""
    complete_df = add_monthly_rate(
        _filter_sales_in_months(sales, months), monthly, SOLD
    ).dropna(
        subset=[
            "CountyOrParish",
            "LivingArea",
            "BedroomsTotal",
            "BathroomsTotalInteger",
            RATE,
        ]
    )
    predictors = {
        "area_coef": F.log("LivingArea"),
        "bedrooms_coef": F.col("BedroomsTotal"),
        "bathrooms_coef": F.col("BathroomsTotalInteger"),
        "rate_coef": F.col(RATE),
        "month_coef": F.col("month") - months.numbers[0],
    }
    coefficients_df = fit_per_group(
        complete_df, ["CountyOrParish"], F.log("ClosePrice"), predictors
    )
    return coefficients_df.filter(F.col("row_count") >= MIN_SALES_FOR_FIT)


def compute_repeat_sales_index(
    sales: DataFrame, months: MonthRange = STUDY_MONTHS
) -> DataFrame:
    """Compute a quarterly repeat-sales index (Bailey, Muth and Nourse, 1963), with the first quarter set to 100.

    The index is null for quarters that are not connected to the first by a chain of resales.
    """
    quarters = range(months.numbers[0] // 3, months.numbers[-1] // 3 + 1)
    # Safe to collect: there is at most one row per pair of quarters.
    resales = _aggregate_resales_by_quarter_pair(
        _filter_sales_in_months(sales, months)
    ).collect()
    log_levels = _fit_log_price_levels(resales, quarters[0])
    pair_counts = Counter()
    for resale in resales:
        pair_counts.update({resale.bought: resale.pairs, resale.sold: resale.pairs})
    index = {
        quarter: float(100 * np.exp(log_level))
        for quarter, log_level in log_levels.items()
    }
    rows = [
        (f"{quarter // 4}Q{quarter % 4 + 1}", pair_counts[quarter], index.get(quarter))
        for quarter in quarters
    ]
    return literal_frame(
        sales.sparkSession,
        rows,
        "close_quarter STRING, pair_count BIGINT, price_index DOUBLE",
    )


def _aggregate_resales_by_quarter_pair(sales: DataFrame) -> DataFrame:
    """Count resales and sum their log price changes for each pair of ``bought`` and ``sold`` quarters.

    Consecutive sales in different quarters always pair the last sale of one quarter with the first of a later one.
    Keeping only those limits each home to one row per quarter, however often its address occurs.
    """
    sort_key = F.struct("CloseDate", "record_id")
    log_price = F.log("ClosePrice")
    quarterly_df = (
        sales.withColumn("home", home_address_key())
        .filter(F.col("home").isNotNull())
        .groupBy("home", F.floor(F.col("month") / 3).alias("sold"))
        .agg(
            F.min_by(log_price, sort_key).alias("first"),
            F.max_by(log_price, sort_key).alias("last"),
        )
    )
    home_window = Window.partitionBy("home").orderBy("sold")
    return (
        quarterly_df.select(
            F.lag("sold").over(home_window).alias("bought"),
            "sold",
            (F.col("first") - F.lag("last").over(home_window)).alias("gain"),
        )
        .filter(F.col("bought").isNotNull())
        .groupBy("bought", "sold")
        .agg(F.count("*").alias("pairs"), F.sum("gain").alias("gain"))
    )


def _fit_log_price_levels(
    resales: Sequence[Row], base_quarter: int
) -> dict[int, float]:
    """Fit log price levels by least squares for the quarters connected to `base_quarter`, whose level is 0."""
    connected = {base_quarter}
    while frontier := [
        row for row in resales if (row.bought in connected) != (row.sold in connected)
    ]:
        connected.update(
            quarter for row in frontier for quarter in (row.bought, row.sold)
        )
    quarters_to_fit = sorted(connected - {base_quarter})
    if not quarters_to_fit:
        return {base_quarter: 0.0}

    connected_resales = [row for row in resales if row.sold in connected]
    weights = np.sqrt([row.pairs for row in connected_resales])
    design = np.array(
        [
            [(q == row.sold) - (q == row.bought) for q in quarters_to_fit]
            for row in connected_resales
        ]
    )
    mean_log_returns = np.array([row.gain / row.pairs for row in connected_resales])
    log_levels = np.linalg.lstsq(
        design * weights[:, None], mean_log_returns * weights, rcond=None
    )[0]
    return {base_quarter: 0.0, **dict(zip(quarters_to_fit, log_levels, strict=True))}

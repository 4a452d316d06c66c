"""Price and days-on-market trends by period, price band and location. The input is typed, filtered sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.datasets import MISSING
from hearthline.functions.arithmetic import fraction_where, ratio
from hearthline.functions.dates import month_key, month_number
from hearthline.months import STUDY_MONTHS, MonthRange
from hearthline.operators.cleaning import IN_CALIFORNIA
from hearthline.operators.features import with_features
from hearthline.operators.market import county, county_calendar
from hearthline.operators.quantiles import median, summarize
from hearthline.operators.rates import add_rate_as_of

# Mortgage payment assumptions: 20% down, repaid monthly over 30 years.
LOAN_TO_VALUE_RATIO = 0.8
LOAN_MONTHS = 360

HEAT_GRID_CELLS_PER_DEGREE = (4, 16, 64)


def _share_within(*keys: str) -> Column:
    return F.col("row_count") / F.sum("row_count").over(Window.partitionBy(*keys))


def county_price_trends(
    sales: DataFrame, months: MonthRange = STUDY_MONTHS
) -> DataFrame:
    """Compute sales counts, median price, MoM and YoY ratios and a rolling median per county and month, even without sales."""
    sales_in_range = sales.select(
        county(), "ListingKey", "ClosePrice", month_number("CloseDate").alias("closed")
    ).filter(F.col("closed").between(months.numbers[0], months.numbers[-1]))
    # Explode each sale into its close month and the next two, whose rolling three-month medians include it.
    is_close_month = F.col("month") == F.col("closed")
    exploded = sales_in_range.withColumn(
        "month", F.explode(F.sequence("closed", F.col("closed") + 2))
    )
    summary = summarize(
        exploded.withColumn("own_price", F.when(is_close_month, F.col("ClosePrice"))),
        ["CountyOrParish", "month"],
        {
            "sales_count": F.count(F.when(is_close_month, F.col("ListingKey"))),
            "median_close_price": median("own_price"),
            "median_close_price_3m": median("ClosePrice"),
        },
    )

    county_window = Window.partitionBy("CountyOrParish").orderBy("month")
    ytd_window = Window.partitionBy(
        "CountyOrParish", F.floor(F.col("month") / 12)
    ).orderBy("month")
    price = F.col("median_close_price")
    return (
        county_calendar(sales_in_range, months)
        .join(summary, ["CountyOrParish", "month"], "left")
        .fillna({"sales_count": 0})
        .select(
            "CountyOrParish",
            "year_month",
            "sales_count",
            price,
            ratio(price, F.lag(price, 1).over(county_window)).alias("price_ratio_1m"),
            ratio(price, F.lag(price, 12).over(county_window)).alias("price_ratio_12m"),
            "median_close_price_3m",
            F.sum("sales_count").over(ytd_window).alias("sales_year_to_date"),
        )
    )


def summarise_speed_by_price_band(sales: DataFrame) -> DataFrame:
    """Compute each days-on-market band's share of sales and close-to-list metrics per quarter and price band."""
    price_band_keys = ["analysis_year", "analysis_quarter", "close_price_band"]
    keys = [*price_band_keys, "days_on_market_band"]
    banded = with_features(
        sales.withColumn("analysis_date", F.col("CloseDate")),
        *keys,
        "close_to_list_ratio"
    )
    close_to_list_measures = {
        "pct_sold_above_list": fraction_where(F.col("ClosePrice") > F.col("ListPrice")),
        "median_close_to_list_ratio": median("close_to_list_ratio"),
    }
    summary = summarize(
        banded.fillna(MISSING, keys[2:]),
        keys,
        {"row_count": F.count("*"), **close_to_list_measures},
    )
    share = _share_within(*price_band_keys).alias("share_of_price_band")
    return summary.select(*keys, "row_count", share, *close_to_list_measures)


def price_cut_outcomes(sales: DataFrame) -> DataFrame:
    """Summarise sale outcomes per county and list price change: raised, unchanged, cut by under 5% or cut by 5% or more."""
    list_price = F.col("ListPrice")
    original_price = F.col("OriginalListPrice")
    price_change = (
        F.when(list_price > original_price, "raised")
        .when(list_price == original_price, "unchanged")
        .when(20 * list_price <= 19 * original_price, "deep_cut")
        .otherwise("small_cut")
    )
    changes = sales.filter((list_price > 0) & (original_price > 0)).select(
        county(),
        price_change.alias("price_change"),
        "DaysOnMarket",
        (list_price - original_price).alias("list_change"),
        ratio(F.col("ClosePrice"), original_price).alias("close_to_original"),
    )
    keys = ["CountyOrParish", "price_change"]
    medians = {
        "median_list_change": median("list_change"),
        "median_days_on_market": median("DaysOnMarket"),
        "median_close_to_original_ratio": median("close_to_original"),
    }
    summary = summarize(changes, keys, {"row_count": F.count("*"), **medians})
    return summary.select(
        *keys,
        "row_count",
        _share_within("CountyOrParish").alias("share_of_county"),
        *medians
    )


def mortgage_payment_trend(sales: DataFrame, rate_observations: DataFrame) -> DataFrame:
    """Compute the median monthly mortgage payment per county and contract month, using the rate as of the contract date."""
    contracts = sales.select(county(), "ClosePrice", "PurchaseContractDate").dropna()
    with_rates = add_rate_as_of(
        contracts, rate_observations, "PurchaseContractDate", "rate"
    )
    rate = F.when(F.col("rate") > 0, F.col("rate"))
    monthly_rate = rate / 1200
    payment = F.try_divide(
        LOAN_TO_VALUE_RATIO * F.col("ClosePrice") * monthly_rate,
        1 - F.pow(1 + monthly_rate, -LOAN_MONTHS),
    )
    return summarize(
        with_rates.withColumns(
            {
                "contract_month": month_key("PurchaseContractDate"),
                "rate": rate,
                "payment": payment,
            }
        ),
        ["CountyOrParish", "contract_month"],
        {
            "row_count": F.count("*"),
            "matched_rows": F.count("rate"),
            "average_rate": F.avg("rate"),
            "median_payment": median("payment"),
        },
    )


def price_heat_grid(
    sales: DataFrame, resolutions: Sequence[int] = HEAT_GRID_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the count, median prices and median days on market of California sales per grid cell at each resolution."""
    cells_per_degree = F.col("cells_per_degree")
    cells = (
        with_features(sales.filter(IN_CALIFORNIA), "close_price_per_sqft")
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .withColumn(
            "cell_x", F.floor(F.col("Longitude") * cells_per_degree).cast("int")
        )
        .withColumn("cell_y", F.floor(F.col("Latitude") * cells_per_degree).cast("int"))
    )
    return summarize(
        cells,
        ["cells_per_degree", "cell_x", "cell_y"],
        {
            "row_count": F.count("*"),
            "median_close_price": median("ClosePrice"),
            "median_price_per_sqft": median("close_price_per_sqft"),
            "median_days_on_market": median("DaysOnMarket"),
        },
    )

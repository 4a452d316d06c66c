"""DuckDB SQL for the results of `hearthline.queries.profiles`."""

from hearthline.queries.landed_sql import (
    CORE_FIELDS,
    FIELD_COUNTS,
    MEASURES,
    RECORDS,
    each,
)

_MARKET_FIELDS = (
    CORE_FIELDS
    + """LotSizeArea LotSizeSquareFeet MLSAreaMajor AssociationFee AssociationFeeFrequency
    GarageSpaces ParkingTotal FireplaceYN Stories Levels NewConstructionYN HighSchoolDistrict ElementarySchool
    MiddleOrJuniorSchool HighSchool PoolPrivateYN ViewYN WaterfrontYN""".split()
)

_NUMBERS = f"""{RECORDS},
numbers AS (
    UNPIVOT (SELECT dataset, {each("#", MEASURES)} FROM homes) ON {each("#", MEASURES)} INTO NAME field VALUE x
),
spread AS (
    SELECT *, quantile_cont(x, 0.25) OVER same AS q1, quantile_cont(x, 0.75) OVER same AS q3
    FROM numbers WINDOW same AS (PARTITION BY dataset, field)
)"""

_SALES = f"{RECORDS}, sales AS (SELECT * FROM homes WHERE dataset = 'sold')"

HEADLINE_FIGURES = f"""
WITH {RECORDS}, {FIELD_COUNTS},
widths AS (
    SELECT dataset, count(*)::INT AS column_count,
        (count(*) FILTER (10 * filled < home_rows))::INT AS high_missing_columns
    FROM field_counts GROUP BY dataset
)
SELECT dataset, count(record_id) AS raw_rows, count(*) FILTER (is_home) AS residential_rows,
    100 * residential_rows / nullif(raw_rows, 0) AS residential_share_pct, column_count, high_missing_columns,
    median(ClosePrice) FILTER (is_home) AS median_close_price, avg(ClosePrice) FILTER (is_home) AS average_close_price,
    median(DaysOnMarket) FILTER (is_home) AS median_days_on_market,
    avg(DaysOnMarket) FILTER (is_home) AS average_days_on_market
FROM widths LEFT JOIN typed USING (dataset) GROUP BY dataset, column_count, high_missing_columns"""

NULL_PROFILE = f"""
WITH {RECORDS}, {FIELD_COUNTS}
SELECT dataset, column_name, home_rows - filled AS missing_count,
    100 * missing_count / nullif(home_rows, 0) AS missing_pct, 10 * filled < home_rows AS high_missing,
    CASE WHEN column_name IN {tuple(_MARKET_FIELDS)} THEN 'market_analysis'
        ELSE 'metadata_or_support' END AS field_group,
    'string' AS dtype
FROM field_counts"""

HIGH_MISSING_COLUMNS = (
    f"SELECT * EXCLUDE (high_missing, dtype) FROM ({NULL_PROFILE}) WHERE high_missing"
)

NUMERIC_PROFILE = f"""
WITH {_NUMBERS}, {FIELD_COUNTS}
SELECT dataset, field, count(*) AS non_null_count, any_value(missing) AS missing_count,
    min(x) AS min, max(x) AS max, avg(x) AS mean, median(x) AS median,
    {each("quantile_cont(x, 0.#) AS p#", ["01", "05", "25", "50", "75", "95", "99"])}
FROM numbers
JOIN (SELECT dataset, column_name AS field, home_rows - filled AS missing FROM field_counts) USING (dataset, field)
GROUP BY ALL"""

EXTREME_OUTLIERS = f"""
WITH {_NUMBERS}
SELECT dataset, field, count(*) AS non_null_count, q1, q3, q3 - q1 AS iqr,
    q1 - 3 * iqr AS extreme_lower_bound, q3 + 3 * iqr AS extreme_upper_bound,
    count(*) FILTER (x < q1 - 3 * (q3 - q1)) AS low_extreme_outlier_count,
    count(*) FILTER (x > q3 + 3 * (q3 - q1)) AS high_extreme_outlier_count,
    low_extreme_outlier_count + high_extreme_outlier_count AS total_extreme_outlier_count,
    100 * total_extreme_outlier_count / count(*) AS extreme_outlier_pct, min(x) AS min_value, max(x) AS max_value
FROM spread GROUP BY dataset, field, q1, q3"""

BOX_PLOTS = f"""
WITH {_NUMBERS},
whiskers AS (
    SELECT *, least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) OVER same) AS whisker_low,
        greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) OVER same) AS whisker_high
    FROM spread WINDOW same AS (PARTITION BY dataset, field)
)
SELECT dataset, field, count(*) AS value_count, q1, median(x) AS median, q3, whisker_low, whisker_high,
    count(*) FILTER (x < whisker_low) AS low_points, count(*) FILTER (x > whisker_high) AS high_points
FROM whiskers GROUP BY ALL"""

HISTOGRAMS = f"""
WITH {_NUMBERS},
ranges AS (
    SELECT dataset, field, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS padding,
        min(x) - padding AS low, max(x) + padding AS high
    FROM numbers GROUP BY dataset, field
),
binned AS (
    SELECT dataset, field, least(50, floor(50 * (x - low) / (high - low)) + 1) AS bin_no, x
    FROM numbers JOIN ranges USING (dataset, field)
)
SELECT dataset, field, bin_no, low + (high - low) * (bin_no - 1) / 50 AS bin_start,
    low + (high - low) * bin_no / 50 AS bin_end, count(x) AS row_count
FROM (SELECT *, unnest(range(1, 51))::INT AS bin_no FROM ranges) LEFT JOIN binned USING (dataset, field, bin_no)
GROUP BY ALL"""

DATE_CONSISTENCY = f"""
WITH {_SALES}
UNPIVOT (
    SELECT count(*) FILTER (ListingContractDate > CloseDate) AS listing_after_close_count,
        count(*) FILTER (PurchaseContractDate > CloseDate) AS purchase_after_close_count,
        count(*) FILTER (PurchaseContractDate < ListingContractDate) AS purchase_before_listing_count,
        count(*) FILTER (
            ListingContractDate > CloseDate OR PurchaseContractDate NOT BETWEEN ListingContractDate AND CloseDate
        ) AS rows_with_any_date_issue
    FROM sales
) ON COLUMNS(*) INTO NAME metric VALUE value"""

SALE_TO_LIST = f"""
WITH {_SALES}
SELECT count(*) AS valid_price_comparison_rows,
    count(*) FILTER (ClosePrice > ListPrice) AS sold_above_list_count,
    100 * sold_above_list_count / nullif(count(*), 0) AS sold_above_list_pct,
    count(*) FILTER (ClosePrice < ListPrice) AS sold_below_list_count,
    100 * sold_below_list_count / nullif(count(*), 0) AS sold_below_list_pct,
    count(*) FILTER (ClosePrice = ListPrice) AS sold_at_list_count,
    100 * sold_at_list_count / nullif(count(*), 0) AS sold_at_list_pct
FROM sales WHERE ClosePrice IS NOT NULL AND ListPrice > 0"""

DAYS_ON_MARKET = f"""
WITH {_SALES}
SELECT unnest(['valid_days_on_market_rows', 'min', 'p25', 'median', 'mean', 'p75', 'p95', 'p99', 'max']) AS metric,
    unnest([
        count(x), min(x), quantile_cont(x, 0.25), median(x), avg(x),
        quantile_cont(x, 0.75), quantile_cont(x, 0.95), quantile_cont(x, 0.99), max(x)
    ]) AS value
FROM (SELECT DaysOnMarket AS x FROM sales)"""

COUNTY_PRICES = f"""
WITH {_SALES}
SELECT CountyOrParish, count(*) AS sold_count, median(ClosePrice) AS median_close_price,
    avg(ClosePrice) AS average_close_price
FROM sales WHERE CountyOrParish IS NOT NULL AND ClosePrice IS NOT NULL GROUP BY ALL"""

TOP_COUNTIES_BY_PRICE = f"""
SELECT (row_number() OVER (ORDER BY median_close_price DESC, CountyOrParish))::INT AS price_rank, *
FROM ({COUNTY_PRICES}) WHERE sold_count >= 100 QUALIFY price_rank <= 10"""

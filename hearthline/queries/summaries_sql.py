"""DuckDB SQL for the results of `hearthline.queries.summaries`."""

from hearthline.queries.landed_sql import (
    RATES,
    RECORDS,
    each,
    market_summary_sql,
    spatial_join_sql,
    rounded_percent_sql,
)


def _days_between_sql(start: str, end: str) -> str:
    return f"({end}::DATE - {start}::DATE - ({end}::TIME < {start}::TIME)::INT)::INT"


DERIVED_FEATURES = f"""
WITH {RECORDS}
SELECT dataset, record_id, key_date AS analysis_date, year(key_date)::INT AS analysis_year,
    month(key_date)::INT AS analysis_month, quarter(key_date)::INT AS analysis_quarter, year_month,
    ClosePrice / LivingArea AS close_price_per_sqft, ListPrice / LivingArea AS list_price_per_sqft,
    CASE WHEN ListPrice > 0 THEN ClosePrice / ListPrice END AS close_to_list_ratio,
    ClosePrice - ListPrice AS close_minus_list_price,
    coalesce(ClosePrice > ListPrice, false) AS sold_above_list_flag,
    coalesce(ClosePrice < ListPrice, false) AS sold_below_list_flag,
    coalesce(ClosePrice = ListPrice, false) AS sold_at_list_flag,
    CASE WHEN OriginalListPrice > 0 THEN ListPrice / OriginalListPrice END AS list_to_original_list_ratio,
    ListPrice - OriginalListPrice AS list_minus_original_list_price,
    {_days_between_sql("ListingContractDate", "PurchaseContractDate")} AS listing_to_contract_days,
    {_days_between_sql("PurchaseContractDate", "CloseDate")} AS contract_to_close_days,
    {_days_between_sql("ListingContractDate", "CloseDate")} AS listing_to_close_days,
    CASE WHEN ClosePrice < 0 THEN NULL WHEN ClosePrice < 500000 THEN 'Under $500K'
        WHEN ClosePrice < 750000 THEN '$500K-$750K' WHEN ClosePrice < 1000000 THEN '$750K-$1M'
        WHEN ClosePrice < 1500000 THEN '$1M-$1.5M' WHEN ClosePrice < 2000000 THEN '$1.5M-$2M'
        WHEN ClosePrice >= 2000000 THEN '$2M+' END AS close_price_band,
    CASE WHEN DaysOnMarket < 8 THEN '0-7' WHEN DaysOnMarket < 15 THEN '8-14' WHEN DaysOnMarket < 31 THEN '15-30'
        WHEN DaysOnMarket < 61 THEN '31-60' WHEN DaysOnMarket < 91 THEN '61-90'
        WHEN DaysOnMarket >= 91 THEN '91+' END AS days_on_market_band
FROM filtered"""

_KEY_FEATURES = """close_price_per_sqft list_price_per_sqft close_to_list_ratio close_minus_list_price
    listing_to_contract_days contract_to_close_days listing_to_close_days analysis_year analysis_month year_month
    close_price_band days_on_market_band""".split()

FEATURE_COMPLETENESS = f"""
SELECT dataset, feature, filled AS non_missing_count, total - filled AS missing_count,
    {rounded_percent_sql("filled", "total")} AS non_missing_percent
FROM (
    SELECT dataset, count(record_id) AS total, unnest({_KEY_FEATURES}) AS feature,
        unnest([{each("count(#)", _KEY_FEATURES)}]) AS filled
    FROM (SELECT unnest(['sold', 'listings']) AS dataset) LEFT JOIN ({DERIVED_FEATURES}) USING (dataset)
    GROUP BY dataset
)"""

SOLD_MARKET_SUMMARIES = (
    f"WITH {RECORDS}, {RATES}, {spatial_join_sql()}, {market_summary_sql('sold')}"
)

LISTING_MARKET_SUMMARIES = (
    f"WITH {RECORDS}, {RATES}, {spatial_join_sql()}, {market_summary_sql('listings')}"
)

MONTHLY_PREVIEW = f"""
SELECT * EXCLUDE (CountyOrParish, City, UnifiedSchoolDistrict) FROM ({SOLD_MARKET_SUMMARIES})
WHERE summary_level = 'monthly' ORDER BY year_month LIMIT 12"""

"""DuckDB SQL for the results of `hearthline.queries.market`."""

from hearthline.queries.landed_sql import (
    RATES,
    RECORDS,
    newest,
    normalize_text_sql,
    trim_sql,
)
from hearthline.queries.summaries_sql import DERIVED_FEATURES

_SALES = f"{RECORDS}, sales AS (SELECT * FROM filtered WHERE dataset = 'sold')"
_CURRENT = f"{RECORDS}, current_rows AS {newest('clean')}"
_MONTH_STARTS = "unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH))"

COUNTY_PRICE_TRENDS = f"""
WITH {_SALES},
in_range AS (
    SELECT *, date_trunc('month', CloseDate) AS closed FROM sales WHERE year_month BETWEEN '2024-01' AND '2026-06'
),
months AS (
    SELECT calendar.county, month, count(ListingKey) FILTER (closed = month) AS sales_count,
        median(ClosePrice) FILTER (closed = month) AS price, median(ClosePrice) AS pooled_price
    FROM (SELECT county, {_MONTH_STARTS} AS month FROM (SELECT DISTINCT county FROM in_range)) calendar
    LEFT JOIN in_range ON in_range.county = calendar.county AND closed BETWEEN month - INTERVAL 2 MONTH AND month
    GROUP BY ALL
)
SELECT county AS CountyOrParish, strftime(month, '%Y-%m') AS year_month, sales_count, price AS median_close_price,
    price / lag(price, 1) OVER history AS price_ratio_1m, price / lag(price, 12) OVER history AS price_ratio_12m,
    pooled_price AS median_close_price_3m,
    (sum(sales_count) OVER (PARTITION BY county, year(month) ORDER BY month))::BIGINT AS sales_year_to_date
FROM months WINDOW history AS (PARTITION BY county ORDER BY month)"""

SPEED_BY_PRICE_BAND = f"""
SELECT analysis_year, analysis_quarter, price_band AS close_price_band, speed_band AS days_on_market_band,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY analysis_year, analysis_quarter, price_band) AS share_of_price_band,
    avg(sold_above_list_flag::INT) AS pct_sold_above_list, median(close_to_list_ratio) AS median_close_to_list_ratio
FROM (
    SELECT *, coalesce(close_price_band, 'Missing') AS price_band,
        coalesce(days_on_market_band, 'Missing') AS speed_band
    FROM ({DERIVED_FEATURES}) WHERE dataset = 'sold'
) GROUP BY analysis_year, analysis_quarter, price_band, speed_band"""

PRICE_CUT_OUTCOMES = f"""
WITH {_SALES}
SELECT county AS CountyOrParish,
    CASE WHEN ListPrice > OriginalListPrice THEN 'raised' WHEN ListPrice = OriginalListPrice THEN 'unchanged'
        WHEN 20 * ListPrice <= 19 * OriginalListPrice THEN 'deep_cut' ELSE 'small_cut' END AS price_change,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY county) AS share_of_county,
    median(ListPrice - OriginalListPrice) AS median_list_change, median(DaysOnMarket) AS median_days_on_market,
    median(ClosePrice / OriginalListPrice) AS median_close_to_original_ratio
FROM sales WHERE ListPrice > 0 AND OriginalListPrice > 0 GROUP BY county, price_change"""

MORTGAGE_PAYMENTS = f"""
WITH {_SALES}, {RATES},
rated AS (
    SELECT county, PurchaseContractDate, ClosePrice,
        CASE WHEN PurchaseContractDate <= observed_at + INTERVAL 28 DAY AND rate > 0 THEN rate END AS rate
    FROM (SELECT * FROM sales WHERE ClosePrice IS NOT NULL AND PurchaseContractDate IS NOT NULL)
    ASOF LEFT JOIN (SELECT observed_at, avg(rate) AS rate FROM observations GROUP BY observed_at)
    ON PurchaseContractDate >= observed_at
)
SELECT county AS CountyOrParish, strftime(PurchaseContractDate, '%Y-%m') AS contract_month, count(*) AS row_count,
    count(rate) AS matched_rows, avg(rate) AS average_rate,
    median(0.8 * ClosePrice * (rate / 1200) / (1 - pow(1 + rate / 1200, -360))) AS median_payment
FROM rated GROUP BY ALL"""

PRICE_HEAT_GRID = f"""
WITH {_SALES}
SELECT cells_per_degree, floor(Longitude * cells_per_degree)::INT AS cell_x,
    floor(Latitude * cells_per_degree)::INT AS cell_y, count(*) AS row_count, median(ClosePrice) AS median_close_price,
    median(ClosePrice / LivingArea) AS median_price_per_sqft, median(DaysOnMarket) AS median_days_on_market
FROM (SELECT *, unnest([4, 16, 64]) AS cells_per_degree FROM sales)
WHERE Latitude BETWEEN 32 AND 42.5 AND Longitude BETWEEN -125 AND -114 GROUP BY ALL"""

SUPPLY_AND_SALES = f"""
WITH {_CURRENT},
by_month AS (
    SELECT *, (epoch_us(month + INTERVAL 1 MONTH) - epoch_us(ListingContractDate)) / 86400e6 AS days_listed
    FROM (SELECT *, {_MONTH_STARTS} AS month FROM current_rows)
)
SELECT county AS CountyOrParish, strftime(month, '%Y-%m') AS year_month,
    count(*) FILTER (dataset = 'listings' AND date_trunc('month', key_date) = month) AS new_listings,
    count(*) FILTER (dataset = 'listings' AND days_listed > 0 AND days_listed <= DaysOnMarket) AS active_listings,
    count(*) FILTER (dataset = 'sold' AND date_trunc('month', key_date) = month) AS closed_sales,
    active_listings / nullif(closed_sales, 0) AS months_of_supply,
    closed_sales / nullif(new_listings, 0) AS sales_to_new_ratio
FROM by_month GROUP BY county, month"""

TIME_TO_CONTRACT = f"""
WITH {_CURRENT},
times AS (
    SELECT county, DaysOnMarket AS t, count(*) AS ended,
        count(*) FILTER (MlsStatus IN ('Pending', 'ActiveUnderContract', 'Closed')) AS d,
        sum(count(*)) OVER (PARTITION BY county ORDER BY DaysOnMarket DESC) AS n
    FROM current_rows WHERE dataset = 'listings' AND DaysOnMarket IS NOT NULL GROUP BY county, DaysOnMarket
)
SELECT county AS CountyOrParish, after_days, sum(ended)::BIGINT AS listing_count,
    coalesce(sum(d) FILTER (t <= after_days), 0)::BIGINT AS contracts,
    coalesce(product(1 - d / n) FILTER (t <= after_days), 1) AS share_without_contract
FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS after_days FROM times) GROUP BY ALL"""

OFFICE_MARKET_SHARE = f"""
WITH {_CURRENT},
volumes AS (
    SELECT county, year(CloseDate)::INT AS close_year, lower({trim_sql("ListOfficeName")}) AS office,
        count(*) AS sales_count, sum(ClosePrice) AS sales_volume
    FROM current_rows WHERE dataset = 'sold' AND ClosePrice IS NOT NULL GROUP BY ALL
)
SELECT county AS CountyOrParish, close_year,
    (row_number() OVER (PARTITION BY county, close_year ORDER BY sales_volume DESC, office))::INT AS volume_rank,
    office, sales_count, sales_volume, volume_share
FROM (SELECT *, sales_volume / sum(sales_volume) OVER (PARTITION BY county, close_year) AS volume_share FROM volumes)
WHERE office <> '' QUALIFY volume_rank <= 10"""

COMPARABLE_SALES = f"""
WITH {_CURRENT},
sized AS (
    SELECT dataset, record_id, ListingKey, key_date, Latitude AS lat, Longitude AS lon, LivingArea AS area, ClosePrice
    FROM current_rows WHERE has_point AND LivingArea IS NOT NULL
),
pairs AS (
    SELECT l.record_id AS listing_record_id, s.record_id AS sold_record_id,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin(radians(s.lat - l.lat) / 2) ^ 2
            + cos(radians(l.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - l.lon) / 2) ^ 2
        ))))::INT AS distance_m,
        s.ClosePrice / s.area AS close_price_per_sqft
    FROM (SELECT * FROM sized WHERE dataset = 'listings') l
    JOIN (SELECT * FROM sized WHERE dataset = 'sold' AND ClosePrice IS NOT NULL) s
    ON s.lat BETWEEN l.lat - 0.02 AND l.lat + 0.02
    WHERE s.ListingKey <> l.ListingKey AND 5 * abs(s.area - l.area) <= l.area
        AND epoch_us(l.key_date) - epoch_us(s.key_date) BETWEEN 1 AND 365 * 86400000000
)
SELECT listing_record_id,
    (row_number() OVER (PARTITION BY listing_record_id ORDER BY distance_m, sold_record_id))::INT AS comp_rank,
    sold_record_id, distance_m, close_price_per_sqft
FROM pairs WHERE distance_m <= 2000 QUALIFY comp_rank <= 5"""

ASKING_PRICE_CHECK = f"""
WITH {RECORDS}
SELECT listing_record_id, count(*) AS comp_count, max(distance_m) AS farthest_m,
    median(close_price_per_sqft) AS comp_price_per_sqft, LivingArea * comp_price_per_sqft AS implied_price,
    ListPrice / implied_price AS asking_to_implied_ratio
FROM ({COMPARABLE_SALES}) JOIN clean ON dataset = 'listings' AND record_id = listing_record_id
GROUP BY listing_record_id, LivingArea, ListPrice"""

BROKERAGE_SHARES = f"""
WITH {RECORDS},
sides AS MATERIALIZED (
    SELECT *, regexp_replace({normalize_text_sql("translate(office, '.,', '')")}, '( llc| inc)+$', '') AS name
    FROM (
        SELECT CountyOrParish, county, year(CloseDate)::INT AS close_year, ClosePrice,
            unnest([ListOfficeName, BuyerOfficeName]) AS office,
            unnest([ListAgentLastName, BuyerAgentLastName]) AS agent
        FROM {newest("clean")} WHERE dataset = 'sold' AND ClosePrice IS NOT NULL
    )
),
posts AS (
    SELECT DISTINCT name, CountyOrParish, agent, count(*) OVER (PARTITION BY name) AS total FROM sides WHERE name <> ''
),
candidates AS (
    SELECT DISTINCT rare.name, common.name AS meant, common.total,
        least(length(rare.name), length(common.name)) AS shorter,
        greatest(length(rare.name), length(common.name)) AS longer
    FROM posts rare JOIN posts common USING (CountyOrParish, agent)
    WHERE common.total >= 10 * rare.total AND longer - shorter <= 1
),
corrections AS (
    SELECT name, first(meant ORDER BY total DESC, meant) AS meant
    FROM (SELECT *, unnest(range(longer)) AS head FROM candidates)
    WHERE left(name, head) = left(meant, head) AND right(name, longer - head - 1) = right(meant, longer - head - 1)
        AND regexp_replace(name, '[^0-9]', '', 'g') = regexp_replace(meant, '[^0-9]', '', 'g')
    GROUP BY name
),
markets AS (SELECT county, close_year, sum(ClosePrice) AS market_volume FROM sides GROUP BY ALL)
SELECT county AS CountyOrParish, close_year, coalesce(meant, name) AS brokerage, count(*) AS side_count,
    sum(ClosePrice) AS sales_volume, sales_volume / market_volume AS volume_share,
    rank() OVER (PARTITION BY county, close_year ORDER BY sales_volume DESC)::INT AS volume_rank
FROM sides LEFT JOIN corrections USING (name) JOIN markets USING (county, close_year)
WHERE name <> '' GROUP BY county, close_year, brokerage, market_volume"""

SALES_REVISIONS = f"""
WITH {RECORDS},
sales AS (
    SELECT ListingKey, extracted_at, record_id, county, year_month, ClosePrice, strftime(extracted_at, '%Y-%m') AS seen
    FROM clean WHERE dataset = 'sold' AND ListingKey IS NOT NULL
),
months AS (SELECT DISTINCT seen AS as_of_month FROM sales),
figures AS (
    SELECT county, year_month, as_of_month, count(*) AS known, median(ClosePrice) AS median_close_price
    FROM (
        FROM sales JOIN months ON seen <= as_of_month
        QUALIFY row_number() OVER (PARTITION BY ListingKey, as_of_month ORDER BY extracted_at DESC, record_id DESC) = 1
    ) GROUP BY ALL
),
starts AS (SELECT county, year_month, min(as_of_month) AS first_month FROM figures GROUP BY ALL)
SELECT county AS CountyOrParish, year_month, as_of_month, coalesce(known, 0) AS sales_count, median_close_price,
    sales_count - lag(sales_count) OVER history AS count_revision,
    median_close_price - lag(median_close_price) OVER history AS median_revision
FROM starts JOIN months ON first_month <= as_of_month LEFT JOIN figures USING (county, year_month, as_of_month)
WINDOW history AS (PARTITION BY county, year_month ORDER BY as_of_month)"""

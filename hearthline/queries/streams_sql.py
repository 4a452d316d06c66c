"""DuckDB SQL for the final results of `hearthline.queries.streams`."""

from hearthline.queries.landed_sql import (
    FILE_RECORDS,
    PAGES,
    RATES,
    RECORDS,
    OUTLIER_FIELDS,
    each,
    json_field_sql,
    newest,
    number,
    spatial_join_sql,
    parse_timestamp_sql,
)

LANDED_RECORD_COUNTS = f"""
WITH {PAGES},
verdicts AS (
    SELECT page_id, {json_field_sql("ListingKey")} AS ListingKey, coalesce(request_month = strftime(CASE
        WHEN dataset = 'listings' THEN {parse_timestamp_sql(json_field_sql("ListingContractDate"))}
        WHEN dataset = 'sold' AND {json_field_sql("MlsStatus")} = 'Closed' THEN {parse_timestamp_sql(json_field_sql("CloseDate"))}
    END, '%Y-%m'), false) AS is_landed
    FROM page_records
)
SELECT dataset, request_month, count(DISTINCT page_id) AS page_count, count(*) FILTER (NOT is_good) AS bad_pages,
    count(*) FILTER (is_landed) AS landed_records, count(*) FILTER (NOT is_landed) AS rejected_records,
    count(DISTINCT ListingKey) FILTER (is_landed) AS distinct_keys
FROM landed_pages LEFT JOIN verdicts USING (page_id) GROUP BY ALL"""

LISTING_CHANGES = f"""
WITH {PAGES},
sightings AS (
    SELECT {json_field_sql("ListingKey")} AS ListingKey, page_id, record_no, fetched_at, {json_field_sql("MlsStatus")} AS status,
        {number(json_field_sql("ListPrice"))} AS price
    FROM page_records WHERE ListingKey IS NOT NULL
)
SELECT ListingKey, page_id, record_no, fetched_at, lag(status) OVER history AS old_status, status AS new_status,
    lag(price) OVER history AS old_list_price, price AS new_list_price
FROM sightings WINDOW history AS (PARTITION BY ListingKey ORDER BY fetched_at, page_id, record_no)
QUALIFY row_number() OVER history > 1
    AND (old_status IS DISTINCT FROM status OR old_list_price IS DISTINCT FROM price)"""

INGESTED_MONTHS = f"""
WITH {FILE_RECORDS}
SELECT dataset, file_month, file_name, count(is_home) AS row_count, sum(ListPrice) AS total_list_price,
    sum(ClosePrice) AS total_close_price
FROM chosen LEFT JOIN homes USING (dataset, file_month, file_name) GROUP BY ALL"""

COUNTY_MONTH_SALES = f"""
WITH {RECORDS}
SELECT year_month, county AS CountyOrParish, count(*) AS sales_count, sum(ClosePrice) AS total_close_price,
    avg(ClosePrice) AS average_close_price, avg(DaysOnMarket) AS average_days_on_market,
    count(*) FILTER (ClosePrice > ListPrice) / count(*) AS pct_sold_above_list
FROM {newest("clean")} WHERE dataset = 'sold' GROUP BY ALL"""

DISTRICT_WINDOWS = f"""
WITH {RECORDS}, {RATES}, {spatial_join_sql()}
SELECT coalesce(current_district, 'Unassigned') AS UnifiedSchoolDistrict, window_start,
    window_start + INTERVAL 28 DAY AS window_end, count(*) AS row_count, avg(ClosePrice) AS average_close_price,
    avg(rate_30yr_fixed) AS average_mortgage_rate
FROM (SELECT *, date_trunc('week', CloseDate)::TIMESTAMP - to_weeks(unnest([0, 1, 2, 3])) AS window_start FROM clean)
LEFT JOIN monthly USING (year_month) LEFT JOIN current_districts USING (Longitude, Latitude)
WHERE dataset = 'sold' GROUP BY ALL"""

DAILY_QUALITY = f"""
WITH {RECORDS}
SELECT dataset, extracted_at::DATE AS extract_day, count(*) AS row_count, count(*) FILTER (is_home) AS residential_rows,
    count(*) FILTER (is_home AND is_unusable) AS unusable_rows,
    count(*) FILTER (is_home AND NOT has_point) AS no_point_rows,
    count(*) FILTER (
        is_home
        AND (ListingContractDate > CloseDate OR PurchaseContractDate NOT BETWEEN ListingContractDate AND CloseDate)
    ) AS date_issue_rows,
    count(*) FILTER (is_home AND extracted_at > key_date + INTERVAL 60 DAY) AS late_rows
FROM typed GROUP BY ALL"""

OUTLIER_ALERTS = f"""
WITH {RECORDS},
numbers AS (
    SELECT record_id, extracted_at < TIMESTAMP '2025-01-01' AS is_history, unnest({OUTLIER_FIELDS}) AS field,
        unnest([{each("#", OUTLIER_FIELDS)}]) AS value
    FROM clean WHERE dataset = 'sold'
),
bounds AS (
    SELECT field, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM numbers WHERE is_history GROUP BY field
)
SELECT record_id, field, value, lower_bound, upper_bound,
    CASE WHEN value < lower_bound THEN 'low' ELSE 'high' END AS side
FROM numbers JOIN bounds USING (field) WHERE NOT is_history AND value NOT BETWEEN lower_bound AND upper_bound"""

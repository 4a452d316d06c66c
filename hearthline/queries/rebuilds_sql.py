"""DuckDB SQL for the results of `hearthline.queries.rebuilds`."""

from hearthline.queries.landed_sql import (
    CLEANING,
    CORE_FIELDS,
    DATASETS,
    DATES,
    FILE_RECORDS,
    FILES,
    RATES,
    RECORDS,
    OUTLIER_FIELDS,
    cells,
    each,
    market_summary_sql,
    newest,
    spatial_join_sql,
    trim_sql,
)

SOLD_FILE_SUMMARIES = (
    f"WITH {FILE_RECORDS}, {RATES}, {spatial_join_sql()}, {market_summary_sql('sold')}"
)

LISTING_FILE_SUMMARIES = f"WITH {FILE_RECORDS}, {RATES}, {spatial_join_sql()}, {market_summary_sql('listings')}"

RESUMED_STAGE_SIZES = f"""
WITH {DATASETS}, {FILE_RECORDS},
sizes AS (
    SELECT dataset,
        (SELECT count(*) FROM homes WHERE dataset = d.dataset) AS home_rows,
        (SELECT count(*) FROM clean WHERE dataset = d.dataset) AS clean_rows,
        (SELECT count(*) FROM filtered WHERE dataset = d.dataset) AS filtered_rows,
        (
            SELECT count(DISTINCT year_month) + count(DISTINCT county)
                + count(DISTINCT (county, coalesce(City, 'Missing'))) + least(count(*), 1)
            FROM filtered WHERE dataset = d.dataset
        ) AS summary_rows
    FROM datasets d
)
SELECT dataset, unnest(['combined', 'with_rates', 'cleaned', 'flagged', 'filtered', 'features', 'summaries']) AS stage,
    unnest([home_rows, home_rows, clean_rows, clean_rows, filtered_rows, filtered_rows, summary_rows]) AS row_count,
    unnest([true, true, true, false, false, false, false]) AS reused
FROM sizes"""

PREFLIGHT_FINDINGS = f"""
WITH {DATASETS}, {FILE_RECORDS}, {RATES},
findings AS (
    SELECT dataset, unnest(['missing_months', 'malformed_lines', 'bad_key_dates', 'rows_without_rate']) AS check_name,
        unnest([
            (SELECT 30 - count(*) FROM chosen WHERE dataset = d.dataset),
            (SELECT count(*) FROM lines WHERE dataset = d.dataset AND status = 'malformed'),
            (SELECT count(*) FROM homes WHERE dataset = d.dataset AND key_date IS NULL),
            (SELECT count(year_month) FROM homes ANTI JOIN monthly USING (year_month) WHERE dataset = d.dataset)
        ]) AS violations
    FROM datasets d
    UNION ALL
    SELECT 'sold', 'filled_columns', count(*) FROM chosen
    WHERE is_filled AND NOT list_has_all(names, ['latfilled', 'lonfilled'])
    UNION ALL
    SELECT 'districts', 'no_unified_district', (count(*) = 0)::BIGINT FROM district_areas
    WHERE {trim_sql("DistrictType")} = 'Unified'
)
SELECT *, violations = 0 AS passed FROM findings"""

REFRESHED_MONTHS = f"""
WITH {RECORDS},
sales AS (SELECT * FROM clean WHERE dataset = 'sold'),
first_load AS (SELECT * FROM sales WHERE extracted_at < TIMESTAMP '2026-04-01'),
versions AS (
    SELECT year_month, was_stored, is_stored, ClosePrice
    FROM (SELECT record_id, year_month, true AS was_stored FROM {newest("first_load")})
    FULL JOIN (SELECT record_id, year_month, true AS is_stored, ClosePrice FROM {newest("sales")})
    USING (record_id, year_month)
)
SELECT year_month, count(was_stored) AS rows_before, count(*) FILTER (was_stored IS NULL) AS rows_added,
    count(*) FILTER (is_stored IS NULL) AS rows_removed, count(is_stored) AS rows_after,
    rows_added + rows_removed > 0 AS refreshed, median(ClosePrice) AS median_close_price
FROM versions GROUP BY year_month"""


def _quartiles_sql(fields: list[str]) -> str:
    return each(
        "quantile_cont(#, 0.25) AS #_q1, quantile_cont(#, 0.75) AS #_q3", fields
    )


def _within_fences_sql(fields: list[str], iqr_multiplier: float) -> str:
    margin = f"{iqr_multiplier} * (#_q3 - #_q1)"
    return each(
        f"coalesce(# BETWEEN #_q1 - {margin} AND #_q3 + {margin}, true)",
        fields,
        " AND ",
    )


def _slash_date_to_iso_sql(name: str) -> str:
    slash_date = (
        f"regexp_extract({trim_sql(name)}, '^[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}$')"
    )
    return f"coalesce(strftime(try_strptime({slash_date}, ['%m/%d/%Y', '%d/%m/%Y']), '%Y-%m-%d'), {name}) AS {name}"


ANALYST_SUMMARIES = f"""
WITH {FILES},
raw AS (
    SELECT * REPLACE ({", ".join(map(_slash_date_to_iso_sql, DATES))})
    FROM (SELECT dataset, names, cells, {cells(CORE_FIELDS)} FROM records)
),
{CLEANING}, {RATES}, {spatial_join_sql()},
other_fields AS (
    FROM (
        SELECT 'sold' AS dataset, column_name FROM (DESCRIBE sold_records)
        UNION ALL SELECT 'listings', column_name FROM (DESCRIBE listing_records)
    ) WHERE column_name NOT IN ('record_id', 'source_file', 'extracted_at', {each("'#'", CORE_FIELDS)})
),
kept AS (
    SELECT dataset, column_name FROM clean JOIN other_fields USING (dataset)
    GROUP BY ALL HAVING 2 * count(cells[list_position(names, column_name)]) >= count(*)
),
quartiles AS (SELECT dataset, {_quartiles_sql(["ListPrice", "LivingArea"])} FROM clean GROUP BY dataset),
levelled AS (
    SELECT *, unnest(['county_month', 'district_subtype']) AS summary_level, unnest([true, false]) AS by_county,
        (SELECT count(*)::INT FROM kept WHERE kept.dataset = clean.dataset) AS kept_fields
    FROM clean JOIN quartiles USING (dataset) LEFT JOIN monthly USING (year_month)
    LEFT JOIN current_districts USING (Longitude, Latitude)
    WHERE {_within_fences_sql(["ListPrice", "LivingArea"], 3)}
)
SELECT dataset, summary_level, CASE WHEN by_county THEN county END AS CountyOrParish,
    CASE WHEN by_county THEN year_month END AS year_month,
    CASE WHEN NOT by_county THEN coalesce(current_district, 'Unassigned') END AS UnifiedSchoolDistrict,
    CASE WHEN NOT by_county THEN coalesce(PropertySubType, 'Missing') END AS PropertySubType,
    count(ListingKey) AS keyed_rows, median(IF(dataset = 'sold', ClosePrice, ListPrice)) AS median_price,
    median(DaysOnMarket) AS median_days_on_market, avg(rate_30yr_fixed) AS average_mortgage_rate, kept_fields
FROM levelled GROUP BY ALL"""

NEW_MONTH_IMPACT = f"""
WITH {FILE_RECORDS}, {spatial_join_sql()},
earlier_quartiles AS (SELECT dataset, {_quartiles_sql(OUTLIER_FIELDS)} FROM clean WHERE file_month < '2026-06' GROUP BY dataset),
judged AS (
    SELECT *, file_month = '2026-06' AS is_new, NOT is_outlier AS is_kept,
        NOT is_new AND {_within_fences_sql(OUTLIER_FIELDS, 1.5)} AS was_kept,
        IF(dataset = 'sold', ClosePrice, ListPrice) AS price,
        unnest(['monthly', 'county', 'city', 'school_district']) AS summary_level
    FROM flagged LEFT JOIN earlier_quartiles USING (dataset) LEFT JOIN current_districts USING (Longitude, Latitude)
)
SELECT dataset, summary_level, CASE WHEN summary_level = 'monthly' THEN year_month END AS year_month,
    CASE WHEN summary_level IN ('county', 'city') THEN county END AS CountyOrParish,
    CASE WHEN summary_level = 'city' THEN coalesce(City, 'Missing') END AS City,
    CASE WHEN summary_level = 'school_district' THEN coalesce(current_district, 'Unassigned') END
        AS UnifiedSchoolDistrict,
    count(*) FILTER (was_kept) AS rows_before, count(*) FILTER (is_new) AS rows_new,
    count(*) FILTER (NOT is_new AND NOT was_kept) AS rows_readmitted, count(*) FILTER (NOT is_kept) AS rows_excluded,
    count(*) FILTER (is_kept) AS rows_after,
    median(price) FILTER (was_kept) AS median_price_before, median(price) FILTER (is_kept) AS median_price_after
FROM judged WHERE was_kept OR is_kept GROUP BY ALL"""

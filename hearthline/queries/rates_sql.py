"""DuckDB SQL for the results of `hearthline.queries.rates`."""

from hearthline.queries.landed_sql import FIELD_COUNTS, RATES, RECORDS

MONTHLY_RATES = f"WITH {RATES} SELECT * FROM monthly"

RATED_RECORDS = f"""
WITH {RECORDS}, {RATES}
SELECT dataset, record_id, year_month, monthly.* EXCLUDE (year_month) FROM homes LEFT JOIN monthly USING (year_month)"""

RATE_MONTH_COVERAGE = f"""
WITH {RECORDS}, {RATES}
SELECT year_month, count(*) FILTER (dataset = 'sold') AS sold_rows,
    count(*) FILTER (dataset = 'listings') AS listing_rows, rate_30yr_fixed, rate_30yr_fixed IS NULL AS is_gap
FROM homes LEFT JOIN monthly USING (year_month) WHERE year_month IS NOT NULL GROUP BY ALL"""

RATES_IN_USE = (
    f"WITH {RECORDS}, {RATES} SELECT * FROM monthly SEMI JOIN homes USING (year_month)"
)

RATE_MERGE_AUDIT = f"""
WITH {RECORDS}, {RATES}, {FIELD_COUNTS}
SELECT dataset, count(record_id) AS source_rows, count(record_id) AS enriched_rows,
    source_columns, source_columns + 5 AS enriched_columns,
    CASE dataset WHEN 'sold' THEN 'CloseDate' ELSE 'ListingContractDate' END AS merge_date_column,
    min(year_month) AS min_year_month, max(year_month) AS max_year_month,
    count(record_id) - count(rate_30yr_fixed) AS missing_rate_count, min(rate_30yr_fixed) AS min_rate_30yr_fixed,
    max(rate_30yr_fixed) AS max_rate_30yr_fixed, avg(rate_30yr_fixed) AS mean_rate_30yr_fixed
FROM (SELECT dataset, count(*)::INT AS source_columns FROM source_fields GROUP BY dataset)
LEFT JOIN homes USING (dataset) LEFT JOIN monthly USING (year_month) GROUP BY dataset, source_columns"""

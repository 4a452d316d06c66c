"""DuckDB reference SQL for the queries in `hearthline.queries.cleaning`."""

from hearthline.queries.landed_sql import (
    CORE_FIELDS,
    DATES,
    FIELD_COUNTS,
    NUMBERS,
    RATES,
    RECORDS,
    each,
)

_INVALID_PRICE_RULES = {"invalid_close_price": "ClosePrice <= 0"}
_INVALID_MEASURE_RULES = {
    "invalid_living_area": "LivingArea <= 0",
    "invalid_days_on_market": "DaysOnMarket < 0",
    "invalid_bedrooms": "BedroomsTotal < 0",
    "invalid_bathrooms": "BathroomsTotalInteger < 0",
}
_WARNING_RULES = {
    "listing_after_close": "ListingContractDate > CloseDate",
    "purchase_after_close": "PurchaseContractDate > CloseDate",
    "negative_timeline": "PurchaseContractDate < ListingContractDate",
    "missing_coordinates": "Latitude + Longitude IS NULL",
    "zero_coordinates": "0 IN (Latitude, Longitude)",
    "positive_longitude": "Longitude > 0",
    "implausible_ca_coordinates": """Latitude + Longitude IS NOT NULL
        AND (Latitude NOT BETWEEN 32 AND 42.5 OR Longitude NOT BETWEEN -125 AND -114)""",
}


def _cleaned_records_sql(dataset: str, flags: dict[str, str]) -> str:
    return f"""
WITH {RECORDS}, {RATES}
SELECT record_id, CloseDate, PurchaseContractDate, ListingContractDate, ClosePrice, ListPrice, LivingArea, DaysOnMarket,
    Latitude, Longitude, rate_30yr_fixed,
    {", ".join(f"coalesce({condition}, false) AS {name}_flag" for name, condition in flags.items())}
FROM clean LEFT JOIN monthly USING (year_month) WHERE dataset = '{dataset}'"""


def _rule_results_sql(rules: dict[str, str]) -> str:
    """Build a subquery with one row per residential record and rule. Empty datasets get a null record per rule."""
    return f"""(
        SELECT dataset, record_id, is_unusable, unnest({list(rules)}) AS rule,
            unnest([{", ".join(rules.values())}]) AS hit
        FROM datasets LEFT JOIN homes USING (dataset)
    )"""


CLEAN_SALES = _cleaned_records_sql("sold", _WARNING_RULES)

CLEAN_LISTINGS = _cleaned_records_sql("listings", _INVALID_PRICE_RULES | _WARNING_RULES)

_RAW_TYPED_JOIN = "datasets LEFT JOIN raw_homes r USING (dataset) LEFT JOIN homes t USING (dataset, record_id)"

DATE_CAST_AUDIT = f"WITH {RECORDS} " + each(
    f"""SELECT dataset, '#' AS column_name, true AS column_exists, count(r.#) AS non_null_before,
        count(record_id) - count(t.#) AS invalid_or_missing_after_parse, min(t.#) AS min_date, max(t.#) AS max_date
    FROM {_RAW_TYPED_JOIN} GROUP BY dataset""",
    DATES,
    " UNION ALL ",
)

NUMBER_CAST_AUDIT = f"""
WITH {RECORDS}, {RATES}
SELECT dataset, column_name, true AS column_exists, non_null_before, non_null_after,
    total - non_null_after AS missing_after_parse, 'double' AS dtype_after
FROM (
    SELECT dataset, count(record_id) AS total, unnest({[*NUMBERS, "rate_30yr_fixed"]}) AS column_name,
        unnest([{each("count(r.#)", NUMBERS)}, count(rate_30yr_fixed)]) AS non_null_before,
        unnest([{each("count(t.#)", NUMBERS)}, count(rate_30yr_fixed)]) AS non_null_after
    FROM {_RAW_TYPED_JOIN} LEFT JOIN monthly USING (year_month) GROUP BY dataset
)"""

QUALITY_FLAG_COUNTS = f"""
WITH {RECORDS},
staged AS (
    SELECT *, record_id IS NOT NULL AND (stage = 'starter' OR NOT is_unusable) AS in_stage
    FROM (SELECT *, unnest(['starter', 'final']) AS stage FROM {_rule_results_sql(_INVALID_PRICE_RULES | _INVALID_MEASURE_RULES | _WARNING_RULES)})
)
SELECT dataset, stage, rule || '_flag' AS flag, count(*) FILTER (in_stage AND hit) AS flagged_rows,
    100 * flagged_rows / nullif(count(*) FILTER (in_stage), 0) AS flagged_pct
FROM staged GROUP BY dataset, stage, rule"""

_REMOVAL_RULES = {
    **_INVALID_PRICE_RULES,
    **_INVALID_MEASURE_RULES,
    "missing_close_date": "CloseDate IS NULL",
    "missing_listing_contract_date": "ListingContractDate IS NULL",
    "total_unique_rows_removed": "is_unusable",
}

ROW_REMOVALS = f"""
WITH {RECORDS}
SELECT dataset, rule, count(record_id) FILTER (hit) AS rows_matching_rule FROM {_rule_results_sql(_REMOVAL_RULES)}
WHERE dataset = 'sold' OR rule NOT IN ('invalid_close_price', 'missing_close_date') GROUP BY ALL"""

PRUNED_COLUMNS = f"""
WITH {RECORDS}, {FIELD_COUNTS}
SELECT dataset, column_name AS dropped_column,
    CASE filled WHEN 0 THEN 'all null' ELSE 'non-core column above 90% missing' END AS reason,
    CASE filled WHEN 0 THEN 100 ELSE 100 * (clean_rows - filled_clean) / clean_rows END AS missing_pct
FROM field_counts WHERE column_name NOT IN {tuple(CORE_FIELDS)} AND (filled = 0 OR 10 * filled_clean < clean_rows)"""

CLEANED_NULL_PROFILE = f"""
WITH {RECORDS}, {FIELD_COUNTS},
readable AS (
    SELECT dataset, unnest({DATES + NUMBERS}) AS column_name, unnest([{each("count(#)", DATES + NUMBERS)}]) AS found
    FROM clean GROUP BY dataset
)
SELECT dataset, column_name, clean_rows - coalesce(found, filled_clean) AS missing_count,
    100 * missing_count / nullif(clean_rows, 0) AS missing_pct,
    CASE WHEN column_name IN {tuple(DATES)} THEN 'timestamp_ntz' WHEN column_name IN {tuple(NUMBERS)} THEN 'double'
        ELSE 'string' END AS dtype
FROM field_counts LEFT JOIN readable USING (dataset, column_name)
WHERE column_name IN {tuple(CORE_FIELDS)} OR (filled > 0 AND 10 * filled_clean >= clean_rows)"""

CLEANING_SHAPE = f"""
WITH {RECORDS}, {RATES}, {FIELD_COUNTS},
all_columns AS (
    SELECT dataset, column_name IN {tuple(CORE_FIELDS)} AS is_core, filled, filled_clean FROM field_counts
    UNION ALL
    SELECT dataset, unnest([true, true, false, false, false]), count(rate_30yr_fixed),
        count(rate_30yr_fixed) FILTER (NOT is_unusable)
    FROM datasets LEFT JOIN homes USING (dataset) LEFT JOIN monthly USING (year_month) GROUP BY dataset
),
counts AS (
    SELECT dataset, home_rows, clean_rows, count(*)::INT AS width,
        (count(*) FILTER (NOT is_core AND filled = 0))::INT AS empty,
        (count(*) FILTER (NOT is_core AND filled > 0 AND 10 * filled_clean < clean_rows))::INT AS sparse
    FROM all_columns JOIN row_counts USING (dataset) GROUP BY ALL
)
SELECT dataset, home_rows AS rows_before, home_rows AS starter_rows_after, clean_rows AS final_rows_after,
    home_rows - clean_rows AS rows_removed_in_final_pass, width AS columns_before,
    width - empty + 12 AS starter_columns_after, width - empty + 12 - sparse AS final_columns_after,
    empty AS columns_dropped_as_all_null, sparse AS additional_columns_dropped_in_final_pass
FROM counts"""

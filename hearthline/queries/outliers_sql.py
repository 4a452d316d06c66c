"""DuckDB SQL for the results of `hearthline.queries.outliers`."""

from hearthline.queries.landed_sql import (
    RECORDS,
    OUTLIER_FIELDS,
    each,
    rounded_percent_sql,
)

_BY_FIELD = f"""{RECORDS},
by_field AS (
    SELECT dataset, record_id, is_outlier, unnest({OUTLIER_FIELDS}) AS field, unnest([{each("#", OUTLIER_FIELDS)}]) AS x,
        unnest([{each("#_out", OUTLIER_FIELDS)}]) AS is_out
    FROM datasets LEFT JOIN flagged USING (dataset)
)"""

_Q1, _Q3 = "quantile_cont(#, 0.25) OVER peers", "quantile_cont(#, 0.75) OVER peers"
_UPPER = f"{_Q3} + 1.5 * ({_Q3} - {_Q1})"
_PEER_OUTLIER_CONDITION = (
    f"coalesce(# < {_Q1} - 1.5 * ({_Q3} - {_Q1}) OR # > {_UPPER}, false)"
)

OUTLIER_FLAGS = f"""
WITH {RECORDS}
SELECT dataset, record_id, {each("#", OUTLIER_FIELDS)}, {each("#_out AS #_iqr_outlier_flag", OUTLIER_FIELDS)},
    is_outlier AS any_iqr_outlier_flag
FROM flagged"""

OUTLIER_THRESHOLDS = f"""
WITH {_BY_FIELD}
SELECT dataset, field, true AS field_exists, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, q3 - q1 AS iqr,
    q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound, count(x) AS non_missing_count,
    count(record_id) - count(x) AS missing_count, count(*) FILTER (is_out) AS outlier_count,
    {rounded_percent_sql("count(*) FILTER (is_out)", "count(record_id)")} AS outlier_percent_of_rows
FROM by_field GROUP BY dataset, field"""

OUTLIER_IMPACT = f"""
WITH {_BY_FIELD}
SELECT dataset, field, count(record_id) AS rows_before, count(*) FILTER (NOT is_outlier) AS rows_after,
    rows_before - rows_after AS rows_removed,
    {rounded_percent_sql("count(*) FILTER (is_outlier)", "count(record_id)")} AS percent_removed,
    median(x) AS median_before, median(x) FILTER (NOT is_outlier) AS median_after,
    median_after - median_before AS median_change
FROM by_field GROUP BY dataset, field"""

OUTLIER_FLAG_COUNTS = f"""
WITH {RECORDS}
SELECT dataset, field || '_iqr_outlier_flag' AS flag, count(*) FILTER (is_out) AS flagged_rows,
    {rounded_percent_sql("count(*) FILTER (is_out)", "count(record_id)")} AS flagged_percent_of_rows
FROM (
    SELECT dataset, record_id, unnest({[*OUTLIER_FIELDS, "any"]}) AS field,
        unnest([{each("#_out", OUTLIER_FIELDS)}, is_outlier]) AS is_out
    FROM datasets LEFT JOIN flagged USING (dataset)
) GROUP BY dataset, field"""

LOCAL_OUTLIER_FLAGS = f"""
WITH {RECORDS}
SELECT record_id, ClosePrice AS price_outlier_flag, LivingArea AS area_outlier_flag, DaysOnMarket AS days_outlier_flag,
    ClosePrice OR LivingArea OR DaysOnMarket AS any_local_outlier_flag, is_outlier AS any_iqr_outlier_flag
FROM (
    SELECT record_id, is_outlier,
        {each(f"CASE WHEN count(#) OVER peers >= 30 THEN {_PEER_OUTLIER_CONDITION} ELSE #_out END AS #", OUTLIER_FIELDS)}
    FROM flagged WHERE dataset = 'sold' WINDOW peers AS (PARTITION BY CountyOrParish, PropertySubType)
)"""

ITERATED_TRIM = f"""
WITH RECURSIVE {RECORDS},
survivors AS (
    SELECT dataset, 1 AS round_no, {each("#", OUTLIER_FIELDS)} FROM clean
    UNION ALL
    SELECT dataset, round_no + 1, {each("#", OUTLIER_FIELDS)}
    FROM (
        SELECT *, {each(_PEER_OUTLIER_CONDITION, OUTLIER_FIELDS, " OR ")} AS is_out
        FROM survivors WINDOW peers AS (PARTITION BY dataset)
    )
    QUALIFY NOT is_out AND bool_or(is_out) OVER (PARTITION BY dataset)
),
judged AS (
    SELECT dataset, round_no, {each(_PEER_OUTLIER_CONDITION, OUTLIER_FIELDS, " OR ")} AS is_out,
        {each(f"{_UPPER} AS #_upper", OUTLIER_FIELDS)}
    FROM survivors WINDOW peers AS (PARTITION BY dataset, round_no)
)
SELECT dataset, coalesce(round_no, 1) AS round_no, count(is_out) AS rows_before,
    count(*) FILTER (is_out) AS rows_removed,
    ClosePrice_upper AS price_upper_bound, LivingArea_upper AS area_upper_bound, DaysOnMarket_upper AS days_upper_bound
FROM datasets LEFT JOIN judged USING (dataset) GROUP BY ALL"""

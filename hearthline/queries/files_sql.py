"""DuckDB SQL equivalents of the queries in `hearthline.queries.files`."""

from hearthline.queries.landed_sql import DATASETS, FILE_NAMES, FILES, cells, trim_sql


def _combined_records_sql(dataset: str, columns: str) -> str:
    return f"""
WITH {FILES}
SELECT file_name, {cells(columns.split())}
FROM records WHERE dataset = '{dataset}' AND {trim_sql("PropertyType")} = 'Residential'"""


COMBINED_LISTINGS = _combined_records_sql(
    "listings",
    """ListingKey PropertyType ListingContractDate CloseDate ListPrice OriginalListPrice ClosePrice LivingArea YearBuilt
    Latitude UnparsedAddress City CountyOrParish ListOfficeName ConcessionKind""",
)

COMBINED_SALES = _combined_records_sql(
    "sold",
    """ListingKey PropertyType CloseDate ClosePrice OriginalListPrice YearBuilt Latitude Longitude UnparsedAddress City
    CountyOrParish Flooring OriginatingSystemName ConcessionAmount""",
)

FILE_MANIFEST = f"""
WITH {FILE_NAMES}
SELECT file_name, dataset, digits AS file_month,
    CASE is_filled WHEN true THEN 'filled' WHEN false THEN 'normal' END AS variant,
    CASE WHEN dataset IS NULL THEN 'unrecognised' WHEN NOT in_range THEN 'out_of_range'
        WHEN file_name IN (SELECT file_name FROM best_files) THEN 'chosen' ELSE 'duplicate' END AS decision
FROM named"""

MONTH_COVERAGE = f"""
WITH {DATASETS}, {FILE_NAMES},
calendar AS (
    SELECT dataset,
        strftime(unnest(generate_series(DATE '2023-10-01', DATE '2026-09-01', INTERVAL 1 MONTH)), '%Y-%m') AS file_month
    FROM datasets
)
SELECT dataset, file_month AS year_month, file_name, count(*) FILTER (line <> '') AS line_count,
    CASE WHEN file_name IS NULL THEN 'missing' WHEN line_count = 0 THEN 'empty' ELSE 'present' END AS status
FROM calendar LEFT JOIN best_files USING (dataset, file_month) LEFT JOIN extract_lines USING (file_name)
GROUP BY dataset, file_month, file_name"""

HEADER_CONFLICTS = f"""
WITH {FILES}
SELECT file_name, cell_no::INT AS cell_no, repeat_of AS column_name, count(cells) AS record_count,
    count(*) FILTER (cells[cell_no] IS DISTINCT FROM cells[list_position(h.names, repeat_of)]) AS mismatch_count
FROM header_cells h LEFT JOIN records USING (file_name)
WHERE h.dataset = 'listings' AND repeat_of IS NOT NULL GROUP BY ALL"""

INGEST_AUDIT = f"""
WITH {FILES},
widths AS (
    SELECT dataset, file_name, count(*)::INT AS header_columns, (count(*) FILTER (is_dropped))::INT AS dropped_columns
    FROM header_cells GROUP BY ALL
),
outcomes AS (
    SELECT file_name, status FROM lines WHERE status <> 'record'
    UNION ALL
    SELECT file_name, CASE WHEN {trim_sql("PropertyType")} = 'Residential' THEN 'kept' ELSE 'removed' END
    FROM (SELECT file_name, {cells(["PropertyType"])} FROM records)
)
SELECT dataset, coalesce(file_name, 'ALL') AS file_name, header_columns, dropped_columns,
    count(*) FILTER (status = 'empty') AS empty_lines, count(*) FILTER (status = 'malformed') AS malformed_lines,
    count(*) FILTER (status IN ('kept', 'removed')) AS record_count,
    count(*) FILTER (status = 'kept') AS residential_rows, count(*) FILTER (status = 'removed') AS removed_rows
FROM widths LEFT JOIN outcomes USING (file_name)
GROUP BY GROUPING SETS ((dataset, file_name, header_columns, dropped_columns), (dataset))"""

SCHEMA_DRIFT = f"""
WITH {FILES},
carried AS (SELECT dataset, file_name, name, cell_no FROM header_cells WHERE NOT is_dropped)
SELECT dataset, name AS column_name,
    count(DISTINCT file_name) FILTER (cell_no IS NOT NULL) AS files_with,
    count(DISTINCT file_name) FILTER (cell_no IS NULL) AS files_without,
    min(file_month) FILTER (cell_no IS NOT NULL) AS first_month,
    max(file_month) FILTER (cell_no IS NOT NULL) AS last_month,
    count(cells) FILTER (cell_no IS NULL) AS absent_rows,
    count(cells) FILTER (cell_no IS NOT NULL AND cells[cell_no] IS NULL) AS null_rows,
    count(cells[cell_no]) AS filled_rows
FROM (SELECT DISTINCT dataset, name FROM carried) JOIN chosen USING (dataset)
LEFT JOIN carried USING (dataset, file_name, name) LEFT JOIN records USING (dataset, file_name, file_month)
GROUP BY dataset, name"""

PROPERTY_TYPE_SHARE = f"""
WITH {FILES},
kinds AS (
    SELECT dataset, coalesce({trim_sql("PropertyType")}, 'Missing') AS kind
    FROM (SELECT dataset, {cells(["PropertyType"])} FROM records)
)
SELECT dataset, kind AS PropertyType, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share_pct
FROM kinds GROUP BY dataset, kind"""

"""Shared DuckDB CTEs and expression builders for the SQL counterpart of each query module.

Field lists and rules are deliberately duplicated rather than imported, so that a bug in the library causes a result
mismatch instead of being reproduced here.
"""

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DATES = [
    "CloseDate",
    "PurchaseContractDate",
    "ListingContractDate",
    "ContractStatusChangeDate",
]
MEASURES = """ClosePrice ListPrice OriginalListPrice LivingArea LotSizeAcres BedroomsTotal BathroomsTotalInteger
    DaysOnMarket YearBuilt""".split()
NUMBERS = [*MEASURES, "Latitude", "Longitude"]
CORE_FIELDS = (
    DATES
    + NUMBERS
    + """ListingKey ListingId PropertyType PropertySubType MlsStatus UnparsedAddress City
    CountyOrParish StateOrProvince PostalCode""".split()
)
OUTLIER_FIELDS = ["ClosePrice", "LivingArea", "DaysOnMarket"]


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    """Return SQL that trims and lowercases a string and collapses whitespace to single spaces."""
    return f"lower(regexp_replace({trim_sql(expr)}, '{WHITESPACE_PATTERN}+', ' ', 'g'))"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast(regexp_extract({expr}, '^{WHITESPACE_PATTERN}*({pattern}){WHITESPACE_PATTERN}*$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?)?"
    value = f"try_cast(rtrim(regexp_extract({expr}, '^{WHITESPACE_PATTERN}*({pattern}){WHITESPACE_PATTERN}*$', 1), 'Z') AS TIMESTAMP)"
    return f"CASE WHEN year({value}) > 0 THEN {value} END"


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage with two decimal places, using half-even rounding."""
    return (
        f"round_even(10000 * ({numerator})::DOUBLE / nullif({denominator}, 0), 0) / 100"
    )


def each(template: str, columns: list[str], separator: str = ", ") -> str:
    """Substitute each column name for ``#`` in `template` and join the results with `separator`."""
    return separator.join(template.replace("#", column) for column in columns)


def newest(table: str) -> str:
    """Return a subquery that selects the latest row per dataset and listing key."""
    return f"""(
        SELECT * FROM {table} WHERE ListingKey IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY dataset, ListingKey ORDER BY extracted_at DESC, record_id DESC) = 1
    )"""


DATASETS = "datasets AS (SELECT unnest(['sold', 'listings']) AS dataset)"

_BEYOND_FENCE = (
    "# NOT BETWEEN #_q1 - 1.5 * (#_q3 - #_q1) AND #_q3 + 1.5 * (#_q3 - #_q1)"
)

# Requires a `raw` table. Defines `typed`, `homes` (residential rows), `clean`, `fences`, `flagged` and `filtered`.
CLEANING = f"""
parsed AS (
    SELECT * REPLACE (
        {", ".join(f"{parse_timestamp_sql(name)} AS {name}" for name in DATES)},
        {", ".join(f"{number(name)} AS {name}" for name in NUMBERS)}
    ) FROM raw
),
typed AS (
    SELECT *,
        coalesce({trim_sql("PropertyType")} = 'Residential', false) AS is_home,
        coalesce(CountyOrParish, 'Missing') AS county,
        CASE dataset WHEN 'sold' THEN CloseDate ELSE ListingContractDate END AS key_date,
        strftime(key_date, '%Y-%m') AS year_month,
        coalesce(abs(Latitude) <= 90 AND abs(Longitude) <= 180 AND 0 NOT IN (Latitude, Longitude), false) AS has_point,
        coalesce(
            LivingArea <= 0 OR DaysOnMarket < 0 OR BedroomsTotal < 0 OR BathroomsTotalInteger < 0
            OR ListingContractDate IS NULL OR (dataset = 'sold' AND (ClosePrice <= 0 OR CloseDate IS NULL)),
            false
        ) AS is_unusable
    FROM parsed
),
homes AS (SELECT * FROM typed WHERE is_home),
clean AS (SELECT * FROM homes WHERE NOT is_unusable),
fences AS (
    SELECT dataset, {each("quantile_cont(#, 0.25) AS #_q1, quantile_cont(#, 0.75) AS #_q3", OUTLIER_FIELDS)}
    FROM clean GROUP BY dataset
),
flagged AS (
    SELECT clean.*,
        {each(f"coalesce({_BEYOND_FENCE}, false) AS #_out", OUTLIER_FIELDS)},
        {each("#_out", OUTLIER_FIELDS, " OR ")} AS is_outlier
    FROM clean JOIN fences USING (dataset)
),
filtered AS (SELECT * FROM flagged WHERE NOT is_outlier)"""

# Defines `raw` (the union of both record tables), `raw_homes` (its residential rows) and the CLEANING CTEs.
RECORDS = f"""{DATASETS},
raw AS (
    SELECT 'sold' AS dataset, * FROM sold_records UNION ALL BY NAME SELECT 'listings' AS dataset, * FROM listing_records
),
raw_homes AS (SELECT * FROM raw WHERE {trim_sql("PropertyType")} = 'Residential'),
{CLEANING}"""

# Requires RECORDS. Counts non-null values per dataset and source field, for both residential and clean rows.
FIELD_COUNTS = """
source_fields AS (
    SELECT * FROM (
        SELECT 'sold' AS dataset, column_name FROM (DESCRIBE sold_records)
        UNION ALL SELECT 'listings', column_name FROM (DESCRIBE listing_records)
    ) WHERE column_name NOT IN ('record_id', 'source_file', 'extracted_at')
),
filled_cells AS (
    UNPIVOT (SELECT * EXCLUDE (source_file, extracted_at) FROM raw_homes)
    ON COLUMNS(* EXCLUDE (dataset, record_id)) INTO NAME column_name VALUE cell
),
row_counts AS (
    SELECT dataset, count(record_id) AS home_rows, count(record_id) FILTER (NOT is_unusable) AS clean_rows
    FROM datasets LEFT JOIN homes USING (dataset) GROUP BY dataset
),
field_counts AS (
    SELECT dataset, column_name, home_rows, clean_rows,
        count(cell) AS filled, count(cell) FILTER (NOT is_unusable) AS filled_clean
    FROM source_fields JOIN row_counts USING (dataset)
    LEFT JOIN filled_cells USING (dataset, column_name) LEFT JOIN homes USING (dataset, record_id)
    GROUP BY ALL
)"""

RATES = f"""
observations AS (
    SELECT {parse_timestamp_sql("observation_date")} AS observed_at, {number("MORTGAGE30US")} AS rate
    FROM weekly_rates WHERE observed_at IS NOT NULL AND rate IS NOT NULL
),
monthly AS (
    SELECT strftime(observed_at, '%Y-%m') AS year_month, avg(rate) AS rate_30yr_fixed,
        count(*) AS weekly_observation_count,
        min(observed_at)::DATE AS first_weekly_observation, max(observed_at)::DATE AS last_weekly_observation
    FROM observations GROUP BY 1
)"""


def layer(table: str, prefix: str) -> str:
    """Return CTEs that parse a boundary layer into ``<prefix>_rings``, with coordinates in degrees."""
    return f"""
{prefix}_shapes AS (
    SELECT *, {trim_sql("DistrictType")} = 'Unified' AS is_unified,
        CASE json_extract_string(try_cast(geometry AS JSON), 'type')
            WHEN 'Polygon' THEN [try_cast(json_extract(geometry, 'coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(json_extract(geometry, 'coordinates') AS DOUBLE[][][][])
        END AS polygons
    FROM {table} WHERE coalesce(crs, 'EPSG:4326') IN ('EPSG:4326', 'EPSG:3857')
),
{prefix}_rings AS (
    SELECT * EXCLUDE (ring), list_transform(ring, lambda at_xy: at_xy[1]) AS given_x,
        list_transform(ring, lambda at_xy: at_xy[2]) AS given_y,
        CASE crs WHEN 'EPSG:3857' THEN list_transform(given_x, lambda x: degrees(x / 6378137)) ELSE given_x END AS xs,
        CASE crs WHEN 'EPSG:3857'
            THEN list_transform(given_y, lambda y: degrees(atan(sinh(y / 6378137)))) ELSE given_y END AS ys
    FROM (
        SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring
        FROM (
            SELECT * EXCLUDE (geometry, polygons), generate_subscripts(polygons, 1) AS polygon_no,
                unnest(polygons) AS rings
            FROM {prefix}_shapes
        )
    )
)"""


def spatial_join_sql(table: str = "district_areas", prefix: str = "current") -> str:
    """Return the CTEs for a point-in-polygon join against a boundary layer.

    Requires CLEANING. Defines ``<prefix>_edges``, ``<prefix>_matches`` and ``<prefix>_districts``.
    """
    return f"""{layer(table, prefix)},
{prefix}_edges AS (
    SELECT feature_id, polygon_no, ring_no,
        unnest(xs[:-2]) AS x1, unnest(ys[:-2]) AS y1, unnest(xs[2:]) AS x2, unnest(ys[2:]) AS y2
    FROM {prefix}_rings
),
{prefix}_boxes AS (
    SELECT feature_id, polygon_no, ring_no,
        list_min(xs) AS west, list_max(xs) AS east, list_min(ys) AS south, list_max(ys) AS north
    FROM {prefix}_rings
),
{prefix}_boxed AS MATERIALIZED (
    SELECT x, y, feature_id, polygon_no, ring_no
    FROM (SELECT DISTINCT Longitude AS x, Latitude AS y FROM typed WHERE has_point)
    JOIN {prefix}_boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
),
{prefix}_sides AS (
    SELECT x, y, feature_id, polygon_no, ring_no,
        bool_or(
            (x2 - x1) * (y - y1) = (x - x1) * (y2 - y1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
        ) AS on_border,
        count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1 AS is_inside
    FROM {prefix}_boxed JOIN {prefix}_edges USING (feature_id, polygon_no, ring_no) GROUP BY ALL
),
{prefix}_matches AS (
    SELECT DISTINCT x AS Longitude, y AS Latitude, feature_id FROM {prefix}_sides
    GROUP BY x, y, feature_id, polygon_no
    HAVING bool_or(ring_no = 1 AND is_inside) AND NOT bool_or(on_border OR (ring_no > 1 AND is_inside))
),
{prefix}_districts AS (
    SELECT Longitude, Latitude,
        arg_min(DistrictName, feature_id) AS {prefix}_district, arg_min(CountyName, feature_id) AS {prefix}_county
    FROM {prefix}_matches JOIN {prefix}_shapes USING (feature_id) WHERE is_unified GROUP BY ALL
)"""


# Defines `named` (files with metadata parsed from their names) and `best_files` (preferred file per dataset and month).
FILE_NAMES = r"""
named AS (
    SELECT *,
        CASE WHEN regexp_full_match(file_name, 'Listing[0-9]{6}\.csv') THEN 'listings'
            WHEN regexp_full_match(file_name, 'Sold[0-9]{6}(_filled)?\.csv') THEN 'sold' END AS dataset,
        CASE WHEN dataset IS NOT NULL THEN regexp_extract(file_name, '[0-9]{6}') END AS digits,
        digits[:4] || '-' || digits[5:] AS file_month,
        digits BETWEEN '202401' AND '202606' AND digits[5:] BETWEEN '01' AND '12' AS in_range,
        CASE WHEN dataset IS NOT NULL THEN contains(file_name, '_filled') END AS is_filled
    FROM extract_files
),
best_files AS (
    SELECT * FROM named WHERE dataset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, digits ORDER BY is_filled) = 1
)"""

NULL_TOKENS = """['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA', '#N/A',
    '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']"""

# Parses the selected files into `header_cells`, `lines` (with a parse status) and `records` (lists of field values).
FILES = rf"""{FILE_NAMES},
chosen AS (SELECT *, string_split(header, ',') AS names FROM best_files WHERE in_range),
header_cells AS (
    SELECT *, regexp_extract(name, '^(.+)\.[0-9]+$', 1) AS stem,
        CASE WHEN stem <> '' AND list_contains(names, stem) THEN stem
            WHEN list_position(names, name) < cell_no THEN name END AS repeat_of,
        repeat_of IS NOT NULL OR (is_filled AND name IN ('latfilled', 'lonfilled')) AS is_dropped
    FROM (SELECT *, generate_subscripts(names, 1) AS cell_no, unnest(names) AS name FROM chosen)
),
lines AS (
    SELECT dataset, file_name, file_month, names,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS tokens,
        CASE WHEN line = '' THEN 'empty'
            WHEN len(tokens) > len(names) THEN 'malformed'
            WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN 'malformed'
            ELSE 'record' END AS status
    FROM chosen JOIN extract_lines USING (file_name)
),
records AS (
    SELECT dataset, file_name, file_month, names, list_transform(
        list_transform(tokens, lambda t: CASE WHEN starts_with(t, '"') THEN replace(t[2:-2], '""', '"') ELSE t END),
        lambda cell: CASE WHEN NOT list_contains({NULL_TOKENS}, cell) THEN cell END
    ) AS cells
    FROM lines WHERE status = 'record'
)"""


def cells(columns: list[str]) -> str:
    """Return SQL that selects the given columns from a row of ``records``."""
    return each("cells[list_position(names, '#')] AS #", columns)


# Combines the FILES and CLEANING CTEs, using the parsed file records as `raw`.
FILE_RECORDS = f"{FILES}, raw AS (SELECT dataset, file_name, file_month, {cells(CORE_FIELDS)} FROM records), {CLEANING}"

# Deduplicates feed pages and flattens valid ones into records. Numbers are quoted to preserve their original text.
PAGES = r"""
landed_pages AS (
    SELECT * EXCLUDE (body),
        try_cast(regexp_replace(body, '("\w+"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') AS JSON) AS document,
        coalesce(http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS is_good,
        CASE WHEN is_good AND json_type(document, 'value') = 'ARRAY' THEN json_extract(document, '$.value[*]')
            ELSE [] END AS elements
    FROM (SELECT DISTINCT * FROM feed_pages)
),
page_records AS (
    SELECT * EXCLUDE (document, elements), generate_subscripts(elements, 1)::INT AS record_no,
        unnest(elements) AS element
    FROM landed_pages
)"""


def json_field_sql(field_name: str) -> str:
    """Return SQL that extracts a JSON field from a row of ``page_records`` as a string."""
    return f"json_extract_string(element, '{field_name}')"


def market_summary_sql(dataset: str) -> str:
    """Return the final CTE and SELECT for a dataset's market summaries by month, county, city and school district.

    Requires the CTEs from CLEANING, RATES and `spatial_join_sql`.
    """
    measures = {
        "sold": """count(ListingKey) AS sales_count, median(ClosePrice) AS median_close_price,
            avg(ClosePrice) AS average_close_price, median(ClosePrice / LivingArea) AS median_price_per_sqft,
            median(DaysOnMarket) AS median_days_on_market, avg(DaysOnMarket) AS average_days_on_market,
            median(ClosePrice / ListPrice) FILTER (ListPrice > 0) AS median_close_to_list_ratio,
            avg(rate_30yr_fixed) AS average_mortgage_rate,
            count(*) FILTER (ClosePrice > ListPrice) / count(*) AS pct_sold_above_list,
            count(*) FILTER (ClosePrice < ListPrice) / count(*) AS pct_sold_below_list""",
        "listings": """count(ListingKey) AS listing_count, median(ListPrice) AS median_list_price,
            avg(ListPrice) AS average_list_price, median(ListPrice / LivingArea) AS median_list_price_per_sqft,
            median(DaysOnMarket) AS median_days_on_market, avg(DaysOnMarket) AS average_days_on_market,
            avg(rate_30yr_fixed) AS average_mortgage_rate, count(ClosePrice) AS closed_listing_count""",
    }
    return f"""
levelled AS (
    SELECT * REPLACE (
        CASE WHEN summary_level = 'monthly' THEN year_month END AS year_month,
        CASE WHEN summary_level IN ('county', 'city') THEN county END AS CountyOrParish,
        CASE WHEN summary_level = 'city' THEN coalesce(City, 'Missing') END AS City
    ), CASE WHEN summary_level = 'school_district' THEN coalesce(current_district, 'Unassigned') END AS district
    FROM (
        SELECT *, unnest(['monthly', 'county', 'city', 'school_district']) AS summary_level
        FROM filtered LEFT JOIN monthly USING (year_month) LEFT JOIN current_districts USING (Longitude, Latitude)
        WHERE dataset = '{dataset}'
    )
)
SELECT summary_level, year_month, CountyOrParish, City, district AS UnifiedSchoolDistrict, {measures[dataset]}
FROM levelled GROUP BY ALL"""

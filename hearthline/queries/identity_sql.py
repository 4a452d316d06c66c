"""DuckDB SQL equivalents of the queries in `hearthline.queries.identity`."""

from hearthline.queries.landed_sql import RECORDS, newest, normalize_text_sql, trim_sql

DUPLICATE_KEYS = f"""
WITH {RECORDS},
versions AS (
    SELECT dataset, ListingKey, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (record_id, source_file, extracted_at) FROM raw) GROUP BY dataset, ListingKey
)
SELECT dataset, ListingKey, count(*) AS row_count, version_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT year_month) AS month_count, last(record_id ORDER BY extracted_at, record_id) AS newest_record_id
FROM typed JOIN versions USING (dataset, ListingKey) GROUP BY ALL HAVING count(*) > 1"""

LISTING_SALE_OUTCOMES = f"""
WITH {RECORDS}, current_rows AS {newest("homes")}
SELECT ListingKey, l.record_id AS listing_record_id, s.record_id AS sold_record_id,
    CASE WHEN l.record_id IS NULL THEN 'sale_only'
        WHEN s.record_id IS NULL THEN CASE l.MlsStatus WHEN 'Closed' THEN 'sale_missing' ELSE 'unsold' END
        WHEN l.MlsStatus IS DISTINCT FROM 'Closed' THEN 'listing_stale'
        WHEN l.ClosePrice IS DISTINCT FROM s.ClosePrice OR l.CloseDate::DATE IS DISTINCT FROM s.CloseDate::DATE
            THEN 'conflict'
        ELSE 'agree' END AS outcome,
    s.ClosePrice - l.ClosePrice AS close_price_difference
FROM (SELECT * FROM current_rows WHERE dataset = 'listings') l
FULL JOIN (SELECT * FROM current_rows WHERE dataset = 'sold') s USING (ListingKey)"""

# Find connected components by linking `nodes` that share a match key in `evidence` and propagating lower node IDs.
_CONNECTED_COMPONENT_CTES = """
spokes AS MATERIALIZED (
    SELECT node, min(node) OVER (PARTITION BY link) AS hub
    FROM (SELECT node, unnest(evidence) AS link FROM nodes) WHERE link IS NOT NULL
),
edges AS (SELECT node, hub AS neighbour FROM spokes UNION SELECT hub, node FROM spokes),
reached AS (
    SELECT node, node AS origin FROM nodes
    UNION
    SELECT neighbour, origin FROM reached JOIN edges USING (node) WHERE origin < neighbour
)"""

HOME_GROUPS = f"""
WITH RECURSIVE {RECORDS},
nodes AS MATERIALIZED (
    SELECT dataset, record_id, row_number() OVER (ORDER BY dataset, record_id) AS node,
        {normalize_text_sql("UnparsedAddress")} AS street, {trim_sql("PostalCode")}[:5] AS area,
        [
            CASE WHEN ListingKey IS NOT NULL THEN [ListingKey] END,
            CASE WHEN street <> '' AND area <> '' THEN [street, area] END,
            CASE WHEN has_point AND LivingArea > 0 THEN [Latitude, Longitude, LivingArea]::VARCHAR[] END
        ] AS evidence
    FROM homes
),
{_CONNECTED_COMPONENT_CTES}
SELECT member.dataset, member.record_id, head.dataset AS home_dataset, head.record_id AS home_record_id,
    count(*) OVER (PARTITION BY origin) AS home_rows
FROM (SELECT node, min(origin) AS origin FROM reached GROUP BY node) JOIN nodes member USING (node)
JOIN nodes head ON head.node = origin"""

SELLING_ATTEMPTS = f"""
WITH RECURSIVE {RECORDS},
nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY ListingContractDate, ListingKey) AS node,
        dataset = 'sold' OR MlsStatus IS NOT DISTINCT FROM 'Closed' AS is_sale,
        epoch_us(ListingContractDate) / 86400e6 AS since, since + DaysOnMarket AS until,
        {normalize_text_sql("UnparsedAddress")} AS street, {trim_sql("PostalCode")}[:5] AS area,
        [
            CASE WHEN street <> '' AND area <> '' THEN [street, area] END,
            CASE WHEN has_point AND LivingArea > 0 THEN [Latitude, Longitude, LivingArea]::VARCHAR[] END
        ] AS evidence
    FROM (FROM {newest("clean")} QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY dataset DESC) = 1)
),
{_CONNECTED_COMPONENT_CTES},
numbered AS (
    SELECT member.*, head.ListingKey AS home_key,
        (1 + sum(member.is_sale::INT) OVER (PARTITION BY origin ORDER BY member.node) - member.is_sale::INT)::INT
            AS attempt_no
    FROM (SELECT node, min(origin) AS origin FROM reached GROUP BY node) JOIN nodes member USING (node)
    JOIN nodes head ON head.node = origin
),
timed AS (
    SELECT *, greatest(since, max(until) OVER earlier) AS uncovered_since FROM numbered
    WINDOW earlier AS (PARTITION BY home_key, attempt_no ORDER BY node ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT home_key, attempt_no, count(*) AS listing_count, last(is_sale ORDER BY node) AS ended_in_sale,
    sum(greatest(until - uncovered_since, 0)) FILTER (until IS NOT NULL) AS days_on_market,
    first(OriginalListPrice ORDER BY node) FILTER (OriginalListPrice > 0)
        - last(ListPrice ORDER BY node) FILTER (ListPrice > 0) AS total_price_cut
FROM timed GROUP BY home_key, attempt_no"""

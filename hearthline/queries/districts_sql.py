"""DuckDB SQL equivalents of the queries in `hearthline.queries.districts`."""

from hearthline.queries.landed_sql import RECORDS, layer, spatial_join_sql, trim_sql

_DISTRICT_ASSIGNMENT_CTES = f"""{RECORDS}, {spatial_join_sql()},
placed AS (
    SELECT *, coalesce(current_district, 'Unassigned') AS district
    FROM flagged LEFT JOIN current_districts USING (Longitude, Latitude)
)"""

DISTRICT_OUTLINES = f"""
WITH {layer("district_areas", "current")}, {layer("district_areas_prior", "prior")}
SELECT layer, feature_id, DistrictName, CountyName, max(polygon_no)::INT AS polygon_count,
    (count(*) FILTER (ring_no > 1))::INT AS hole_count, sum(len(xs))::INT AS vertex_count,
    min(list_min(xs)) AS min_longitude, max(list_max(xs)) AS max_longitude,
    min(list_min(ys)) AS min_latitude, max(list_max(ys)) AS max_latitude
FROM (SELECT 'current' AS layer, * FROM current_rings UNION ALL SELECT 'prior', * FROM prior_rings)
WHERE is_unified GROUP BY ALL HAVING vertex_count > 0"""

DISTRICT_ASSIGNMENTS = f"""
WITH {_DISTRICT_ASSIGNMENT_CTES}
SELECT dataset, record_id, has_point AS valid_coordinates, current_district AS UnifiedSchoolDistrict,
    current_county AS UnifiedSchoolDistrictCounty
FROM placed"""

POINT_MATCHES = f"""
WITH {_DISTRICT_ASSIGNMENT_CTES}
SELECT record_id, feature_id, DistrictType, DistrictName
FROM typed LEFT JOIN current_matches USING (Longitude, Latitude) LEFT JOIN district_areas USING (feature_id)
WHERE dataset = 'sold' AND has_point"""

DISTRICT_COVERAGE = f"""
WITH {_DISTRICT_ASSIGNMENT_CTES}
SELECT dataset, count(record_id) AS input_rows, count(*) FILTER (has_point) AS valid_coordinate_rows,
    count(*) FILTER (NOT has_point) AS invalid_or_missing_coordinate_rows,
    count(current_district) AS assigned_unified_school_district_rows,
    count(*) FILTER (has_point AND current_district IS NULL) AS unassigned_valid_coordinate_rows,
    count(DISTINCT current_district) AS unique_unified_school_districts_assigned
FROM datasets LEFT JOIN placed USING (dataset) GROUP BY dataset"""

TOP_DISTRICTS_BY_COUNT = f"""
WITH {_DISTRICT_ASSIGNMENT_CTES}
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, district))::INT AS count_rank,
    district AS UnifiedSchoolDistrict, count(*) AS row_count
FROM placed GROUP BY dataset, district QUALIFY count_rank <= 25"""

DISTRICT_SCORECARD = f"""
WITH {_DISTRICT_ASSIGNMENT_CTES},
figures AS (
    SELECT district AS UnifiedSchoolDistrict, count(ListingKey) FILTER (is_sale) AS sales_count,
        count(ListingKey) FILTER (NOT is_sale) AS listing_count,
        median(ClosePrice) FILTER (is_sale) AS median_close_price,
        median(ClosePrice / LivingArea) FILTER (is_sale) AS median_price_per_sqft,
        median(DaysOnMarket) FILTER (is_sale) AS median_days_on_market,
        avg(coalesce(ClosePrice > ListPrice, false)::INT) FILTER (is_sale) AS pct_sold_above_list
    FROM (SELECT *, dataset = 'sold' AS is_sale FROM placed WHERE NOT is_outlier) GROUP BY district
),
ranks AS (
    SELECT UnifiedSchoolDistrict, (rank() OVER (ORDER BY median_close_price DESC))::INT AS price_rank
    FROM figures WHERE UnifiedSchoolDistrict <> 'Unassigned' AND sales_count >= 10 AND median_close_price IS NOT NULL
),
market AS (SELECT median(ClosePrice / LivingArea) FROM filtered WHERE dataset = 'sold')
SELECT figures.*, 100 * median_price_per_sqft / (SELECT * FROM market) AS price_index, price_rank
FROM figures LEFT JOIN ranks USING (UnifiedSchoolDistrict)"""

BOUNDARY_CHANGES = f"""
WITH {_DISTRICT_ASSIGNMENT_CTES}, {spatial_join_sql("district_areas_prior", "prior")},
pairs AS (
    SELECT coalesce(prior_district, 'Unassigned') AS prior_district, district AS current_district, ClosePrice
    FROM placed LEFT JOIN prior_districts USING (Longitude, Latitude) WHERE dataset = 'sold'
)
SELECT prior_district, current_district, prior_district <> current_district AS changed, count(*) AS row_count,
    median(ClosePrice) AS median_close_price
FROM pairs GROUP BY ALL"""

NEAREST_DISTRICTS = f"""
WITH {_DISTRICT_ASSIGNMENT_CTES},
lost AS (
    SELECT record_id, Longitude AS x, Latitude AS y FROM placed
    WHERE dataset = 'sold' AND has_point AND current_district IS NULL
),
near AS MATERIALIZED (
    SELECT record_id, x, y, feature_id, DistrictName, polygon_no, ring_no
    FROM lost JOIN current_boxes ON x BETWEEN west - 0.06 AND east + 0.06 AND y BETWEEN south - 0.06 AND north + 0.06
    JOIN current_shapes USING (feature_id) WHERE is_unified AND DistrictName IS NOT NULL
),
projected AS (
    SELECT *, x2 - x1 AS dx, y2 - y1 AS dy,
        least(1, greatest(0, coalesce(((x - x1) * dx + (y - y1) * dy) / nullif(dx * dx + dy * dy, 0), 0))) AS along
    FROM near JOIN current_edges USING (feature_id, polygon_no, ring_no)
),
nearest AS (
    SELECT record_id, feature_id, DistrictName,
        round(min(sqrt((x - x1 - along * dx) ^ 2 + (y - y1 - along * dy) ^ 2)), 7) AS distance_degrees
    FROM projected GROUP BY record_id, feature_id, DistrictName HAVING distance_degrees <= 0.05
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY distance_degrees, feature_id) = 1
)
SELECT record_id, feature_id, DistrictName, distance_degrees FROM lost LEFT JOIN nearest USING (record_id)"""

POSTAL_CODE_DISTRICTS = f"""
WITH {_DISTRICT_ASSIGNMENT_CTES},
coded AS (
    SELECT record_id, has_point, district,
        nullif(regexp_extract({trim_sql("PostalCode")}, '^[0-9]{{5}}'), '') AS postal_code
    FROM placed WHERE dataset = 'listings'
),
winners AS (
    SELECT postal_code, district, count(*) AS votes,
        (sum(count(*)) OVER (PARTITION BY postal_code))::BIGINT AS all_votes
    FROM coded WHERE has_point GROUP BY postal_code, district
    QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY votes DESC, district) = 1
)
SELECT record_id, postal_code, winners.district AS inferred_district, coalesce(all_votes, 0) AS vote_count,
    votes / all_votes AS vote_share
FROM coded LEFT JOIN winners USING (postal_code) WHERE NOT has_point"""

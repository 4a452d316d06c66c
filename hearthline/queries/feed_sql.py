"""DuckDB SQL equivalents of the queries in `hearthline.queries.feed`."""

from hearthline.datasets import SOLD
from hearthline.queries.landed_sql import (
    NULL_TOKENS,
    PAGES,
    each,
    json_field_sql,
    number,
    parse_timestamp_sql,
    trim_sql,
)

_LATEST_RECORDS = """page_records SEMI JOIN (
    SELECT board_id, dataset, request_month, max(pull_id) AS pull_id FROM landed_pages GROUP BY ALL
) USING (board_id, dataset, request_month, pull_id)"""


def _field_as_text_sql(name: str) -> str:
    is_boolean = (
        f"json_type(element, '{name}') = 'BOOLEAN'" if name.endswith("YN") else "false"
    )
    return f"if({is_boolean}, if({json_field_sql(name)} = 'true', 'True', 'False'), {json_field_sql(name)}) AS {name}"


FEED_RECORDS = f"""
WITH {PAGES}
SELECT page_id, pull_id, board_id, dataset, request_month, fetched_at, record_no, {", ".join(map(_field_as_text_sql, SOLD.fields))}
FROM page_records"""

LISTING_EXTRACT_RECORDS = f"""
WITH {PAGES}
SELECT page_id, record_no, board_id, request_month,
    {each(json_field_sql("#") + " AS #", ["ListingKey", "MlsStatus", "PropertyType", "City", "UnparsedAddress"])},
    {parse_timestamp_sql(json_field_sql("ListingContractDate"))} AS ListingContractDate, {number(json_field_sql("ListPrice"))} AS ListPrice
FROM {_LATEST_RECORDS}
WHERE dataset = 'listings' AND strftime(ListingContractDate, '%Y-%m') = request_month"""

SOLD_EXTRACT_RECORDS = f"""
WITH {PAGES}
SELECT page_id, record_no, board_id, request_month,
    {each(json_field_sql("#") + " AS #", ["ListingKey", "PropertyType", "ListOfficeName", "Flooring"])},
    {parse_timestamp_sql(json_field_sql("CloseDate"))} AS CloseDate, {number(json_field_sql("ClosePrice"))} AS ClosePrice,
    CASE json_type(element, 'PoolPrivateYN') WHEN 'BOOLEAN' THEN {json_field_sql("PoolPrivateYN")} = 'true' END AS PoolPrivateYN
FROM {_LATEST_RECORDS}
WHERE dataset = 'sold' AND {json_field_sql("MlsStatus")} = 'Closed' AND strftime(CloseDate, '%Y-%m') = request_month"""

_CSV_CELL = f"CASE WHEN NOT list_contains({NULL_TOKENS}, cell) THEN cell END"

COMBINED_FEED_SALES = f"""
WITH {PAGES},
exported AS (
    SELECT sales.* EXCLUDE (PoolPrivateYN), {_field_as_text_sql("PoolPrivateYN")}, list_transform(
        [ListingKey, {json_field_sql("UnparsedAddress")}, ListOfficeName], lambda cell: {_CSV_CELL}
    ) AS cells
    FROM ({SOLD_EXTRACT_RECORDS}) sales JOIN page_records USING (page_id, record_no)
)
SELECT 'Sold' || replace(request_month, '-', '') || '.csv' AS file_name, cells[1] AS ListingKey,
    cells[2] AS UnparsedAddress, cells[3] AS ListOfficeName, CloseDate, ClosePrice, PoolPrivateYN
FROM exported WHERE request_month BETWEEN '2024-01' AND '2026-06' AND {trim_sql("PropertyType")} = 'Residential'"""

FEED_PULL_AUDIT = f"""
WITH {PAGES}
SELECT pull_id, board_id, dataset, request_month, count(*) AS page_count, count(*) FILTER (NOT is_good) AS bad_pages,
    sum(len(elements))::BIGINT AS record_count,
    bool_and(is_good) AND list(page_no::BIGINT ORDER BY page_no) = range(1, count(*) + 1)
        AND arg_max(json_extract_string(document, '$."@odata.nextLink"') IS NULL, page_no) AS complete,
    pull_id < max(pull_id) OVER (PARTITION BY board_id, dataset, request_month) AS superseded,
    max(fetched_at) AS last_fetched_at
FROM landed_pages GROUP BY pull_id, board_id, dataset, request_month"""

CURRENT_LISTINGS = f"""
WITH {PAGES}
SELECT {json_field_sql("ListingKey")} AS ListingKey, page_id, {json_field_sql("MlsStatus")} AS MlsStatus,
    {number(json_field_sql("ListPrice"))} AS ListPrice, {number(json_field_sql("ClosePrice"))} AS ClosePrice,
    min(fetched_at) OVER (PARTITION BY ListingKey) AS first_seen_at, fetched_at AS last_seen_at
FROM page_records WHERE ListingKey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY fetched_at DESC, page_id DESC, record_no DESC) = 1"""

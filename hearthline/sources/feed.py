"""Read and parse raw pages from the listing feed.

A pull requests one dataset and month from one member board and receives a paginated JSON response. Pages may be
duplicated, truncated or replaced by an error message, and a pull may be rerun weeks later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import Dataset
from hearthline.functions.arithmetic import null_as_false
from hearthline.functions.dates import month_key
from hearthline.functions.parsing import parse_timestamp
from hearthline.operators.frames import with_columns_evaluated_once
from hearthline.operators.joins import lookup_join
from hearthline.operators.ranking import deduplicate_by_key
from hearthline.runtime.filesystem import require_path

PAGE_SCHEMA = (
    "page_id BIGINT, pull_id BIGINT, board_id BIGINT, dataset STRING, request_month STRING, page_no INT, "
    "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
)
REQUEST_KEYS = ("board_id", "dataset", "request_month")

_NEXT_LINK = "@odata.nextLink"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures the text since the previous match, then the next JSON number outside a string literal.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}\]])"
)
# Matches a yes/no field whose value is a JSON boolean.
_BOOLEAN_MEMBER = r'"(\w++)(?<=YN)"\s*+:\s*+(true|false)'
_BOOLEAN_SUFFIX = "_boolean"


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read raw pages from Parquet if `path` ends in ``.parquet``, otherwise from a folder of JSON files."""
    if not path.rstrip("/").endswith(".parquet"):
        return read_page_files(spark, path)
    require_path(spark, path, "table of feed pages")
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses saved as ``<dataset>/<yyyy-MM>/<board_id>/<pull_id>/<page_no>.json``, one row per page."""
    require_path(spark, folder, "folder of feed pages")
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path_parts = F.slice(
        F.split(F.regexp_replace("_metadata.file_path", r"\.json\z", ""), "/"), -5, 5
    )
    return files.select(
        F.xxhash64(path_parts).alias("page_id"),
        path_parts[3].cast("bigint").alias("pull_id"),
        path_parts[2].cast("bigint").alias("board_id"),
        path_parts[0].alias("dataset"),
        path_parts[1].alias("request_month"),
        path_parts[4].cast("int").alias("page_no"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id``. Only rows with a duplicated ID are shuffled."""
    return deduplicate_by_key(pages, "page_id", ["fetched_at"])


def get_latest_pull_ids(pages: DataFrame) -> DataFrame:
    """Return the maximum ``pull_id`` for each board, dataset and month."""
    return pages.groupBy(*REQUEST_KEYS).agg(F.max("pull_id").alias("pull_id"))


def filter_latest_pulls(pages: DataFrame) -> DataFrame:
    """Keep the pages of each request's latest pull. A rerun supersedes earlier pulls even if it failed midway."""
    return lookup_join(
        pages, get_latest_pull_ids(pages), [*REQUEST_KEYS, "pull_id"], "left_semi"
    )


def decode_pages(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each ``body`` once and replace it with ``body_bytes``, ``is_good``, ``has_next`` and a ``records`` array.

    A page is valid if its status is 200 and its body is one complete JSON object; invalid pages have no records.
    Records contain only `fields`, as strings, with numbers preserved exactly as written.
    """
    boolean_fields = [
        f"{name}{_BOOLEAN_SUFFIX}: BOOLEAN" for name in fields if name.endswith("YN")
    ]
    record_schema = f"STRUCT<{', '.join([*(f'{name}: STRING' for name in fields), *boolean_fields])}>"
    # Spark's parser would normalize 1.50 to 1.5, and cannot distinguish true from "true" in a field read as a string.
    body = F.regexp_replace(
        F.when(F.col("http_status") == 200, F.col("body")), _NEXT_NUMBER, '$1"$2"'
    )
    if boolean_fields:
        body = F.regexp_replace(body, _BOOLEAN_MEMBER, f'$0,"$1{_BOOLEAN_SUFFIX}":$2')

    # The parser stops after the first JSON value and returns partial results. Wrap the body in two sentinels holding
    # its hash, which it cannot forge: the body is the second of three elements only if it is exactly one JSON value.
    digest = F.xxhash64("body").cast("string")
    wrapped = F.concat(
        F.lit('{"items":[{"seal":"'),
        digest,
        F.lit('"},'),
        body,
        F.lit(',{"seal":"'),
        digest,
        F.lit('"}]}'),
    )
    item_schema = (
        f"STRUCT<seal: STRING, value: ARRAY<{record_schema}>, `{_NEXT_LINK}`: STRING>"
    )
    items = F.from_json(wrapped, f"items ARRAY<{item_schema}>", _STRICT_JSON_OPTIONS)[
        "items"
    ]
    first, page, last = (F.get("items", index) for index in range(3))
    is_valid = null_as_false(
        (F.array_size("items") == 3)
        & (first["seal"] == digest)
        & (last["seal"] == digest)
        & page.isNotNull()
    )
    # A single non-object element makes Spark return null for the whole array, so fall back to parsing each element.
    elements = F.from_json(body, "value ARRAY<STRING>")["value"]
    records = F.coalesce(
        page["value"],
        F.transform(elements, lambda element: F.from_json(element, record_schema)),
    )
    decoded_cols = {
        "body_bytes": F.octet_length("body"),
        "is_good": is_valid,
        "has_next": page[_NEXT_LINK].isNotNull(),
        "records": F.coalesce(
            F.when(is_valid, records), F.array().cast(f"ARRAY<{record_schema}>")
        ),
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(pages, {"items": items}), decoded_cols
    ).drop("items", "body")


def bad_pages(decoded: DataFrame) -> DataFrame:
    """Return the invalid pages to quarantine, each with a ``reason``.

    The body stays in the landing area, because a truncated one may contain sensitive fields such as email addresses.
    """
    reason = (
        F.when(~null_as_false(F.col("http_status") == 200), "error status")
        .when(~null_as_false(F.col("body_bytes") > 0), "no body")
        .otherwise("not a JSON object")
    )
    return (
        decoded.filter(~F.col("is_good"))
        .drop("is_good", "has_next", "records")
        .withColumn("reason", reason)
    )


def page_records(decoded: DataFrame, typed_yes_no: bool = False) -> DataFrame:
    """Explode pages into one row per record: page columns, ``record_no`` (one-based within the page) and string fields.

    JSON booleans in yes/no fields become the strings ``True`` or ``False``. With `typed_yes_no`, those fields are
    returned as booleans instead, and non-boolean values become null.
    """
    field_names = decoded.schema["records"].dataType.elementType.names

    def build_field_expr(name: str) -> str:
        if name + _BOOLEAN_SUFFIX not in field_names:
            return f"record.{name}"
        boolean_expr = f"record.{name}{_BOOLEAN_SUFFIX}"
        string_expr = f"CASE {boolean_expr} WHEN true THEN 'True' WHEN false THEN 'False' ELSE record.{name} END"
        return f"{boolean_expr if typed_yes_no else string_expr} AS {name}"

    page_cols = ["page_id", "pull_id", *REQUEST_KEYS, "fetched_at"]
    exploded = decoded.select(
        *page_cols, F.posexplode("records").alias("position", "record")
    )
    field_exprs = (
        build_field_expr(name)
        for name in field_names
        if not name.endswith(_BOOLEAN_SUFFIX)
    )
    return exploded.selectExpr(*page_cols, "position + 1 AS record_no", *field_exprs)


def answers_request(dataset: Dataset) -> Column:
    """Return whether a record matches its request: in this dataset, in the requested month and, for sales, closed."""
    matches_dataset = F.col("dataset") == dataset.name
    if dataset.closed_deals:
        matches_dataset &= F.col("MlsStatus") == "Closed"
    return null_as_false(
        matches_dataset
        & (month_key(parse_timestamp(dataset.key_date)) == F.col("request_month"))
    )


def audit_pulls(pages: DataFrame) -> DataFrame:
    """Report each pull's page and record counts, whether pagination completed, and whether a rerun superseded it."""
    # Decode first to drop the bodies, so only a few counts per page are shuffled.
    decoded = decode_pages(pages, ["ListingKey"]).withColumn(
        "records", F.array_size("records")
    )
    page_count = F.sum("pages")
    is_contiguous = (
        (F.min("page_no") == 1)
        & (F.max("page_no") == page_count)
        & (F.count("*") == page_count)
    )
    pulls = (
        decoded.dropDuplicates(["page_id"])
        .groupBy("pull_id", *REQUEST_KEYS, "page_no")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(~F.col("is_good")).alias("bad"),
            F.sum("records").alias("records"),
            F.bool_or("has_next").alias("has_next"),
            F.max("fetched_at").alias("fetched_at"),
        )
        .groupBy("pull_id", *REQUEST_KEYS)
        .agg(
            page_count.alias("page_count"),
            F.sum("bad").alias("bad_pages"),
            F.sum("records").alias("record_count"),
            (
                (F.sum("bad") == 0) & is_contiguous & ~F.max_by("has_next", "page_no")
            ).alias("complete"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    latest_pulls = get_latest_pull_ids(pages).withColumnRenamed(
        "pull_id", "latest_pull_id"
    )
    return lookup_join(pulls, latest_pulls, REQUEST_KEYS).select(
        "pull_id",
        *REQUEST_KEYS,
        "page_count",
        "bad_pages",
        "record_count",
        "complete",
        (F.col("pull_id") < F.col("latest_pull_id")).alias("superseded"),
        "last_fetched_at",
    )

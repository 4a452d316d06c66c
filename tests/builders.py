"""Builders for small test inputs. All names, addresses and prices are synthetic."""

import csv
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hearthline.datasets import SOLD, Dataset
from hearthline.operators.frames import literal_frame
from hearthline.sources.feed import PAGE_SCHEMA
from hearthline.sources.tables import record_schema

DEFAULT_SALE = {
    "PropertyType": "Residential",
    "MlsStatus": "Closed",
    "ListingContractDate": "2024-01-02",
    "PurchaseContractDate": "2024-01-10",
    "CloseDate": "2024-01-25",
    "ListPrice": "500000",
    "ClosePrice": "510000",
    "LivingArea": "1500",
    "DaysOnMarket": "8",
    "BedroomsTotal": "3",
    "BathroomsTotalInteger": "2",
    "Latitude": "34.5",
    "Longitude": "-117.5",
    "CountyOrParish": "Alder",
    "City": "Birchton",
}

LAYER_SCHEMA = "feature_id BIGINT, DistrictType STRING, DistrictName STRING, CountyName STRING, crs STRING, geometry STRING"


def records(
    spark: SparkSession, *overrides: Mapping, dataset: Dataset = SOLD
) -> DataFrame:
    """Build a raw record DataFrame with one default sale per mapping of overrides. IDs and keys start at 1."""
    columns = ["record_id", "source_file", "extracted_at", *dataset.fields]
    lineage = {"source_file": "Sold202401.csv", "extracted_at": datetime(2024, 2, 1)}
    rows = (
        {
            "record_id": record_id,
            "ListingKey": f"K{record_id}",
            **lineage,
            **DEFAULT_SALE,
            **override,
        }
        for record_id, override in enumerate(overrides, start=1)
    )
    return literal_frame(
        spark,
        ([row.get(name) for name in columns] for row in rows),
        record_schema(dataset),
    )


def make_page(page_id: int, body: str | Sequence | None, **overrides: object) -> tuple:
    """Build one feed page row. A list `body` is serialized to JSON as the page's records."""
    payload = (
        body if body is None or isinstance(body, str) else json.dumps({"value": body})
    )
    request = {
        "pull_id": 1,
        "board_id": 1,
        "dataset": "sold",
        "request_month": "2024-01",
        "page_no": 1,
    }
    row = {
        "page_id": page_id,
        **request,
        "fetched_at": datetime(2024, 2, 1),
        "http_status": 200,
        "body": payload,
    }
    return tuple((row | overrides).values())


def pages(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame of feed pages."""
    return literal_frame(spark, rows, PAGE_SCHEMA)


def make_square(west: float, south: float, size: float) -> list[list[float]]:
    """Build the closed coordinate ring of a square."""
    east, north = west + size, south + size
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_polygon(*rings: Sequence) -> str:
    """Build a GeoJSON polygon from an exterior ring followed by any holes."""
    return json.dumps({"type": "Polygon", "coordinates": rings})


def layer(spark: SparkSession, *features: Mapping) -> DataFrame:
    """Build a boundary layer with one default unified district per mapping of overrides. IDs start at 1."""
    defaults = {
        "DistrictType": "Unified",
        "DistrictName": None,
        "CountyName": None,
        "crs": None,
        "geometry": None,
    }
    rows = [
        (feature_id, *(defaults | feature).values())
        for feature_id, feature in enumerate(features, start=1)
    ]
    return literal_frame(spark, rows, LAYER_SCHEMA)


def write_extract(
    path: Path,
    rows: Iterable[Mapping],
    header: Sequence[str] = ("ListingKey", *DEFAULT_SALE),
) -> None:
    """Write a monthly CSV file with one default sale per mapping of overrides."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, header, extrasaction="ignore")
        writer.writeheader()
        for index, row in enumerate(rows):
            writer.writerow(
                {"ListingKey": f"{path.stem}-{index}", **DEFAULT_SALE, **row}
            )


def read_report(path: str | Path) -> list[dict[str, str]]:
    """Read the rows of a CSV output directory in part-file order."""
    rows = []
    for part in sorted(Path(path).glob("part-*.csv")):
        with part.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def file_stamps(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each part file under `folder`, for asserting that it was not rewritten."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column in row order."""
    return [row[name] for row in df.collect()]


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each `key` value to the given column's value, or to a tuple for multiple columns."""
    get_values = itemgetter(*columns)
    return {row[key]: get_values(row) for row in df.collect()}

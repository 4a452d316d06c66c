"""Read and parse the weekly series of 30-year fixed mortgage rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import RATE
from hearthline.errors import require_columns
from hearthline.operators.casting import cast_fields
from hearthline.runtime.filesystem import require_path

# Column names in the published series.
DATE_COLUMN = "observation_date"
RATE_COLUMN = "MORTGAGE30US"
WEEKLY_RATE_SCHEMA = f"{DATE_COLUMN} STRING, {RATE_COLUMN} STRING"


def read_weekly_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw series as strings: Parquet if `path` ends in ``.parquet``, otherwise CSV with a header."""
    require_path(spark, path, "weekly rate series")
    reader = spark.read.schema(WEEKLY_RATE_SCHEMA)
    if path.rstrip("/").endswith(".parquet"):
        return reader.parquet(path)
    return reader.csv(path, header=True, enforceSchema=False)


def rate_observations(weekly_rates: DataFrame) -> DataFrame:
    """Return rows with a parsable date and rate as ``observed_at, rate_30yr_fixed``. Weeks are not deduplicated."""
    require_columns(weekly_rates, [DATE_COLUMN, RATE_COLUMN], "the weekly rate series")
    renamed = weekly_rates.select(
        F.col(DATE_COLUMN).alias("observed_at"), F.col(RATE_COLUMN).alias(RATE)
    )
    return cast_fields(renamed, dates=["observed_at"], numbers=[RATE]).dropna()

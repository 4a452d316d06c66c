"""Hierarchical location effects, with estimates for sparse locations shrunk towards their parent location."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.text import postal_area, normalise_text
from hearthline.operators.frames import stack
from hearthline.operators.joins import Lookup
from hearthline.operators.outliers import Fence
from hearthline.runtime.concurrency import map_concurrently
from hearthline.runtime.scratch import checkpoint
from hearthline.sinks.outputs import write_parquet
from hearthline.sources.tables import read_parquet

LOCATION_FIELDS = ("CountyOrParish", "City", "PostalCode")
LOCATION_KEYS = ("county_key", "city_key", "postal_area_key")


def add_location_keys(df: DataFrame) -> DataFrame:
    """Add hashed keys for the county, the city within the county, and the postal area within the city."""
    key_parts = [
        normalise_text("CountyOrParish"),
        normalise_text("City"),
        postal_area("PostalCode"),
    ]
    key_parts = [F.coalesce(part, F.lit("")) for part in key_parts]
    return df.withColumns(
        {
            key: F.xxhash64(*key_parts[: depth + 1])
            for depth, key in enumerate(LOCATION_KEYS)
        }
    )


@dataclass(frozen=True)
class PlaceEffects:
    """Additive county, city and postal area effects, each relative to its parent level."""

    levels: Sequence[Lookup]

    @classmethod
    def fit(
        cls,
        keyed_df: DataFrame,
        residual: Column,
        prior_weight: float,
        weight: Column | None = None,
    ) -> "PlaceEffects":
        """Fit location effects to `residual` in one pass. `keyed_df` must contain the location keys.

        A location's effect is the sum of its remaining residuals, divided by its total weight plus `prior_weight`.
        The prior shrinks the effect of a location with few rows towards 0.
        """
        total_weight = F.count("*") if weight is None else F.sum(weight)
        by_location = keyed_df.groupBy(*LOCATION_KEYS)
        totals_df = checkpoint(
            by_location.agg(
                F.sum(residual).alias("residual"), total_weight.alias("weight")
            )
        )
        levels = []
        for key in LOCATION_KEYS:
            effect = F.sum("residual") / (F.sum("weight") + prior_weight)
            levels.append(
                Lookup(totals_df.groupBy(key).agg(effect.alias("effect")), [key])
            )
            joined_df = levels[-1].join(totals_df)
            remaining_residual = F.col("residual") - F.col("effect") * F.col("weight")
            totals_df = joined_df.withColumn("residual", remaining_residual).drop(
                "effect"
            )
        return cls(levels)

    @classmethod
    def fit_level(
        cls, keyed_df: DataFrame, field: str, fence: Fence, prior_weight: float
    ) -> "PlaceEffects":
        """Fit location effects to a field's deviation from the midpoint of Q1 and Q3, clipping outliers to `fence`."""
        midpoint = 0.0 if fence.q1 is None else (fence.q1 + fence.q3) / 2
        return cls.fit(
            keyed_df.dropna(subset=field), fence.clip(field) - midpoint, prior_weight
        )

    def add_to(self, keyed_df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's total location effect as `output_col`. An unseen location falls back to its parent."""
        df = keyed_df.withColumn(output_col, F.lit(0.0))
        for level in self.levels:
            df = (
                level.join(df)
                .withColumn(
                    output_col, F.col(output_col) + F.coalesce("effect", F.lit(0.0))
                )
                .drop("effect")
            )
        return df

    def save(self, path: str) -> None:
        """Write the effects as one Parquet table."""
        write_parquet(stack(level.rows for level in self.levels), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PlaceEffects":
        """Load effects written by `save`."""
        df = read_parquet(spark, path, "place effects")
        levels = map_concurrently(
            spark,
            lambda key: Lookup(df.select(key, "effect").dropna(), [key]),
            LOCATION_KEYS,
        )
        return cls(levels)

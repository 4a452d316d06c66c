"""Home valuation from property features, location and sale date. List prices are never used."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.datasets import RATE
from hearthline.functions.arithmetic import clipped
from hearthline.models.inputs import (
    input_array,
    plausible,
    split_by_close_date,
    with_prior_examples,
    with_vector,
)
from hearthline.models.places import (
    LOCATION_FIELDS,
    LOCATION_KEYS,
    PlaceEffects,
    add_location_keys,
)
from hearthline.operators.features import with_features
from hearthline.operators.joins import lookup_join
from hearthline.operators.outliers import fit_fences, is_outlier
from hearthline.operators.quantiles import median, summarize
from hearthline.runtime.concurrency import run_concurrently
from hearthline.runtime.filesystem import read_marker, write_marker
from hearthline.runtime.scratch import materialize
from hearthline.sinks.outputs import Output

# Property subtypes that are priced differently from a single-family house, and amenities that raise the price.
SUBTYPES = ("Condominium", "Townhouse", "Duplex", "ManufacturedOnLand", "Cabin")
AMENITIES = (
    "PoolPrivateYN",
    "ViewYN",
    "WaterfrontYN",
    "FireplaceYN",
    "NewConstructionYN",
)
VALUATION_FIELDS = (
    "CloseDate",
    "LivingArea",
    "BedroomsTotal",
    "BathroomsTotalInteger",
    "LotSizeAcres",
    "YearBuilt",
    "PropertySubType",
    *AMENITIES,
    *LOCATION_FIELDS,
)

# Prior price, assumed in the absence of training data.
PRIOR_PRICE = 750_000
# A location effect estimated from this many sales is shrunk by half.
PLACE_PRIOR_SALES = 1.5
# Sample weight for price outliers, which are most likely data entry errors.
OUTLIER_WEIGHT = 0.01
# Log price residuals are clipped to this magnitude to limit one sale's influence on its location effect.
MAX_RESIDUAL = 1.5
RIDGE_PENALTY = 1e-3


def _feature_expressions(cutoff: date) -> list[str]:
    return [
        *plausible("ln(LivingArea)", math.log(200), math.log(20_000)),
        *plausible("BedroomsTotal", 0, 12),
        *plausible("BathroomsTotalInteger", 0, 12),
        *plausible("ln(LotSizeAcres)", math.log(0.01), math.log(20)),
        *plausible("YearBuilt", 1850, cutoff.year + 5),
        *plausible(f"datediff(CloseDate, DATE '{cutoff.isoformat()}') / 365.25", -5, 2),
        *plausible(RATE, 1, 12),
        *(f"PropertySubType <=> '{subtype}'" for subtype in SUBTYPES),
        *(f"lower({amenity}) <=> 'true'" for amenity in AMENITIES),
    ]


@dataclass(frozen=True)
class PriceModel:
    """A model of log price as a linear function of the features plus a location effect."""

    cutoff: date
    traits: LinearRegressionModel
    places: PlaceEffects

    @classmethod
    def fit(cls, sales: DataFrame, cutoff: date) -> "PriceModel":
        """Fit the model on typed sales that have a close price and the rate column.

        Initial location effects are estimated from the price per square foot. The regression is fitted to the log
        price net of those effects, and the final location effects to the log price net of the regression's prediction.
        """
        feature_exprs = _feature_expressions(cutoff)
        log_price = F.col("price")
        location_effect = F.col("place")
        train_df = materialize(
            add_location_keys(sales)
            .withColumns(
                {"inputs": input_array(feature_exprs), "price": F.log("ClosePrice")}
            )
            .select(
                *LOCATION_KEYS,
                "inputs",
                log_price,
                (log_price - F.log("LivingArea")).alias("per_sqft"),
            )
        )
        fences = fit_fences(train_df, ["price", "per_sqft"], reach=2.0)
        initial_effects = PlaceEffects.fit_level(
            train_df, "per_sqft", fences["per_sqft"], PLACE_PRIOR_SALES
        )

        labelled_df = initial_effects.add_to(train_df, "place").withColumns(
            {
                "label": log_price - location_effect,
                "weight": F.when(is_outlier(fences), OUTLIER_WEIGHT).otherwise(1.0),
            }
        )
        lr = LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"
        )
        lr_model = lr.fit(
            with_prior_examples(
                labelled_df, len(feature_exprs), [math.log(PRIOR_PRICE)], OUTLIER_WEIGHT
            )
        )

        weight = F.col("weight")
        residual = weight * clipped(
            log_price - F.col("prediction"), -MAX_RESIDUAL, MAX_RESIDUAL
        )
        effects = PlaceEffects.fit(
            lr_model.transform(with_vector(labelled_df)),
            residual,
            PLACE_PRIOR_SALES,
            weight,
        )
        return cls(cutoff, lr_model, effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_price``, in whole dollars. Null features and unseen locations are allowed."""
        features_df = with_vector(
            add_location_keys(df).withColumn(
                "inputs", input_array(_feature_expressions(self.cutoff))
            )
        )
        scored_df = self.places.add_to(self.traits.transform(features_df), "place")
        predicted_price = F.ceil(F.exp(F.col("prediction") + F.col("place"))).cast(
            "double"
        )
        return scored_df.select(*df.columns, predicted_price.alias("predicted_price"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a directory."""
        run_concurrently(
            spark,
            lambda: self.traits.write()
            .session(spark)
            .overwrite()
            .save(f"{path}/traits"),
            lambda: self.places.save(f"{path}/places"),
        )
        write_marker(spark, f"{path}/cutoff.json", self.cutoff.isoformat())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model written by `save`."""
        effects, lr_model = run_concurrently(
            spark,
            lambda: PlaceEffects.load(spark, f"{path}/places"),
            lambda: LinearRegressionModel.read().session(spark).load(f"{path}/traits"),
        )
        return cls(
            date.fromisoformat(read_marker(spark, f"{path}/cutoff.json")),
            lr_model,
            effects,
        )


def add_baseline_price(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``baseline_price``: area times the county's median price per square foot, or else the median price."""
    features_df = with_features(train_df, "close_price_per_sqft")
    county_df = summarize(
        features_df, ["CountyOrParish"], {"_per_sqft": median("close_price_per_sqft")}
    )
    median_price = summarize(features_df, [], {"price": median("ClosePrice")}).first()[
        "price"
    ]
    baseline = F.coalesce(F.col("LivingArea") * F.col("_per_sqft"), F.lit(median_price))
    return (
        lookup_join(df, county_df, ["CountyOrParish"])
        .withColumn("baseline_price", baseline)
        .drop("_per_sqft")
    )


def train_and_evaluate_model(
    sales: DataFrame, cutoff: date, output: Output
) -> DataFrame:
    """Fit and save a model on the sales before `cutoff`, score the later sales, and report the errors."""
    train_df, test_df = split_by_close_date(
        materialize(sales.filter(F.col("ClosePrice").isNotNull())), cutoff
    )
    model_path = output.model_path("close_price")
    _, test_df = run_concurrently(
        output.spark,
        lambda: PriceModel.fit(train_df, cutoff).save(output.spark, model_path),
        lambda: add_baseline_price(test_df, train_df),
    )
    estimate_cols = ["predicted_price", "baseline_price"]
    predictions_df = PriceModel.load(output.spark, model_path).predict(test_df)
    valuations = output.write_table(
        "valuations", predictions_df.select("record_id", "ClosePrice", *estimate_cols)
    )

    errors_df = valuations.withColumns(
        {name: F.abs(F.col(name) / F.col("ClosePrice") - 1) for name in estimate_cols}
    )
    metrics = {
        "model_median_error": median("predicted_price"),
        "baseline_median_error": median("baseline_price"),
    }
    output.write_report(
        "valuation_error",
        summarize(errors_df, [], {"row_count": F.count("*"), **metrics}),
    )
    return valuations

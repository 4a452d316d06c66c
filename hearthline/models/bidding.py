"""Predict the probability that a home under contract closes above list price, using features known at offer acceptance."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.arithmetic import fraction_where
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
from hearthline.operators.rates import add_rate_as_of
from hearthline.runtime.concurrency import run_concurrently
from hearthline.runtime.scratch import materialize
from hearthline.sinks.outputs import Output

LABEL_COLUMN = "sold_above_list_flag"
BIDDING_FIELDS = (
    "ListPrice",
    "OriginalListPrice",
    "DaysOnMarket",
    "LivingArea",
    "ListingContractDate",
    "PurchaseContractDate",
    *LOCATION_FIELDS,
)

_FEATURE_EXPRESSIONS = (
    *plausible("ln(1 + DaysOnMarket)", 0, 10),
    "coalesce(exp(-DaysOnMarket / 30), 0)",
    *plausible("ln(try_divide(ListPrice, OriginalListPrice))", -0.5, 0.5),
    "coalesce(ListPrice < OriginalListPrice, false)",
    *plausible("ln(try_divide(ListPrice, LivingArea))", math.log(50), math.log(5_000)),
    *plausible("offer_rate", 1, 12),
    "coalesce(month(offered_at) BETWEEN 3 AND 6, false)",
)

RIDGE_PENALTY = 1e-2
# Each sale has weight p(1 - p), about 0.2, so a location effect based on roughly 100 sales is shrunk by half.
LOCATION_PRIOR_WEIGHT = 20.0
SCORE_DECIMALS = 6


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds() -> Column:
    return vector_to_array(F.col("rawPrediction"))[1]


def add_offer_rate(contracts: DataFrame, weekly_rates: DataFrame) -> DataFrame:
    """Add ``offered_at`` and ``offer_rate``, the weekly rate as of that date. A monthly mean would leak future data."""
    with_offer_date = contracts.withColumn(
        "offered_at", F.coalesce("PurchaseContractDate", "ListingContractDate")
    )
    return add_rate_as_of(with_offer_date, weekly_rates, "offered_at", "offer_rate")


@dataclass(frozen=True)
class BiddingModel:
    """A logistic regression on listing features, with a location effect added to the log odds."""

    listing: LogisticRegressionModel
    places: PlaceEffects

    @classmethod
    def fit(cls, sales: DataFrame) -> "BiddingModel":
        """Fit on typed sales that include the offer rate and label columns."""
        label = F.col(LABEL_COLUMN).cast("double").alias("label")
        examples = materialize(
            add_location_keys(sales).select(
                *LOCATION_KEYS, input_array(_FEATURE_EXPRESSIONS).alias("inputs"), label
            )
        )
        estimator = LogisticRegression(
            regParam=RIDGE_PENALTY,
            weightCol="weight",
            probabilityCol="",
            predictionCol="",
        )
        weighted_examples = examples.withColumn("weight", F.lit(1.0))
        listing_model = estimator.fit(
            with_prior_examples(
                weighted_examples,
                len(_FEATURE_EXPRESSIONS),
                labels=[0.0, 1.0],
                weight=1.0,
            )
        )

        # Estimate each location effect with one Newton step on the likelihood of its sales.
        probability = _sigmoid(_log_odds())
        scored = listing_model.transform(with_vector(examples))
        location_effects = PlaceEffects.fit(
            scored,
            F.col("label") - probability,
            LOCATION_PRIOR_WEIGHT,
            weight=probability * (1 - probability),
        )
        return cls(listing_model, location_effects)

    def predict(self, contracts: DataFrame) -> DataFrame:
        """Add ``probability``. Null features and unseen locations are allowed."""
        features = with_vector(
            add_location_keys(contracts).withColumn(
                "inputs", input_array(_FEATURE_EXPRESSIONS)
            )
        )
        scored = self.places.add_to(self.listing.transform(features), "place")
        probability = F.round(_sigmoid(_log_odds() + F.col("place")), SCORE_DECIMALS)
        return scored.select(*contracts.columns, probability.alias("probability"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        run_concurrently(
            spark,
            lambda: self.listing.write()
            .session(spark)
            .overwrite()
            .save(f"{path}/listing"),
            lambda: self.places.save(f"{path}/places"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiddingModel":
        """Load a model written by `save`."""
        location_effects, listing_model = run_concurrently(
            spark,
            lambda: PlaceEffects.load(spark, f"{path}/places"),
            lambda: LogisticRegressionModel.read()
            .session(spark)
            .load(f"{path}/listing"),
        )
        return cls(listing_model, location_effects)


def evaluate_scores(outcomes: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Compute ROC AUC (ties count as half) and mean squared error for each named score in [0, 1].

    Scores are first rounded to `SCORE_DECIMALS`, which limits each ranking window partition to 1,000,001 rows.
    """
    score_structs = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.round(score, SCORE_DECIMALS).alias("score"),
        )
        for name, score in scores.items()
    ]
    positives = F.col("hits")
    negatives = F.col("misses")
    score = F.col("score")
    cumulative_negatives = F.sum(negatives).over(
        Window.partitionBy("predictor").orderBy(score)
    )
    return (
        outcomes.select(LABEL_COLUMN, F.inline(F.array(*score_structs)))
        .groupBy("predictor", score)
        .agg(
            F.count_if(LABEL_COLUMN).cast("double").alias("hits"),
            F.count_if(~F.col(LABEL_COLUMN)).alias("misses"),
        )
        .withColumn("misses_outranked", cumulative_negatives - negatives / 2)
        .groupBy("predictor")
        .agg(
            F.try_divide(
                F.sum(positives * F.col("misses_outranked")),
                F.sum(positives) * F.sum(negatives),
            ).alias("roc_area"),
            (
                F.sum(positives * (1 - score) ** 2 + negatives * score**2)
                / F.sum(positives + negatives)
            ).alias("mean_squared_error"),
        )
    )


def forecast_later_sales(
    sales: DataFrame, weekly_rates: DataFrame, cutoff: date, output: Output
) -> DataFrame:
    """Fit and save a model on sales before `cutoff`, score later sales with the saved model, and report metrics.

    The report compares the model with two baselines: a score that decreases with days on market, and the training base rate.
    """
    labelled_sales = with_features(
        sales.filter(F.col("ClosePrice").isNotNull() & (F.col("ListPrice") > 0)),
        LABEL_COLUMN,
    )
    train_sales, test_sales = split_by_close_date(
        materialize(add_offer_rate(labelled_sales, weekly_rates)), cutoff
    )
    path = output.model_path("above_list")
    BiddingModel.fit(train_sales).save(output.spark, path)
    predictions = BiddingModel.load(output.spark, path).predict(test_sales)
    forecasts = output.write_table(
        "forecasts",
        predictions.select("record_id", LABEL_COLUMN, "probability", "DaysOnMarket"),
    )

    scores = {
        "model": F.col("probability"),
        "fewest_days_on_market": F.coalesce(
            30 / (30 + F.col("DaysOnMarket")), F.lit(0.0)
        ),
        "earlier_share": F.lit(
            train_sales.agg(fraction_where(F.col(LABEL_COLUMN))).first()[0]
        ).cast("double"),
    }
    output.write_report("forecast_quality", evaluate_scores(forecasts, scores))
    return forecasts.drop("DaysOnMarket")

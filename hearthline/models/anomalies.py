"""Multivariate anomaly detection for sales whose price, size, room counts and location are unusual in combination.

The four log-transformed measures are assumed to be jointly normal after removing the location's price level. A sale's
score is its Mahalanobis distance from that distribution, computed over its non-null measures. The distribution is
refitted without the detected anomalies, so that they cannot mask themselves by inflating the covariance.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.models.places import LOCATION_FIELDS, PlaceEffects, add_location_keys
from hearthline.operators.frames import literal_frame
from hearthline.operators.outliers import fit_fences, is_outlier
from hearthline.runtime.scratch import materialize

_LOG_EXPRESSIONS = {
    "ClosePrice": "ln(ClosePrice)",
    "LivingArea": "ln(LivingArea)",
    "BedroomsTotal": "ln(1 + BedroomsTotal)",
    "BathroomsTotalInteger": "ln(1 + BathroomsTotalInteger)",
}
_MEASURES = list(_LOG_EXPRESSIONS)
ANOMALY_FIELDS = (*_MEASURES, *LOCATION_FIELDS)

# Squared distance thresholds for 0 to 4 non-null measures (chi-squared critical values at p = 0.0001).
ANOMALY_THRESHOLDS = (0.0, 15.137, 18.421, 21.108, 23.513)
LOCATION_PRIOR_SALES = 3.0
# Added to every variance so that a constant measure does not make the covariance matrix singular.
VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class _Normal:
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, log_measures: DataFrame) -> "_Normal":
        means_sql = ", ".join(f"avg({name})" for name in _MEASURES)
        covariances_sql = ", ".join(
            f"covar_pop({left}, {right})"
            for left, right in product(_MEASURES, repeat=2)
        )
        moments = (
            log_measures.dropna(subset=_MEASURES)
            .selectExpr(f"array({means_sql})", f"array({covariances_sql})")
            .first()
        )
        mean, covariance = (
            np.nan_to_num(np.array(values, dtype=float)) for values in moments
        )
        return cls(
            mean, covariance.reshape(len(mean), -1) + VARIANCE_FLOOR * np.eye(len(mean))
        )

    def score(self, log_measures: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, ``is_anomaly`` and ``suspect_field``."""
        num_measures = len(_MEASURES)
        precision_rows = [
            (list(mask), self._precision(mask).tolist())
            for mask in product([False, True], repeat=num_measures)
        ]
        precisions = literal_frame(
            log_measures.sparkSession,
            precision_rows,
            "known ARRAY<BOOLEAN>, precision ARRAY<ARRAY<DOUBLE>>",
        )
        means = zip(_MEASURES, self.mean.tolist(), strict=True)
        deviations = F.array(
            *(F.coalesce(F.col(name) - mean, F.lit(0.0)) for name, mean in means)
        )
        weighted_deviations_sql = ", ".join(
            " + ".join(
                f"precision[{i}][{j}] * offset[{j}]" for j in range(num_measures)
            )
            for i in range(num_measures)
        )
        squared_distance = F.expr(
            " + ".join(f"offset[{i}] * pull[{i}]" for i in range(num_measures))
        )
        # Absolute z-score of each measure, conditional on the other measures.
        z_scores_sql = ", ".join(
            f"try_divide(abs(pull[{i}]), sqrt(precision[{i}][{i}]))"
            for i in range(num_measures)
        )
        max_z_score_index = (
            F.array_position("surprise", F.array_max("surprise")) - 1
        ).cast("int")
        observed_count = F.array_size(F.array_remove("known", False))
        return (
            log_measures.withColumns(
                {
                    "known": F.array(*(F.col(name).isNotNull() for name in _MEASURES)),
                    "offset": deviations,
                }
            )
            .join(F.broadcast(precisions), "known")
            .withColumn("pull", F.expr(f"array({weighted_deviations_sql})"))
            .withColumn("surprise", F.expr(f"array({z_scores_sql})"))
            .select(
                *log_measures.columns,
                F.round(F.sqrt(F.abs(squared_distance)), 6).alias("anomaly_score"),
                (
                    squared_distance > F.lit(list(ANOMALY_THRESHOLDS))[observed_count]
                ).alias("is_anomaly"),
                F.get(F.lit(_MEASURES), max_z_score_index).alias("suspect_field"),
            )
        )

    def _precision(self, observed_mask: tuple[bool, ...]) -> np.ndarray:
        """Return the inverse covariance of the observed measures, with zeros for the missing ones."""
        precision = np.zeros_like(self.covariance)
        block = np.ix_(observed_mask, observed_mask)
        precision[block] = np.linalg.inv(self.covariance[block])
        return precision


def score_anomalies(sales: DataFrame) -> DataFrame:
    """Score typed, cleaned sales: ``record_id, anomaly_score, is_anomaly`` and ``suspect_field`` (the worst-fitting measure)."""
    log_measures = sales.selectExpr(
        "record_id",
        *LOCATION_FIELDS,
        *(f"{expr} AS {name}" for name, expr in _LOG_EXPRESSIONS.items()),
    )
    log_measures = materialize(add_location_keys(log_measures).drop(*LOCATION_FIELDS))
    examples = log_measures.withColumn(
        "per_sqft", F.col("ClosePrice") - F.col("LivingArea")
    )
    fences = fit_fences(examples, [*_MEASURES, "per_sqft"], reach=3.0)
    location_effects = PlaceEffects.fit_level(
        examples, "per_sqft", fences["per_sqft"], LOCATION_PRIOR_SALES
    )

    with_effects = location_effects.add_to(
        examples.withColumn("is_extreme", is_outlier(fences)), "place"
    )
    adjusted = materialize(
        with_effects.withColumn("ClosePrice", F.col("ClosePrice") - F.col("place"))
    )
    inliers = (
        _Normal.fit(adjusted.filter(~F.col("is_extreme")))
        .score(adjusted)
        .filter(~F.col("is_anomaly"))
    )
    scored = _Normal.fit(inliers).score(adjusted)
    return scored.select("record_id", "anomaly_score", "is_anomaly", "suspect_field")

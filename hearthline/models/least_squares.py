"""Per-group ordinary least squares regression, computed using only aggregates."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is treated as collinear if the preceding features leave less than this fraction of its variance unexplained.
DEPENDENCE_TOLERANCE = 1e-10


def fit_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    target: Column,
    features: Mapping[str, Column],
) -> DataFrame:
    """Regress `target` on `features` with an intercept in each group. The target and features must be non-null.

    Returns the group keys, ``row_count``, ``intercept``, a coefficient named after each feature, and ``r_squared``.
    All estimates are null if the features are collinear, and ``r_squared`` is also null if the target is constant.

    Each group is reduced to its means and covariances, which are partially aggregated before the shuffle. The normal
    equations are then solved by Gaussian elimination, using column expressions on that single row.
    """
    num_features = len(features)
    indexed_columns = enumerate([*features.values(), target])
    variables = df.select(
        *group_keys,
        *(column.cast("double").alias(f"v{i}") for i, column in indexed_columns),
    )
    moments = [f"avg(v{i}) AS mean{i}" for i in range(num_features + 1)]
    moments += [
        f"IF(min(v{i}) < max(v{i}), var_pop(v{i}), NULL) AS spread{i}"
        for i in range(num_features + 1)
    ]
    moments += [
        f"covar_pop(v{i}, v{j}) AS c{i}_{j}"
        for i, j in combinations_with_replacement(range(num_features + 1), 2)
    ]
    group_stats = variables.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"), *map(F.expr, moments)
    )

    # A null pivot marks a collinear feature and propagates to every value derived from it.
    for k in range(num_features):
        pivot = F.expr(
            f"IF(c{k}_{k} > {DEPENDENCE_TOLERANCE} * spread{k}, c{k}_{k}, NULL)"
        )
        remaining_pairs = combinations_with_replacement(
            range(k + 1, num_features + 1), 2
        )
        updates = {
            f"c{i}_{j}": F.expr(f"c{i}_{j} - c{k}_{i} * c{k}_{j} / pivot{k}")
            for i, j in remaining_pairs
        }
        group_stats = group_stats.withColumn(f"pivot{k}", pivot).withColumns(updates)
    for k in reversed(range(num_features)):
        solved_terms = "".join(
            f" - c{k}_{j} * slope{j}" for j in range(k + 1, num_features)
        )
        group_stats = group_stats.withColumn(
            f"slope{k}", F.expr(f"(c{k}_{num_features}{solved_terms}) / pivot{k}")
        )

    return group_stats.selectExpr(
        *group_keys,
        "row_count",
        f"mean{num_features}{''.join(f' - slope{k} * mean{k}' for k in range(num_features))} AS intercept",
        *(f"slope{k} AS {name}" for k, name in enumerate(features)),
        f"1 - c{num_features}_{num_features} / spread{num_features} AS r_squared",
    )

"""Tests that validate fitted models against brute-force fits, simple baselines and held-out sales."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthline.datasets import RATE, SOLD
from hearthline.models import bidding
from hearthline.models.anomalies import score_anomalies
from hearthline.models.least_squares import fit_per_group
from hearthline.models.price_indexes import compute_repeat_sales_index
from hearthline.models.valuation import PriceModel, train_and_evaluate_model
from hearthline.operators.casting import cast_fields
from hearthline.operators.features import with_features
from hearthline.operators.frames import literal_frame
from hearthline.queries.landed_sql import RATES, RECORDS, newest
from hearthline.sinks.outputs import Output
from tests.builders import index_by_key, read_report, records
from tests.compare import assert_same_rows, connect


@pytest.fixture(scope="module")
def sales(data_dir):
    """Return cleaned sales that have a price, with their mortgage rate and outlier flag, computed in DuckDB."""
    query = f"""WITH {RECORDS}, {RATES} SELECT * FROM flagged LEFT JOIN monthly USING (year_month)
        WHERE dataset = 'sold' AND ClosePrice IS NOT NULL"""
    with connect(data_dir) as connection:
        return connection.sql(query).df().set_index("record_id").sort_index()


def to_pandas_by_record_id(df):
    return (
        pd.DataFrame(df.collect(), columns=df.columns)
        .set_index("record_id")
        .sort_index()
    )


def roc_area(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_collinear_features_and_constant_targets_return_nulls(spark):
    groups = {
        "dependent": [(a, 0.1 * a + 0.7, a * a) for a in (1.0, 2.0, 3.0, 5.0)],
        "constant input": [(a, 0.1, a * a) for a in (1.0, 2.0, 3.0)],
        "constant target": [(a, a * a, 0.3) for a in (1.0, 2.0, 3.0)],
    }
    data = [(name, *row) for name, rows in groups.items() for row in rows]
    df = literal_frame(spark, data, "name STRING, a DOUBLE, b DOUBLE, y DOUBLE")

    fits_df = fit_per_group(df, ["name"], df.y, {"a": df.a, "b": df.b})
    fits = index_by_key(fits_df, "name", "intercept", "a", "b", "r_squared")

    assert fits["dependent"] == fits["constant input"] == (None,) * 4
    assert fits["constant target"] == (
        pytest.approx(0.3),
        pytest.approx(0),
        pytest.approx(0),
        None,
    )


def test_repeat_sales_index_matches_least_squares_on_all_pairs(spark):
    rng = random.Random(6)
    sales = [
        (
            f"{rng.choice([0] * 20 + [*range(40)])} Elm St",
            date(2024, rng.randint(1, 12), 9),
        )
        for _ in range(150)
    ]
    sales += [("Cut off", date(2025, 1, 9)), ("Cut off", date(2025, 4, 9))]
    prices = [rng.randint(400_000, 600_000) for _ in sales]
    rows = [
        {
            "UnparsedAddress": rng.choice([address, address.upper()]),
            "PostalCode": "90001",
            "CloseDate": str(close_date),
            "ClosePrice": str(price),
        }
        for (address, close_date), price in zip(sales, prices, strict=True)
    ]
    history = sorted(
        (address, close_date, i) for i, (address, close_date) in enumerate(sales[:-2])
    )
    design_matrix, log_returns = [], []
    for (address, buy_date, buy_idx), (next_address, sell_date, sell_idx) in zip(
        history, history[1:], strict=False
    ):
        quarter_dummies = (
            np.eye(4)[(sell_date.month - 1) // 3] - np.eye(4)[(buy_date.month - 1) // 3]
        )
        if address == next_address and quarter_dummies.any():
            design_matrix.append(quarter_dummies)
            log_returns.append(np.log(prices[sell_idx] / prices[buy_idx]))
    log_levels = np.linalg.lstsq(np.array(design_matrix)[:, 1:], log_returns)[0]

    index = compute_repeat_sales_index(cast_fields(records(spark, *rows))).collect()

    assert [row.pair_count for row in index] == [
        *np.abs(design_matrix).sum(axis=0),
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    assert [row.price_index for row in index[:4]] == pytest.approx(
        [100, *100 * np.exp(log_levels)]
    )
    assert [row.price_index for row in index[4:]] == [None] * 6


def test_valuation_avoids_price_leakage_and_handles_null_features(spark, tmp_path):
    train_rows = [
        {"LivingArea": str(area), "ClosePrice": str(400 * area)}
        for area in range(1000, 3000, 10)
    ]
    test_rows = [
        {},
        {"ClosePrice": "1", "ListPrice": "9e9"},
        dict.fromkeys(["LivingArea", "City", "CountyOrParish"]),
    ]
    df = cast_fields(
        records(
            spark,
            *({**row, "CloseDate": "2024-02-01"} for row in test_rows),
            *train_rows,
        )
    )
    output = Output(spark, str(tmp_path), SOLD)

    valuations = train_and_evaluate_model(
        df.withColumn(RATE, F.lit(6.0)), date(2024, 2, 1), output
    )
    predicted_prices = index_by_key(valuations, "record_id", "predicted_price")

    assert (
        predicted_prices[1]
        == predicted_prices[2]
        == pytest.approx(400 * 1500, rel=0.05)
    )
    assert predicted_prices[3] > 0
    assert read_report(output.report_path("valuation_error"))[0]["row_count"] == "3"


def test_bidding_model_trains_on_all_sales_including_duplicates(spark):
    distinct_rows = [
        {"DaysOnMarket": str(days), "ClosePrice": "6e5" if days < 20 else "4e5"}
        for days in range(60)
    ]
    duplicate_rows = [{"DaysOnMarket": "70", "ClosePrice": "6e5"}] * 500
    sales = with_features(
        cast_fields(records(spark, *distinct_rows, *duplicate_rows)),
        bidding.LABEL_COLUMN,
    )
    sales = sales.withColumns(
        {"offered_at": sales.PurchaseContractDate, "offer_rate": F.lit(6.0)}
    )

    model = bidding.BiddingModel.fit(sales)

    pseudo_observations = 2
    assert (
        model.listing.summary.predictions.agg(F.sum("weight")).first()[0]
        == 560 + pseudo_observations
    )
    predictions = model.predict(sales)
    assert predictions.agg(F.avg("probability")).first()[0] == pytest.approx(
        520 / 560, abs=0.005
    )
    assert_same_rows(predictions.drop("probability").collect(), sales.collect())


def test_price_model_trains_on_all_sales_including_duplicates(spark):
    sales = cast_fields(
        records(spark, *[{}] * 40, *[{"ClosePrice": "6e5"}] * 20)
    ).withColumn(RATE, F.lit(6.0))

    pseudo_observations = 1
    assert (
        PriceModel.fit(sales, date(2025, 1, 1)).traits.summary.numInstances
        == 60 + pseudo_observations
    )


def test_roc_auc_gives_half_credit_to_tied_scores(spark):
    predictions = [(True, 1.0), (True, 0.5), (False, 0.5), (False, 0.0)]
    df = literal_frame(spark, predictions, f"{bidding.LABEL_COLUMN} BOOLEAN, p DOUBLE")

    assert bidding.evaluate_scores(df, {"model": df.p}).collect() == [
        ("model", 0.875, 0.125)
    ]


def test_injected_anomalies_score_highest(spark):
    rng = random.Random(7)

    def make_sale(city, area, price_per_sqft, bedrooms=None):
        rooms = {
            "BedroomsTotal": bedrooms or round(area / 700 + rng.random()),
            "BathroomsTotalInteger": round(area / 1000 + rng.random()),
        }
        numeric_fields = {
            "LivingArea": area,
            "ClosePrice": area * price_per_sqft * rng.uniform(0.9, 1.1),
            **rooms,
        }
        return {
            "City": city,
            **{name: str(value) for name, value in numeric_fields.items()},
        }

    # These are multivariate anomalies: each value is normal on its own, but the combinations are not.
    anomalies = [
        make_sale("Cheap", 1500, 1000),
        make_sale("Dear", 3000, 250),
        make_sale("Dear", 900, 1000, bedrooms=6),
    ]
    inliers = [
        make_sale(city, rng.randint(900, 4000), ppsf)
        for city, ppsf in [("Cheap", 250), ("Dear", 1000)] * 300
    ]
    null_row = dict.fromkeys(
        ["LivingArea", "ClosePrice", "BedroomsTotal", "BathroomsTotalInteger"]
    )

    scores = to_pandas_by_record_id(
        score_anomalies(cast_fields(records(spark, *anomalies, null_row, *inliers)))
    )

    assert (
        set(scores.anomaly_score.nlargest(3).index)
        == set(scores.index[scores.is_anomaly])
        == {1, 2, 3}
    )
    assert list(scores.suspect_field.iloc[:4]) == [
        "ClosePrice",
        "ClosePrice",
        "BedroomsTotal",
        None,
    ]
    assert scores.anomaly_score[4] == 0

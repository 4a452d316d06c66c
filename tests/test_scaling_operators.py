"""Tests for the general-purpose operators that handle data skew, checked against brute-force implementations."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthline.errors import MissingInputError
from hearthline.operators.components import add_connected_component_id
from hearthline.operators.frames import literal_frame
from hearthline.operators.joins import Lookup, lookup_join, measure_bytes
from hearthline.operators.quantiles import Quantile, median, summarize
from hearthline.operators.ranking import last_per_key, top_per_group, with_lag
from hearthline.runtime.limits import BROADCAST_BYTES, GROUP_ROWS
from hearthline.runtime.scratch import checkpoint, materialize, ensure_checkpoint_dir
from tests.builders import index_by_key, column
from tests.compare import assert_same_rows

FRACTIONS = (0.0, 0.01, 0.25, 0.5, 0.99, 1.0)
QUANTILES = {f"q{i}": Quantile("x", fraction) for i, fraction in enumerate(FRACTIONS)}


def brute_force_quantiles(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    nulls = [None] * len(FRACTIONS)
    return [
        (key, *(np.quantile(values, FRACTIONS).tolist() if values else nulls))
        for key, values in groups.items()
    ]


def make_edge_case_groups():
    rng = random.Random(1)
    groups = {
        "hot": [rng.lognormvariate(13, 1) for _ in range(5000)] + [1e15, -1e15],
        "ties": [float(rng.randint(0, 3)) for _ in range(500)],
        "tight": [1 + rng.randint(0, 400) * 2.0**-52 for _ in range(300)] + [1e300],
        "powers": [2.0**-exponent for exponent in range(60)],
        "constant": [7.0] * 100,
        "single": [-0.0],
        "nulls": [None] * 30,
        None: [1.0, 2.0, None, 4.0],
    }
    return [(key, value) for key, values in groups.items() for value in values]


def test_direct_and_selection_based_exact_quantiles_match(spark, configure):
    rows = make_edge_case_groups()
    df = literal_frame(spark, rows, "key STRING, x DOUBLE")

    direct_rows = summarize(df, ["key"], QUANTILES).collect()
    configure(GROUP_ROWS.setting, 10)
    selection_rows = summarize(df, ["key"], QUANTILES).collect()

    assert_same_rows(selection_rows, brute_force_quantiles(rows))
    assert set(selection_rows) == set(direct_rows)


@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"), st.floats(-1e9, 1e9) | st.none(), st.integers(1, 4)
        ),
        min_size=45,
    )
)
def test_weighted_quantiles_match_repeated_rows(spark, as_if_huge, rows):
    df = literal_frame(spark, rows, "key STRING, x DOUBLE, times BIGINT")

    result_df = summarize(df, ["key"], QUANTILES, weight="times")

    assert_same_rows(
        result_df.collect(),
        brute_force_quantiles((key, x) for key, x, freq in rows for _ in range(freq)),
    )


def test_large_group_avoids_single_task_percentile(spark, as_if_huge, capsys):
    result_df = summarize(
        spark.range(101), [], {"middle": median("id"), "total": F.sum("id")}
    )

    result_df.explain()

    assert "percentile" not in capsys.readouterr().out
    assert tuple(result_df.first()) == (50.0, 5050)


def test_global_aggregation_returns_one_row_for_empty_input(spark):
    assert summarize(
        spark.range(0), [], {"middle": median("id"), "rows": F.count("*")}
    ).collect() == [(None, 0)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    facts = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 1, nullif(id % 50, 7)) AS key", "id % 200 AS fact"
    )
    lookup = spark.range(60).selectExpr("id % 40 AS key", "id AS detail")

    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how).collect(),
        facts.join(lookup, "key", how).collect(),
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_huge, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    facts = spark.range(2000).selectExpr("id % 1 AS key", "id AS fact")

    joined_df = lookup_join(
        facts, spark.range(3).withColumnRenamed("id", "key"), ["key"]
    )

    assert (
        max(
            Counter(
                column(joined_df.withColumn("task", F.spark_partition_id()), "task")
            ).values()
        )
        < 2000 / 3
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, configure):
    df = spark.range(10).selectExpr(
        "id AS key", "array_repeat(struct(repeat('x', 1000) AS text), 100) AS items"
    )
    configure(BROADCAST_BYTES.setting, 500_000)

    assert 1_000_000 < measure_bytes(df) < 1_100_000
    assert not Lookup(df, ["key"]).is_small
    assert Lookup(df.select("key"), ["key"]).is_small


def test_lag_crosses_partition_boundaries(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + list("abcxyz")), pos, rng.choice([None, 1, 2, 3]))
        for pos in range(400)
    ]
    previous_by_key, expected = {}, []
    for key, pos, value in rows:
        expected.append((key, pos, value, previous_by_key.get(key)))
        previous_by_key[key] = value
    rng.shuffle(rows)

    result_df = with_lag(
        literal_frame(spark, rows, "key STRING, place INT, x INT"),
        "key",
        ["place"],
        "x",
        "before",
    )

    assert_same_rows(result_df.collect(), expected)


def test_last_per_key_returns_entire_latest_row(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "middle"),
        ("a", 2, 2, None),
        (None, 3, 3, "keyless"),
    ]
    df = literal_frame(spark, rows, "key STRING, day INT, id INT, note STRING")

    assert last_per_key(df, "key", ["day", "id"], since=F.min("day")).collect() == [
        ("a", 2, 2, None, 1)
    ]


def test_top_per_group_limits_rows_before_shuffle(spark, capsys):
    ranked_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        2,
        "place",
    )

    ranked_df.explain()

    assert "Partial" in capsys.readouterr().out
    assert index_by_key(ranked_df, "id", "place") == {99: 1, 97: 2, 98: 1, 96: 2}


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    chain = {node: [f"chain {node}", f"chain {node + 1}"] for node in range(2000, 7000)}
    star = dict.fromkeys(range(1000, 1500), ["hot", "hot"]) | {
        6: ["hot", "bridge"],
        7: ["bridge", None],
    }
    isolated = {1: ["own", None], 2: [], 3: None}
    df = literal_frame(
        spark, (chain | star | isolated).items(), "node INT, links ARRAY<STRING>"
    )

    components_df = (
        add_connected_component_id(df, "links", "group")
        .groupBy("group")
        .agg(F.collect_list("node").alias("nodes"))
    )

    assert sorted(map(sorted, column(components_df, "nodes"))) == [
        [1],
        [2],
        [3],
        sorted(star),
        sorted(chain),
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    materialized_df = materialize(spark.range(3))
    checkpointed_df = checkpoint(spark.range(3))

    assert all(str(checkpoint_dir) in file for file in materialized_df.inputFiles())
    assert checkpointed_df.count() == 3 and list(checkpoint_dir.glob("*/rdd-*/part-*"))


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

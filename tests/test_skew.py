"""Test that skew-resistant operators match plain joins and windows while distributing rows more evenly."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from routeflow.operators.components import connected_components
from routeflow.operators.lookup import BROADCAST_THRESHOLD_KEY, Lookup
from routeflow.operators.runs import find_run_starts, sample_split_points, with_slices
from routeflow.session import configured
from tests.support import collect_multiset, make_df, get_executed_plan

_SIXTEEN_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [-1, 1000, 10**6], ids=["neither", "keys", "table"])
def test_lookup_matches_plain_join_at_any_broadcast_threshold(spark, how, limit):
    keys = ["hot"] * 40 + [None] * 40 + ["", "1", "2", "absent"]
    df = make_df(spark, zip(keys), "key string")
    entries = [(str(n), n) for n in range(50)] + [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("", 4),
    ]
    lookup_df = make_df(spark, entries, "key string, value int")
    with configured(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert collect_multiset(
            Lookup(lookup_df).join(df, ["key"], how)
        ) == collect_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_large_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    df = spark.range(0, 48_000, 1, 16).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(48_000).selectExpr("id AS key", "id AS value")
    with configured(spark, {**_SIXTEEN_PARTITIONS_CONF, BROADCAST_THRESHOLD_KEY: 1000}):
        joined_df = Lookup(lookup_df).join(df, ["key"], "left")
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert (
            max(collect_multiset(joined_df, F.spark_partition_id()).values())
            < 48_000 / 5
        )


@pytest.mark.parametrize("kind, most_shuffled", [("bigint", 1100), ("int", 50_000)])
def test_lookup_pick_prefilters_rows_before_shuffle(
    spark, monkeypatch, kind, most_shuffled
):
    shuffled_counts, original_join = [], Lookup.join

    def count_and_join(lookup, df, on):
        shuffled_counts.append(df.count())
        return original_join(lookup, df, on)

    monkeypatch.setattr(Lookup, "join", count_and_join)
    df = spark.range(-25_000, 25_000).selectExpr(
        "nullif(id, 50) AS key", "string(id) AS text"
    )
    lookup_df = spark.range(-25_000, 75_000, 50).selectExpr(
        f"{kind}(nullif(id, 100)) AS key", "id"
    )
    with configured(spark, {BROADCAST_THRESHOLD_KEY: 1000}):
        assert collect_multiset(
            Lookup(lookup_df).pick(df, ["key"])
        ) == collect_multiset(df.join(lookup_df, "key"))
    assert shuffled_counts[0] <= most_shuffled


@pytest.mark.parametrize("cut_share", [0, 0.2, 1])
def test_runs_are_independent_of_split_points(spark, cut_share):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab cd"), n, rng.choice(["x"] * 6 + ["y", None]))
        for n in range(120)
    ]
    expected = Counter()
    for key in {row[0] for row in rows}:
        key_rows = (row for row in rows if row[0] == key)
        starts = [next(run) for _, run in groupby(key_rows, lambda row: row[2])]
        prev_starts = [(None,) * 3, *starts[:-1]]
        next_starts = [*starts[1:], (None,) * 3]
        for run_no, (start, prev_start, next_start) in enumerate(
            zip(starts, prev_starts, next_starts), 1
        ):
            expected[*start, run_no, prev_start[2], next_start[1]] += 1

    schema = "key string, time int, value string"
    with_duplicates_df = make_df(spark, rows + rows[:10] * 5, schema)
    split_points_df = make_df(
        spark, rng.sample(rows, int(cut_share * len(rows))), schema
    )
    runs_df = find_run_starts(
        with_duplicates_df, "key", ["time"], ["value"], split_points_df
    )
    assert (
        collect_multiset(
            runs_df, "key", "time", "value", "run_no", "previous.value", "next.time"
        )
        == expected
    )


@pytest.mark.parametrize("hot_time", ["id", "0"], ids=["hot key", "hot copies"])
def test_slice_size_is_bounded_for_hot_key(spark, hot_time):
    df = spark.range(0, 48_000, 1, 16).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", f"if(id % 2 = 0, {hot_time}, id) AS time"
    )
    with configured(spark, _SIXTEEN_PARTITIONS_CONF):
        sliced_df = with_slices(df, "key", ["time"], sample_split_points(df))
        assert max(collect_multiset(sliced_df, "key", "_slice").values()) <= 48_000 / 16


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(100, 10_100), 10_000)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(20, 50))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (1, 2), (9, 9)]
    expected_components = [chain, range(20, 51), [1, 2, 3]]
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    assert collect_multiset(components_df, "node", "first_node", "n_nodes") == Counter(
        (node, min(component), len(component))
        for component in expected_components
        for node in component
    )

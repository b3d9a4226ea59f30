"""Test the generic operators against brute-force results on random data with a hot key."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_df,
    get_physical_plan,
    settings,
    measure_sort_memory,
    collect_sorted,
)
from tradekeel.operators.assertions import Assertions, count_failures, get_failing_rows
from tradekeel.operators.components import connected_components
from tradekeel.operators.duplicates import find_duplicate_rows
from tradekeel.operators.lookup import lookup_join
from tradekeel.operators.nearest import nearest_join
from tradekeel.operators.pruning import (
    filter_by_hour_ranges,
    filter_by_names,
    filter_by_value_ranges,
)
from tradekeel.operators.ranking import (
    get_latest_per_key,
    get_smallest_n_per_key,
    number_rows_per_group,
    with_running_totals,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = ["hot"] * 6 + ["a", "b", "c"]
START = at("09 00:00")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    df = spark.range(5000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key", "id"
    )
    lookup = spark.range(0, 5000, 7).selectExpr("id AS key", "-id AS value")
    assert collect_sorted(lookup_join(df, lookup, ["key"], how)) == collect_sorted(
        df.join(lookup, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(40_000, numPartitions=2).selectExpr(
        "if(id % 10 = 0, id, 7) AS key", "id"
    )
    lookup = spark.range(40_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = lookup_join(df, lookup, ["key"])
        partition_sizes = Counter(collect_sorted(joined, "spark_partition_id()"))
    assert partition_sizes.total() == 40_000
    assert max(partition_sizes.values()) < 10_000


def test_hot_keys_of_large_lookup_are_broadcast(spark, capsys):
    df = spark.range(30_000).selectExpr(
        "if(id % 10 = 0, id % 900, 7) AS coin", "id % 47 AS hour"
    )
    lookup = spark.range(40_000).selectExpr(
        "id div 40 AS coin", "id % 40 AS hour", "id AS price"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        joined = lookup_join(df, lookup, ["coin", "hour"], split_by=["coin"])
        joined.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert collect_sorted(joined) == collect_sorted(
        df.join(lookup, ["coin", "hour"], "left")
    )


@pytest.mark.parametrize("minutes", [0, 15, 60, 150])
def test_nearest_join(spark, minutes):
    rng = random.Random(minutes)
    tolerance = timedelta(minutes=minutes)
    series = [
        (key, START + timedelta(hours=hour, minutes=rng.choice([0, 10, 30, 50])))
        for key in ("hot", "a")
        for hour in rng.sample(range(24), 12)
    ]
    events = [
        (
            n,
            rng.choice([*KEYS, None]),
            START + timedelta(minutes=5 * rng.randrange(-40, 330)),
        )
        for n in range(800)
    ]

    def find_nearest(key, time):
        matches = [
            (abs(t - time), t)
            for k, t in series
            if k == key and abs(t - time) <= tolerance
        ]
        return (
            (min(matches)[1], min(matches)[0].total_seconds())
            if matches
            else (None, None)
        )

    joined = nearest_join(
        make_df(spark, "n int, key string, happened timestamp_ntz", events),
        make_df(spark, "key string, seen timestamp_ntz", series),
        ["key"],
        "happened",
        "seen",
        tolerance,
    )
    assert collect_sorted(joined) == [
        (*event, *find_nearest(*event[1:])) for event in events
    ]


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, by):
    rng = random.Random(0)
    rows = [(n, rng.choice(KEYS), rng.randrange(-5, 9)) for n in range(400)]

    def compute_totals(n, key):
        group = [(m, amount) for m, k, amount in rows if k == key or not by]
        return sum(amount for m, amount in group if m >= n), sum(
            amount for _, amount in group
        )

    df = make_df(spark, "n int, key string, amount int", rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        actual = collect_sorted(
            with_running_totals(df, by, ["-n"], {"balance": "amount"})
        )
    assert actual == [(*row, *compute_totals(*row[:2])) for row in rows]


def test_running_totals_spread_hot_key_across_partitions(spark):
    df = spark.range(20_000).selectExpr("'hot' AS key", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered = with_running_totals(df, ["key"], ["id"], {"place": "1"})
        actual = collect_sorted(numbered, "place", "spark_partition_id()")
    assert [rank for rank, _ in actual] == list(range(1, 20_001))
    assert max(Counter(partition for _, partition in actual).values()) < 6_000


def test_running_totals_sort_nulls_first_and_break_time_ties(spark):
    rng = random.Random(0)
    rows = [(n, rng.choice(KEYS), rng.choice([None, 5, 5, 5, 9])) for n in range(400)]

    def compute_rank(n, key, time):
        return sum(k == key and (t or 0, m) <= (time or 0, n) for m, k, t in rows)

    df = make_df(spark, "n int, key string, time int", rows)
    numbered = with_running_totals(df, ["key"], ["time", "n"], {"place": "1"})
    assert collect_sorted(numbered, "n", "place") == [
        (row[0], compute_rank(*row)) for row in rows
    ]


def test_rows_are_numbered_within_groups_that_span_partitions(spark):
    rng = random.Random(0)
    rows = [(n, rng.choice([*KEYS, None])) for n in range(300)]
    numbered = number_rows_per_group(
        make_df(spark, "n int, key string", rows), ["key"], [F.desc("n")]
    )
    assert collect_sorted(numbered) == [
        (n, key, [k for _, k in rows[n:]].count(key)) for n, key in rows
    ]


@pytest.mark.parametrize("wanted", [0, 3, 1500])
def test_name_filter_keeps_all_matching_rows_for_any_name_count(spark, wanted):
    df = spark.range(4000).selectExpr("""concat("it's ", id % 2000) AS name""", "id")
    filtered = filter_by_names(df, "name", df.filter(f"id < {wanted}"))
    assert collect_sorted(filtered, "id") == [
        (n,) for n in range(4000) if n % 2000 < wanted
    ]


def test_range_filter_includes_bounds_and_nulls(spark):
    df = make_df(spark, "n int", [(1,), (2,), (3,), (4,), (5,), (None,)])
    assert collect_sorted(
        filter_by_value_ranges(df, "n", df.filter("n IN (2, 4)"))
    ) == [(None,), (2,), (3,), (4,)]


def test_outlier_key_does_not_widen_pruning_ranges(spark):
    df = spark.range(100_000).selectExpr("id", "format_string('file_%06d', id) AS name")
    keys_df = df.filter("id = 5 OR id >= 90000")
    for column in df.columns:
        assert (
            filter_by_value_ranges(df, column, keys_df.select(column)).count() == 10_001
        )
    hours = make_df(
        spark, "time timestamp_ntz", [(START + timedelta(hours=n),) for n in range(500)]
    )
    events = make_df(
        spark, "time timestamp_ntz", [(at("10 10:59"),), (at("25 00:00"),), (None,)]
    )
    expected = ["10 09:00", "10 10:00", "10 11:00", "24 23:00", "25 00:00", "25 01:00"]
    assert collect_sorted(filter_by_hour_ranges(hours, "time", events, margin=1)) == [
        (at(t),) for t in expected
    ]


def test_range_computation_memory_is_comparable_to_plain_sort(spark, monkeypatch):
    names = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS name")
    collected_dfs = []
    original_collect = type(names).collect

    def collect_spy(df):
        collected_dfs.append(df.select("*"))
        return original_collect(df)

    with monkeypatch.context() as patch:
        patch.setattr(type(names), "collect", collect_spy)
        assert filter_by_value_ranges(names, "name", names).count() == 20_000
    sort_memory = [
        measure_sort_memory(df)
        for df in collected_dfs
        if "SortAggregate" in get_physical_plan(df)
    ]
    assert max(sort_memory) < 3 * measure_sort_memory(
        names.sortWithinPartitions("name")
    )


@pytest.mark.parametrize("others", [0, 300])
def test_ranges_cover_empty_duplicate_prefix_and_long_names(spark, others):
    edge_cases = [
        None,
        "",
        "a",
        "a",
        "ab",
        "it's",
        "é😀",
        "x" * 70 + "1",
        "x" * 70 + "2",
    ]
    df = make_df(spark, "name string", zip([*edge_cases, *map(str, range(others))]))
    filtered = filter_by_value_ranges(df, "name", df)
    assert collect_sorted(filtered) == collect_sorted(df)
    assert filtered._jdf.queryExecution().analyzed().toString().count(">=") <= 64
    assert collect_sorted(
        filter_by_value_ranges(df, "name", df.filter("name IS NULL"))
    ) == [(None,)]


def test_latest_per_key_keeps_entire_row_and_treats_null_as_oldest(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 2, None),
        ("a", 1, 1, "y"),
        (None, None, 3, "z"),
    ]
    df = make_df(spark, "key string, time int, id int, value string", rows)
    assert collect_sorted(get_latest_per_key(df, ["key"], ["time", "id"])) == [
        rows[3],
        rows[1],
    ]


def test_duplicate_detection_treats_nulls_as_equal(spark):
    rows = [(5, "a", None), (2, "a", None), (9, "a", None), (3, "a", 0), (4, "A", None)]
    df = make_df(spark, "id bigint, name string, size int", rows)
    assert collect_sorted(find_duplicate_rows(df, ["name", "size"]), "id") == [
        (5,),
        (9,),
    ]


def test_connected_components_handle_long_chains_and_stars(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(1000), 160)
    chain = nodes[:70]
    star = nodes[70:150]
    ring = nodes[150:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), n) for n in star),
        *zip(ring, ring[1:] + ring),
    ]
    result = connected_components(
        make_df(spark, "a int, b int", [*edges, (2000, 2000)])
    )
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert collect_sorted(result) == sorted(expected)


def test_assertions_count_nulls_per_row_and_other_failures_per_value(spark):
    values = [(1, "buy"), (1, "hold"), (1, "hold"), (None, ""), (None, None), (2, None)]
    df = make_df(spark, "id int, side string", values)
    rules = Assertions(["id", "side"], ["id"], {"side": ["buy", "sell"]})
    assert collect_sorted(count_failures(df, rules)) == [
        ("id", "not_null", 2, "fail", 6),
        ("id", "unique", 1, "fail", 6),
        ("side", "accepted_values", 2, "fail", 6),
        ("side", "not_null", 2, "fail", 6),
    ]
    assert get_failing_rows(df, rules).count() == 7
    empty_results = collect_sorted(
        count_failures(df.limit(0), rules), "failures", "status", "model_rows"
    )
    assert empty_results == [(0, "pass", 0)] * 4


@pytest.mark.parametrize("repeated", [[], [None], [63], [-1, -1, 2**63 - 1]])
def test_uniqueness_check_handles_bitmap_word_boundaries_and_strings(spark, repeated):
    numbers = [
        None,
        -(2**63),
        -65,
        -64,
        -1,
        0,
        31,
        32,
        63,
        64,
        127,
        2**63 - 1,
        *repeated,
    ]
    df = make_df(spark, "id bigint", [(n,) for n in numbers]).selectExpr(
        "*", "string(id) AS name"
    )
    result = count_failures(df, Assertions(unique=["id", "name"]))
    failures = len(set(repeated) - {None})
    assert (
        collect_sorted(result, "failures", "model_rows")
        == [(failures, len(numbers))] * 2
    )


@pytest.mark.parametrize(
    "limit, shortlist_bytes", [(0, 1), (1, 1), (3, 2000), (500, 1 << 20)]
)
def test_smallest_n_per_key_handles_unsorted_input(
    spark, monkeypatch, limit, shortlist_bytes
):
    rng = random.Random(limit)
    numbers = [None, -(2**63), 2**63 - 1, 2**63 - 2, *range(-200, 200)]
    rows = [
        (rng.choice([*KEYS, "", None]), n % 2, rng.choice(numbers)) for n in range(3000)
    ]
    df = make_df(spark, "key string, kind int, number bigint", rows).repartition(3)
    expected, ranks = [], Counter()
    for key, kind, number in sorted(rows, key=lambda row: (row[2] is not None, row[2])):
        ranks[key, kind] += 1
        if ranks[key, kind] <= limit:
            expected.append((key, kind, number, ranks[key, kind]))

    monkeypatch.setattr("tradekeel.operators.ranking.SHORTLIST_BYTES", shortlist_bytes)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = collect_sorted(
            get_smallest_n_per_key(df, ["key", "kind"], "number", limit)
        )
    assert Counter(actual) == Counter(expected)

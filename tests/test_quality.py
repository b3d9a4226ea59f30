"""Test data quality checks at their thresholds and approximations against their error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count
from statistics import mean, median_low

import pytest

from tests.support import (
    at,
    get_data_dir,
    make_df,
    run_sql,
    measure_sort_memory,
    trade,
    collect_sorted,
)
from tradekeel.quality import batches, prices, queries, samples, sketches
from tradekeel.schemas import TRADE_KEY, TRADES
from tradekeel.specs import render_spec_sql

WEEK = timedelta(days=7)


def make_batches(spark, sizes):
    """Build a minimal trades DataFrame for volume checks from (name, time, row count) tuples."""
    files = make_df(
        spark, "source_file string, ingested_at timestamp_ntz, size int", sizes
    )
    return files.selectExpr("*", "explode(sequence(1, size))")


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 3)


def test_duplicate_check_fails_only_when_groups_exceed_five_percent_of_rows(spark):
    rows = [
        trade(
            100 * groups + n, source_file=f"{groups}.csv", quantity=n % (100 - groups)
        )
        for groups in (0, 5, 6)
        for n in range(100)
    ]
    results = batches.check_duplicate_rows(make_df(spark, TRADES, rows))
    statuses = dict(collect_sorted(results, "duplicate_groups", "status"))
    assert statuses == {0: "pass", 5: "warning", 6: "fail"}


def test_volume_check_uses_trailing_week_baseline(spark):
    sizes = []
    for month, row_count in enumerate((99, 100, 249, 250, 9000)):
        time = at("01 06:00") + timedelta(days=30 * month)
        sizes += [
            (f"usual {month}", time, 500),
            (f"judged {month}", time + WEEK, row_count),
        ]
    results = batches.check_volume_anomaly(make_batches(spark, sizes))
    assert [
        row[1:] for row in collect_sorted(results, "source_file", "baseline", "status")
    ] == [
        *((500, status) for status in ("fail", "warning", "warning", "pass", "pass")),
        *[(None, "pass")] * 5,
    ]


def test_excluding_flagged_batches_from_baseline_reveals_more_volume_drops(spark):
    rng = random.Random(3)
    sizes = [
        (
            f"{n:02d}.csv",
            at(f"{rng.randrange(1, 20):02d} 06:00"),
            int(1.2 ** rng.randrange(30)),
        )
        for n in range(40)
    ] + [("undated.csv", None, 1)]
    flagged = {}

    def get_baseline(name, time):
        window_sizes = [
            size
            for other, t, size in sizes
            if other != name
            and other not in flagged
            and t
            and time
            and time - WEEK <= t <= time
        ]
        return mean(window_sizes) if window_sizes else None

    for iteration in count(1):
        outliers = [
            n
            for n, t, size in sizes
            if n not in flagged and size < (get_baseline(n, t) or 0) / 2
        ]
        if not outliers:
            break
        flagged.update(dict.fromkeys(outliers, iteration))
    assert max(flagged.values()) > 2
    assert collect_sorted(
        batches.clean_volume_baseline(make_batches(spark, sizes))
    ) == [
        (name, size, flagged.get(name), pytest.approx(get_baseline(name, time)))
        for name, time, size in sizes
    ]


@pytest.mark.usefixtures("as_if_large")
def test_medians_are_exact_for_groups_of_any_size(spark):
    ticks = spark.range(60_000, numPartitions=7).selectExpr(
        "string(int(log2(id + 1))) AS coin",
        "TIMESTAMP_NTZ '2025-03-10 10:00:00' AS fetched_at",
        "1e15BD * (int(log2(id + 1)) % 2) + pmod(hash(id), 50000) * 0.00000001 AS price_usd",
    )
    by_coin = defaultdict(list)
    for coin, price in collect_sorted(ticks, "coin", "price_usd"):
        by_coin[coin].append(price)
    actual = collect_sorted(
        prices.compute_daily_median_prices(ticks), "coin", "median_price_usd"
    )
    assert actual == [(coin, median_low(values)) for coin, values in by_coin.items()]


def test_active_trader_estimates(spark):
    data_dir = get_data_dir("sf0.01")
    daily_users = defaultdict(list)
    for row in run_sql(render_spec_sql("stage_trades"), data_dir).to_pylist():
        daily_users[row["coin"], row["trade_time"].date()].append(row["user_id"])
    estimates = collect_sorted(queries.approx_active_traders(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(daily_users)
    for coin, day, trade_count, day_traders, week_traders in estimates:
        weekly_users = {
            user
            for lag in range(7)
            for user in daily_users[coin, day - timedelta(days=lag)]
        }
        assert trade_count == len(daily_users[coin, day])
        assert is_within_tolerance(day_traders, len(set(daily_users[coin, day])))
        assert is_within_tolerance(week_traders, len(weekly_users))


def test_finds_heavy_traders_when_cardinality_exceeds_sketch_capacity(spark):
    trades = spark.range(200_000, numPartitions=6).selectExpr(
        """CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'light'
                WHEN id > 140000 THEN 'late' ELSE string(id) END AS user_id"""
    )
    exact = Counter(trades.toArrow()["user_id"].to_pylist())
    estimates = collect_sorted(sketches.find_heavy_traders(trades))
    assert [user for user, _, _ in estimates] == ["", "late"]
    assert all(
        abs(n - exact[user]) <= 400 and total == 200_000 for user, n, total in estimates
    )
    assert sketches.find_heavy_traders(trades.filter("user_id = 'nobody'")).isEmpty()


@pytest.mark.parametrize("sample", [True, False])
def test_column_profiles(spark, odd_folder, sample):
    data_dir = get_data_dir("sf0.01") if sample else odd_folder
    values = defaultdict(list)
    for row in run_sql(
        "FROM raw_trades WHERE ingested_at IS NOT NULL", data_dir
    ).to_pylist():
        for name in TRADE_KEY:
            values[row["ingested_at"].date(), name].append(row[name])
    profiles = collect_sorted(queries.approx_column_profile(spark, data_dir))
    assert [row[:2] for row in profiles] == sorted(values)
    for day, name, row_count, null_count, distinct_count in profiles:
        assert (row_count, null_count) == (
            len(values[day, name]),
            values[day, name].count(None),
        )
        assert is_within_tolerance(distinct_count, len(set(values[day, name]) - {None}))


def test_all_null_column_has_no_distinct_values(spark):
    profile = sketches.profile_columns(
        make_df(spark, TRADES, [trade(1, side=None)]), ["side"]
    )
    assert collect_sorted(profile, "row_count", "null_count", "distinct_values") == [
        (1, 1, 0)
    ]


def test_sampling_memory_does_not_scale_with_batch_size(spark):
    def sample_batches(size):
        ids = spark.range(size, 0, -1, 1).selectExpr(
            "id", "id % 4 || '.csv' AS source_file"
        )
        template_df = make_df(spark, TRADES, [trade(0)]).drop(*ids.columns)
        return samples.sample_bad_rows(ids.crossJoin(template_df))

    small_result = sample_batches(1000)
    large_result = sample_batches(300_000)
    assert measure_sort_memory(large_result) < 2 * measure_sort_memory(small_result)
    assert collect_sorted(large_result, "id", "place") == [
        (n + 1, n // 4 + 1) for n in range(20)
    ]

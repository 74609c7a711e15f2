"""Validate the distributed operators against brute-force implementations on skewed data."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from patronlens import plans
from patronlens.operators.frames import create_small_df
from patronlens.operators.joins import find_hot_keys, lookup_join
from patronlens.operators.ordering import with_global_position
from patronlens.operators.quantiles import exact_quantiles
from patronlens.operators.timelines import find_peak_window, compute_median_gaps
from tests.support import assert_same_rows, collect_rows, session_conf
from tests.warehouses import make_order, write_warehouse

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.mark.parametrize("most_pieces", [1_000_000, 16])
def test_quantiles_match_numpy_across_distributions(spark, most_pieces):
    rng = np.random.default_rng(1)
    groups = {
        "spread": (0.33, rng.lognormal(3, 2, 500) * rng.choice([-1, 1], 500)),
        "crowded": (0.9, 100 + rng.random(500) * 1e-9),
        "hot value": (
            0.5,
            np.where(rng.random(500) < 0.6, 7.0, 7 + rng.normal(0, 1e-4, 500)),
        ),
        "extremes": (1.0, np.array([-1e150, -1e-300, -0.0, 0.0, 5e-324, 1e150])),
        "single": (0.0, np.array([4.0])),
    }
    rows = [
        (name, level, value)
        for name, (level, values) in groups.items()
        for value in [*values.tolist(), None]
    ]
    df = create_small_df(spark, rows, "name string, own double, x double").repartition(
        3
    )
    quantiles_df = exact_quantiles(
        df, ["x"], {"quarter": 0.25, "own": col("own")}, ["name"], most_pieces
    )
    expected = {
        name: tuple(np.quantile(values, [0.25, level]))
        for name, (level, values) in groups.items()
    }
    assert {
        name: tuple(quantiles) for name, *quantiles in collect_rows(quantiles_df)
    } == {
        name: pytest.approx(quantiles, rel=1e-14, abs=0)
        for name, quantiles in expected.items()
    }


def test_quantile_levels_use_decimal_arithmetic(spark):
    assert collect_rows(
        exact_quantiles(spark.range(101), ["id"], {"a": 0.07, "b": 0.29})
    ) == [(7.0, 29.0)]
    assert collect_rows(
        exact_quantiles(spark.range(0, 46, 45), ["id"], {"a": 0.7})
    ) == [(31.5,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    df = spark.range(600).selectExpr(
        "CASE id % 4 WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE id END AS key", "id % 7 AS x"
    )
    lookup_df = spark.range(400).selectExpr("int(id DIV 2) AS key", "id AS y")
    assert_same_rows(
        collect_rows(lookup_join(df, lookup_df, ["key"], how)),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, no_broadcasts):
    df = spark.range(0, 30_000, numPartitions=60).selectExpr(
        "if(id % 2 = 0, 5, id) AS key"
    )
    with session_conf(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(
            df, spark.range(30_000).selectExpr("id AS key"), ["key"]
        )
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4


@pytest.mark.parametrize(("width", "hot"), [(8, 0), (1000, 1)])
def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark, width, hot):
    df = spark.range(2_000_000).selectExpr("if(id % 600 = 0, -1, id) AS key")
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(width)}):
        assert len(find_hot_keys(df, ["key"])) == hot


def test_join_without_hot_keys_is_not_salted(spark, no_broadcasts):
    joined_df = lookup_join(spark.range(5000), spark.range(5000), ["id"])
    assert "salt" not in joined_df._jdf.queryExecution().analyzed().toString()


def test_global_positions_are_consecutive_across_partitions_and_ties(spark):
    with session_conf(spark, NO_COALESCE_CONF):
        rows = collect_rows(
            with_global_position(
                spark.range(999).selectExpr("id", "id % 3 > 0 AS x"), desc("x"), "id"
            )
        )
    sorted_rows = sorted(rows, key=lambda row: (not row[1], row[0]))
    assert [row[2:] for row in sorted_rows] == [
        (position, 999) for position in range(999)
    ]


@pytest.fixture(scope="module")
def timelines():
    """Generate timestamps for 3,000 accounts, including two hot keys, ties and values across all bucket boundaries."""
    rng = random.Random(3)
    steps = [
        timedelta(days=1),
        timedelta(minutes=30),
        timedelta(seconds=1),
        timedelta(microseconds=1),
    ]

    def generate_times(count):
        return [
            sum((step * rng.randrange(-2, 3) for step in steps), datetime(2025, 1, 1))
            for _ in range(count)
        ]

    return {
        account: generate_times(900 if account < 2 else rng.randint(1, 4))
        for account in range(3000)
    }


def make_timelines_df(spark, timelines):
    rows = [(account, time) for account, times in timelines.items() for time in times]
    return create_small_df(
        spark, rows, "account bigint, time timestamp_ntz"
    ).repartition(4)


def test_median_gaps_match_in_memory_sort(spark, no_broadcasts, timelines):
    expected = []
    for account, times in timelines.items():
        if gaps := [
            (later - earlier) // timedelta.resolution
            for earlier, later in pairwise(sorted(set(times)))
        ]:
            expected.append((account, len(gaps), np.median(gaps)))
    assert (
        sorted(
            collect_rows(
                compute_median_gaps(
                    make_timelines_df(spark, timelines), ["account"], "time"
                )
            )
        )
        == expected
    )


def test_peak_window_matches_brute_force_count(spark, no_broadcasts, timelines):
    expected = []
    for account, times in timelines.items():
        counts = {
            end: sum(end - timedelta(hours=1) < time <= end for time in times)
            for end in sorted(set(times))
        }
        expected.append(
            (account, len(times), max(counts.values()), max(counts, key=counts.get))
        )
    peaks_df = find_peak_window(
        make_timelines_df(spark, timelines), "account", "time", timedelta(hours=1)
    )
    assert sorted(collect_rows(peaks_df)) == expected


def test_referral_queries_handle_long_chains_and_cycles(spark, tmp_path):
    chain_length = 300
    cycles = {1000: 1000, 1001: 1002, 1002: 1003, 1003: 1001, 1004: 1003}
    referrers = {member: member - 1 for member in range(chain_length)} | cycles
    source = write_warehouse(
        tmp_path,
        member_profiles=[
            {"id": member, "referred_profile_id": referrer}
            for member, referrer in referrers.items()
        ],
        shop_orders=[make_order(member, member, None, "0.1") for member in referrers],
    )
    expected_roots = [
        (member, 0, member) if member < chain_length else (member, None, None)
        for member in referrers
    ]
    assert sorted(collect_rows(plans.referral_roots(spark, source))) == expected_roots
    expected_networks = [
        (chain_length - 1 - size, 1, size, size, size, size / 10)
        for size in range(1, chain_length)
    ]
    assert sorted(collect_rows(plans.referral_network_value(spark, source))) == sorted(
        expected_networks
    )

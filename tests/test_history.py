"""Compare point-in-time top-k results with a brute-force scan of all validity intervals."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest

from storepulse.operators import history
from storepulse.operators.history import leaders_at, leaders_at_sparse_ticks
from storepulse.workspace import materialize_all, get_shuffle_partitions
from tests.support import get_final_plan, rows


@pytest.mark.parametrize("find_leaders", [leaders_at, leaders_at_sparse_ticks])
def test_top_k_matches_brute_force_and_avoids_broadcast(spark, find_leaders):
    rng = random.Random(0)
    timestamps = [
        day * 86_400_000_000 + offset for day in range(-3, 9) for offset in range(3)
    ]
    queries = [(group, tick) for group in "abd" for tick in rng.sample(timestamps, 17)]
    intervals = [
        (
            rng.choice("abc"),
            rng.choice(timestamps),
            rng.choice([*timestamps, *[None] * 6]),
            n,
        )
        for n in range(90)
    ]
    ticks_df, intervals_df = materialize_all(
        spark.createDataFrame(queries, "segment string, tick long"),
        spark.createDataFrame(
            intervals, "segment string, tick long, until long, name int"
        ),
    )

    def get_active_names(group: str, tick: int) -> list[int]:
        return [
            n
            for key, start, end, n in intervals
            if key == group and start <= tick and (end is None or tick < end)
        ]

    expected = [
        (*query, rank, name)
        for query in queries
        for rank, name in enumerate(get_active_names(*query)[:2], 1)
    ]
    top_k_df = find_leaders(ticks_df, intervals_df, ["segment"], ["name"], 2)
    assert rows(top_k_df, "segment", "tick", "rank", "name") == sorted(expected)
    assert "Broadcast" not in get_final_plan(top_k_df)


def test_sparse_ticks_keeps_only_versions_covering_a_tick_and_repartitions_them(
    spark, monkeypatch
):
    monkeypatch.setattr(history, "leaders_at", Mock(wraps=leaders_at))
    ticks_df = spark.range(100, 400, 100).toDF("tick")
    intervals = [
        (101, 200, 0),
        (150, 201, 1),
        (None, 101, 2),
        (250, None, 3),
        (300, 100, 4),
    ]
    intervals_df = spark.createDataFrame(intervals, "tick long, until long, name int")
    top_k_df = leaders_at_sparse_ticks(ticks_df, intervals_df, [], ["name"], 1)
    assert rows(top_k_df, "tick", "name") == [(100, 2), (200, 1), (300, 3)]
    versions_df = history.leaders_at.call_args.args[1]
    assert rows(versions_df, "name") == [(1,), (2,), (3,)]
    assert versions_df.rdd.getNumPartitions() == get_shuffle_partitions(spark)

"""Sessions, neighbours in a global order, and spam terms, against brute force and reference SQL."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from flowtext.operators import sessions
from flowtext.operators.ranking import with_neighbours
from flowtext.plans import flows

BUSY = "10.40.7.23"


def brute_force_sessions(events, gap):
    found = []
    for key in {k for k, t, _ in events if k is not None and t is not None}:
        mine = sorted(((t, m) for k, t, m in events if k == key and t is not None), key=lambda e: e[0])
        runs = [[mine[0]]]
        for before, now in zip(mine, mine[1:]):
            runs[-1].append(now) if (now[0] - before[0]).total_seconds() <= gap else runs.append([now])
        found += [(key, r[0][0], r[-1][0], len(r), len({m for _, m in r if m is not None})) for r in runs]
    return sorted(found)


@pytest.mark.parametrize("slice_seconds", [300, 3600, 10**7])
def test_sessions_match_brute_force_however_time_is_cut(spark, slice_seconds):
    rng, start = random.Random(slice_seconds), datetime.datetime(2026, 3, 2)
    at = lambda: start + datetime.timedelta(seconds=rng.choice([600 * rng.randint(0, 500), rng.randint(0, 300_000)]))
    events = [(rng.choice([BUSY] * 4 + ["b", "c", None]), rng.choice([at(), at(), None]), rng.choice(["x", "y", "z", None])) for _ in range(900)]
    table = spark.createDataFrame(events + events[:50], "host string, at timestamp, target string").repartition(5)
    got = sessions.session_summaries(table, "host", "at", "target", 600, slice_seconds).collect()
    assert sorted(map(tuple, got)) == brute_force_sessions(events + events[:50], 600)


def test_a_busy_host_is_spread_over_tasks(spark, sf_mid):
    attacks = flows.typed_flows(spark, sf_mid).where("Label = 1")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        tasks = sessions.session_starts(attacks, "srcip", "Stime", 1800).where(F.col("srcip") == BUSY)
        assert tasks.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("ranges", [1, 3, 40])
def test_neighbours_do_not_depend_on_the_number_of_ranges(spark, ranges):
    names = sorted(f"f{i * 37 % 101:03}" for i in range(60))
    table = spark.createDataFrame([(n, i if i % 7 else None) for i, n in enumerate(names)], "name string, value int").repartition(4)
    got = [tuple(r) for r in with_neighbours(table, "name", "value", ranges).orderBy("name").collect()]
    values = [None, *(i if i % 7 else None for i in range(60)), None]
    assert got == [(n, values[i + 1], values[i], values[i + 2]) for i, n in enumerate(names)]

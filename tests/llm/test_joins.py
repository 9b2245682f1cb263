"""Filtered and hot-key joins, and the suffix order they feed, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtext.llm import suffix_dedup
from flowtext.llm.joins import flag_members, join_groups
from flowtext.workspace import materialize


@pytest.mark.parametrize("count", [0, 1, 20000])
def test_members_are_flagged_and_few_others(spark, count):
    members = materialize(spark.range(count).select(F.xxhash64("id").alias("h")), "members")
    rows = spark.range(40000).select("id", F.xxhash64("id").alias("h"))
    flagged = {r["id"] for r in flag_members(rows, members, "found").where("found").collect()}
    assert flagged >= set(range(count))
    assert len(flagged) - count <= 0.04 * (40000 - count)


def test_common_and_rare_groups_are_joined_alike(spark):
    keys = [0] * 3000 + [i // 2 for i in range(2, 6000)] + [None, -1]  # one key holds a third; two rows have no group
    rows = materialize(spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key int, row int"), "rows")
    groups = materialize(rows.where("key >= 0").groupBy("key").agg(F.count("*").alias("size"), F.min("row").alias("least")), "groups")
    got = sorted((r["row"], r["size"], r["least"]) for r in join_groups(rows, groups, "key", "size").collect())
    assert got == [(i, 3000, 0) if k == 0 else (i, 2, 3000 + 2 * (k - 1)) for i, k in enumerate(keys[:-2])]


@pytest.mark.parametrize("at_once", [1, 3, 1 << 16])
def test_suffixes_are_ordered_however_few_are_sorted_at_once(monkeypatch, at_once):
    monkeypatch.setattr(suffix_dedup, "SORTED_AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    for size in range(1, 90):
        text = rng.integers(97, 100, size, dtype=np.uint8)
        raw = text.tobytes() + b"aaaaaaaaaaaaaaaaaaaab" * (size % 3)
        text = np.frombuffer(raw, np.uint8)
        order = suffix_dedup.suffix_order(text, np.arange(len(raw)), len(raw))
        assert [raw[i:] for i in order] == sorted(raw[i:] for i in range(len(raw)))
        common = suffix_dedup.common_prefixes(text, order, 24)
        pairs = [(raw[a : a + 24], raw[b : b + 24]) for a, b in zip(order, order[1:])]
        assert common.tolist() == [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in pairs]

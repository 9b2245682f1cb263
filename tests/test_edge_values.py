"""Values at the edges: 64-bit limits, odd times, crowded scores, identical points, folded plurals."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from flowtext.functions.casts import bigint_from_text, timestamp_from_text, trimmed
from flowtext.operators import phrases


def test_numbers_at_64_bits_are_exact(spark):
    values = ["9223372036854775807", "9223372036854775808", "9007199254740993.0", "\t12 ", "-1.9", "1e3", "1e40"]
    got = spark.createDataFrame([(v,) for v in values], "t string").select(bigint_from_text(F.col("t"))).collect()
    assert [r[0] for r in got] == [9223372036854775807, None, 9007199254740993, 12, -1, 1000, None]


def test_times_need_a_date_and_a_possible_year(spark):
    values = ["99999999999999999", "12:30", "0", "2026-03-02 00:00:00", "soon"]
    got = spark.createDataFrame([(v,) for v in values], "t string").select(timestamp_from_text(F.col("t")).cast("bigint")).collect()
    march = int(datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc).timestamp())
    assert [r[0] for r in got] == [None, None, 0, march, None]


def test_white_space_of_any_kind_is_trimmed(spark):
    assert spark.range(1).select(trimmed(F.lit("\tinteger\r\n"))).first()[0] == "integer"


def test_plural_words_know_what_they_fold_into(spark):
    counts = spark.createDataFrame([(1, "systems", 60), (1, "system", 3), (1, "glass", 2)], "class int, term string, count bigint")
    got = {r["term"]: r["folded"] for r in phrases.with_folded_plurals(counts).collect()}
    assert got == {"systems": "system", "system": "system", "glass": "glass"}

"""Published tables are found by name and replaced as a whole; intermediates can be removed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flowtext import workspace
from flowtext.functions.text import cloud_tokens, unicode_words
from flowtext.plans import flows


def test_jobs_publish_their_tables_by_name(spark, odd_dir):
    counts = {r["split"]: r["rows"] for r in flows.flow_train_test_split(spark, odd_dir).collect()}
    split = workspace.published(spark, "flow_split")
    assert {r["split"]: r["count"] for r in split.groupBy("split").count().collect()} == counts and set(counts) == {"train", "test"}
    rejects = flows.flow_type_rejects(spark, odd_dir).agg(F.sum("rows")).first()[0]
    quarantine = workspace.published(spark, "flow_type_quarantine")
    assert quarantine.select(F.sum(F.size("failed_columns"))).first()[0] == rejects > 0


def test_a_new_version_replaces_the_table_for_new_readers_only(spark):
    old = workspace.publish(spark.range(3), "numbers_under_test")
    reader = workspace.published(spark, "numbers_under_test")
    workspace.publish(spark.range(5), "numbers_under_test")
    assert workspace.published(spark, "numbers_under_test").count() == 5
    assert reader.count() == old.count() == 3


def test_only_intermediates_are_removed(spark):
    kept = workspace.publish(spark.range(2), "kept_under_test")
    path = workspace.materialize(spark.range(4), "scratch").inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    assert os.path.isdir(path) and workspace.remove_intermediates(spark) > 0
    assert not os.path.exists(path) and kept.count() == 2 and workspace.remove_intermediates(spark) == 0


def test_only_decimal_digits_belong_to_words(spark):
    row = spark.createDataFrame([("10 m² is ½ of 20m2 Ⅳ ٣x",)], "t string").select(unicode_words("t"), cloud_tokens("t")).first()
    assert row[0] == ["10", "m", "is", "of", "20m2", "٣x"]
    assert row[1] == ["m", "is", "of", "20m2", "٣x"]

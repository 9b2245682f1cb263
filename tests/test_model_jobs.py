"""Model jobs: laws on reports, importances and cluster summaries at the smallest scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowtext.plans import sentiment


def test_sentiment_report_and_drop_scoring(spark, sf_small):
    report = sentiment.sentiment_model_report(spark, sf_small).collect()
    assert {(r["model"], r["split"]) for r in report} == {
        (m, s) for m in ("logistic_regression", "naive_bayes") for s in ("train", "test")
    }
    for r in report:
        assert 0.0 <= r["weighted_f1"] <= 1.0 and 0.0 <= r["accuracy"] <= 1.0
    scored = sentiment.post_drop_sentiment_scoring(spark, sf_small).collect()
    for r in scored:
        assert r["scored"] == r["negative"] + r["neutral"] + r["positive"]
    lines = sentiment.landed_post_lines(spark, sf_small)
    expected = lines.filter(~F.coalesce(sentiment.is_header(), F.lit(False)) & F.col("clean_text").isNotNull()).count()
    assert sum(r["scored"] for r in scored) == expected

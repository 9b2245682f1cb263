"""Evaluation metrics on small hand-made scored rows and against MLlib's evaluators."""

from __future__ import annotations

import random

import pytest


def test_binned_auc_close_to_exact_on_odd_scores(spark, odd_dir):
    from flowtext.plans import scores

    exact = {(r["model"], r["split"]): r["auc_probability"] for r in scores.model_auc(spark, odd_dir).collect()}
    binned = {(r["model"], r["split"]): r["auc"] for r in scores.model_auc_binned(spark, odd_dir).collect()}
    assert set(exact) == set(binned)
    for key, value in exact.items():
        if value is None:
            assert binned[key] is None
        else:
            assert abs(binned[key] - value) <= 0.01


def test_binned_area_is_close_to_the_exact_one(spark, sf_mid):
    from flowtext.plans import scores

    exact = {(r["model"], r["split"]): r["auc_probability"] for r in scores.model_auc(spark, sf_mid).collect()}
    for r in scores.model_auc_binned(spark, sf_mid).collect():
        assert abs(r["auc"] - exact[r["model"], r["split"]]) <= 0.01

"""The attention classifier: its gradients, odd texts, and accuracy on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from flowtext.llm import passage_quality as quality

SCHEMA = "doc_id bigint, text string, score string, label int"


def made_text(rng, poor):
    """Invented words; a poor text has one passage of repeated words or symbols among good ones."""
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(150, 600))]
    if poor:
        at = rng.randint(0, len(words) - 80)
        words[at : at + 80] = [rng.choice(["buy", "now", "$$$"])] * 80 if rng.random() < 0.5 else [w + "%%" for w in words[at : at + 80]]
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    x, first, labels = rng.standard_normal((14, 6)), np.array([0, 1, 5, 14]), np.array([1.0, 0.0, 1.0])
    model = quality.AttentionModel(np.zeros(6), np.ones(6))
    model.weights = {k: v.astype(np.float64) + 0.01 for k, v in model.weights.items()}

    def loss():
        p = model._forward(x, first)[-1]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model._gradients(x, first, labels).items():
        w = model.weights[name]
        for at in list(np.ndindex(w.shape))[:20]:
            kept = w[at]
            w[at] = kept + 1e-5
            above = loss()
            w[at] = kept - 1e-5
            assert gradient[at] == pytest.approx((above - loss()) / 2e-5, abs=1e-6)
            w[at] = kept


def test_held_out_texts_with_one_poor_passage_are_found(spark):
    rng = random.Random(2)
    poor = [i % 3 == 0 for i in range(900)]
    docs = [(i, made_text(rng, p), "x", 5) for i, p in enumerate(poor)]
    labels = [(i, int(not poor[i])) for i in range(600)]
    scored = quality.score_quality(
        spark.createDataFrame(docs, SCHEMA).repartition(4), spark.createDataFrame(labels, "doc_id bigint, label int")
    ).collect()
    assert len(scored) == 900 and all(0 <= r["score"] <= 1 for r in scored)
    right = [(r["score"] < 0.5) == poor[r["doc_id"]] for r in scored if r["doc_id"] >= 600]
    assert np.mean(right) > 0.95


def test_odd_texts_and_labels(spark):
    texts = [None, "", " \n", "one", "é" * 100_000, "word " * 50_000]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)] + [(None, "x", None, 1), (1, "", None, 1)], SCHEMA)
    labels = spark.createDataFrame([(3, 1), (3, 0), (4, None), (99, 1), (None, 0), (1, 1)], "doc_id bigint, label int")
    scored = quality.score_quality(docs, labels).collect()
    assert len(scored) == 8 and all(0 <= r["score"] <= 1 for r in scored)
    assert {r["doc_id"]: r["n_passages"] for r in scored}[5] == -(-50_000 // quality.PASSAGE_WORDS)
    unknown = quality.score_quality(docs, labels.limit(0)).collect()
    assert [r["score"] for r in unknown] == [0.5] * 8
    assert quality.score_quality(docs.limit(0), labels).collect() == []


def test_features_do_not_depend_on_the_other_texts():
    texts = ["a b c", "", None, "Über x\n\n$$ 12", "w " * 200]
    together, first = quality.passage_features(pa.array(texts))
    for i, text in enumerate(texts):
        alone, _ = quality.passage_features(pa.array([text], pa.string()))
        assert np.allclose(alone, together[first[i] : first[i + 1]])

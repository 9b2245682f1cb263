"""Heavy hitters bounds, stream-equals-batch after a restart, and naive Bayes' closed form."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pytest

from flowtext.operators.sketches import heavy_hitters
from flowtext.streaming import counts, sources


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(1.1))}" for _ in range(60000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    exact = Counter(words)
    total = len(words)
    got = {r["word"]: r["estimate"] for r in heavy_hitters(df, "word", 0.001, 0.0005).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * total
        assert exact[w] <= est <= exact[w] + 0.0005 * total


def _write_csv(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_category_stream_resumes_after_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "checkpoint")
    # Made-up post lines for the test; the first file starts with a header line.
    _write_csv(landing, "a.csv", ["clean_text,category", "good day,1", "bad day,-1", 'meh,""', "x,"])
    stream = sources.stream_csv_source(spark, landing, max_files_per_trigger=1)
    counts.run_complete(counts.running_category_counts(stream), "cat_counts_a", checkpoint)
    first = {r["category"]: r["rows"] for r in spark.table("cat_counts_a").collect()}
    assert first == {"category": 1, "1": 1, "-1": 1, "": 1, None: 1}
    _write_csv(landing, "b.csv", ["fine,1", "ok, 0", "so so,neutral"])
    stream = sources.stream_csv_source(spark, landing, max_files_per_trigger=1)
    counts.run_complete(counts.running_category_counts(stream), "cat_counts_b", checkpoint)
    final = {r["category"]: r["rows"] for r in spark.table("cat_counts_b").collect()}
    assert final == {"category": 1, "1": 2, "-1": 1, "": 1, None: 1, " 0": 1, "neutral": 1}


def test_word_stream_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="doc-stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Made-up documents for the test.
    # A zero-byte file carries no record for Spark's whole-text source, so the
    # blank document holds white space only.
    docs = ["The Cat sat.\n\nOn the  mat!", " \t", "cat, CAT; dog", "_ __ Ünïcode wörds"]
    for i, d in enumerate(docs):
        with open(os.path.join(landing, f"d{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write(d)
    stream = sources.stream_text_source(spark, landing, max_files_per_trigger=2)
    counts.run_complete(counts.running_word_counts(stream), "word_counts_t", os.path.join(work, "cp"))
    got = {r["word"]: r["occurrences"] for r in spark.table("word_counts_t").collect()}
    batch = spark.createDataFrame([(d,) for d in docs], "value string")
    want = {r["word"]: r["occurrences"] for r in counts.running_word_counts(batch).collect()}
    assert got == want and want["cat"] == 3 and want[""] == 1 and "__" in want


def test_heavy_words_over_a_stream_keep_the_bounds(spark):
    work = tempfile.mkdtemp(prefix="heavy-stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    rng = random.Random(5)
    all_words = []
    for i in range(12):
        # Made-up documents for the test: skewed word frequencies.
        words = [f"w{int(rng.paretovariate(1.2))}" for _ in range(3000)]
        all_words += words
        with open(os.path.join(landing, f"d{i}.txt"), "w", encoding="utf-8") as fh:
            fh.write(" ".join(words))
    stream = sources.stream_text_source(spark, landing, max_files_per_trigger=3)
    counts.run_complete(counts.running_word_summaries(stream), "heavy_summary_t", os.path.join(work, "cp"))
    got = {r["word"]: r["estimate"] for r in counts.heavy_words_from_summary(spark.table("heavy_summary_t")).collect()}
    exact = Counter(all_words)
    total = len(all_words)
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    for w, est in got.items():
        assert exact[w] >= 0.0005 * total and exact[w] <= est <= exact[w] + 0.0005 * total


def test_class_term_stream_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="term-stream-test-")
    landing = os.path.join(work, "landing")
    # Made-up post lines for the test: a header, invalid labels and a line without text.
    _write_csv(landing, "a.csv", ["clean_text,category", "good good day,1", "bad day,-1", "meh day,neutral"])
    _write_csv(landing, "b.csv", ["fine day, 0", ",1", "good,1.0", "Good Times,1"])
    stream = sources.stream_csv_source(spark, landing, max_files_per_trigger=1)
    counts.run_complete(counts.running_class_term_counts(stream), "class_terms_t", os.path.join(work, "cp"))
    got = {(r["class"], r["term"]): r["occurrences"] for r in spark.table("class_terms_t").collect()}
    assert got == {
        (1, "good"): 4, (1, "day"): 1, (1, "times"): 1, (-1, "bad"): 1, (-1, "day"): 1, (0, "fine"): 1, (0, "day"): 1,
    }

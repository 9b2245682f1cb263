"""Tokenisers, ranking with ties, per-row term frequencies and brute-force phrase checks."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from pyspark.ml.feature import StopWordsRemover

from flowtext.functions import text as T
from flowtext.operators import ranking
from flowtext.plans import posts


def test_stop_list_is_sparks(spark):
    assert list(T.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenisers(spark):
    df = spark.createDataFrame([("Don't  STOP café_1 größe, not 42 ll",)], "t string")
    r = df.select(
        T.ascii_terms("t").alias("terms"), T.normalize_text("t").alias("norm"), T.cloud_tokens("t").alias("cloud")
    ).first()
    assert r["terms"] == ["stop", "caf", "_1", "gr", "e", "42", "ll"]
    assert r["norm"] == "stop café_1 größe 42 ll"
    assert r["cloud"] == ["don't", "stop", "café_1", "größe", "not", "ll"]
    pairs = df.select(T.bigrams(T.ascii_terms("t"))).first()[0]
    assert pairs == ["stop caf", "caf _1", "_1 gr", "gr e", "e 42", "42 ll"]
    empty = spark.createDataFrame([("a  b",), ("",)], "t string").select(T.split_words("t")).collect()
    assert [r[0] for r in empty] == [["a", "", "b"], [""]]


def test_capped_ranking_breaks_ties_by_key(spark):
    rows = [(f"t{i:02d}", c) for i, c in enumerate([5, 3, 3, 3, 3, 2, 2, 1, 9, 3])]
    df = spark.createDataFrame(rows, "term string, occurrences bigint")
    for cap in (1, 3, 4, 7, 10, 50):
        got = [(r["term"], r["index"]) for r in ranking.capped_ranking(df, "term", "occurrences", cap).orderBy("index").collect()]
        want = sorted(rows, key=lambda r: (-r[1], r[0]))[:cap]
        assert got == [(t, i) for i, (t, _) in enumerate(want)]


def test_capped_ranking_across_ranges_with_a_large_tie(spark):
    rows = [(f"t{i:04d}", c) for i, c in enumerate([5, 1, 1, 1, 1, 1, 1, 9, 1, 2] + [1] * 3000)]
    df = spark.createDataFrame(rows, "term string, occurrences bigint")
    for cap in (3, 5, 9, 2000, 9999):
        got = [(r["term"], r["index"]) for r in ranking.capped_ranking(df, "term", "occurrences", cap).orderBy("index").collect()]
        want = sorted(rows, key=lambda r: (-r[1], r[0]))[:cap]
        assert got == [(t, i) for i, (t, _) in enumerate(want)]


def _cloud_tokens(text: str) -> list[str]:
    # Plain-Python version of the word-cloud tokeniser, on the same rules.
    tokens = re.findall(r"[^\W][\w']*", text.lower())
    tokens = [t[:-2] if t.endswith("'s") else t for t in tokens]
    return [t for t in tokens if t and not t.isdecimal()]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_top_terms_and_collocations_match_brute_force(spark, request, which):
    sf_small = request.getfixturevalue(which)
    stop = set(T.ENGLISH_STOP_WORDS)
    rows = [(r["class"], r["clean_text"]) for r in posts.valid_posts(spark, sf_small).collect()]
    per_class: dict[int, Counter] = {}
    pairs: dict[int, Counter] = {}
    for c, text in rows:
        toks = _cloud_tokens(text)
        per_class.setdefault(c, Counter()).update(t for t in toks if t not in stop)
        pairs.setdefault(c, Counter()).update(
            (a, b) for a, b in zip(toks, toks[1:]) if a not in stop and b not in stop
        )
    want_top = {}
    for c, counts in per_class.items():
        folded = Counter(counts)
        for w in list(counts):
            if w.endswith("s") and not w.endswith("ss") and len(w) > 1 and w[:-1] in counts:
                folded[w[:-1]] += folded.pop(w)
        ranked = sorted(folded.items(), key=lambda kv: (-kv[1], kv[0]))[:200]
        for i, (w, n) in enumerate(ranked):
            want_top[(c, w)] = (n, i + 1)
    got_top = {(r["class"], r["term"]): (r["count"], r["rank"]) for r in posts.post_class_top_terms(spark, sf_small).collect()}
    assert got_top == want_top

    def ll(k, n, x):
        return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))

    want_col = {}
    for c, pc in pairs.items():
        N = sum(per_class[c].values())
        for (a, b), c12 in pc.items():
            c1, c2 = per_class[c][a], per_class[c][b]
            if c1 == N or c2 == N:
                score = 0.0
            else:
                p, p1, p2 = c2 / N, c12 / c1, (c2 - c12) / (N - c1)
                score = -2 * (ll(c12, c1, p) + ll(c2 - c12, N - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, N - c1, p2))
            if score > 30:
                want_col[(c, f"{a} {b}")] = (c12, round(score, 6))
    got_col = {
        (r["class"], r["bigram"]): (r["count"], round(r["score"], 6))
        for r in posts.post_class_collocations(spark, sf_small).collect()
    }
    assert got_col == want_col


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approximate_text_jobs_against_exact_counts(spark, request, which):
    from flowtext.plans import documents

    data = request.getfixturevalue(which)
    exact_terms = posts.post_term_counts(spark, data).count()
    approx_terms = posts.approx_post_vocabulary_size(spark, data).first()["terms"]
    assert abs(approx_terms - exact_terms) <= (0 if exact_terms < 100 else 0.03 * exact_terms)
    counts = {r["word"]: r["occurrences"] for r in documents.document_word_counts(spark, data).collect()}
    total = sum(counts.values())
    heavy = {r["word"]: r["estimate"] for r in documents.approx_document_heavy_words(spark, data).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(heavy)
    for w, est in heavy.items():
        assert counts[w] >= 0.0005 * total and counts[w] <= est <= counts[w] + 0.0005 * total


POST_SQL_JOBS = [
    ("post_clean", posts.POST_CLEAN_SQL),
    ("post_label_rejects", posts.POST_LABEL_REJECTS_SQL),
    ("post_class_shares", posts.POST_CLASS_SHARES_SQL),
    ("post_term_counts", posts.POST_TERM_COUNTS_SQL),
    ("post_bigram_counts", posts.POST_BIGRAM_COUNTS_SQL),
    ("post_vocabulary", posts.POST_VOCABULARY_SQL),
    ("post_idf_weights", posts.POST_IDF_WEIGHTS_SQL),
    ("post_tfidf_vectors", posts.POST_TFIDF_VECTORS_SQL),
    ("post_class_top_terms", posts.POST_CLASS_TOP_TERMS_SQL),
    ("post_class_collocations", posts.POST_CLASS_COLLOCATIONS_SQL),
    ("post_bigram_naive_bayes", posts.POST_BIGRAM_NAIVE_BAYES_SQL),
]


@pytest.mark.parametrize("name,sql", POST_SQL_JOBS, ids=[n for n, _ in POST_SQL_JOBS])
def test_post_job_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    from tests.conftest import assert_same

    assert_same(getattr(posts, name)(spark, odd_dir), odd_dir, sql)


def test_general_word_cloud_operators_agree_with_post_jobs(spark, sf_small):
    from flowtext.operators import phrases

    valid = posts.valid_posts(spark, sf_small).withColumnRenamed("class", "sentiment")
    top = sorted(tuple(r) for r in phrases.class_term_frequencies(valid, "clean_text", "sentiment").collect())
    assert top == sorted(tuple(r) for r in posts.post_class_top_terms(spark, sf_small).collect())
    col = sorted(tuple(r) for r in phrases.class_collocations(valid, "clean_text", "sentiment").collect())
    assert col == sorted(tuple(r) for r in posts.post_class_collocations(spark, sf_small).collect())


def test_sentiment_profile_is_consistent(spark, sf_small):
    rows = posts.sentiment_profile(spark, sf_small).collect()
    shares = {r["class"]: (r["rows"], r["percentage"]) for r in posts.post_class_shares(spark, sf_small).collect()}
    per_class = {}
    for r in rows:
        assert (r["posts"], r["percentage"]) == shares[r["class"]]
        if r["term"] is not None:
            per_class.setdefault(r["class"], []).append(r)
            assert 0 < r["weight"] <= 1 and r["count"] > 0
    for c, terms in per_class.items():
        assert len(terms) <= 200
        assert sorted(t["rank"] for t in terms) == list(range(1, len(terms) + 1))
        assert max(t["weight"] for t in terms) == 1.0

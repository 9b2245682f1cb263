"""Word-cloud statistics per class: prominent terms and collocations.

Terms are counted per class with plurals folded into their singular; two-word
phrases are scored by Dunning's log-likelihood ratio against the unigram
counts of the same class. Everything is a grouped aggregation or a join on
``(class, word)``; no class is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtext.functions.text import cloud_tokens, is_stop_word, token_pairs
from flowtext.operators.ranking import top_k_per_group

COLLOCATION_THRESHOLD = 30.0
TOP_TERMS = 200


def class_unigram_counts(rows: DataFrame, tokens: str = "tokens", by: str = "class") -> DataFrame:
    """``(class, term, count)`` of non-stop tokens."""
    words = rows.select(by, F.explode(tokens).alias("term")).filter(~is_stop_word(F.col("term")))
    return words.groupBy(by, "term").agg(F.count("*").alias("count"))


def with_folded_plurals(counts: DataFrame, by: str = "class") -> DataFrame:
    """Add ``folded``: ``x`` for a term ``xs`` when ``x`` occurs in the same class, else the term.

    Words ending in 'ss' are never folded.
    """
    base = F.when(
        F.col("term").endswith("s") & ~F.col("term").endswith("ss") & (F.length("term") > 1),
        F.expr("substring(term, 1, length(term) - 1)"),
    )
    candidates = counts.withColumn("_base", base)
    present = counts.select(F.col(by).alias("_c"), F.col("term").alias("_base_term"))
    matched = candidates.join(
        present,
        (candidates[by] == present["_c"]) & (candidates["_base"] == present["_base_term"]),
        "left",
    )
    return matched.select(by, "term", F.coalesce(F.col("_base_term"), F.col("term")).alias("folded"), "count")


def fold_plurals(counts: DataFrame, by: str = "class") -> DataFrame:
    """Add the count of ``xs`` into ``x`` when ``x`` occurs in the same class."""
    folded = with_folded_plurals(counts, by).select(by, F.col("folded").alias("term"), "count")
    return folded.groupBy(by, "term").agg(F.sum("count").alias("count"))


def top_terms(counts: DataFrame, k: int = TOP_TERMS, by: str = "class") -> DataFrame:
    """The ``k`` most frequent terms per class with rank and weight relative to rank 1."""
    top = top_k_per_group(counts, [by], [F.desc("count"), F.asc("term")], k)
    lead = top.filter(F.col("rank") == 1).select(F.col(by).alias("_c"), F.col("count").alias("_top"))
    return (
        top.join(F.broadcast(lead), top[by] == lead["_c"])
        .select(by, "term", F.col("count").cast("bigint").alias("count"), "rank",
                (F.col("count") / F.col("_top")).alias("weight"))
    )


def _ll(k: Column, n: Column, x: Column) -> Column:
    """``k ln max(x, 1e-10) + (n - k) ln max(1 - x, 1e-10)``."""
    return k * F.log(F.greatest(x, F.lit(1e-10))) + (n - k) * F.log(F.greatest(1 - x, F.lit(1e-10)))


def llr_score(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Dunning's log-likelihood ratio of a bigram; 0 when c1 or c2 equals N."""
    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / (n - c1)
    score = -2.0 * (
        _ll(c12, c1, p) + _ll(c2 - c12, n - c1, p) - _ll(c12, c1, p1) - _ll(c2 - c12, n - c1, p2)
    )
    return F.when((c1 == n) | (c2 == n), F.lit(0.0)).otherwise(score)


def collocations(rows: DataFrame, tokens: str = "tokens", by: str = "class",
                 threshold: float = COLLOCATION_THRESHOLD, unigrams: DataFrame | None = None) -> DataFrame:
    """``(class, bigram, count, score)`` for adjacent non-stop pairs scoring above ``threshold``.

    ``unigrams`` may pass already computed :func:`class_unigram_counts` of the
    same rows, so the text is not tokenised and counted twice.
    """
    if unigrams is None:
        unigrams = class_unigram_counts(rows, tokens, by)
    totals = unigrams.groupBy(by).agg(F.sum("count").alias("_N"))
    pairs = (
        rows.select(by, F.explode(token_pairs(tokens)).alias("p"))
        .filter(~is_stop_word(F.col("p.first")) & ~is_stop_word(F.col("p.second")))
        .groupBy(by, F.col("p.first").alias("w1"), F.col("p.second").alias("w2"))
        .agg(F.count("*").alias("c12"))
    )
    u1 = unigrams.select(F.col(by).alias("_c1"), F.col("term").alias("w1"), F.col("count").alias("c1"))
    u2 = unigrams.select(F.col(by).alias("_c2"), F.col("term").alias("w2"), F.col("count").alias("c2"))
    joined = (
        pairs.join(u1, (pairs[by] == u1["_c1"]) & (pairs["w1"] == u1["w1"]))
        .drop(u1["w1"])
        .join(u2, (pairs[by] == u2["_c2"]) & (pairs["w2"] == u2["w2"]))
        .drop(u2["w2"])
        .join(F.broadcast(totals), by)
    )
    c12, c1, c2, n = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "_N"))
    scored = joined.select(
        by,
        F.concat_ws(" ", "w1", "w2").alias("bigram"),
        F.col("c12").cast("bigint").alias("count"),
        llr_score(c12, c1, c2, n).alias("score"),
    )
    return scored.filter(F.col("score") > threshold)


def class_term_frequencies(df: DataFrame, text: str, by: str, k: int = TOP_TERMS) -> DataFrame:
    """The table behind a word cloud: the ``k`` most frequent terms per value of ``by``.

    Word-cloud tokens of ``text`` without stop words, plurals folded into
    their singular, ranked by count with ties by term; weight is relative to
    the top term of the class.
    """
    rows = df.select(F.col(by).alias("class"), cloud_tokens(text).alias("tokens"))
    top = top_terms(fold_plurals(class_unigram_counts(rows)), k)
    return top.withColumnRenamed("class", by) if by != "class" else top


def class_collocations(df: DataFrame, text: str, by: str, threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """Two-word phrases per value of ``by`` whose log-likelihood ratio exceeds ``threshold``."""
    rows = df.select(F.col(by).alias("class"), cloud_tokens(text).alias("tokens"))
    found = collocations(rows, threshold=threshold)
    return found.withColumnRenamed("class", by) if by != "class" else found

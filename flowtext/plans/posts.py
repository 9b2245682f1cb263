"""Short-text (post) jobs: cleaning, label checks, term statistics and TF-IDF.

Posts are ``(clean_text, category)`` rows. The category is sentiment text,
read as a number: -1 negative, 0 neutral, 1 positive; anything else is
invalid. Cleaned posts are unique on both columns, which is their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtext import workspace
from flowtext.functions.casts import sentiment_class
from flowtext.functions.hashing import hash_split_label
from flowtext.functions.text import STOP_LIST_SQL, ascii_terms, bigrams, cloud_tokens
from flowtext.operators import corpus, phrases, profiling
from flowtext.operators.cleaning import drop_incomplete_and_repeated
from flowtext.sources.tables import read_table

POST_COLUMNS = ["clean_text", "category"]
SENTIMENT_CLASSES = (-1, 0, 1)
POST_MIN_DOC_FREQ = 5
POST_SPLIT_SEED = 555
POST_TRAIN_FRACTION = 0.8


def cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts without NULL text or category, one copy of each (text, category) pair."""
    return drop_incomplete_and_repeated(read_table(spark, data_dir, "posts"), POST_COLUMNS)


def with_class(posts: DataFrame) -> DataFrame:
    return posts.withColumn("class", sentiment_class(F.col("category")))


def valid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned posts whose category is -1, 0 or 1, with ``class`` as int."""
    return with_class(cleaned_posts(spark, data_dir)).filter(F.col("class").isNotNull())


def post_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned post table and return it."""
    return workspace.publish(cleaned_posts(spark, data_dir), "clean_posts")


def post_label_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine cleaned posts with an invalid category; count them per stored text."""
    rejected = with_class(cleaned_posts(spark, data_dir)).filter(F.col("class").isNull()).drop("class")
    quarantine = workspace.publish(rejected, "post_label_quarantine")
    return quarantine.groupBy("category").agg(F.count("*").alias("rows"))


def post_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage per class; the denominator includes invalid categories."""
    posts = with_class(cleaned_posts(spark, data_dir))
    return profiling.class_share(posts, "class", SENTIMENT_CLASSES)


def with_terms(posts: DataFrame) -> DataFrame:
    return posts.withColumn("terms", ascii_terms("clean_text"))


def post_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = corpus.term_counts(with_terms(cleaned_posts(spark, data_dir)))
    return counts.withColumnRenamed("docs", "posts")


def post_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_terms(cleaned_posts(spark, data_dir)).withColumn("bigrams", bigrams("terms"))
    counts = corpus.term_counts(rows, terms="bigrams", term_col="bigram")
    return counts.withColumnRenamed("docs", "posts")


def post_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = corpus.term_counts(with_terms(cleaned_posts(spark, data_dir)))
    return corpus.vocabulary(counts).select("term", "term_index", "occurrences")


def post_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = workspace.materialize(with_terms(cleaned_posts(spark, data_dir)).select("terms"), "post_terms")
    vocab = corpus.vocabulary(corpus.term_counts(posts))
    return corpus.idf_weights(vocab, posts.count(), POST_MIN_DOC_FREQ)


def post_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = workspace.materialize(with_terms(cleaned_posts(spark, data_dir)), "post_terms")
    vocab = corpus.vocabulary(corpus.term_counts(posts))
    weights = corpus.idf_weights(vocab, posts.count(), POST_MIN_DOC_FREQ)
    return corpus.tfidf_long(posts, POST_COLUMNS, weights)


def approx_post_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct terms from one theta sketch, which is exact while it is not full."""
    terms = with_terms(cleaned_posts(spark, data_dir)).select(F.explode("terms").alias("term"))
    return terms.agg(F.theta_sketch_estimate(F.theta_sketch_agg("term", 14)).cast("bigint").alias("terms"))


def split_posts(posts: DataFrame) -> DataFrame:
    """Add ``split``: 80/20 by a hash of (clean_text, category) and the seed 555."""
    return posts.withColumn("split", hash_split_label(POST_TRAIN_FRACTION, POST_SPLIT_SEED, *POST_COLUMNS))


def post_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test parts of the validly labelled posts; rows per part."""
    parts = split_posts(valid_posts(spark, data_dir))
    return workspace.publish(parts, "post_split", partition_by=["split"]).groupBy("split").agg(F.count("*").alias("rows"))


def cloud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_posts(spark, data_dir).select("class", cloud_tokens("clean_text").alias("tokens"))


def class_word_counts(rows: DataFrame) -> DataFrame:
    """Per-class counts of non-stop word-cloud tokens, written once for the jobs that reuse them."""
    return workspace.materialize(phrases.class_unigram_counts(rows), "class_word_counts")


def post_class_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = phrases.fold_plurals(class_word_counts(cloud_rows(spark, data_dir)))
    return phrases.top_terms(counts)


def post_class_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cloud_rows(spark, data_dir)
    return phrases.collocations(rows, unigrams=class_word_counts(rows))


def sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: posts, percentage and the merged word-cloud terms.

    Phrases scoring above the collocation threshold become terms; their count
    is taken away from each of their two words, words left without a positive
    count are dropped, and the top 200 terms per class are weighted relative to
    the first. Columns: class, posts, percentage, term, count, rank, weight,
    is_phrase.
    """
    rows = cloud_rows(spark, data_dir)
    unigrams = class_word_counts(rows)
    words = phrases.fold_plurals(unigrams)
    colloc = workspace.materialize(phrases.collocations(rows, unigrams=unigrams), "class_collocations")
    parts = F.split(F.col("bigram"), " ")
    used = colloc.select("class", F.explode(F.array(parts[0], parts[1])).alias("term"), "count")
    spelled = phrases.with_folded_plurals(unigrams).select("class", "term", "folded")
    used = used.join(spelled, ["class", "term"]).groupBy("class", F.col("folded").alias("term"))
    used = used.agg(F.sum("count").alias("_used"))
    remaining = (
        words.join(used, ["class", "term"], "left")
        .select("class", "term", (F.col("count") - F.coalesce("_used", F.lit(0))).alias("count"),
                F.lit(False).alias("is_phrase"))
        .filter(F.col("count") > 0)
    )
    merged = remaining.unionByName(
        colloc.select("class", F.col("bigram").alias("term"), "count", F.lit(True).alias("is_phrase"))
    )
    top = phrases.top_terms(merged.drop("is_phrase")).join(
        merged.select("class", "term", "is_phrase"), ["class", "term"]
    )
    shares = post_class_shares(spark, data_dir).withColumnRenamed("rows", "posts")
    return shares.join(top, "class", "left").select(
        "class", "posts", "percentage", "term", "count", "rank", "weight", "is_phrase"
    )


def post_bigram_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form multinomial naive Bayes on bigram TF-IDF of the valid posts.

    Rows ``(class, term, log_weight)``: ``ln((S_ct + 1) / (S_c + V))`` for every
    class and vocabulary bigram, plus one prior row per class with term NULL,
    ``ln((n_c + 1) / (N + C))``. S sums TF-IDF values; V counts every
    vocabulary bigram, zero-weight ones included.
    """
    posts = valid_posts(spark, data_dir)
    rows = with_terms(posts).withColumn("bigrams", bigrams("terms"))
    return naive_bayes_weights(rows, "bigrams")


def naive_bayes_weights(rows: DataFrame, terms: str, smoothing: float = 1.0) -> DataFrame:
    """Naive Bayes log priors and term weights from rows with ``class`` and a term array.

    The (class, terms) rows are written once: they are read for the row
    count, the vocabulary, the per-class sums and the class sizes.
    """
    rows = workspace.materialize(rows.select("class", terms), "bayes_rows")
    total = rows.count()
    counts = corpus.term_counts(rows, terms=terms)
    vocab = corpus.vocabulary(counts)
    weights = corpus.idf_weights(vocab, total, POST_MIN_DOC_FREQ)
    v_size = vocab.count()
    values = corpus.tfidf_long(rows, ["class"], weights, terms=terms)
    s_ct = values.groupBy("class", "term").agg(F.sum("weight").alias("s_ct"))
    s_c = s_ct.groupBy("class").agg(F.sum("s_ct").alias("s_c"))
    n_c = rows.groupBy("class").agg(F.count("*").alias("n_c"))
    classes = [r["class"] for r in n_c.select("class").collect()]
    n_classes = len(classes)
    grid = vocab.select("term", F.explode(F.array(*[F.lit(c) for c in classes])).alias("class"))
    term_rows = (
        grid.join(s_ct, ["class", "term"], "left")
        .join(F.broadcast(s_c), "class", "left")
        .select(
            "class",
            "term",
            F.log((F.coalesce("s_ct", F.lit(0.0)) + smoothing)
                  / (F.coalesce("s_c", F.lit(0.0)) + F.lit(float(v_size)) * smoothing)).alias("log_weight"),
        )
    )
    priors = n_c.select(
        "class",
        F.lit(None).cast("string").alias("term"),
        F.log((F.col("n_c") + smoothing) / F.lit(float(total) + n_classes * smoothing)).alias("log_weight"),
    )
    return term_rows.unionByName(priors)


# Reference SQL (DuckDB) for the post jobs. Terms use the same rules: lower-case ASCII word
# runs minus the 181-word stop list.

POST_CLEAN_SQL = """
SELECT DISTINCT clean_text, category FROM posts WHERE clean_text IS NOT NULL AND category IS NOT NULL
"""

_CLASS_SQL = """
CASE WHEN regexp_full_match(trim(category), '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
      AND TRY_CAST(trim(category) AS DOUBLE) IN (-1, 0, 1)
     THEN CAST(TRY_CAST(trim(category) AS DOUBLE) AS INTEGER) END
"""

POST_LABEL_REJECTS_SQL = f"""
SELECT category, count(*) AS rows FROM ({POST_CLEAN_SQL}) WHERE ({_CLASS_SQL}) IS NULL GROUP BY category
"""

POST_CLASS_SHARES_SQL = f"""
WITH c AS (SELECT {_CLASS_SQL} AS class FROM ({POST_CLEAN_SQL})),
     k AS (SELECT * FROM (VALUES (-1), (0), (1)) t(class))
SELECT k.class, count(c.class) AS rows, 100.0 * count(c.class) / (SELECT count(*) FROM c) AS percentage
FROM k LEFT JOIN c ON c.class = k.class GROUP BY k.class
"""

_TERMS_SQL = f"""
SELECT clean_text, category,
       list_filter(regexp_extract_all(lower(clean_text), '[a-z0-9_]+'),
                   lambda t: NOT list_contains({STOP_LIST_SQL}, t)) AS terms
FROM ({POST_CLEAN_SQL})
"""

POST_TERM_COUNTS_SQL = f"""
WITH t AS (SELECT clean_text, category, unnest(terms) AS term FROM ({_TERMS_SQL}))
SELECT term, count(*) AS occurrences, count(DISTINCT (clean_text, category)) AS posts FROM t GROUP BY term
"""

POST_BIGRAM_COUNTS_SQL = f"""
WITH b AS (SELECT clean_text, category,
                  unnest(list_transform(range(1, len(terms)), lambda i: terms[i] || ' ' || terms[i + 1])) AS bigram
           FROM ({_TERMS_SQL}) WHERE len(terms) >= 2)
SELECT bigram, count(*) AS occurrences, count(DISTINCT (clean_text, category)) AS posts FROM b GROUP BY bigram
"""

POST_VOCABULARY_SQL = f"""
SELECT term, row_number() OVER (ORDER BY occurrences DESC, term COLLATE "C") - 1 AS term_index, occurrences
FROM ({POST_TERM_COUNTS_SQL}) QUALIFY term_index < 262144
"""

POST_IDF_WEIGHTS_SQL = f"""
WITH v AS ({POST_VOCABULARY_SQL}), c AS ({POST_TERM_COUNTS_SQL}), n AS (SELECT count(*) AS n FROM ({POST_CLEAN_SQL}))
SELECT v.term, c.posts AS doc_freq,
       CASE WHEN c.posts >= 5 THEN ln((n.n + 1.0) / (c.posts + 1.0)) ELSE 0.0 END AS idf
FROM v JOIN c USING (term), n
"""

POST_TFIDF_VECTORS_SQL = f"""
WITH t AS (SELECT clean_text, category, unnest(terms) AS term FROM ({_TERMS_SQL})),
     f AS (SELECT clean_text, category, term, count(*) AS tf FROM t GROUP BY ALL)
SELECT f.clean_text, f.category, f.term, f.tf, f.tf * w.idf AS weight
FROM f JOIN ({POST_IDF_WEIGHTS_SQL}) w USING (term)
"""

# Word-cloud tokens of validly labelled posts: lower-cased runs of a word character followed by word
# characters or apostrophes, trailing "'s" stripped, all-digit tokens dropped.
_CLOUD_TOKENS_SQL = f"""
SELECT class,
       list_filter(list_transform(regexp_extract_all(lower(clean_text), '[\\pL\\pN_][\\pL\\pN_'']*'),
                                  lambda t: regexp_replace(t, '''s$', '')),
                   lambda t: t <> '' AND NOT regexp_full_match(t, '\\p{{Nd}}+')) AS toks
FROM (SELECT {_CLASS_SQL} AS class, clean_text FROM ({POST_CLEAN_SQL}))
WHERE class IS NOT NULL
"""

_CLASS_WORDS_SQL = f"""
SELECT class, w AS term, count(*) AS n
FROM (SELECT class, unnest(toks) AS w FROM ({_CLOUD_TOKENS_SQL}))
WHERE NOT list_contains({STOP_LIST_SQL}, w)
GROUP BY ALL
"""

POST_CLASS_TOP_TERMS_SQL = f"""
WITH w AS ({_CLASS_WORDS_SQL}),
     f AS (SELECT w.class, coalesce(b.term, w.term) AS term, w.n
           FROM w LEFT JOIN w b ON b.class = w.class AND w.term LIKE '%s' AND w.term NOT LIKE '%ss'
                               AND length(w.term) > 1 AND b.term = left(w.term, length(w.term) - 1)),
     g AS (SELECT class, term, sum(n) AS count FROM f GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY count DESC, term COLLATE "C") AS rank FROM g)
SELECT class, term, count, CAST(rank AS INTEGER) AS rank,
       count / max(count) OVER (PARTITION BY class) AS weight
FROM r WHERE rank <= 200
"""

POST_CLASS_COLLOCATIONS_SQL = f"""
WITH u AS ({_CLASS_WORDS_SQL}),
     tot AS (SELECT class, sum(n) AS N FROM u GROUP BY class),
     pr AS (SELECT class, unnest(list_transform(range(1, len(toks)), lambda i: [toks[i], toks[i + 1]])) AS p
            FROM ({_CLOUD_TOKENS_SQL}) WHERE len(toks) >= 2),
     b AS (SELECT class, p[1] AS w1, p[2] AS w2, count(*) AS c12 FROM pr
           WHERE NOT list_contains({STOP_LIST_SQL}, p[1]) AND NOT list_contains({STOP_LIST_SQL}, p[2])
           GROUP BY ALL),
     j AS (SELECT b.class, b.w1, b.w2, CAST(b.c12 AS DOUBLE) AS c12, CAST(u1.n AS DOUBLE) AS c1,
                  CAST(u2.n AS DOUBLE) AS c2, CAST(tot.N AS DOUBLE) AS N
           FROM b JOIN u u1 ON u1.class = b.class AND u1.term = b.w1
                  JOIN u u2 ON u2.class = b.class AND u2.term = b.w2
                  JOIN tot ON tot.class = b.class),
     s AS (SELECT class, w1 || ' ' || w2 AS bigram, CAST(c12 AS BIGINT) AS count,
                  CASE WHEN c1 = N OR c2 = N THEN 0.0 ELSE -2 * (
                    (c12 * ln(greatest(c2 / N, 1e-10)) + (c1 - c12) * ln(greatest(1 - c2 / N, 1e-10)))
                  + ((c2 - c12) * ln(greatest(c2 / N, 1e-10)) + ((N - c1) - (c2 - c12)) * ln(greatest(1 - c2 / N, 1e-10)))
                  - (c12 * ln(greatest(c12 / c1, 1e-10)) + (c1 - c12) * ln(greatest(1 - c12 / c1, 1e-10)))
                  - ((c2 - c12) * ln(greatest((c2 - c12) / (N - c1), 1e-10))
                     + ((N - c1) - (c2 - c12)) * ln(greatest(1 - (c2 - c12) / (N - c1), 1e-10)))) END AS score
           FROM j)
SELECT class, bigram, count, score FROM s WHERE score > 30
"""

POST_BIGRAM_NAIVE_BAYES_SQL = f"""
WITH t AS (SELECT *, {_CLASS_SQL} AS class FROM ({_TERMS_SQL})),
     b AS (SELECT class, clean_text, category,
                  list_transform(range(1, len(terms)), lambda i: terms[i] || ' ' || terms[i + 1]) AS bigrams
           FROM t WHERE class IS NOT NULL),
     n AS (SELECT count(*) AS n FROM b),
     x AS (SELECT class, clean_text, category, unnest(bigrams) AS bg FROM b),
     occ AS (SELECT bg, count(*) AS occ, count(DISTINCT (clean_text, category)) AS df FROM x GROUP BY bg),
     voc AS (SELECT bg, df FROM occ QUALIFY row_number() OVER (ORDER BY occ DESC, bg COLLATE "C") <= 262144),
     idf AS (SELECT bg, CASE WHEN df >= 5 THEN ln((n.n + 1.0) / (df + 1.0)) ELSE 0.0 END AS idf FROM voc, n),
     tf AS (SELECT class, clean_text, category, bg, count(*) AS tf FROM x GROUP BY ALL),
     sct AS (SELECT class, bg, sum(tf * idf) AS s FROM tf JOIN idf USING (bg) GROUP BY ALL),
     sc AS (SELECT class, sum(s) AS sc FROM sct GROUP BY class),
     cls AS (SELECT class, count(*) AS nc FROM b GROUP BY class),
     vsize AS (SELECT count(*) AS v FROM voc)
SELECT g.class, g.bg AS term,
       ln((coalesce(sct.s, 0) + 1.0) / (coalesce(sc.sc, 0) + vsize.v)) AS log_weight
FROM (SELECT cls.class, voc.bg FROM cls CROSS JOIN voc) g
     LEFT JOIN sct ON sct.class = g.class AND sct.bg = g.bg
     LEFT JOIN sc ON sc.class = g.class, vsize
UNION ALL
SELECT class, NULL, ln((nc + 1.0) / ((SELECT n FROM n) + (SELECT count(*) FROM cls))) FROM cls
"""

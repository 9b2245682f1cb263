"""Sentiment models on posts and scoring of newly landed post lines.

Unigram TF-IDF feeds a multinomial logistic regression; bigram TF-IDF feeds
multinomial naive Bayes. Vocabulary and IDF are fitted on the training part.
Class -1/0/1 is encoded as label 0/1/2 for MLlib.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtext import workspace
from flowtext.functions.text import STOP_LIST_SQL, ascii_terms, bigrams
from flowtext.operators import metrics, models
from flowtext.operators.ranking import with_neighbours
from flowtext.plans import posts as post_jobs
from flowtext.sources.tables import read_table

HEADER_TEXT = "clean_text"
HEADER_CATEGORY = "category"


def _features(posts: DataFrame) -> DataFrame:
    rows = posts.withColumn("terms", ascii_terms("clean_text"))
    return rows.withColumn("bigrams", bigrams("terms")).withColumn("label", (F.col("class") + 1).cast("double"))


def _fit_unigram_logit(train: DataFrame):
    tfidf = models.fit_tfidf(train, "terms", post_jobs.POST_MIN_DOC_FREQ)
    features = workspace.materialize(tfidf.transform(train).select("features", "label"), "unigram_train")
    model = models.logistic_regression("label", max_iter=100, family="multinomial").fit(features)
    return tfidf, model


def sentiment_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(model, split, weighted_f1, accuracy)`` on the train and test parts."""
    labelled = post_jobs.split_posts(post_jobs.valid_posts(spark, data_dir))
    rows = workspace.materialize(_features(labelled), "sentiment_rows")
    train = rows.filter(F.col("split") == "train")

    uni_tfidf, logit = _fit_unigram_logit(train)
    uni_scored = logit.transform(uni_tfidf.transform(rows)).select(
        F.lit("logistic_regression").alias("model"), "split", "label", "prediction"
    )

    bi_tfidf = models.fit_tfidf(train.drop("features"), "bigrams", post_jobs.POST_MIN_DOC_FREQ)
    bi_train = workspace.materialize(bi_tfidf.transform(train).select("features", "label"), "bigram_train")
    bayes = models.naive_bayes("label").fit(bi_train)
    bi_scored = bayes.transform(bi_tfidf.transform(rows)).select(
        F.lit("naive_bayes").alias("model"), "split", "label", "prediction"
    )

    scored = workspace.materialize(uni_scored.unionByName(bi_scored), "sentiment_scores")
    f1 = metrics.weighted_f1(scored, ["model", "split"])
    acc = metrics.accuracy(scored, ["model", "split"]).select("model", "split", "accuracy")
    return f1.join(acc, ["model", "split"])


def landed_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_drops")


def is_header(text="clean_text", category="category"):
    return (F.col(text) == HEADER_TEXT) & (F.col(category) == HEADER_CATEGORY)


def post_drop_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score landed lines with a unigram model fitted on all valid posts; count classes per file."""
    train = workspace.materialize(_features(post_jobs.valid_posts(spark, data_dir)).select("terms", "label"), "sentiment_rows")
    tfidf, logit = _fit_unigram_logit(train)
    lines = landed_texts(spark, data_dir).select("file_name", ascii_terms("clean_text").alias("terms"))
    predicted = logit.transform(tfidf.transform(lines)).select("file_name", (F.col("prediction") - 1).alias("c"))
    return predicted.groupBy("file_name").agg(
        F.count("*").alias("scored"),
        F.count_if(F.col("c") == -1).alias("negative"),
        F.count_if(F.col("c") == 0).alias("neutral"),
        F.count_if(F.col("c") == 1).alias("positive"),
    )


def landed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with a text, but for header lines."""
    lines = landed_post_lines(spark, data_dir)
    return lines.filter(~F.coalesce(is_header(), F.lit(False)) & F.col("clean_text").isNotNull())


def post_drop_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its neighbours in name order each landing file arrived, in seconds.

    ``(file_name, arrived_at, after_previous_seconds, after_next_seconds)``; a positive
    ``after_next_seconds`` means that the file came late, after its successor.
    """
    files = landed_post_lines(spark, data_dir).groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    placed = with_neighbours(files, "file_name", "arrived_at")
    since = lambda other: (F.unix_micros("arrived_at") - F.unix_micros(other)) / F.lit(1e6)
    return placed.select(
        "file_name", "arrived_at", since("previous").alias("after_previous_seconds"), since("next").alias("after_next_seconds")
    )


def save_text_features(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit TF-IDF features on the cleaned posts and save them at ``path``."""
    posts = post_jobs.cleaned_posts(spark, data_dir)
    models.fit_text_features(posts, "clean_text", post_jobs.POST_MIN_DOC_FREQ).save(path)


def post_drop_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of landed lines under a saved model: ``(file_name, line_no, term, tf, weight)``.

    The model is fitted on the labelled posts. The scoring part loads it and sees raw text only.
    """
    path = workspace.new_table_path(spark, "post_text_features")
    save_text_features(spark, data_dir, path)
    model = PipelineModel.load(path)
    lines = landed_texts(spark, data_dir).select("file_name", "line_no", "clean_text")
    return models.vector_terms(model.transform(lines), model, ["file_name", "line_no"])


def post_drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: latest arrival, lines, header lines, lines without text, invalid labels.

    Also writes the quarantine of header lines and lines with invalid labels,
    which must not feed counts or models.
    """
    from flowtext.functions.casts import sentiment_class

    lines = landed_post_lines(spark, data_dir)
    header = F.coalesce(is_header(), F.lit(False))
    bad_label = ~header & sentiment_class(F.col("category")).isNull()
    flagged = lines.withColumn("_header", header).withColumn("_bad", bad_label)
    workspace.publish(
        flagged.filter(F.col("_header") | F.col("_bad")).withColumn(
            "reason", F.when(F.col("_header"), F.lit("header")).otherwise(F.lit("invalid_category"))
        ).drop("_header", "_bad"),
        "post_drop_quarantine",
    )
    return flagged.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count("*").alias("lines"),
        F.count_if("_header").alias("header_lines"),
        F.count_if(~F.col("_header") & F.col("clean_text").isNull()).alias("null_text"),
        F.count_if(~F.col("_header") & sentiment_class(F.col("category")).isNull()).alias("bad_category"),
    )


POST_DROP_FILE_AUDIT_SQL = """
WITH l AS (SELECT *, coalesce(clean_text = 'clean_text' AND category = 'category', false) AS h,
                  CASE WHEN regexp_full_match(trim(category),
                         '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
                        AND TRY_CAST(trim(category) AS DOUBLE) IN (-1, 0, 1) THEN 1 END AS ok
           FROM post_drops)
SELECT file_name, CAST(max(arrived_at) AS TIMESTAMP) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE h) AS header_lines,
       count(*) FILTER (WHERE NOT h AND clean_text IS NULL) AS null_text,
       count(*) FILTER (WHERE NOT h AND ok IS NULL) AS bad_category
FROM l GROUP BY file_name
"""


POST_DROP_ARRIVAL_LAG_SQL = """
WITH f AS (SELECT file_name, max(arrived_at)::TIMESTAMP AS arrived_at FROM post_drops GROUP BY file_name)
SELECT file_name, arrived_at,
       (epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER o)) / 1e6 AS after_previous_seconds,
       (epoch_us(arrived_at) - epoch_us(lead(arrived_at) OVER o)) / 1e6 AS after_next_seconds
FROM f WINDOW o AS (ORDER BY file_name COLLATE "C")
"""

POST_DROP_TFIDF_VECTORS_SQL = f"""
WITH l AS (SELECT file_name, line_no, unnest(list_filter(regexp_extract_all(lower(clean_text), '[a-z0-9_]+'),
                                                         lambda w: NOT list_contains({STOP_LIST_SQL}, w))) AS term
           FROM post_drops
           WHERE clean_text IS NOT NULL AND NOT coalesce(clean_text = 'clean_text' AND category = 'category', false)),
     f AS (SELECT file_name, line_no, term, count(*) AS tf FROM l GROUP BY ALL)
SELECT file_name, line_no, f.term, tf, tf * idf AS weight FROM f JOIN ({post_jobs.POST_IDF_WEIGHTS_SQL}) w USING (term)
"""

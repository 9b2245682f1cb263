"""Document jobs: normalisation, word counts and heavy hitters over ``doc_drops``.

Normalised text is lower-case Unicode word runs without stop words or lone
underscores, joined by single spaces. Word counts split that text at single
spaces, so a document with nothing left counts as one empty word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtext.functions.text import STOP_LIST_SQL, normalize_text, split_words
from flowtext.operators.sketches import heavy_hitters
from flowtext.sources.tables import read_table

HEAVY_SHARE = 0.001
HEAVY_ERROR = 0.0005


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_drops")


def document_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(spark, data_dir).select("path", normalize_text("content").alias("normalized"))


def words(docs: DataFrame, content: str = "content") -> DataFrame:
    """One row per word piece of each document's normalised text."""
    return docs.select(F.explode(split_words(normalize_text(content))).alias("word"))


def word_counts(docs: DataFrame, content: str = "content") -> DataFrame:
    """``(word, occurrences)``, most frequent first."""
    return (
        words(docs, content)
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
        .orderBy(F.desc("occurrences"), F.asc("word"))
    )


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(documents(spark, data_dir))


def approx_document_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all pieces, with bounded-memory count estimates.

    Each task keeps a fixed number of counters (a mergeable Misra-Gries
    summary); the summaries are merged by a grouped sum. An estimate never
    falls below the true count and exceeds it by at most 0.05% of all pieces.
    """
    return heavy_hitters(words(documents(spark, data_dir)), "word", HEAVY_SHARE, HEAVY_ERROR)


DOCUMENT_NORMALIZE_SQL = f"""
SELECT path, array_to_string(list_filter(regexp_extract_all(lower(content), '[\\pL\\pN_]+'),
                                         lambda w: NOT list_contains({STOP_LIST_SQL}, w) AND w <> '_'), ' ')
       AS normalized
FROM doc_drops
"""

DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(normalized, ' ')) AS word FROM ({DOCUMENT_NORMALIZE_SQL}))
GROUP BY word
"""

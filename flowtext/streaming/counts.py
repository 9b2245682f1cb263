"""Running counts over streams, read from their state or emitted in complete mode.

The streams have no event time, so every record counts and state never
expires: state grows with the number of distinct keys (categories, terms,
words). For large key sets run the session with the RocksDB state store
provider and size ``spark.sql.shuffle.partitions`` before the first start;
the number of state partitions is fixed by the checkpoint afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowtext.functions.casts import sentiment_class
from flowtext.functions.text import ascii_terms, normalize_text, split_words
from flowtext.operators.sketches import heavy_hitters_from_summaries, merge_summaries, task_summaries

HEADER_TEXT = "clean_text"
HEADER_CATEGORY = "category"


def running_category_counts(lines: DataFrame) -> DataFrame:
    """``(category, rows)`` since the stream began; NULL and '' are separate groups."""
    return lines.groupBy("category").agg(F.count("*").alias("rows"))


def valid_post_lines(lines: DataFrame) -> DataFrame:
    """Lines with text and a valid label, which becomes ``class``; header lines are skipped."""
    header = (F.col("clean_text") == HEADER_TEXT) & (F.col("category") == HEADER_CATEGORY)
    kept = lines.filter(~F.coalesce(header, F.lit(False)) & F.col("clean_text").isNotNull())
    return kept.withColumn("class", sentiment_class(F.col("category"))).filter(F.col("class").isNotNull())


def running_class_term_counts(lines: DataFrame) -> DataFrame:
    """``(class, term, occurrences)`` over valid post lines."""
    kept = valid_post_lines(lines)
    terms = kept.select("class", F.explode(ascii_terms("clean_text")).alias("term"))
    return terms.groupBy("class", "term").agg(F.count("*").alias("occurrences"))


def word_counts(documents: DataFrame, text: str = "value") -> DataFrame:
    """``(word, occurrences)`` over normalised documents."""
    words = documents.select(F.explode(split_words(normalize_text(text))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def running_word_counts(documents: DataFrame, text: str = "value") -> DataFrame:
    """:func:`word_counts`, most frequent first, for complete-mode streams."""
    return word_counts(documents, text).orderBy(F.desc("occurrences"))


def running_word_summaries(documents: DataFrame, text: str = "value", error: float = 0.0005) -> DataFrame:
    """Merged Misra-Gries summaries of document words across all micro-batches.

    Each micro-batch is summarised per task with at most ``2 / error``
    counters, and the summaries are summed per word in the stream's state.
    Read the final table with :func:`heavy_words_from_summary` to get words
    and estimates with the same bounds as the batch job.
    """
    words = documents.select(F.explode(split_words(normalize_text(text))).alias("word"))
    return merge_summaries(task_summaries(words, "word", error))


def heavy_words_from_summary(merged: DataFrame, share: float = 0.001) -> DataFrame:
    """``(word, estimate)`` for words reaching ``share`` of all words in the merged summary."""
    return heavy_hitters_from_summaries(merged, "word", share)


def run_counts(counts: DataFrame, checkpoint: str) -> StreamingQuery:
    """Count what has landed and stop; the counts stay in the stream's state below ``checkpoint``.

    Nothing is sent to the driver, so the result may have any number of keys. Read it with
    :func:`counts_in_state`. ``counts`` must not be sorted.
    """
    writer = counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def counts_in_state(spark: SparkSession, checkpoint: str, name: str = "occurrences") -> DataFrame:
    """The keys of a counting stream with their counts as of its last micro-batch, as a batch table.

    Each task reads one partition of the state. The table can be read while the stream runs on.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", F.col("value.count").alias(name))


def run_complete(aggregate: DataFrame, query_name: str, checkpoint: str, available_now: bool = True,
                 sink: str = "memory") -> StreamingQuery:
    """Start ``aggregate`` in complete mode into an in-memory table named ``query_name``.

    ``sink`` may be ``"console"`` to print each complete result instead.

    The whole result is re-emitted after every micro-batch. State and
    progress live in ``checkpoint``: restarting with the same checkpoint
    resumes where the last run stopped, without losing or double-counting
    input. With ``available_now`` the query processes what has landed and
    stops.
    """
    writer = (
        aggregate.writeStream.outputMode("complete")
        .format(sink)
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

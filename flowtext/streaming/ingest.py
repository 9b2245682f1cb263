"""Add landed posts to a clean table while they arrive, each valid post once.

The table is appended to by Spark's file sink, whose log makes every micro-batch visible as
a whole and only once: it can be read while the stream runs, and a restart neither loses nor
repeats rows. Posts that were added stay as they are.

Which posts are in the table is kept in the stream's state, 32 bytes for each. For a very
large table, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowtext.streaming.counts import valid_post_lines


def new_posts(lines: DataFrame) -> DataFrame:
    """One of each valid post ``(clean_text, category)``, both as they were landed.

    Texts and categories are compared by a digest of both, so the state holds no texts.
    """
    kept = valid_post_lines(lines).select("clean_text", "category")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length("clean_text"), "clean_text", "category"), 256))
    return kept.withColumn("post", digest).dropDuplicates(["post"]).drop("post")


def ingest_posts(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the new posts among ``lines`` to the Parquet table at ``table``.

    With ``available_now`` the query takes in what has landed and stops; otherwise it runs
    until it is stopped. Start it again with the same ``checkpoint`` to go on.
    """
    writer = new_posts(lines).writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(table)
    if available_now:
        query.awaitTermination()
    return query


#: The table after all lines of ``post_drops`` have landed.
INGESTED_POSTS_SQL = """
SELECT DISTINCT clean_text, category FROM post_drops
WHERE clean_text IS NOT NULL AND NOT (clean_text = 'clean_text' AND category = 'category')
  AND regexp_full_match(trim(category), '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
  AND TRY_CAST(trim(category) AS DOUBLE) IN (-1, 0, 1)
"""

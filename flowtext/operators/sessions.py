"""Sessions: runs of events of one key with no long pause between them.

A very active key would be too much for one task, so its time is cut into slices that are
worked on apart. Events of the same moment are counted together first. Within a slice, a
moment after a long pause opens a session. Whether the first moment of a slice does depends
on the slice before; this, and the session that was open there, is settled on a small table
with one row for each key and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 6 * 3600


def session_starts(events: DataFrame, key: str, time: str, gap_seconds: int, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``(key, time, events, started_at)``: every moment of a key, with the start of its session.

    A session goes on while the next event comes at most ``gap_seconds`` later. Rows without
    a key or time are left out.
    """
    at = lambda c: F.unix_micros(c)
    paused = lambda now, before: at(now) - at(before) > gap_seconds * 1_000_000
    moments = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(F.count(F.lit(1)).alias("events"))
    moments = moments.withColumn("slice", F.floor(at(time) / F.lit(slice_seconds * 1_000_000)))
    inside = Window.partitionBy(key, "slice").orderBy(time)
    moments = moments.withColumn("opened", F.when(paused(F.col(time), F.lag(time).over(inside)), F.col(time)))

    slices = moments.groupBy(key, "slice").agg(F.min(time).alias("first"), F.max(time).alias("last"), F.max("opened").alias("latest"))
    by_slice = Window.partitionBy(key).orderBy("slice")
    before = F.lag("last").over(by_slice)
    slices = slices.withColumn("first_opens", before.isNull() | paused(F.col("first"), before))
    slices = slices.withColumn("latest", F.coalesce("latest", F.when(F.col("first_opens"), F.col("first"))))
    earlier = F.last("latest", ignorenulls=True).over(by_slice.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(key, "slice", F.when(F.col("first_opens"), F.col("first")).otherwise(earlier).alias("carried"))

    opened = F.max("opened").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = moments.withColumn("opened", opened).join(slices, [key, "slice"])
    return found.select(key, time, "events", F.coalesce("opened", "carried").alias("started_at"))


def session_summaries(
    events: DataFrame, key: str, time: str, member: str, gap_seconds: int, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """``(key, started_at, last_at, events, members)`` for every session; ``members`` counts distinct values."""
    moments = session_starts(events, key, time, gap_seconds, slice_seconds)
    sessions = moments.groupBy(key, "started_at").agg(F.max(time).alias("last_at"), F.sum("events").alias("events"))
    pairs = events.where(F.col(member).isNotNull()).select(key, time, member).distinct()
    pairs = pairs.join(moments, [key, time]).select(key, "started_at", member).distinct()
    members = pairs.groupBy(key, "started_at").agg(F.count(F.lit(1)).alias("members"))
    return sessions.join(members, [key, "started_at"], "left").select(
        key, "started_at", "last_at", "events", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")
    )

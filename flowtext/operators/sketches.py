"""Bounded-memory summaries that merge across tasks.

:func:`heavy_hitters` finds frequent items with a Misra-Gries summary per
task (Agarwal et al., "Mergeable summaries", 2012). Inside a task the items
arrive in Arrow batches; each batch is counted with pandas and merged into
the running summary, which is cut back to ``capacity`` counters by
subtracting the (capacity+1)-th largest count. The amount subtracted bounds
the undercount of every item. Summaries of all tasks are merged with a
grouped sum; adding the total subtracted amount back turns the merged counts
into estimates that never undercount.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "item string, count bigint, decrement bigint, total bigint"


def _misra_gries(capacity: int):
    def summarize(batches):
        counts = pd.Series(dtype="int64")
        decrement = 0
        total = 0
        for batch in batches:
            items = batch["item"]
            total += len(items)
            batch_counts = items.fillna("\u0000null").value_counts()
            counts = counts.add(batch_counts, fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = int(counts.nlargest(capacity + 1).iloc[-1])
                counts = counts - cut
                decrement += cut
                counts = counts[counts > 0]
        out = pd.DataFrame({"item": counts.index.astype(object), "count": counts.values.astype("int64")})
        out["item"] = out["item"].where(out["item"] != "\u0000null", None)
        out["decrement"] = 0
        out["total"] = 0
        # One extra row carries the task's subtracted amount and item total.
        meta = pd.DataFrame({"item": [None], "count": [0], "decrement": [decrement], "total": [total]})
        yield pd.concat([out, meta.assign(item=META_ITEM)], ignore_index=True)

    return summarize


META_ITEM = "\u0000meta"


def task_summaries(df: DataFrame, col: str, error: float) -> DataFrame:
    """Per-task Misra-Gries summaries ``(item, count, decrement, total)`` of column ``col``.

    Each task keeps at most ``2 / error`` counters. One extra row per task,
    with item ``META_ITEM``, carries the task's subtracted amount and its
    number of items. Works on batch and streaming DataFrames alike.
    """
    capacity = int(math.ceil(2.0 / error))
    return df.select(F.col(col).cast("string").alias("item")).mapInPandas(_misra_gries(capacity), _SUMMARY_SCHEMA)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries (of tasks or of micro-batches) by a grouped sum per item."""
    return summaries.groupBy("item").agg(
        F.sum("count").alias("count"), F.sum("decrement").alias("decrement"), F.sum("total").alias("total")
    )


def heavy_hitters_from_summaries(merged: DataFrame, col: str, share: float) -> DataFrame:
    """Items whose estimate reaches ``share`` of all items, as ``(col, estimate)``.

    The estimate adds the total subtracted amount back to the merged count,
    so it never undercounts.
    """
    totals = merged.filter(F.col("item") == META_ITEM).agg(
        F.sum("decrement").alias("decrement"), F.sum("total").alias("total")
    ).first()
    decrement, total = int(totals["decrement"] or 0), int(totals["total"] or 0)
    items = merged.filter(F.col("item") != META_ITEM)
    return items.select(
        F.col("item").alias(col), (F.col("count") + F.lit(decrement)).cast("bigint").alias("estimate")
    ).filter(F.col("estimate") >= F.lit(share * total))


def heavy_hitters(df: DataFrame, col: str, share: float, error: float) -> DataFrame:
    """Items with count >= ``share`` of all rows, as ``(col, estimate)``.

    Guarantees: every item with count >= share*W is returned, no item with
    count < (share - error)*W is, and each estimate lies in
    [count, count + error*W/2]. Memory per task is ``2 / error`` counters.
    """
    return heavy_hitters_from_summaries(merge_summaries(task_summaries(df, col, error)), col, share)

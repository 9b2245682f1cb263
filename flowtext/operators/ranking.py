"""Ranking without sending a whole table to one task.

A global ``row_number()`` over an unpartitioned window moves every row into a
single task. Here the table is cut into ranges of the wanted order instead:
rows are numbered inside each range, and the sizes of the ranges before it
give each range its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtext.workspace import materialize, shared_root


def capped_ranking(counts: DataFrame, key: str, count_col: str, cap: int, index_col: str = "index") -> DataFrame:
    """Rank rows by falling ``count_col``, ties by ``key`` ascending, and keep the first ``cap``.

    Adds ``index_col`` = rank - 1. Keys must be unique. ``counts`` is computed
    once: its ranges are fixed with a checkpoint, from which the result is
    read, and only ranges that begin before ``cap`` are numbered.
    """
    spark = counts.sparkSession
    shared_root(spark)  # the checkpoint goes below spark.checkpoint.dir
    order = [F.desc(count_col), F.asc(key)]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = counts.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    # One row for each range: small enough for a single window and a broadcast.
    rows = ranged.join(F.broadcast(offsets.filter(F.col("_before") < cap)), "_range")
    number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = rows.withColumn(index_col, (F.col("_before") + number - 1).cast("bigint"))
    return ranked.filter(F.col(index_col) < cap).select(*counts.columns, index_col)


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_cols`` and number them from 1.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a
    per-partition group limit before the shuffle, so each group's task sees at
    most ``k`` rows from every upstream partition, however large the group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def with_neighbours(rows: DataFrame, order: str, value: str, ranges: int | None = None) -> DataFrame:
    """Add ``previous`` and ``next``: the value of the row before and after in one order over all rows.

    ``order`` is unique and never NULL. Rows are dealt into ordered ranges that are worked on
    apart; only the first and last value of each range meet in one task. The result does not
    depend on the number of ranges.
    """
    dealt = rows.repartitionByRange(ranges, order) if ranges else rows.repartitionByRange(order)
    dealt = materialize(dealt.withColumn("range", F.spark_partition_id()), "ordered-ranges")
    edges = dealt.groupBy("range").agg(F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"))
    across, inside = Window.orderBy("range"), Window.partitionBy("range").orderBy(order)
    edges = edges.select("range", F.lag("last").over(across).alias("before"), F.lead("first").over(across).alias("after"))
    found = dealt.join(F.broadcast(edges), "range")
    at_start, at_end = F.lag(order).over(inside).isNull(), F.lead(order).over(inside).isNull()
    previous = F.when(at_start, F.col("before")).otherwise(F.lag(value).over(inside))
    following = F.when(at_end, F.col("after")).otherwise(F.lead(value).over(inside))
    return found.select(*rows.columns, previous.alias("previous"), following.alias("next"))

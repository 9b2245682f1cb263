"""Descriptive statistics over a table: counts, summaries, correlation,
contingency tables, histograms and top values.

Each statistic is one aggregation over the table (several measures share a
single scan), followed by a reshape of a small result into long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtext.workspace import materialize


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``."""
    return df.agg(F.count("*").alias("rows"))


def distinct_count(df: DataFrame, col: str, alias: str = "distinct_values") -> DataFrame:
    """Exact number of distinct values of ``col``; NULL counts as one value when present."""
    return df.select(col).distinct().agg(F.count("*").alias(alias))


def group_count(df: DataFrame, keys, alias: str = "rows") -> DataFrame:
    """Rows per key; NULL is a group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count("*").alias(alias))


def _long_form(wide: DataFrame, id_cols, names, metrics, name_col: str = "measure") -> DataFrame:
    """Reshape ``<metric>__<i>`` columns of a small aggregate into one row per name."""
    entries = [
        F.struct(
            F.lit(label).alias(name_col),
            *[F.col(f"{m}__{i}").alias(m) for m in metrics],
        )
        for i, label in enumerate(names)
    ]
    return wide.select(*id_cols, F.inline(F.array(*entries)))


def describe_columns(df: DataFrame, cols, by=None, names=None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each column.

    One row per (``by`` group, measure); measures are named by ``names``
    (default: the column names). All measures are computed in one aggregation.
    ``count`` is the number of non-NULL values, ``stddev`` is NULL below two
    values, and the result is numeric rather than text.
    """
    by = [by] if isinstance(by, str) else list(by or [])
    names = list(names or cols)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(F.col(c)).alias(f"count__{i}"),
            F.avg(x).alias(f"mean__{i}"),
            F.stddev_samp(x).alias(f"stddev__{i}"),
            F.min(x).alias(f"min__{i}"),
            F.max(x).alias(f"max__{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return _long_form(wide, by, names, ["count", "mean", "stddev", "min", "max"])


def label_correlation(df: DataFrame, cols, label: str, names=None) -> DataFrame:
    """Pearson correlation of each column with ``label``: ``(measure, correlation)``.

    Pairs with a NULL are skipped; the value is NULL when either side has zero
    variance or there are fewer than two pairs (rather than NaN).
    """
    names = list(names or cols)
    y = F.col(label).cast("double")
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs.append(
            F.try_divide(
                F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
            ).alias(f"correlation__{i}")
        )
    return _long_form(df.agg(*aggs), [], names, ["correlation"])


def crosstab(df: DataFrame, row: str, col: str, row_type: str | None = None) -> DataFrame:
    """Contingency table in long form, zero cells included: ``(row, col, rows)``.

    Counts are aggregated per pair in one pass over ``df`` and the small
    result is written; it is then pivoted on ``row`` (expected to have few
    values, such as a 0/1 label) so absent pairs appear as 0, and unpivoted
    back to long form. No cross product of the two value sets is formed.
    """
    row_type = row_type or dict(df.dtypes)[row]
    pairs = materialize(df.groupBy(row, col).agg(F.count("*").alias("_n")), "crosstab_pairs")
    counts = pairs.groupBy(col).pivot(row).agg(F.sum("_n")).fillna(0)
    value_cols = [c for c in counts.columns if c != col]
    if not value_cols:
        return df.sparkSession.createDataFrame(
            [], f"`{row}` {row_type}, `{col}` string, rows bigint"
        )
    long = counts.unpivot(col, value_cols, "_row_value", "rows")
    return long.select(
        F.when(F.col("_row_value") != "null", F.col("_row_value")).cast(row_type).alias(row),
        F.col(col),
        F.col("rows").cast("bigint").alias("rows"),
    )


def histogram(df: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram over [min, max], empty bins included.

    Bins are half-open except the last, which holds the maximum. A constant
    column is widened by 0.5 on each side. NULL and NaN are skipped. The range
    is one small aggregate over the written values; bin counts are a grouped
    count merged with one zero row per bin.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    # The range and the bin counts both read the values; writing the one
    # column once keeps the input plan from running twice.
    values = materialize(df.select(x.alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x")), "histogram_values")
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = values.groupBy(
        F.least(F.floor((F.col("x") - F.lit(lo)) * bins / F.lit(hi - lo)), F.lit(bins - 1))
        .cast("int")
        .alias("bin")
    ).agg(F.count("*").alias("rows"))
    # Empty bins come from a union with one zero row per bin and a sum; this
    # keeps the plan free of joins over the (possibly long) input lineage.
    zeros = spark.range(bins).select(F.col("id").cast("int").alias("bin"), F.lit(0).cast("bigint").alias("rows"))
    return (
        counts.unionByName(zeros)
        .groupBy("bin")
        .agg(F.sum("rows").alias("rows"))
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
            F.col("rows").cast("bigint").alias("rows"),
        )
    )


def top_values(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of ``col``: ``(col, rows, rank)``.

    Ties are broken by value in ascending binary order. The top-k is taken
    with a bounded ``limit`` (each task keeps k candidates), and ranks are
    numbered over those k rows only.
    """
    top = (
        df.groupBy(col)
        .agg(F.count("*").alias("rows"))
        .orderBy(F.desc("rows"), F.asc(col))
        .limit(k)
    )
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(col))).cast("int")
    )


def sort_rows(df: DataFrame, keys) -> DataFrame:
    """Total ascending order on ``keys`` (strings compare as binary text: '10' < '2')."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(*[F.asc(k) for k in keys])


def preview_rows(df: DataFrame, order_by, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order_by``; a bounded top-n, deterministic for a total order."""
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*order_by).limit(n)


def class_share(df: DataFrame, col: str, classes, alias: str = "class") -> DataFrame:
    """Count and percentage per class value, every listed class included.

    The denominator is all rows of ``df``, including rows whose class is not
    among ``classes``.
    """
    spark = df.sparkSession
    counts = df.groupBy(F.col(col).alias(alias)).agg(F.count("*").alias("rows"))
    total = df.agg(F.count("*").alias("total")).first()["total"]
    listed = spark.createDataFrame([(c,) for c in classes], f"{alias} int")
    return listed.join(counts, alias, "left").select(
        alias,
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce("rows", F.lit(0)) * 100.0 / F.lit(total if total else None)).alias("percentage"),
    )

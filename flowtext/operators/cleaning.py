"""Row cleaning: identifiers, label repair, NULL handling and de-duplication.

Flow cleaning is order-sensitive: identifiers are dropped *before*
de-duplication so that flows differing only in address, port or time collapse
into one, and missing attack categories are filled *before* incomplete rows are
dropped, otherwise every normal flow would be lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flow columns that identify a connection rather than describe it.
FLOW_IDENTIFIERS = ("srcip", "sport", "dstip", "dsport", "Stime", "Ltime")

# Exact-match repairs of two attack categories stored with a trailing space.
ATTACK_CATEGORY_REPAIRS = {"Fuzzers ": "Fuzzers", "Reconnaissance ": "Reconnaissance"}

# A missing attack category means normal traffic.
NORMAL_CATEGORY = "Normal"


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Remove the named columns (names resolve case-insensitively)."""
    return df.drop(*cols)


def select_columns(df: DataFrame, cols) -> DataFrame:
    """Keep the named columns."""
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose ``col`` equals ``value``; NULL never matches."""
    return df.filter(F.col(col) == F.lit(value))


def filter_predicate(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows satisfying an SQL predicate, e.g. ``"category = 1"``."""
    return df.where(predicate)


def recode_values(df: DataFrame, col: str, mapping: dict) -> DataFrame:
    """Exact-match replacement of values in one column; other values and NULL pass."""
    return df.replace(mapping, subset=[col])


def fill_nulls(df: DataFrame, values: dict) -> DataFrame:
    """Fill NULLs in the named columns."""
    return df.fillna(values)


def incomplete(df: DataFrame, cols=None) -> Column:
    """True when any of ``cols`` (default: all) is NULL, or NaN for floating columns."""
    cols = list(cols) if cols is not None else df.columns
    types = dict(df.dtypes)
    checks = []
    for c in cols:
        col = F.col(c)
        if types.get(c) in ("double", "float"):
            checks.append(col.isNull() | F.isnan(col))
        else:
            checks.append(col.isNull())
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def drop_null_rows(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows holding NULL (or NaN) in any of ``subset``; empty strings stay."""
    return df.dropna(how="any", subset=subset)


def drop_duplicate_rows(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """Keep one copy of rows equal in all columns (NaN equals NaN, -0.0 equals 0.0).

    With ``id_col`` the rows are compared without that column and the
    smallest id of each group is kept, so every surviving row keeps a stable
    key.
    """
    if id_col is None:
        return df.dropDuplicates()
    rest = [c for c in df.columns if c != id_col]
    return df.groupBy(*rest).agg(F.min(id_col).alias(id_col)).select(*df.columns)


def repair_flow_labels(df: DataFrame) -> DataFrame:
    """Flow cleaning steps 2-3: repair two dirty attack categories, then fill NULL as Normal."""
    return fill_nulls(
        recode_values(df, "attack_cat", ATTACK_CATEGORY_REPAIRS), {"attack_cat": NORMAL_CATEGORY}
    )


def prepare_flows(typed: DataFrame, also_drop=()) -> DataFrame:
    """Flow cleaning steps 1-3: drop identifiers (and ``also_drop``), repair and fill labels."""
    return repair_flow_labels(drop_columns(typed, [*FLOW_IDENTIFIERS, *also_drop]))


def clean_flows(typed: DataFrame, also_drop=(), id_col: str | None = None) -> DataFrame:
    """The distinct, complete, correctly labelled flow table.

    Steps, in order: drop identifiers; repair ``attack_cat``; fill missing
    ``attack_cat`` with ``Normal``; keep one copy of equal rows; drop rows with
    NULL or NaN anywhere. The completeness filter only reads grouping columns,
    so Catalyst evaluates it below the de-duplicating aggregate and incomplete
    rows never reach the shuffle. With ``id_col`` (a row key that is not a
    feature) rows are compared without it and the smallest id is kept.
    """
    # Unpacked from a struct, each value is computed once; a filter on plain columns would compute it again.
    prepared = prepare_flows(typed, also_drop).select(F.inline(F.array(F.struct("*"))))
    return drop_null_rows(drop_duplicate_rows(prepared, id_col))


def copy_groups(prepared: DataFrame) -> DataFrame:
    """Group equal rows (NULLs in the same places are equal) and count the copies.

    Returns one row per distinct row with ``copies`` and ``has_nulls``. The
    aggregation combines map-side, so a row repeated many times costs one
    partial-aggregate entry per task, not one shuffled record per copy.
    """
    cols = prepared.columns
    return prepared.groupBy(*cols).agg(F.count("*").alias("copies")).withColumn(
        "has_nulls", incomplete(prepared, cols)
    )


def drop_incomplete_and_repeated(df: DataFrame, cols) -> DataFrame:
    """Drop rows with NULL in any of ``cols``, then keep one copy of equal rows."""
    return df.select(*cols).dropna(how="any").dropDuplicates()

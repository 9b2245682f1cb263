"""Readers for the input tables.

Tables arrive either as Parquet files named ``<table>.parquet`` in a data
folder, or as raw CSV. CSV is always read as strings: types come from a data
dictionary (flows) or from explicit parsing (labels), never from inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Options under which CSV values are read exactly as written. Spark turns a quoted empty
#: field into NULL if it equals ``nullValue``, so that is a text which no field holds.
EXACT_CSV = {
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\u0000NULL\u0000",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "inferSchema": False,
}


def read_csv_headerless(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV without a header: string columns ``_c0.._cN``; an empty field is NULL."""
    return spark.read.options(**EXACT_CSV).csv(path, header=False)


def read_csv_header(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV whose first line (in each file) names the columns; every column is a string."""
    return spark.read.options(**EXACT_CSV).csv(path, header=True, encoding=encoding)

"""Import CSV exports into the Parquet tables that all jobs read.

Values arrive exactly as they were exported: quoted commas, quotes, backslashes and line
breaks belong to their value, white space at its ends stays, and an empty field is NULL
while a quoted empty one is the empty string. Types are not guessed; every column is a
string except the numbers of the flow dictionary.

A table's export is a file or a folder of files, in any order. Records may run over
several lines, so a file is read by one task: exports of large tables should come in many
files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtext import workspace
from flowtext.sources.catalog import read_catalog_csv
from flowtext.sources.tables import read_csv_header, read_csv_headerless, read_table

#: How each exported table is read: the dictionary in ISO-8859-1, the others in UTF-8.
READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "flow_catalog": read_catalog_csv,
    "flow_records": read_csv_headerless,
    "posts": read_csv_header,
    "emails": read_csv_header,
}


def import_exports(spark: SparkSession, exports_dir: str, tables_dir: str) -> None:
    """Write ``<tables_dir>/<table>.parquet`` from ``<exports_dir>/<table>.csv`` for every known table."""
    for name, read in READERS.items():
        workspace.write_table(read(spark, f"{exports_dir}/{name}.csv"), f"{tables_dir}/{name}.parquet")


def column_report(table: DataFrame, name: str) -> DataFrame:
    """``(table_name, column_name, rows, filled, characters)`` for each column, from one pass over the table.

    ``filled`` counts values that are not NULL, ``characters`` their code points as text.
    """
    sizes = [F.struct(
        F.lit(name).alias("table_name"),
        F.lit(c).alias("column_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(f"`{c}`")).alias("filled"),
        F.coalesce(F.sum(F.char_length(F.col(f"`{c}`").cast("string"))), F.lit(0)).cast("bigint").alias("characters"),
    ) for c in table.columns]
    return table.agg(F.array(*sizes).alias("columns")).select(F.inline("columns"))


def import_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What arrived in each column of the imported tables."""
    parts = [column_report(read_table(spark, tables_dir, name), name) for name in READERS]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


#: The same report from the tables that were exported.
IMPORT_REPORT_SQL = """
WITH cells AS (
    SELECT 'flow_catalog' AS table_name, column_name, value
    FROM (SELECT no::VARCHAR AS no, name, type, description FROM flow_catalog) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'flow_records', column_name, value FROM flow_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'posts', column_name, value FROM posts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'emails', column_name, value FROM emails UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS rows, count(value) AS filled, coalesce(sum(length(value)), 0)::BIGINT AS characters
FROM cells GROUP BY ALL
"""

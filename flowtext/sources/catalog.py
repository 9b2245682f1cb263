"""The flow data dictionary and typing of headerless flow records.

A catalog row ``(no, name, type)`` names and types column ``_c{no-1}`` of the
raw records. The catalog is one row per column, so it is small by nature and
is collected to build a single ``select`` over the records: every conversion is
a built-in expression evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtext.functions.casts import (
    trimmed,
    bigint_from_text,
    double_from_text,
    int_from_text,
    timestamp_from_text,
)
from flowtext.sources.tables import read_csv_header

# Type words the dictionary uses; anything else is treated as nominal text.
RECOGNISED_TYPES = ("nominal", "integer", "float", "binary", "timestamp")

# Types whose text is converted.
PARSED_TYPES = ("integer", "float", "binary", "timestamp")

# Spark type produced for each recognised type word.
SPARK_TYPES = {
    "nominal": "string",
    "integer": "bigint",
    "float": "double",
    "binary": "int",
    "timestamp": "timestamp",
}

# Narrow variant: 32-bit integers and single-precision floats.
NARROW_TYPES = {**SPARK_TYPES, "integer": "int", "float": "float"}


class CatalogError(ValueError):
    """The data dictionary is inconsistent or does not fit the records."""


@dataclass(frozen=True)
class CatalogField:
    position: int
    name: str
    type: str

    @property
    def raw_column(self) -> str:
        return f"_c{self.position - 1}"

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES.get(self.type, "string")


def read_catalog_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a data dictionary kept as CSV with a header (``Name``, ``Type``, ``Description``).

    The file is Latin-1 by default. Header names are matched after trimming
    and ignoring case (a ``Type `` header with a trailing space is common).
    A ``No`` column gives the positions. Without one, row order is column
    order, so each row's position is its rank in file order; the dictionary is
    one row per column and numbering it in one window is cheap.
    """
    raw = read_csv_header(spark, path, encoding)
    names = {c.strip().lower(): c for c in raw.columns}
    missing = [k for k in ("name", "type") if k not in names]
    if missing:
        raise CatalogError(f"catalog file lacks the columns {missing}")
    ordered = raw.withColumn("_order", F.monotonically_increasing_id())
    position = F.row_number().over(Window.orderBy("_order"))
    if "no" in names:
        position = trimmed(F.col(f"`{names['no']}`"))
    desc = F.col(f"`{names['description']}`") if "description" in names else F.lit(None).cast("string")
    return ordered.select(
        position.cast("bigint").alias("no"),
        F.col(f"`{names['name']}`").alias("name"),
        F.col(f"`{names['type']}`").alias("type"),
        desc.alias("description"),
    )


def _normalised(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("no").cast("bigint").alias("position"),
        trimmed(F.col("name")).alias("name"),
        F.lower(trimmed(F.col("type"))).alias("type"),
    ).withColumn("recognised", F.coalesce(F.col("type").isin(*RECOGNISED_TYPES), F.lit(False)))


def _validate_positions(positions: list) -> None:
    n = len(positions)
    if n == 0 or any(p is None for p in positions) or sorted(positions) != list(range(1, n + 1)):
        present = sorted(p for p in positions if p is not None)
        raise CatalogError(
            f"catalog positions must run 1..n without gaps or repeats; got {n} rows with positions "
            f"{present[:5]}{'...' if len(present) > 5 else ''}"
        )


def parse_catalog(catalog: DataFrame) -> DataFrame:
    """Normalise the dictionary to ``(position, name, type, recognised)``.

    Names are trimmed with their letter case kept; type words are trimmed and
    lower-cased. Positions must run 1..n without gaps or repeats, otherwise a
    :class:`CatalogError` is raised instead of returning rows. The dictionary
    has one row per column, so its positions are checked on the driver.
    """
    parsed = _normalised(catalog)
    _validate_positions([r["position"] for r in parsed.select("position").collect()])
    return parsed


def catalog_fields(catalog: DataFrame) -> list[CatalogField]:
    """Validated dictionary as a list of fields in column order (one row per column)."""
    rows = _normalised(catalog).collect()
    _validate_positions([r["position"] for r in rows])
    return [CatalogField(int(r["position"]), r["name"], r["type"] or "") for r in sorted(rows, key=lambda r: r["position"])]


def convert_field(raw: Column, type_word: str, narrow: bool = False) -> Column:
    """Convert one raw text column by its normalised type word.

    ``narrow`` gives 32-bit integers and single-precision floats; values
    outside 32 bits then become NULL.
    """
    if type_word == "integer":
        return int_from_text(raw) if narrow else bigint_from_text(raw)
    if type_word == "binary":
        return int_from_text(raw)
    if type_word == "float":
        return double_from_text(raw).cast("float") if narrow else double_from_text(raw)
    if type_word == "timestamp":
        return timestamp_from_text(raw)
    return raw


def _convert_together(columns: list[str], type_word: str, narrow: bool) -> Column:
    """Array of the converted values of ``columns``, which share a type.

    The conversion is stated once for all of them. Spelled out for each column of a wide
    table, it makes code that is too long for the JVM to compile.
    """
    return F.transform(F.array(*columns), lambda raw: convert_field(raw, type_word, narrow))


def _check_width(records: DataFrame, fields: list[CatalogField]) -> None:
    width = len(records.columns)
    if width != len(fields):
        raise CatalogError(f"catalog has {len(fields)} columns but the records have {width}")


def type_records(records: DataFrame, catalog: DataFrame, narrow: bool = False) -> DataFrame:
    """Name and type headerless records by the catalog, by position.

    One output row per input row. A value that does not convert becomes NULL.
    A catalog whose length differs from the record width raises
    :class:`CatalogError`. ``narrow`` selects 32-bit integers and floats.
    """
    fields = catalog_fields(catalog)
    _check_width(records, fields)
    members = {t: [f.raw_column for f in fields if f.type == t] for t in PARSED_TYPES}
    typed = [_convert_together(columns, t, narrow).alias(f"_{t}") for t, columns in members.items() if columns]
    texts = [f.raw_column for f in fields if f.type not in PARSED_TYPES]

    def value(f: CatalogField) -> Column:
        return F.get(f"_{f.type}", F.lit(members[f.type].index(f.raw_column))) if f.type in PARSED_TYPES else F.col(f.raw_column)

    return records.select(*texts, *typed).select(*[value(f).alias(f.name) for f in fields])


def reject_entries(records: DataFrame, fields: list[CatalogField]) -> Column:
    """Array of ``(column_name, raw_value)`` for the fields of a row that fail conversion.

    A reject is a non-NULL raw value that is not blank after trimming and
    converts to NULL. Nominal columns never reject.
    """
    entries = []
    for f in fields:
        if f.type not in PARSED_TYPES:
            continue
        raw = F.col(f.raw_column)
        failed = raw.isNotNull() & (F.trim(raw) != "") & convert_field(raw, f.type).isNull()
        entries.append(
            F.when(failed, F.struct(F.lit(f.name).alias("column_name"), raw.alias("raw_value")))
        )
    if not entries:
        return F.array().cast("array<struct<column_name:string,raw_value:string>>")
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def type_rejects(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw records that hold at least one unconvertible field, kept whole and untyped.

    Adds ``failed_columns``: the catalog names of the fields that failed. This
    is the quarantine table behind :func:`reject_counts`.
    """
    fields = catalog_fields(catalog)
    _check_width(records, fields)
    rejects = reject_entries(records, fields)
    return (
        records.withColumn("_rejects", rejects)
        .filter(F.size("_rejects") > 0)
        .withColumn("failed_columns", F.transform("_rejects", lambda e: e["column_name"]))
        .drop("_rejects")
    )


def reject_counts(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(column_name, raw_value, rows)``: how often each unconvertible value occurs."""
    fields = catalog_fields(catalog)
    _check_width(records, fields)
    return (
        records.select(F.explode(reject_entries(records, fields)).alias("r"))
        .groupBy(F.col("r.column_name").alias("column_name"), F.col("r.raw_value").alias("raw_value"))
        .agg(F.count("*").alias("rows"))
    )

"""Number parsing and typing of headerless records by the data dictionary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowtext.functions.casts import (
    bigint_from_text,
    double_from_text,
    int_from_text,
    sentiment_class,
    timestamp_from_text,
)
from flowtext.sources.catalog import CatalogError, parse_catalog, reject_counts, type_records


def test_integer_text(spark):
    df = spark.createDataFrame(
        [("1.7",), (" ",), ("0x1f",), ("3000000000",), ("1e3",), (" 12",), ("-2.9",), ("-",),
         ("n/a",), ("99999999999999999999",), (None,), ("9223372036854775807",)],
        "x string",
    )
    got = [r[0] for r in df.select(bigint_from_text(F.col("x"))).collect()]
    assert got == [1, None, None, 3000000000, 1000, 12, -2, None, None, None, None, 9223372036854775807]
    narrow = [r[0] for r in df.select(int_from_text(F.col("x"))).collect()]
    assert narrow[3] is None and narrow[0] == 1


def test_float_and_time_text(spark):
    df = spark.createDataFrame([("1.5",), ("1.5d",), ("NaN",), ("",), ("2e-3",)], "x string")
    got = [r[0] for r in df.select(double_from_text(F.col("x"))).collect()]
    assert got[0] == 1.5 and got[1] is None and got[2] != got[2] and got[3] is None and got[4] == 0.002
    ts = spark.createDataFrame([("1772409673",), ("2026-03-02 00:00:00",), ("soon",)], "x string")
    got = [r[0] for r in ts.select(timestamp_from_text(F.col("x")).cast("long")).collect()]
    assert got == [1772409673, 1772409600, None]


def test_sentiment_class(spark):
    df = spark.createDataFrame([("1.0",), (" 0",), ("-1",), ("neutral",), ("",), ("2",), ("1.5",), (None,)], "c string")
    assert [r[0] for r in df.select(sentiment_class(F.col("c"))).collect()] == [1, 0, -1, None, None, None, None, None]


def _catalog(spark, rows):
    return spark.createDataFrame(rows, "no bigint, name string, type string, description string")


def test_catalog_normalises_and_validates(spark):
    cat = _catalog(spark, [(1, " a ", "Integer ", "x"), (2, "B", "nominal", "café"), (3, "c", "weird", "")])
    rows = sorted(tuple(r) for r in parse_catalog(cat).collect())
    assert rows == [(1, "a", "integer", True), (2, "B", "nominal", True), (3, "c", "weird", False)]
    with pytest.raises(CatalogError):
        parse_catalog(_catalog(spark, [(1, "a", "integer", ""), (3, "b", "integer", "")]))
    with pytest.raises(CatalogError):
        parse_catalog(_catalog(spark, [(1, "a", "integer", ""), (1, "b", "integer", "")]))


def test_typing_and_rejects(spark):
    cat = _catalog(spark, [(1, "Port", "integer", ""), (2, "Flag", "binary", ""), (3, "Load", "float", ""),
                           (4, "Name", "nominal", "")])
    # Made-up raw records for the test, with dirty values of the kinds the flow data holds.
    recs = spark.createDataFrame(
        [("0x0c2e", "1", "2.5", " x "), ("-", " ", "n/a", None), ("7", "1", "1e3", "y"), ("-", "0", "3", "z")],
        "_c0 string, _c1 string, _c2 string, _c3 string",
    )
    typed = type_records(recs, cat)
    assert typed.dtypes == [("Port", "bigint"), ("Flag", "int"), ("Load", "double"), ("Name", "string")]
    assert [tuple(r) for r in typed.collect()][2] == (7, 1, 1000.0, "y")
    assert typed.select("port").count() == 4  # lookup ignores case
    rejects = sorted(tuple(r) for r in reject_counts(recs, cat).collect())
    assert rejects == [("Load", "n/a", 1), ("Port", "-", 2), ("Port", "0x0c2e", 1)]
    with pytest.raises(CatalogError):
        type_records(recs.drop("_c3"), cat)


def test_catalog_csv_latin1_and_narrow_types(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    # Made-up two-column dictionary in Latin-1, with the trailing-space header.
    path.write_bytes("Name,Type ,Description\nsbytes,Integer,octets\nSload,float,débit\n".encode("latin-1"))
    cat = __import__("flowtext.sources.catalog", fromlist=["read_catalog_csv"]).read_catalog_csv(spark, str(path))
    rows = [tuple(r) for r in cat.orderBy("no").collect()]
    assert rows == [(1, "sbytes", "Integer", "octets"), (2, "Sload", "float", "débit")]
    recs = spark.createDataFrame([("3000000000", "1.5"), ("7", "2")], "_c0 string, _c1 string")
    narrow = type_records(recs, cat, narrow=True)
    assert narrow.dtypes == [("sbytes", "int"), ("Sload", "float")]
    assert [tuple(r) for r in narrow.collect()] == [(None, 1.5), (7, 2.0)]

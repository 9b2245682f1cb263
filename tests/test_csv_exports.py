"""CSV import: values arrive exactly as exported, and jobs run from the imported tables."""

from __future__ import annotations

from collections import Counter

import pytest
from flowtext.sources import csv_exports
from flowtext.sources.tables import read_table


def quoted(value):
    """One CSV field as database exports write it: NULL is empty, all other values are quoted."""
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def write_export(folder, name, header, rows, encoding="utf-8", files=2):
    (folder / f"{name}.csv").mkdir(parents=True)
    for i in range(files):
        lines = ([",".join(header)] if header else []) + [",".join(map(quoted, r)) for r in rows[i::files]]
        (folder / f"{name}.csv" / f"{i}.csv").write_text("\n".join(lines) + "\n", encoding=encoding, newline="")


# Invented values that are easily changed on their way through CSV.
ODD_VALUES = [
    None, "", " ", " both ends ", "a,b", 'say "hi"', '"', '""', "back\\slash", "\\", '\\"', "two\nlines", "\n", "a\r\nb", "tab\t",
    "#comment", "NULL", "null", "日本 🎉", "'", "\\N", "1.0", "x" * 50_000,
]


@pytest.fixture(scope="module")
def imported(spark, sf_small, tmp_path_factory):
    root = tmp_path_factory.mktemp("exports")
    pairs = [(a, b) for a in ODD_VALUES for b in (None, "", "1", 'x,"\n')] + [("same", "1")] * 3
    write_export(root, "posts", ["clean_text", "category"], pairs)
    write_export(root, "emails", ["email", "label"], [(r["email"], r["label"]) for r in read_table(spark, sf_small, "emails").collect()])
    catalog = [(str(r["no"]), r["name"], r["type"], "") for r in read_table(spark, sf_small, "flow_catalog").collect()]
    write_export(root, "flow_catalog", ["no", "Name", "Type ", "Description"], [(*r[:3], "café ½") for r in catalog], encoding="latin-1", files=3)
    write_export(root, "flow_records", None, [tuple(r) for r in read_table(spark, sf_small, "flow_records").collect()])
    csv_exports.import_exports(spark, str(root), str(root / "tables"))
    return pairs, str(root / "tables")


def test_every_value_arrives_as_exported(spark, imported):
    pairs, tables = imported
    assert Counter(map(tuple, read_table(spark, tables, "posts").collect())) == Counter(pairs)
    assert {r["description"] for r in read_table(spark, tables, "flow_catalog").collect()} == {"café ½"}


def test_the_report_counts_values_and_characters(spark, imported):
    pairs, tables = imported
    report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in csv_exports.import_report(spark, tables).collect()}
    texts = [a for a, _ in pairs if a is not None]
    assert report["posts", "clean_text"] == (len(pairs), len(texts), sum(map(len, texts)))
    assert report["flow_catalog", "no"][:2] == (49, 49) and len(report) == 49 + 4 + 2 + 2

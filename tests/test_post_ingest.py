"""Posts that land over time end up in one clean table, each once."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowtext.plans import posts
from flowtext.streaming import counts, ingest, sources


def land(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")


# Invented post lines: a header, repeats within and across files, invalid labels, missing and empty texts.
FIRST = ["clean_text,category", "good day,1", "good day,1", "good day,1.0", ",0", '"",0', "bad,neutral", "x,"]
LATER = ["good day,1", "Good day,1", "good day, 1", "new,-1", '"",0', "clean_text,1"]
WANT = {("good day", "1"), ("good day", "1.0"), ("", "0"), ("Good day", "1"), ("good day", " 1"), ("new", "-1"), ("clean_text", "1")}


def test_a_restarted_stream_loses_and_repeats_nothing(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "tables" / "posts.parquet")

    def run():
        lines = sources.stream_csv_source(spark, str(landing), max_files_per_trigger=1)
        ingest.ingest_posts(lines, table, str(tmp_path / "checkpoint"))
        return sorted(tuple(r) for r in spark.read.parquet(table).collect())

    land(landing, "a.csv", FIRST)
    before = run()
    assert len(before) == 3 and run() == before
    land(landing, "b.csv", LATER)
    land(landing, "c.csv", FIRST)
    after = run()
    assert after == sorted(WANT) and set(before) < set(after)
    assert sum(r["rows"] for r in posts.post_class_shares(spark, str(tmp_path / "tables")).collect()) == len(WANT)
    assert posts.post_clean(spark, str(tmp_path / "tables")).count() == len(WANT)


def test_the_table_can_be_read_while_the_stream_runs(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "posts.parquet")
    land(landing, "a.csv", FIRST)
    query = ingest.ingest_posts(sources.stream_csv_source(spark, str(landing)), table, str(tmp_path / "checkpoint"), available_now=False)
    try:
        query.processAllAvailable()
        assert query.isActive and spark.read.parquet(table).count() == 3
    finally:
        query.stop()


def test_counts_are_read_from_the_state(spark, tmp_path):
    landing, checkpoint = tmp_path / "landing", str(tmp_path / "checkpoint")
    land(landing, "a.csv", FIRST)
    stream = lambda: counts.running_category_counts(sources.stream_csv_source(spark, str(landing), max_files_per_trigger=1))
    counts.run_counts(stream(), checkpoint)
    land(landing, "b.csv", LATER)
    counts.run_counts(stream(), checkpoint)
    landed = spark.read.option("nullValue", "\u0000").csv(str(landing), schema="clean_text string, category string")
    want = landed.groupBy("category").agg(F.count("*").alias("rows"))
    assert sorted(map(tuple, counts.counts_in_state(spark, checkpoint, "rows").collect()), key=str) == sorted(map(tuple, want.collect()), key=str)

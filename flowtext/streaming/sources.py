"""Streaming file sources: CSV lines with a declared schema, and whole text documents.

Every micro-batch has a fixed cost, and so has every file. Many small files are taken up best
with a limit on the bytes of a micro-batch, inside :func:`grouped_listing` and :func:`grouped_state`.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Schema of a landed post line: the reader does no header handling, so a
# header line arrives as data.
POST_LINE_SCHEMA = "clean_text string, category string"

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
STATE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def grouped_listing(spark: SparkSession, tasks: int = 64) -> Iterator[None]:
    """Let each task list many landed files, for streams that are defined and started in this block.

    By default Spark runs up to 10,000 tasks for it, whose reports to the driver outweigh the file names.
    """
    with _setting(spark, LISTING_TASKS, tasks):
        yield


@contextmanager
def grouped_state(spark: SparkSession, partitions: int = 64) -> Iterator[None]:
    """Keep the state of streams that are first started in this block in ``partitions`` parts at most.

    In every micro-batch each part's task reports to the driver on all parts, so the reports grow with the square
    of their number. A session with fewer shuffle partitions keeps its number; a restarted stream keeps its own.
    """
    with _setting(spark, STATE_PARTITIONS, min(int(spark.conf.get(STATE_PARTITIONS)), partitions)):
        yield


def _reader(spark: SparkSession, subfolders: bool, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    reader = spark.readStream.option("latestFirst", False).option("recursiveFileLookup", subfolders)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader


def stream_csv_source(spark: SparkSession, path: str, schema: str = POST_LINE_SCHEMA, header: bool = False,
                      max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
                      subfolders: bool = False) -> DataFrame:
    """Lines of CSV files arriving under ``path`` (a folder or glob), typed by ``schema``.

    A micro-batch is limited by its files or by its bytes, not by both. Files are taken oldest
    first, from ``subfolders`` as well if that is set; leading and trailing spaces in values are
    kept and an unquoted empty field is NULL while a quoted one is the empty
    string.
    """
    # With the default nullValue "" Spark maps a quoted empty field to NULL as
    # well; a NUL nullValue keeps "" as the empty string while an unquoted
    # empty field still reads as NULL.
    reader = _reader(spark, subfolders, max_files_per_trigger, max_bytes_per_trigger).schema(schema)
    return reader.option("header", header).option("nullValue", "\u0000").csv(path)


def stream_text_source(spark: SparkSession, path: str, whole_text: bool = True,
                       max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None,
                       subfolders: bool = False) -> DataFrame:
    """Documents arriving under ``path``: one ``value`` row per file when ``whole_text``.

    Micro-batches and ``subfolders`` are as in :func:`stream_csv_source`.
    """
    reader = _reader(spark, subfolders, max_files_per_trigger, max_bytes_per_trigger)
    # wholetext goes in the call: text() passes its own default otherwise.
    return reader.text(path, wholetext=whole_text)

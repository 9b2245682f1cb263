"""Where jobs write intermediate and output tables.

Jobs that must persist a table (cleaned flows, typed flows, train/test parts,
stream state) write below the shared folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage (HDFS, object store);
the library only falls back to a fresh temporary folder when Spark runs in
local mode and the setting is absent.

Tables for later use are published under a name. Each version has a folder of its own, and a
small file names the current one; it is replaced in one step, so readers always find a whole
table, and those that still read the version before can finish. Intermediate tables have
random names, and :func:`remove_intermediates` deletes those of the running process.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_LOCAL_FALLBACK: dict[int, str] = {}
_INTERMEDIATES: list[str] = []


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables, from ``spark.checkpoint.dir``.

    A checkpoint folder set on the SparkContext is accepted as well. Without
    either, a local-mode session gets one fresh temporary folder for its
    lifetime; any other master raises, because executors could not see a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    root = root or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that write tables"
            )
        root = _LOCAL_FALLBACK.setdefault(id(sc), tempfile.mkdtemp(prefix="flowtext-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared root for a table called ``name``."""
    return f"{shared_root(spark)}/flowtext/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` (a folder this run created)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared root and read it back.

    This cuts the lineage: later stages restart from the written files rather
    than recomputing the plan, which also makes the job survive executor loss
    without re-running upstream shuffles.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    _INTERMEDIATES.append(path)
    write_table(df, path)
    return spark.read.parquet(path)


def remove_intermediates(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process has written; returns their number.

    Results that have not been written or collected may still need them.
    """
    removed = 0
    while _INTERMEDIATES:
        path = spark._jvm.org.apache.hadoop.fs.Path(_INTERMEDIATES.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed


def _published_root(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/flowtext/tables/{name}"


def publish(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table called ``name`` and return it; readers see the new version as a whole."""
    spark, root, version = df.sparkSession, _published_root(df.sparkSession, name), uuid.uuid4().hex
    write_table(df, f"{root}/{version}", partition_by)
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    written, current = hadoop.Path(f"{root}/{version}.txt"), hadoop.Path(f"{root}/current.txt")
    out = written.getFileSystem(conf).create(written)
    out.write(bytearray(version.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(written.toUri(), conf).rename(written, current, options)
    return spark.read.parquet(f"{root}/{version}")


def published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of the table that was published as ``name``."""
    root = _published_root(spark, name)
    return spark.read.parquet(f"{root}/{spark.read.text(f'{root}/current.txt').first()[0]}")

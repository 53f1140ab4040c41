"""Session helpers: building a session, reading the input tables and finding the
shared folder where jobs keep checkpoints, stored tables and written files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "inkshard") -> SparkSession:
    """A session configured the way the jobs expect: UTC time, adaptive execution,
    Arrow transfer and no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # Streaming state (latest capture per key, winners per round) grows
        # with the tables; RocksDB keeps it on local disk instead of the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def qualified(spark: SparkSession, path: str | None) -> str | None:
    """A folder with the scheme of the file system that Spark finds it in. Without
    one, Spark would look on the default file system and tasks that write files on
    their own disks."""
    if not path:
        return None
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(folder).toString().rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own; a cluster must name one, because
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    # The setting itself, as Spark's own checkpoint folder below it is new in every
    # session, and stored state must be found by the next one.
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return qualified(spark, current)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="inkshard-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return qualified(spark, folder)


def job_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared folder for one job's outputs. With ``fresh`` the
    name carries a unique suffix so concurrent or repeated runs never collide."""
    path = "/".join([shared_dir(spark), "inkshard", *parts])
    if fresh:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path


def stored(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a table to a new folder and read it back, with its columns in order."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def filesystem(uri: str):
    """A pyarrow file system and plain path for a folder or file URI, so tasks
    can write files on local disk, HDFS or object stores alike."""
    from pyarrow import fs

    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return fs.LocalFileSystem(), rest
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), os.path.abspath(uri)

"""Reading the growth tables and writing job outputs.

Tables live as ``<data_dir>/<name>.parquet`` (a file or a folder of files).
Jobs that write tables put them under :func:`storage_root`, which is the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from growthlens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one growth table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"file"``, ``"dir"`` or ``None`` for a path on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return "dir" if fs.getFileStatus(hpath).isDirectory() else "file"


def read_stream(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a growth table as a stream of arriving Parquet files.

    ``source`` is a data folder holding ``<name>.parquet``: a folder that
    receives the table's files, or a single file next to other tables (then
    only that file is picked up). Any other ``source`` is read as a folder of
    the table's files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = table_path(source, name)
    kind = path_kind(spark, single)
    if kind == "file":
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
    if kind == "dir":
        return reader.parquet(single)
    return reader.parquet(source)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints, as ``spark.checkpoint.dir`` names it.

    A session without that setting gets an error: any other folder could be
    local to one machine, and the setting can only be given when the session is built.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set: name a folder that the driver and all executors share when building the session")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, so later stages never recompute it."""
    spark = df.sparkSession
    path = f"{storage_root(spark)}/stages/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def job_output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` for one input folder, stable across reruns.

    The library version is part of the path: a streaming query whose logic
    changed must not resume from a checkpoint written by the old logic.
    """
    from growthlens import __version__

    where = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(where.encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/growthlens-{__version__}/{job}/{tag}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
    dealt: bool = False,
) -> None:
    """Write ``df`` as Parquet, replacing the table (or, when ``dynamic``, only
    the partitions present in ``df``), so reruns are idempotent.

    Partitioned writes are preceded by a rebalance on the partition columns:
    adaptive execution then gives each task a few partitions' rows (few,
    large files) and splits a partition too large for one task. Rows that are
    already ``dealt`` out by these columns are written as they lie.
    """
    if partition_by and not dealt:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)

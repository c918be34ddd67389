"""Stored tables: where they live, how they are read and written.

A folder of tables holds one Parquet dataset per table, named
``<folder>/<table>.parquet``.  Writers accept any Spark data source format
and options, so the same calls can target a document store's connector;
Parquet is the default.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read one stored table; Parquet by default."""
    reader = spark.read.format(fmt).options(**options)
    return reader.load(table_path(folder, name) if fmt == "parquet" else folder)


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet", drop_id: bool = True,
                    where=None, **options) -> DataFrame:
    """Scan a stored collection whose columns are the union of its documents' fields.

    ``mergeSchema`` unions the columns of files written at different times;
    ``where`` (a Column) is applied right after the scan so Spark pushes it to
    the source.  The store's own ``_id`` column is dropped unless asked for.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    df = reader.load(path)
    if drop_id and "_id" in df.columns:
        df = df.drop("_id")
    return df.where(where) if where is not None else df


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` with the columns of all its files, or None if nothing has been written there."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), **options) -> None:
    """Append rows to a collection (the store only ever grows)."""
    w = df.write.format(fmt).mode("append").options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), **options) -> None:
    """Replace a whole table.

    Partitioned writes are rebalanced on the partition columns: adaptive
    execution then sizes the write tasks, merging small partitions into one
    file and splitting a skewed one, instead of every task writing a file
    per partition value.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.format(fmt).mode("overwrite").options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are.

    Rerunning with the same rows leaves the table unchanged, which makes
    daily reloads idempotent.
    """
    (df.hint("rebalance", *partition_by).write.format(fmt).mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).save(path))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    This is ``spark.checkpoint.dir`` as set on the session.  A local session
    without one gets a folder under its warehouse directory; on a cluster that
    could be a disk of the driver alone, so there the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_panelflow_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/panelflow/{job}/{uuid.uuid4().hex}"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file URI, and the path within it, for files that tasks write and read themselves."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def materialize(df: DataFrame, job: str = "materialized") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used before multi-pass work (sketch and bracket passes, model fitting):
    later passes scan compact columnar files instead of recomputing the
    input, and the lineage is cut, so a lost executor never forces the
    upstream shuffles to rerun.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on whatever file system holds it.  Callers pass only folders made in the same run."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


class Workspace:
    """Intermediate tables of one run, in a new folder of the shared folder that goes when the run ends.

    ``write`` stores a frame and reads it back, which cuts its lineage.  What
    outlives the run must be written elsewhere (``materialize``) before the
    ``with`` block ends.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.path = run_dir(spark, f"{job}_work")
        self._tables = 0

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc) -> None:
        remove_folder(self.spark, self.path)

    def write(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self.path}/{self._tables}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def stream_source_path(path: str) -> str:
    """Path usable by a file stream source: folders and globs as given, one file as a one-file glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        head, tail = os.path.split(path)
        return f"{head}/[{tail[0]}]{tail[1:]}"
    return path

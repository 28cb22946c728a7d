"""Small file-system steps through Hadoop's FileSystem API, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, if it is there."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Move a fully written folder to its final name in one rename.

    On HDFS and local disks the rename is atomic, so readers see all of the folder or
    none of it. Object stores without atomic rename need a table format instead.
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staged} as {final}")

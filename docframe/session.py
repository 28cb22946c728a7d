"""Where jobs keep their intermediate and output tables."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str, size: Column | None = None, most: int = 100_000) -> DataFrame:
    """Deal the rows over partitions of about ``most`` rows, or ``most`` of their summed ``size``, at least one per core.

    What a task holds then stays the same when the table grows. Rows that are equal in ``keys`` stay together.
    A table of at most ``most`` in all stays as it is.
    """
    total = df.agg(F.count(F.lit(1)) if size is None else F.sum(size)).first()[0] or 0
    if total <= most:
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(total / most)), *keys)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, staged writes and job outputs go below it, so they survive the loss of
    an executor and are visible to every node. On a local master with no such setting a
    private folder is taken and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    path = tempfile.mkdtemp(prefix="docframe-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class Workspace:
    """The tables that one job keeps while it runs; they are deleted when the job is done.

    Used as a context: ``with Workspace(spark, "report") as kept``. Results that outlive the job go
    elsewhere, written before the context ends. Only the folder made here is deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.base = spark, run_dir(spark, label)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *failure: object) -> None:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.base)
        path.getFileSystem(conf).delete(path, True)

    def path(self, name: str) -> str:
        """Where a table of the job goes."""
        return f"{self.base}/{name}"

    def store(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` once and return it read back."""
        name = name or uuid.uuid4().hex[:12]
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))


class Rounds:
    """Tables written by the rounds of one iterative job, below the shared folder.

    ``write`` stores a round's result and returns it read back, which cuts the lineage
    after computing the round once (an eager checkpoint computes it twice). Folders of
    rounds that are no longer needed are removed; only folders this object wrote are
    ever touched.
    """

    def __init__(self, spark: SparkSession, label: str, keep: int = 2):
        self.spark = spark
        self.base = run_dir(spark, label)
        self.keep = keep
        self._written: list[str] = []
        self._pinned: set[str] = set()

    def keep_first(self) -> None:
        """Keep every table written so far for the whole job (such as fixed inputs)."""
        self._pinned.update(p for p in self._written if p is not None)

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/round-{len(self._written):05d}"
        df.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        self._forget()
        return self.spark.read.parquet(path)

    def _forget(self) -> None:
        live = [p for p in self._written if p is not None and p not in self._pinned]
        for p in live[: max(len(live) - self.keep, 0)]:
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(p)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written[self._written.index(p)] = None


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a table below the shared folder and return it read back.

    Used to cut lineage before a result is read several times; unlike an eager
    checkpoint, the plan is computed only once.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)

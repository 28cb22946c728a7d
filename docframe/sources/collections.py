"""Record collections: a Spark data source plus its options.

A collection is any format Spark can read and write: Parquet or JSON folders, or a
document store through its Spark connector (for MongoDB, ``format="mongodb"`` with the
``connection.uri``, ``database`` and ``collection`` options and no path).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.sources.files import exists, publish, remove


@dataclass(frozen=True)
class WriteReport:
    """What a write did: rows written, whether the target changed, and where replaced contents are kept."""

    rows: int
    written: bool
    earlier: str | None = None


@dataclass(frozen=True)
class Collection:
    """A readable and writable set of records."""

    path: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    def _reader(self, spark: SparkSession, schema: T.StructType | None):
        r = spark.read.format(self.format).options(**self.options)
        return r.schema(schema) if schema is not None else r

    def _set_aside(self) -> str:
        """Where the contents wait while ``replace`` puts new ones in their place."""
        folder, _, name = self.path.rstrip("/").rpartition("/")
        return f"{folder}/_{name}.being-replaced"

    def _beside(self, kind: str) -> str:
        folder, _, name = self.path.rstrip("/").rpartition("/")
        return f"{folder}/_{name}.{kind}-{uuid.uuid4().hex[:12]}"

    def recover(self, spark: SparkSession) -> None:
        """Finish or undo a replacement that was stopped at its renames; every write does this first.

        One process at a time may write to a collection.
        """
        if self.path and exists(spark, self._set_aside()):
            publish(spark, self._set_aside(), self._beside("replaced") if exists(spark, self.path) else self.path)

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """Read the whole collection, under ``schema`` when given (never inferred for JSON).

        While a replacement is at its renames, these are the old contents.
        """
        r = self._reader(spark, schema)
        if self.path is None:
            return r.load()
        replaced = not exists(spark, self.path) and exists(spark, self._set_aside())
        return r.load(self._set_aside() if replaced else self.path)

    def exists(self, spark: SparkSession) -> bool:
        """Whether the collection has been written at least once."""
        return self.path is None or exists(spark, self.path) or exists(spark, self._set_aside())

    def _write(self, df: DataFrame, mode: str) -> int:
        obs = Observation()
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        w = observed.write.format(self.format).options(**self.options).mode(mode)
        w.save(self.path) if self.path else w.save()
        return int(obs.get["rows"])

    def append(self, df: DataFrame) -> WriteReport:
        """Append rows without de-duplication; the row count comes from the same pass."""
        self.recover(df.sparkSession)
        rows = self._write(df, "append")
        return WriteReport(rows, rows > 0)

    def overwrite(self, df: DataFrame) -> WriteReport:
        """Write over the contents, which a failure can lose. ``df`` must not be read from this collection."""
        rows = self._write(df, "overwrite")
        return WriteReport(rows, True)

    def replace(self, df: DataFrame, keep_when_empty: bool = False) -> WriteReport:
        """Make the rows of ``df`` the whole contents; ``df`` may be read from this collection.

        The rows are written once, beside the collection. Then two renames swap them in: the
        old contents go aside, the new ones take their name. A failure at any step leaves
        the old contents in place or puts them back, and after a stop between the renames they are
        still what is read (``recover`` tidies up). With ``keep_when_empty`` an empty result changes nothing.
        The old contents stay beside the collection under the name in ``WriteReport.earlier``, for the
        caller to remove. Renames are atomic on HDFS and local disks. A collection without a path
        is overwritten through its connector, which decides how safe that is.
        """
        if self.path is None:
            return WriteReport(self._write(df, "overwrite"), True)
        spark, fresh = df.sparkSession, replace(self, path=self._beside("new"))
        try:
            rows = fresh._write(df, "errorifexists")
            if rows == 0 and keep_when_empty:
                return WriteReport(0, False)
            self.recover(spark)
            earlier = self._beside("replaced") if exists(spark, self.path) else None
            if earlier:
                publish(spark, self.path, self._set_aside())
            try:
                publish(spark, fresh.path, self.path)
            except Exception:
                self.recover(spark)
                raise
            if earlier:
                publish(spark, self._set_aside(), earlier)
            return WriteReport(rows, True, earlier)
        finally:
            remove(spark, fresh.path)

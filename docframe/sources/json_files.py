"""Site documents stored as JSON files: one array per file, read under the stored schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docframe.operators.sites import flatten_sites
from docframe.schemas import FLAT_SITE_COLUMNS, SITE_SCHEMA
from docframe.sources.payloads import classify_site_payloads, parse_site_payloads


def read_site_documents(
    spark: SparkSession, paths: str | list[str], schema: T.StructType = SITE_SCHEMA, multi_line: bool = True
) -> DataFrame:
    """Read site documents under ``schema``, never an inferred one, tolerating damage.

    With ``multi_line`` each file is one JSON array (or object) spanning many lines and
    Spark reads it whole, so parallelism comes from the number of files; JSON Lines
    files (``multi_line=False``) split freely. Damaged input is tolerated: a value
    that does not fit its field is null, and a damaged file yields one all-null row.
    Timestamps without a zone are read as UTC.
    """
    reader = (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("timeZone", "UTC")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]")
    )
    return reader.json(paths)


def read_site_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Flattened site rows of JSON files with one document each, in folders of any depth.

    Files are read as fetched payloads are: strictly as to syntax, and number by number as written.
    A damaged file gives one all-null row.
    """
    files = spark.read.text(paths, wholetext=True, recursiveFileLookup=True).withColumnRenamed("value", "body")
    return parse_site_payloads(classify_site_payloads(files.withColumn("payload_id", F.lit(0)))).select(*FLAT_SITE_COLUMNS)


def write_site_documents(df: DataFrame, path: str) -> None:
    """Write site rows as JSON Lines under ``path``, timestamps as ISO text in UTC, nulls left out."""
    df.write.mode("overwrite").option("timeZone", "UTC").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSS"
    ).json(path)


def read_flat_site_documents(spark: SparkSession, paths: str | list[str], multi_line: bool = True) -> DataFrame:
    """Site documents read under the stored schema and flattened."""
    return flatten_sites(read_site_documents(spark, paths, multi_line=multi_line))

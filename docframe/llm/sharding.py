"""A uniform shuffle of all rows into shards of exact sizes.

How many rows each source group sends to each shard follows the law a uniform permutation of
all rows would give: a random matrix whose row sums are the group sizes and whose column sums
are the shard sizes, drawn from the multivariate hypergeometric distribution. Each group then
deals its rows out in a random order of its own, and each shard orders what it receives at random.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from docframe.llm.batches import without
from docframe.session import read_table, run_dir

ADDED = ("shard", "slot")


def communication_matrix(sources: list[int], targets: list[int], seed: int) -> np.ndarray:
    """Rows that each source sends to each target: exact row and column sums, drawn at random."""
    rng, left = np.random.default_rng(seed), np.array(targets, np.int64)
    matrix = np.zeros((len(sources), len(targets)), np.int64)
    for i, n in enumerate(sources):
        matrix[i] = rng.multivariate_hypergeometric(left, n, method="marginals")
        left -= matrix[i]
    return matrix


def shuffle_into_shards(df: DataFrame, key: str, shards: int, seed: int = 0, group_rows: int = 50_000) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, gapless).

    Shard sizes differ by one row at most. A row's place depends on the seed and the rows alone,
    so a repeated task places its rows as before; rows that are equal in every column are
    interchangeable. Null keys are rows like any other. ``group_rows`` bounds, on average, what
    one task sorts. Existing columns ``shard`` and ``slot`` are replaced. Map columns take no
    part in telling rows apart.
    """
    spark = df.sparkSession
    rows = without(df, ADDED)
    told = [F.col(f"`{f.name}`") for f in rows.schema if not isinstance(f.dataType, MapType)]
    rows, whole = rows.withColumn("_whole", F.xxhash64(*told)), F.col("_whole")

    def draw(what: str):
        return F.xxhash64(F.lit(f"{seed} {what}"), F.col(f"`{key}`"), whole)

    total = rows.count()
    groups = max(1, -(-total // group_rows))
    rows = rows.withColumn("_group", F.pmod(draw("group"), F.lit(groups)))
    sizes = sorted((r["_group"], r["count"]) for r in rows.groupBy("_group").count().collect())
    matrix = communication_matrix([n for _, n in sizes], [total // shards + (j < total % shards) for j in range(shards)], seed)
    ends = spark.createDataFrame(
        [(g, [int(x) for x in np.cumsum(row)]) for (g, _), row in zip(sizes, matrix)], "_group long, _ends array<long>"
    )
    dealt = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_group").orderBy(draw("deal"), whole)))
    placed = dealt.join(F.broadcast(ends), "_group").withColumn("shard", F.expr("cast(size(filter(_ends, e -> e < _rank)) as int)"))

    parts = max(1, -(-total // (shards * group_rows)))
    placed = placed.withColumn("_part", F.pmod(draw("part"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_part").count().select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("shard", "_part").orderBy(draw("order"), whole)
    out = placed.withColumn("_place", F.row_number().over(order)).join(F.broadcast(starts), ["shard", "_part"])
    return out.withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_whole", "_group", "_rank", "_ends", "_part", "_start", "_place")


def write_shards(shuffled: DataFrame) -> DataFrame:
    """Write each shard to a folder of its own below the shared folder and return all of them read back.

    Every file has its rows in the order of their slots.
    """
    spark = shuffled.sparkSession
    path = run_dir(spark, "shards")
    ordered = shuffled.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return spark.read.schema(shuffled.schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt out to 24 shards, row counts at most one apart.

    The shards hold the whole documents; ``size``, the UTF-8 length of the text plus eight bytes
    for the row, and ``text_crc32`` are taken from the written shards. The number of shards is
    part of the random draw, so ``grown_shard``, which fits other laws, is null.
    """
    text = F.coalesce("text", F.lit(""))
    return write_shards(shuffle_into_shards(read_table(spark, data_dir, "documents"), "doc_id", 24)).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

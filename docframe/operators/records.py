"""Record-level helpers: picking one row per key, row numbers and running maxima in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docframe.session import Workspace, stored


def first_per_key(df: DataFrame, keys: list[str], order: list[Column], extra: dict | None = None) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (nulls lowest).

    Built as ``max(struct(order..., row))``, a combinable aggregate, so a key holding a
    large share of the rows is reduced map-side before the shuffle; no window holds a
    whole group. ``extra`` adds aggregates (name -> Column) computed in the same pass.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*payload).alias("_row")))
    aggs = [best.alias("_best")] + [v.alias(k) for k, v in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "_best._row.*", *(extra or {}).keys())


def numbered(df: DataFrame, order: list[Column], kept: Workspace, name: str = "position") -> DataFrame:
    """``df`` with ``name``, each row's place in a global order, from 1.

    The rows are sorted over all tasks and written once to ``kept``; a row's place is its place in
    its task's part and the number of rows in the parts before, of which there is one count each.
    """
    marked = kept.store(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = marked.groupBy(part).agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = marked.withColumn("_part", part).join(F.broadcast(counts), "_part")
    return out.withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(2**33 - 1) + 1).drop("_part", "_before", "_at")


def running_sums(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, str], kept: Workspace, slices: int | None = None) -> DataFrame:
    """``df`` with running sums per key, in an order in which a key's rows are told apart.

    ``sums`` maps new columns to the numeric columns they add up, each row's own value included. Rows are
    dealt by ranges of key and order and written once to ``kept``, so a key with most of the rows is
    shared among many tasks. Each slice sums up its own rows; what the slices before hold of a key is
    added. Only keys that cross from slice to slice need that, at most one for each slice. Null keys are a key.
    """
    width = slices or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = kept.store(df.repartitionByRange(width, *keys, *order).withColumn("_slice", F.spark_partition_id()))
    within = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_slice", *keys).agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()], F.lit(True).alias("_some"))
    carried = parts.select(F.col("_slice").alias("_s"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.max("_some").over(before).alias("_crosses"), *[F.sum(f"_{n}").over(before).alias(f"_{n}") for n in sums])
    carried = carried.where("_crosses")
    same = F.col("_slice") == F.col("_s")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    summed = ranged.select("*", *[F.sum(c).over(within).alias(n) for n, c in sums.items()])
    joined = summed.join(F.broadcast(carried), same, "left")
    return joined.select(*df.columns, *[(F.col(n) + F.coalesce(f"_{n}", F.lit(0))).alias(n) for n in sums])


def prefix_max(df: DataFrame, order_col: str, value: Column, name: str, slices: int) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows earlier in ``order_col`` order.

    A distributed exclusive prefix scan: rows are range-partitioned into ``slices``
    ordered slices, written once as a table; each slice computes its own running maximum, and the maxima of the
    earlier slices (one row per slice, so the small side is bounded by ``slices``) are
    joined in. No step sees more than one slice, unlike a window without a partition.
    A small table needs no more than one slice, and is not written.
    """
    if slices == 1:
        return df.withColumn(name, F.max(value).over(Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)))
    ranged = df.repartitionByRange(slices, F.col(order_col)).withColumn("_slice", F.spark_partition_id())
    # The slice of a row depends on where the range shuffle put it; store the assignment
    # once so that the running maxima and the per-slice maxima see the same slices.
    ranged = stored(ranged.withColumn("_v", value), "prefix_slices")
    within = Window.partitionBy("_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_run", F.max("_v").over(within))
    per_slice = ranged.groupBy("_slice").agg(F.max("_v").alias("_slice_max"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.withColumn("_carry", F.max("_slice_max").over(before)).select("_slice", "_carry")
    out = ranged.join(F.broadcast(carried), "_slice", "left")
    return out.withColumn(name, F.greatest("_run", "_carry")).drop("_slice", "_v", "_run", "_carry")

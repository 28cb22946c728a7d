"""Hard negatives: rows of another label whose score lies in a window below a positive's.

All rows are written once as Parquet blocks in the order of a Hilbert curve, so that near vectors share
a block, and each block carries a zone map: the least and greatest value of every dimension. Interval
arithmetic on a zone map bounds the scores that an anchor can have in the block, and an anchor reads
only blocks whose bounds meet one of its windows. Scores are whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.llm.batches import release_memory, with_columns
from docframe.operators.records import numbered
from docframe.session import Workspace, read_table, stored

_BITS = 4
_SLICE = 256
_EXACT = float(2**53)
#: Pairs of an anchor set and a block that a task scores at most.
_PAIRS = 32


def hilbert_places(cells: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Where points lie on the Hilbert curve through a cube of 2^bits cells a side.

    ``cells`` has a row of cell numbers for each point. Places are byte strings that sort along the
    curve. Works on all points at once, a bit and a dimension at a time (Skilling, 2004).
    """
    x, dims = cells.astype(np.int64).T.copy(), cells.shape[1]
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(dims):
            turned = (x[i] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    planes = (x[None] >> np.arange(bits)[::-1, None, None] & 1).astype(np.uint8)
    return np.packbits(planes.transpose(2, 0, 1).reshape(len(cells), -1), axis=1)


def _matrix(values: pa.Array, rows: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def along_curve(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, the place of vector ``v`` on the curve, in cells that follow the vectors' usual size."""
    size = rows.agg(F.avg(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x) / F.size("v")))).first()[0] or 1.0

    def start():
        def places(vectors: pa.Array):
            out = np.empty(len(vectors), object)
            dims = vectors.value_lengths().to_numpy()
            for dim in np.unique(dims):
                some = np.flatnonzero(dims == dim)
                cells = np.clip((_matrix(vectors.take(pa.array(some)), len(some)) / size + 2) * 2 ** (_BITS - 2), 0, 2**_BITS - 1)
                out[some] = [p.tobytes() for p in hilbert_places(cells)]
            return [pa.array(out, pa.binary())]

        return places

    return with_columns(rows, ["v"], "place binary", start)


def in_curve_order(rows: DataFrame, block_rows: int) -> DataFrame:
    """``rows`` sorted by vector length, label and place on the curve, in partitions of several blocks each."""
    placed = stored(along_curve(rows), "vectors")
    order = [F.size("v"), "label", "place", "id"]
    return placed.repartitionByRange(max(1, -(-placed.count() // (8 * block_rows))), *order).sortWithinPartitions(*order)


def pack(rows: DataFrame, size: int) -> DataFrame:
    """Rows in their order as blocks of up to ``size`` rows: one row a block, each column a list.

    ``rows`` has ``id``, ``label``, the vector ``v`` and, for anchors, window bounds ``lows`` and ``highs``;
    lists within a block's rows are joined. A block holds vectors of one length, ``dim``. Vectors are
    kept as bytes of single or, where they don't fit, double precision. ``least`` and ``greatest`` are
    the zone map; ``first_label`` and ``last_label`` bound the labels.
    """
    lists = [c for c in ("lows", "highs") if c in rows.columns]
    schema = "dim int, ids array<long>, labels array<long>, vectors binary, least array<double>, greatest array<double>, first_label long, last_label long"
    schema += "".join(f", {c} array<double>" for c in lists)

    def block(part: pa.Table) -> pa.RecordBatch:
        part = part.combine_chunks()
        column = {c: part[c].chunk(0) for c in part.column_names}
        v, labels = _matrix(column["v"], len(part)), column["label"].to_numpy()
        small = v.astype(np.float32)
        values = [
            [v.shape[1]], [column["id"].to_numpy()], [labels], [(small if (small == v).all() else v).tobytes()],
            [v.min(0)], [v.max(0)], [labels.min()], [labels.max()], *([column[c].flatten().to_numpy()] for c in lists),
        ]
        kinds = [pa.int32(), *[pa.list_(pa.int64())] * 2, pa.binary(), *[pa.list_(pa.float64())] * 2, *[pa.int64()] * 2, *[pa.list_(pa.float64())] * len(lists)]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(values, kinds)], [f.split()[0] for f in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        dim = held = 0
        for whole in batches:
            dims = whole["v"].value_lengths().to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(dims)) + 1).tolist(), len(dims)]
            for at, end in zip(cuts, cuts[1:]):
                while at < end:
                    if waiting and (held == size or dims[at] != dim):
                        yield block(pa.Table.from_batches(waiting))
                        waiting, held = [], 0
                    n = min(end - at, size - held)
                    waiting.append(whole.slice(at, n))
                    at, held, dim = at + n, held + n, dims[at]
        if waiting:
            yield block(pa.Table.from_batches(waiting))
        release_memory()

    return rows.select("id", "label", "v", *lists).mapInArrow(run, schema)


def _vectors(packed: dict) -> np.ndarray:
    return np.frombuffer(packed["vectors"], f"f{len(packed['vectors']) // (packed['dim'] * len(packed['ids']))}").reshape(-1, packed["dim"]).astype(np.float64)


def blocks_to_read(anchors: DataFrame, blocks: DataFrame, same_label: bool, page: int = 1024) -> DataFrame:
    """The pairs ``anchor_set``, ``block`` in which a window of an anchor can hold a row, and their number of ``scores``.

    Reads only the zone maps and row counts, in pages of ``page`` blocks. An anchor's products with the least and
    greatest value of each dimension, the smaller and the larger summed, bound its scores in a block.
    """
    zones = blocks.select("block", "dim", "least", "greatest", "first_label", "last_label", F.size("ids").alias("rows"))
    pages = max(1, -(-zones.count() // page))
    paged = zones.withColumn("page", F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int")).groupBy("page", "dim")
    paged = paged.agg(F.collect_list(F.struct("block", "least", "greatest", "first_label", "last_label", "rows")).alias("zones"))
    asked = anchors.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            a, labels, n = _vectors(row), np.array(row["labels"]), len(row["ids"])
            low, high = (np.array(row[c]).reshape(n, -1) for c in ("lows", "highs"))
            least, greatest, first, last = (np.array([z[c] for z in row["zones"]]) for c in ("least", "greatest", "first_label", "last_label"))
            up, down = np.maximum(a, 0), np.minimum(a, 0)
            most, fewest = up @ greatest.T + down @ least.T, up @ least.T + down @ greatest.T
            meets = ((most[:, :, None] >= low[:, None]) & (fewest[:, :, None] <= high[:, None]) & (low <= high)[:, None]).any(2)
            if same_label:
                meets &= (labels[:, None] >= first) & (labels[:, None] <= last)
            else:
                meets &= (labels[:, None] != first) | (labels[:, None] != last)
            found = [(row["anchor_set"], z["block"], n * z["rows"]) for z, some in zip(row["zones"], meets.any(0)) if some]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], ["anchor_set", "block", "scores"])

    joined = asked.join(paged, ["page", "dim"]).select("anchor_set", "dim", "ids", "labels", "vectors", "lows", "highs", "zones")
    return joined.mapInArrow(run, "anchor_set long, block long, scores long")


def dealt(pairs: DataFrame) -> tuple[DataFrame, int]:
    """``pairs`` with ``task``, equally many for each task, and the number of tasks.

    Tasks take pairs of about the same number of ``scores``, so none has far more work than most. A block that many
    anchor sets read is shared among tasks; its pairs are neighbours, so few tasks need a copy of it.
    """
    spark = pairs.sparkSession
    with Workspace(spark, "pairs") as kept:
        pairs = kept.store(pairs)
        count = pairs.count()
        each = max(1, min(_PAIRS, -(-count // (4 * spark.sparkContext.defaultParallelism))))
        placed = numbered(pairs, [F.desc("scores"), F.col("block"), F.col("anchor_set")], kept)
        task = F.floor((F.col("position") - 1) / each).cast("int").alias("task")
        return stored(placed.select("anchor_set", "block", task), "pairs"), max(1, -(-count // each))


def best_in_windows(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool, set_rows: int = 1024) -> DataFrame:
    """For each window of each anchor its ``k`` rows of highest score: ``anchor_id``, ``window``, ``rank``, ``id``, ``score``.

    ``anchors`` has ``id``, ``label``, ``v`` and lists ``lows`` and ``highs`` of the same length in every row.
    Only rows of the anchor's own label count, or only those of others; ties go to the smaller id.
    """
    sets = stored(pack(in_curve_order(anchors, set_rows), set_rows).withColumn("anchor_set", F.monotonically_increasing_id()), "anchors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1).to_pylist()[0] for b in batches for i in range(b.num_rows)):
            anchor, block = row["anchor"], row["rows"]
            a, v = _vectors(anchor), _vectors(block)
            names, labels = (np.array(anchor[c]) for c in ("ids", "labels"))
            ids, others = (np.array(block[c]) for c in ("ids", "labels"))
            low, high = (np.array(anchor[c]).reshape(len(a), -1) for c in ("lows", "highs"))
            for at in range(0, len(a), _SLICE):
                s = slice(at, at + _SLICE)
                scores = a[s] @ v.T
                counts = ((labels[s, None] == others) == same_label) & (names[s, None] != ids)
                for window in range(low.shape[1]):
                    inside = np.where(counts & (scores >= low[s, window, None]) & (scores <= high[s, window, None]), scores, -np.inf)
                    last = np.partition(inside, -k, 1)[:, -k] if len(v) > k else np.full(len(inside), -np.inf)
                    i, j = np.nonzero((inside >= last[:, None]) & (inside > -np.inf))
                    order = np.lexsort((ids[j], -inside[i, j], i))
                    i, j = i[order], j[order]
                    first = np.arange(len(i)) - np.searchsorted(i, i) < k
                    i, j = i[first], j[first]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[s][i]), pa.array(np.full(len(i), window, np.int32)), pa.array(ids[j]), pa.array(inside[i, j].astype(np.int64))],
                        ["anchor_id", "window", "id", "score"],
                    )
        release_memory()

    def whole(df: DataFrame, name: str, key: str, *more: str) -> DataFrame:
        return df.select(key, F.struct("dim", "ids", "labels", "vectors", *more).alias(name))

    pairs, tasks = dealt(blocks_to_read(sets, blocks, same_label))
    asking = pairs.join(whole(sets, "anchor", "anchor_set", "lows", "highs"), "anchor_set").repartitionById(tasks, "task")
    asked = pairs.select("task", "block").distinct().join(whole(blocks, "rows", "block"), "block").repartitionById(tasks, "task")
    tiles = asking.join(asked, ["task", "block"])
    found = tiles.select("anchor", "rows").mapInArrow(run, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchor: Column, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256, block_rows: int = 4096,
) -> DataFrame:
    """For each anchor and positive the rows of other labels that score ``low`` to ``high`` percent of the positive.

    ``anchor`` tells which rows are anchors. Components become whole numbers, ``floor(scale * x)``, and a
    score is the inner product of two vectors. An anchor's positives are the rows of its label with the
    highest scores. Gives ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``: the ``negatives`` highest scores of each window, ties to the smaller id, all of
    them if there are fewer. A window below a negative score is empty.

    Rows with a null id, label or vector, with null or non-finite components, or so long that a score would
    not be exact (squares of 2^53 and more) take no part. Vectors are compared with those of their own
    length; repeated rows count once. Of equal vectors with equal labels only the smallest ids are
    indexed, as many as an answer can name.
    """
    most = max(positives, negatives) + 1
    v = F.col(f"`{vector}`").cast("array<double>")
    x = rows.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), v.alias("v"), anchor.alias("anchor"))
    fine = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size("v") > 0)
    x = x.where(F.col("id").isNotNull() & F.col("label").isNotNull() & fine)
    x = x.withColumn("v", F.transform("v", lambda c: F.floor(c * float(scale)).cast("double")))
    x = x.where(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c) < _EXACT)

    copies = Window.partitionBy("label", "v").orderBy("id")
    kept = x.drop("anchor").withColumn("_n", F.dense_rank().over(copies)).where(F.col("_n") <= most).drop("_n")
    blocks = stored(pack(in_curve_order(kept.dropDuplicates(["label", "v", "id"]), block_rows), block_rows).withColumn("block", F.monotonically_increasing_id()), "blocks")

    anchors = stored(x.where("anchor").select("id", "label", "v").distinct(), "anchors")
    whole = anchors.withColumn("lows", F.array(F.lit(float("-inf")))).withColumn("highs", F.array(F.lit(float("inf"))))
    chosen = stored(best_in_windows(whole, blocks, positives, same_label=True), "positives")

    def percent(share: int) -> Column:
        return F.expr(f"(score * {share} - pmod(score * {share}, 100)) / 100")

    bounds = chosen.select("anchor_id", F.struct("rank", (-percent(-low)).alias("low"), percent(high).alias("high")).alias("w"))
    bounds = bounds.groupBy("anchor_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    place = F.sequence(F.lit(0), F.lit(positives - 1))
    asked = anchors.join(bounds, anchors["id"] == bounds["anchor_id"]).select(
        "id", "label", "v",
        F.transform(place, lambda i: F.coalesce(F.get("w", i)["low"], F.lit(float("inf")))).alias("lows"),
        F.transform(place, lambda i: F.coalesce(F.get("w", i)["high"], F.lit(float("-inf")))).alias("highs"),
    )
    found = best_in_windows(asked, blocks, negatives, same_label=False)
    named = chosen.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; the labels of every seventh are moved on by one of ten."""
    rows = read_table(spark, data_dir, "embeddings")
    moved = rows.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(moved, F.col("vec_id") % 100 == 0)

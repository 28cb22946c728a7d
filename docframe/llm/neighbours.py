"""Approximate nearest neighbours with a forest of sorted hash strings.

Each tree writes a vector as a string of symbols: after a random rotation, the axis and side the
vector points to most closely, once per symbol. Vectors that share a long prefix in some tree are
likely close. A query descends to its longest matches in all trees and ascends in all of them at
once, a symbol at a time, until it has enough candidates (Bawa, Condie and Ganesan, 2005).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.session import read_table


class HashForest:
    """The sorted hash strings of one block of vectors, in every tree."""

    def __init__(self, vectors: np.ndarray, trees: int = 32, symbols: int = 4, seed: int = 0):
        self.trees, self.symbols, self.seed = trees, symbols, seed
        self.vectors = vectors
        self.bits = int(2 * vectors.shape[1] - 1).bit_length()
        if self.bits * symbols > 63:
            self.symbols = max(1, 63 // self.bits)
        codes = self.hash(vectors)
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.sorted = [c[o] for c, o in zip(codes, self.order)]

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, as an integer whose top symbol comes first."""
        rng, dim = np.random.default_rng(self.seed), vectors.shape[1]
        codes = np.zeros((self.trees, len(vectors)), np.int64)
        for t in range(self.trees):
            for _ in range(self.symbols):
                turned = vectors @ np.linalg.qr(rng.standard_normal((dim, dim)))[0]
                axis = np.abs(turned).argmax(1)
                side = np.take_along_axis(turned, axis[:, None], 1)[:, 0] < 0
                codes[t] = (codes[t] << self.bits) | (2 * axis + side)
        return codes

    def candidates(self, queries: np.ndarray, least: int):
        """For each query the vectors that share its longest prefixes, at least ``least`` if there are so many."""
        codes = self.hash(queries)
        ranges = np.zeros((self.symbols + 1, 2, self.trees, len(queries)), np.int64)
        for level in range(self.symbols + 1):
            cut = self.bits * (self.symbols - level)
            for t in range(self.trees):
                low = (codes[t] >> cut) << cut
                ranges[level, 0, t] = np.searchsorted(self.sorted[t], low)
                ranges[level, 1, t] = np.searchsorted(self.sorted[t], low + (1 << cut))
        found = (ranges[:, 1] - ranges[:, 0]).sum(1)
        level = self.symbols - (found[::-1] >= min(least, len(self.vectors))).argmax(0)
        for q, at in enumerate(level):
            if at == 0:
                yield np.arange(len(self.vectors))
            else:
                yield np.unique(np.concatenate([o[a:b] for o, a, b in zip(self.order, *ranges[at, :, :, q])]))


def nearest_neighbours(rows: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", k: int = 5, block_rows: int = 4096, query_rows: int = 65_536, least: int = 1000, trees: int = 48) -> DataFrame:
    """The ``k`` rows of largest cosine for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Approximate in which rows are looked at, exact in their cosines (double precision) and their
    order (ties to the smaller id). A row is no neighbour of a query with its own id. Equal vectors
    are indexed once with their ``k + 1`` smallest ids, which is all that an answer can name.
    Vectors that are null, all zero, or hold a null or a value that is not finite take no part.
    Vectors of another length than the query's are no candidates. Rows are indexed in blocks of about
    ``block_rows``; every block sees all queries, in blocks of ``query_rows``, and gathers ``least``
    candidates or more for each.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(f"`{vec_id}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v")).where(fine & F.col("id").isNotNull())

    copies = Window.partitionBy("v").orderBy("id")
    index = usable(rows).withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).drop("n")
    asked = usable(queries)
    blocks, sets = max(1, -(-rows.count() // block_rows)), max(1, -(-asked.count() // query_rows))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = index.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("set", every(sets))
    asked = asked.withColumn("set", F.pmod(F.xxhash64("id"), F.lit(sets)).cast("int")).withColumn("block", every(blocks))
    key = [F.size("v").alias("dim"), "block", "set"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(left) and len(right):
            left = left.sort_values("id", kind="stable")
            ids, vectors, wanted = left["id"].to_numpy(), np.stack(left["v"]), np.stack(right["v"])
            norms, lengths = np.sqrt((vectors**2).sum(1)), np.sqrt((wanted**2).sum(1))
            forest = HashForest(vectors, trees)
            for q, v, length, near in zip(right["id"], wanted, lengths, forest.candidates(wanted, least)):
                near = near[ids[near] != q]
                scores = (vectors[near] * v).sum(1) / (norms[near] * length)
                best = np.lexsort((ids[near], -scores))[:k]
                found += zip([q] * len(best), ids[near][best], scores[best])
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    hits = asked.groupBy(*key).cogroup(index.groupBy(*key)).applyInPandas(lambda q, i: search(i, q), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding, among all others."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 50 = 0"))

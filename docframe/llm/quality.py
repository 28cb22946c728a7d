"""Text quality by the perplexity of a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of byte sequences (Chen and Goodman, 1999).
Its counts are split into shards by the last two bytes of the context, so that a context and all
the shorter ones it falls back on are in one shard, and each shard's size is bounded. Documents
meet one shard after another; their texts are never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.batches import share, with_columns
from docframe.llm.ngrams import count_ngrams, histories
from docframe.llm.words import pieces
from docframe.session import read_table, stored

ORDER = 5


class Discounts(NamedTuple):
    """What is taken off counts of 1, 2 and 3 or more."""

    one: float
    two: float
    more: float

    def of(self, n: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self])[np.minimum(n, 3)]


def discounts(counts: DataFrame) -> Discounts:
    """The modified Kneser-Ney discounts for one order's counts."""
    seen = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (seen.get(k, 0) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    ratios = [(k + 1) * b / a if a and b else None for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return Discounts(*(min(max(k - y * r, 0.05), k - 0.05) if r is not None else y for k, r in enumerate(ratios, 1)))


class Shard:
    """Log probabilities of every next byte after the contexts of one shard."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], cuts: list[Discounts], suffixes: np.ndarray):
        """``levels[k]`` has the sequences of ``k + 1`` bytes and their counts; ``suffixes`` are the last two context bytes served."""
        self.served = np.zeros(1 << 16, bool)
        self.served[suffixes] = True
        known = np.unique(levels[0][0])
        self.letter = np.full(256, len(known), np.int64)
        self.letter[known] = np.arange(len(known))
        width = len(known) + 1
        below, before = np.full((1, width), 1 / 256, np.float32), np.zeros(1, np.int64)
        tables, self.step = [], []
        for k, ((gram, n), cut) in enumerate(zip(levels if len(known) else [], cuts)):
            context, row = np.unique(gram >> 8, return_inverse=True)
            total, kept = np.bincount(row, n, len(context)), np.zeros((len(context), width), np.float32)
            kept[row, self.letter[gram & 255]] = n - cut.of(n)
            free = np.bincount(row, cut.of(n), len(context)) / total
            parent = np.searchsorted(before, context & ((1 << 8 * (k - 1)) - 1)) if k else np.zeros(len(context), np.int64)
            kept /= total[:, None].astype(np.float32)
            below = below[parent]
            below *= free[:, None].astype(np.float32)
            below += kept
            del kept
            if k:
                step = np.full((len(before), width), -1, np.int32)
                step[parent, self.letter[(context >> 8 * (k - 1)) & 255]] = np.arange(len(context))
                self.step.append(step)
            before = context
            tables.append(np.log2(below))
        self.start = np.cumsum([0, *map(len, tables)])
        self.table = np.concatenate(tables) if tables else np.full((1, width), -8, np.float32)

    def bits(self, code: np.ndarray) -> np.ndarray:
        """Bits that the last byte of each history takes; 0 where another shard serves it."""
        mine = self.served[(code >> 8) & 0xFFFF]
        own = code[mine]
        state, row, alive = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64), np.ones(len(own), bool)
        for k, step in enumerate(self.step, 1):
            state = step[state, self.letter[(own >> 8 * k) & 255]]
            alive &= state >= 0
            row = np.where(alive, state + self.start[k], row)
            state = np.where(alive, state, 0)
        out = np.zeros(len(code))
        out[mine] = -self.table[row, self.letter[own & 255]]
        return out


def trusted_model(trusted: DataFrame, text: str = "text", shard_cells: int = 20_000_000) -> list[Shard]:
    """The model of all trusted texts, in shards of about ``shard_cells`` probabilities."""
    counts = [stored(count_ngrams(trusted.where(F.length(text) > 0), text, ORDER), "ngrams")]
    for k in range(ORDER - 1, 0, -1):
        counts.append(stored(counts[-1].groupBy(F.col("gram").bitwiseAND((1 << 8 * k) - 1).alias("gram")).agg(F.count("*").alias("n")), "ngrams"))
    counts.reverse()
    cuts = [discounts(c) for c in counts]
    suffix = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    contexts = counts[-1].select(F.shiftright("gram", 8).alias("c"), suffix.alias("s")).distinct().groupBy("s").count()
    sizes = sorted((r["s"], r["count"]) for r in contexts.collect())
    groups, room = [np.arange(0)], 0
    width = counts[0].count() + 1
    for s, n in sizes:
        if room + n * width > shard_cells and room:
            groups.append(np.arange(0))
            room = 0
        groups[-1] = np.append(groups[-1], s)
        room += n * width
    served = np.concatenate(groups)
    groups[0] = np.append(groups[0], np.setdiff1d(np.arange(1 << 16), served))

    def rows(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        t = df.orderBy("gram").toArrow()
        return t["gram"].to_numpy(), t["n"].to_numpy()

    low = [rows(c) for c in counts[:2]]
    shards = []
    for g in groups:
        own = [int(s) for s in g if s <= sizes[-1][0]] if sizes else []
        mine = [rows(c.where(suffix.between(min(own), max(own)) if len(groups) > 1 else F.lit(True))) for c in counts[2:]]
        shards.append(Shard(low + mine, cuts, g))
    return shards


def text_perplexity(df: DataFrame, model: list[Shard], text: str = "text") -> DataFrame:
    """``df`` with ``perplexity`` per byte of each whole text; null where there is no text.

    An existing column of that name is replaced.
    """
    for i, shard in enumerate(model):
        df = _pass(df, share(df.sparkSession, shard), text, first=i == 0)
    size = F.octet_length(F.col(f"`{text}`"))
    return df.withColumn("perplexity", F.when(size > 0, F.pow(F.lit(2.0), F.col("_bits") / size))).drop("_bits")


def _pass(df: DataFrame, shared, text: str, first: bool) -> DataFrame:
    def start():
        shard = shared()

        def work(column, earlier=None):
            bits = [np.add.reduceat(np.append(shard.bits(histories(p, ORDER)), 0.0), p.offsets[:-1]) * (np.diff(p.offsets) > 0) for p in pieces(column)]
            return (np.concatenate(bits) + (0 if earlier is None else earlier.to_numpy()),)

        return work

    return with_columns(df, [text] if first else [text, "_bits"], "_bits double", start)


def judge_quality(df: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", quantile: float = 0.99, slack: float = 1.1) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` of each document.

    ``trusted`` names the documents (by id) whose texts train the model. A document is kept unless
    its perplexity is above that of the ``quantile`` of trusted texts of its language, times
    ``slack``; a language without trusted texts, and a null language, take the quantile of all of
    them. Texts that are null or empty have no perplexity and are not kept. Without trusted texts
    nothing is judged: thresholds are null and every text is kept.
    """
    docs = df.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
    ids = stored(trusted.select(F.col(f"`{doc_id}`").alias("id")).where("id is not null").distinct(), "trusted")
    ids = F.broadcast(ids) if ids.count() <= 1_000_000 else ids
    scored = stored(text_perplexity(docs, trusted_model(docs.join(ids, "id", "left_semi"))).drop("text"), "perplexity")
    good = scored.join(ids, "id", "left_semi")
    limit = (F.percentile_approx("perplexity", quantile, 1000) * slack).alias("own")
    overall = F.lit(good.agg(limit).first()["own"]).cast("double")
    out = scored.join(F.broadcast(good.where("lang is not null").groupBy("lang").agg(limit)), "lang", "left")
    out = out.withColumn("threshold", F.coalesce("own", overall))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return out.select(F.col("id").alias(doc_id), F.col("lang").alias(lang), "perplexity", "threshold", kept.alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, against those labelled good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return judge_quality(read_table(spark, data_dir, "documents"), good)

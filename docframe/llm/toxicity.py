"""Toxicity scores from the nearest labelled examples, with those examples as evidence."""

from __future__ import annotations

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.llm.batches import share, with_columns
from docframe.llm.words import LETTERS_DIGITS, LOWER, Piece, mix, pieces
from docframe.session import read_table

ADDED = "score double, evidence array<long>"
_STEMS = (4, 5, 6)
_BLOCK = 64
#: Weight of the term that all texts hold, against which the others show how much of a text they make up.
_PLAIN = 5.0
#: How fast votes fall off with one minus the cosine.
_NEAR = 20


def terms(p: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a piece and the text each is in: whole words, and their first 4 to 6 bytes."""
    owner = np.repeat(np.arange(p.texts), np.diff(p.first))
    found, owners = [p.hash], [owner]
    for n in _STEMS:
        long = p.end - p.begin > n
        code = np.full(int(long.sum()), n, np.uint64)
        for j in range(n):
            code = code * np.uint64(257) + LOWER[p.data[p.begin[long] + j]]
        found.append(mix(code)), owners.append(owner[long])
    return np.concatenate(found), np.concatenate(owners)


class Example(NamedTuple):
    """One direction in term space: its first document and how many rows of each label it has."""

    doc_id: int
    clean: float
    toxic: float


class ExampleIndex:
    """Inverted index of example vectors in blocks, with each term's largest weight per block."""

    def __init__(self, vocabulary: np.ndarray, idf: np.ndarray, vectors: np.ndarray, examples: list[Example]):
        self.vocabulary, self.idf, self.examples = vocabulary, idf, examples
        self.rows = np.array([e.clean + e.toxic for e in examples])
        self.share = np.array([e.toxic for e in examples]) / self.rows
        self.postings = [(ids := np.flatnonzero(column), column[ids]) for column in vectors.T]
        blocks = -(-len(vectors) // _BLOCK)
        padded = np.zeros((blocks * _BLOCK, vectors.shape[1]))
        padded[: len(vectors)] = vectors
        self.largest = padded.reshape(blocks, _BLOCK, vectors.shape[1]).max(1).T
        self.bounds = [np.searchsorted(ids, np.arange(blocks + 1) * _BLOCK) for ids, _ in self.postings]

    def nearest(self, vector: np.ndarray, k: float) -> tuple[np.ndarray, np.ndarray]:
        """Examples and cosines, largest first: as many as hold ``k`` rows, and all that tie."""
        used = np.flatnonzero(vector)
        bound = vector[used] @ self.largest[used]
        ids, scores, least = np.zeros(0, np.int64), np.zeros(0), -1.0
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] < least - 1e-12:
                break
            own = np.zeros(_BLOCK)
            for t in used:
                (posted, weight), (i, j) = self.postings[t], self.bounds[t][b : b + 2]
                own[posted[i:j] - b * _BLOCK] += vector[t] * weight[i:j]
            hit = np.flatnonzero(own)
            ids, scores = np.concatenate([ids, hit + b * _BLOCK]), np.concatenate([scores, own[hit]])
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            full = np.searchsorted(np.cumsum(self.rows[ids]), k)
            if full < len(ids):
                least = scores[full]
                keep = scores >= least - 1e-12
                ids, scores = ids[keep], scores[keep]
        return ids, scores

    def vectors(self, p: Piece) -> np.ndarray:
        """Unit TF-IDF vectors of the texts of a piece; the last term is one that all texts hold."""
        found, owner = terms(p)
        counts = np.zeros((p.texts, len(self.idf)))
        if len(self.vocabulary):
            at = np.minimum(np.searchsorted(self.vocabulary, found), len(self.vocabulary) - 1)
            known = self.vocabulary[at] == found
            np.add.at(counts, (owner[known], at[known]), 1)
        counts[:, -1] = 1
        weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * self.idf
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)


def labelled_examples(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic", per_label: int = 1500, max_bytes: int = 16_000) -> ExampleIndex | None:
    """An index over up to ``per_label`` labelled texts of each label, picked by a hash of the id.

    Texts over ``max_bytes`` are not used as examples, which bounds what reaches the driver. Terms
    are those whose document frequencies differ between the labels far beyond chance (chi-squared
    of 30 or more). Examples count for as many rows as their label has for each one picked, so
    scores keep the labels' true shares. Rows without label or document are left out; None if no
    example remains.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_label in (0, 1) and _id is not null")
    totals = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    order = Window.partitionBy("_label").orderBy(F.xxhash64("_id"), "_id")
    picked = known.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label).drop("_n")
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    table = texts.where((F.octet_length("_text") <= max_bytes) | F.col("_text").isNull()).join(F.broadcast(picked), "_id").orderBy("_id", "_text").toArrow()
    if not table.num_rows:
        return None
    label_of, ids = table["_label"].to_numpy(), table["_id"].to_pylist()
    parts = list(pieces(pa.concat_arrays(table["_text"].chunks), LETTERS_DIGITS))
    per_doc = [np.unique(np.stack([t, (o + p.row).astype(np.uint64)]), axis=1) for p in parts for t, o in [terms(p)]]
    term, owner = np.concatenate(per_doc, axis=1)
    vocabulary, at, df = np.unique(term, return_inverse=True, return_counts=True)
    toxic = np.bincount(at, weights=label_of[owner.astype(np.int64)], minlength=len(vocabulary))
    n, n1 = len(ids), int(label_of.sum())
    expected = np.maximum(df * (n1 / n), 1e-9)
    chi = (toxic - expected) ** 2 / expected + (toxic - expected) ** 2 / np.maximum(df - expected, 1e-9)
    chosen = (chi >= 30) & (df >= 3) if 0 < n1 < n else np.zeros(len(df), bool)
    idf = np.append(np.log(1 + n / df[chosen]), _PLAIN)
    index = ExampleIndex(vocabulary[chosen], idf, np.zeros((0, len(idf))), [])
    vectors = np.concatenate([index.vectors(p) for p in parts])
    weight = {k: totals[k] / max(1, int((label_of == k).sum())) for k in totals}
    groups: dict[bytes, list] = {}
    for i, v in enumerate(vectors.round(12)):
        own = groups.setdefault(v.tobytes(), [i, 0.0, 0.0])
        own[1 + int(label_of[i])] += weight[int(label_of[i])]
    rows = list(groups.values())
    return ExampleIndex(vocabulary[chosen], idf, vectors[[r[0] for r in rows]], [Example(ids[i], a, b) for i, a, b in rows])


def score_toxicity(df: DataFrame, index: ExampleIndex | None, text: str = "text", neighbours: int = 10) -> DataFrame:
    """``df`` with a toxicity ``score`` from 0 to 1 and up to three nearest examples as ``evidence``.

    The score is the toxic share among the examples with the largest TF-IDF cosine, enough of
    them to stand for ``neighbours`` labelled rows, ties included; each counts by its rows and by
    how close it is. Null and empty texts are scored like texts without any telling term; without
    examples every score is 0. Existing columns of these names are replaced.
    """
    shared = share(df.sparkSession, index)

    def start():
        own, seen = shared(), {}

        def score(vector: np.ndarray):
            key = blake2b(vector.tobytes(), digest_size=16).digest()
            if key not in seen:
                ids, cosines = own.nearest(vector, neighbours)
                votes = own.rows[ids] * np.exp(-_NEAR * (1 - cosines))
                value = float(np.clip(votes @ own.share[ids] / votes.sum(), 0, 1)) if len(ids) else 0.0
                if len(seen) > 50_000:
                    seen.clear()
                seen[key] = value, [own.examples[i].doc_id for i in ids[:3]]
            return seen[key]

        def work(column):
            if own is None:
                return [0.0] * len(column), [[]] * len(column)
            found = [score(v) for p in pieces(column, LETTERS_DIGITS) for v in own.vectors(p)]
            return [s for s, _ in found], [e for _, e in found]

        return work

    return with_columns(df, [text], ADDED, start)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs.select("doc_id", "text"), labelled_examples(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")

"""Counts of short byte sequences, packed into integers with the latest byte lowest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docframe.llm.words import NON_BLANK, Piece, pieces


def histories(p: Piece, order: int) -> np.ndarray:
    """For each byte of a piece, itself and up to ``order - 1`` bytes before it in its text.

    Places before a text's start are zero.
    """
    code = p.data.astype(np.int64)
    place = np.arange(len(code)) - np.repeat(p.offsets[:-1], np.diff(p.offsets))
    for j in range(1, order):
        code[j:] |= np.where(place[j:] >= j, p.data[:-j].astype(np.int64) << (8 * j), 0)
    return code


def count_ngrams(df: DataFrame, text: str, order: int) -> DataFrame:
    """How often each sequence of ``order`` bytes (at most 7) occurs in all texts: ``gram``, ``n``."""

    def run(batches):
        for batch in batches:
            parts = [np.unique(histories(p, order), return_counts=True) for p in pieces(batch[0], NON_BLANK) if len(p.data)]
            if parts:
                gram, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n)], ["gram", "n"])

    return df.select(text).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))

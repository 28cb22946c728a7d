"""Language identification by compression: the language whose sample text helps most wins."""

from __future__ import annotations

import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.llm.batches import with_columns
from docframe.session import read_table

ADDED = "lang_pred string, score double, rejected boolean"
_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The lower-case words of a text, one blank between them: no digits, marks or layout."""
    # Number signs such as fractions count as word characters, but a text of these alone has no letter.
    return _OTHER.sub(" ", text.lower()).strip().encode("utf-8", "replace") if any(map(str.isalpha, text)) else b""


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = 128, slice_chars: int = 1500) -> dict[str, list[bytes]]:
    """Up to ``rows`` labelled texts per language, picked by a hash of the text.

    Each gives at most ``slice_chars`` characters from its middle, which bounds what reaches the
    driver. Repeated texts count once; rows without language or text are left out.
    """
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and length(trim(text)) > 0")
    middle = F.greatest(F.lit(1), ((F.length("text") - slice_chars) / 2).cast("int"))
    cut = known.select("lang", F.xxhash64("text").alias("pick"), F.substring("text", middle, F.lit(slice_chars)).alias("part"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    chosen = cut.select("lang", "pick").distinct().withColumn("n", first).where(F.col("n") <= rows)
    picked = cut.join(F.broadcast(chosen), ["lang", "pick"]).groupBy("lang", "n").agg(F.min("part").alias("part"))
    found: dict[str, dict[bytes, None]] = {}
    for r in picked.orderBy("lang", "n").collect():
        found.setdefault(r["lang"], {})[letters(r["part"])] = None
    return {k: list(v) for k, v in found.items()}


def identify_language(df: DataFrame, samples: dict[str, list[bytes]], text: str = "text", margin: float = 0.01, chunk: int = 2000, short: int = 400) -> DataFrame:
    """``df`` with the language of each whole text, a score and whether to reject the answer.

    Case, digits and marks are ignored. Each language's samples form a raw-content dictionary; a
    text is compressed with each in chunks of ``chunk`` bytes, so that the dictionary and not the
    text's own repeats decides, and the smallest total gives ``lang_pred``, ties going to the
    first name. Texts under ``short`` bytes, whose sizes differ little, are also compressed with
    eight smaller dictionaries of the same samples, and all sizes added. ``score`` is the winner's share of weights that fall off with relative size: 1
    when no other language comes close. ``rejected`` marks texts where the runner-up is larger by
    less than the share ``margin``. A text that is null or has no letter is ``und`` with score 0
    and rejected, and so is every text if there are no samples. Existing columns of these names
    are replaced.
    """
    names = sorted(samples)
    contents = [[b" ".join(samples[k][i::n]) for n in (1, 8) for i in range(n)] for k in names]

    def start():
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=18, hash_log=16, chain_log=16, search_log=4, write_content_size=0
        )

        def packer(content: bytes) -> zstandard.ZstdCompressor:
            known = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=params)
            return zstandard.ZstdCompressor(compression_params=params, dict_data=known)

        packers = [[packer(c) for c in own] for own in contents]

        def work(column):
            langs, scores, rejected = [], [], []
            for value in column:
                data = letters(value.as_py() or "")
                if not data or not names:
                    langs.append("und"), scores.append(0.0), rejected.append(True)
                    continue
                chunks = [data[i : i + chunk] for i in range(0, len(data), chunk)]
                sizes = np.array([sum(len(p.compress(c)) for p in own[: 9 if len(data) < short else 1] for c in chunks) for own in packers], float)
                best = int(sizes.argmin())
                gap = np.sort(sizes)[1] / sizes[best] - 1 if len(names) > 1 else 1.0
                weights = np.exp((sizes[best] - sizes) / sizes[best] * 40)
                langs.append(names[best]), scores.append(float(1 / weights.sum())), rejected.append(bool(gap < margin))
            return langs, scores, rejected

        return work

    return with_columns(df, [text], ADDED, start)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    samples = language_samples(docs.where(~held_out))
    out = identify_language(docs.select("doc_id", "text"), samples)
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")

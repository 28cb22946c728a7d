"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers take each whole text. Where a token of each ends at the same byte and the next token
of each starts with a blank, the text is cut: such verified anchors split documents into short
windows of token ids. Windows repeat, so what a window's tokens have in common is worked out once in
a batch for each pair of id tuples.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.batches import share, with_columns
from docframe.llm.byte_pairs import BytePairs, read_merges
from docframe.session import read_table, stored

_BLANK = "▁"


class ByteLevel:
    """A byte-level BPE from a tokenizer's JSON file; texts get a blank in front."""

    def __init__(self, path: str):
        tokens, merges = read_merges(path)
        self.pairs = BytePairs(tokens, merges=merges)
        self.tokens = [t or b"" for t in self.pairs.tokens.to_pylist()]

    def start(self) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
        """The function that gives the ids of all texts, one after another, and each text's number of ids."""

        def encode(texts: list[str]):
            ids = self.pairs.encode(pa.array([" " + t for t in texts], pa.string()))
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()

        return encode


class Pieces:
    """A SentencePiece model with byte fallback, which puts a blank in front of texts itself."""

    def __init__(self, path: str):
        self.file = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=self.file)
        self.tokens = [self._bytes(model, i) for i in range(model.get_piece_size())]

    @staticmethod
    def _bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(_BLANK, " ").encode()

    def start(self) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
        """The function that gives the ids of all texts, one after another, and each text's number of ids."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.file)

        def encode(texts: list[str]):
            lists = model.encode(texts, num_threads=1)
            counts = np.fromiter(map(len, lists), np.int64, len(lists))
            return np.fromiter(chain.from_iterable(lists), np.int32, counts.sum()), counts

        return encode


def joinable_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of ids, as a * 2^32 + b, whose tokens can end together: one ends with the other.

    Their number depends on the vocabularies alone and is at most the number of bytes in both.
    """
    by_bytes: tuple[dict[bytes, list[int]], ...] = ({}, {})
    for known, tokens in zip(by_bytes, (a, b)):
        for i, token in enumerate(tokens):
            if token:
                known.setdefault(token, []).append(i)
    found = {(i << 32) + j for i, token in enumerate(a) for k in range(len(token)) for j in by_bytes[1].get(token[k:], ())}
    found |= {(i << 32) + j for j, token in enumerate(b) for k in range(len(token)) for i in by_bytes[0].get(token[k:], ())}
    return np.array(sorted(found), np.int64)


class TokenAligner:
    """Two tokenizers and the pairs of their tokens that can be linked."""

    def __init__(self, a: ByteLevel, b: Pieces):
        self.sides = (a, b)
        self.pairs = joinable_pairs(a.tokens, b.tokens)

    def start(self):
        """The function that aligns a batch of texts, with the tokenizers loaded."""
        encoders = [s.start() for s in self.sides]
        spelled = [pa.array(s.tokens, pa.binary()) for s in self.sides]
        widths = [np.array([len(t) for t in s.tokens]) for s in self.sides]
        spaced = [np.array([t[:1] == b" " for t in s.tokens]) for s in self.sides]
        # Every id as text with what can follow it: another token of its group, the other side, the next group.
        written = pa.array([f"{i}{mark}" for i in range(max(map(len, widths))) for mark in ",|;"])

        def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
            """The places of several ranges, one range after another."""
            return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())

        def align_windows(ids: list[np.ndarray], closes: list[np.ndarray], cuts: list[np.ndarray], some: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            """For some windows the text of their groups, how many links each has, and the numbers of the linked pairs.

            ``closes`` tells which tokens end where one of the other side ends, ``cuts`` where windows end.
            """
            own, closing, group = [], [], []
            for i, close, cut in zip(ids, closes, cuts):
                at = spread(np.append(0, cut[:-1])[some], np.diff(cut, prepend=0)[some])
                own.append(i[at])
                closing.append(close[at])
                group.append(np.cumsum(closing[-1]) - closing[-1])
            groups = closing[0].sum()
            before = [np.append(0, np.cumsum(np.bincount(g, minlength=groups))) for g in group]
            order = np.empty(len(own[0]) + len(own[1]), np.int64)
            order[np.arange(len(own[0])) + before[1][group[0]]] = 3 * own[0] + closing[0]
            order[np.arange(len(own[1])) + before[0][group[1] + 1]] = 3 * own[1] + 2 * closing[1]
            text = written.take(pa.array(order))
            links = np.searchsorted(self.pairs, (own[0][closing[0]].astype(np.int64) << 32) + own[1][closing[1]]).astype(np.int32)
            counts = np.add.reduceat(closes[0], np.append(0, cuts[0][:-1]), dtype=np.int64)[some]
            ends = np.append(0, np.cumsum(counts))
            starts = np.frombuffer(text.buffers()[1], np.int32)[before[0][ends] + before[1][ends]]
            return pa.StringArray.from_buffers(len(some), pa.py_buffer(starts), text.buffers()[2]), counts, links

        def unchanged(texts: list[str], ids: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
            """Whether both tokenizers' bytes for a text are a blank and the text."""
            fine = np.array([t != "" for t in texts])
            for side in (0, 1):
                joined = spelled[side].take(pa.array(ids[side])).buffers()[2] or pa.py_buffer(b"")
                ends = np.concatenate([[0], np.cumsum(widths[side][ids[side]])])[np.concatenate([[0], np.cumsum(counts[side])])].tolist()
                fine &= [joined[x:y].to_pybytes() == b" " + t.encode() for x, y, t in zip(ends, ends[1:], texts)]
            return fine

        def align(texts: pa.Array):
            whole = [t or "" for t in texts.to_pylist()]
            ids, counts = map(list, zip(*(encode(whole) for encode in encoders)))
            fine = unchanged(whole, ids, counts)
            ids = [i[np.repeat(fine, n)] for i, n in zip(ids, counts)]
            counts = [np.where(fine, n, 0) for n in counts]
            # The texts now lie one after another, at the same bytes in both.
            ends = [np.cumsum(n[i]) for n, i in zip(widths, ids)]
            opens = [np.append(s[i[1:]], True)[: len(i)] for s, i in zip(spaced, ids)]
            reached = [np.zeros(len(ids[0]) and ends[0][-1] + 1, np.int8) for _ in ids]
            for mark, end, before in zip(reached, ends, opens):
                mark[end] = 1 + before
            closes = [mark[end] > 0 for end, mark in zip(ends, reversed(reached))]
            cuts = [np.flatnonzero(before & (mark[end] == 2)) + 1 for end, before, mark in zip(ends, opens, reversed(reached))]
            if not len(cuts[0]):
                return *counts, counts[0], [""] * len(whole), [[]] * len(whole)
            # Each window as the bytes of its id tuples, those of the second side negative; equal ones are aligned once.
            tuples, sizes = np.empty(sum(map(len, ids)), np.int32), [np.diff(cut, prepend=0) for cut in cuts]
            tuples[np.arange(len(ids[0])) + np.repeat(cuts[1] - sizes[1], sizes[0])] = ids[0]
            tuples[np.arange(len(ids[1])) + np.repeat(cuts[0], sizes[1])] = ~ids[1]
            ends = np.append(0, 4 * (cuts[0] + cuts[1])).astype(np.int32)
            window = pa.Array.from_buffers(pa.binary(), len(cuts[0]), [None, pa.py_buffer(ends), pa.py_buffer(tuples)]).dictionary_encode().indices.to_numpy()
            known = np.empty(window.max() + 1, np.int64)
            known[window[::-1]] = np.arange(len(window))[::-1]
            texts, linked, links = align_windows(ids, closes, cuts, known)

            bounds = np.append(0, np.searchsorted(cuts[0], np.cumsum(counts[0]), "right"))
            joined = texts.take(pa.array(window))
            starts = np.frombuffer(joined.buffers()[1], np.int32)[bounds]
            groups = pc.ascii_rtrim(pa.StringArray.from_buffers(len(whole), pa.py_buffer(starts), joined.buffers()[2]), ";")
            found = linked[window]
            last = np.append(0, np.cumsum(found))[bounds]
            links = links[spread((np.cumsum(linked) - linked)[window], found)]
            return *counts, np.diff(last), groups, pa.ListArray.from_arrays(pa.array(last, pa.int32()), pa.array(links))

        return align


def align_tokens(df: DataFrame, aligner: TokenAligner, text: str = "text") -> DataFrame:
    """``df`` with the aligned tokens of each whole text: ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    Texts are cut at every byte where tokens of both end. ``groups`` lists the token ids between the
    cuts as ``a1,a2|b1;a3|b2,b3``. ``links`` has one entry for each cut: the place, in the aligner's
    ``pairs``, of the two tokens that end there. Texts that are null or empty, or that a tokenizer
    changes (its tokens' bytes are not those of the text after a blank), have no tokens. Existing
    columns of these names are replaced.
    """
    model = share(df.sparkSession, aligner)
    return with_columns(df, [text], "n_a long, n_b long, n_groups long, groups string, links array<int>", lambda: model().start())


def count_links(aligned: DataFrame, aligner: TokenAligner) -> np.ndarray:
    """How many links of all rows hold each pair of the aligner.

    The counts are one number for each pair that the two vocabularies allow, however many rows there are.
    """
    counts = np.zeros(len(aligner.pairs), np.int64)
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toArrow()
    counts[counted["pair"].to_numpy()] = counted["count"].to_numpy()
    return counts


def rate_links(aligned: DataFrame, aligner: TokenAligner, counts: np.ndarray) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    ``count_sum`` adds up the counts of a row's links; ``n_best`` is how many of them are the most
    frequent, or as frequent, among all links of their second token.
    """
    second = aligner.pairs & 0xFFFFFFFF
    most = np.zeros(len(aligner.sides[1].tokens), np.int64)
    np.maximum.at(most, second, counts)
    table = share(aligned.sparkSession, (counts, counts == most[second]))

    def start():
        count, best = table()

        def rate(links: pa.Array):
            ends = np.concatenate([[0], np.cumsum(links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            used = links.flatten().to_numpy()
            return [np.concatenate([[0], np.cumsum(values[used], dtype=np.int64)])[ends] for values in (best, count)]

        return lambda links: [np.diff(x) for x in rate(links)]

    return with_columns(aligned, ["links"], "n_best long, count_sum long", start).drop("links")


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens under a byte-level and a SentencePiece vocabulary, aligned.

    Per document: tokens of both, groups, links, how many links are the usual ones of their second
    token, the sum of the links' counts over all documents, and a digest of the groups.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligner = TokenAligner(ByteLevel(os.path.join(folder, "byte_bpe_50k.json")), Pieces(os.path.join(folder, "piece_bpe_32k.model")))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(align_tokens(docs, aligner).select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), digest, "links"), "aligned")
    rated = rate_links(aligned, aligner, count_links(aligned, aligner))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""Byte-level BPE encoding and decoding with whole matrices of words at once.

Texts are cut into words by a split pattern. The distinct words of a batch go into numpy matrices,
one for each range of lengths, a word to a row. In each round every row merges its leftmost pair of
lowest rank, found in a hashed table of pairs, and the row closes up; so all rows of a matrix lose one
column a round, and a row without a pair left leaves the matrix.
"""

from __future__ import annotations

import base64
import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.batches import share, with_columns
from docframe.session import read_table

#: How texts are cut before bytes are merged: contractions, then words, numbers and marks with the blank before them, then blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longest words, in bytes, of each matrix; longer ones are merged one by one.
WIDTHS = (2, 4, 6, 8, 10, 12, 16, 24, 32, 64)

_NONE = np.int32(2**31 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def default_ranks() -> str:
    """The many-language rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank in each line."""
    lines = Path(path or default_ranks()).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


#: Bytes that byte-level vocabulary files don't write as their own Latin-1 character, but as those from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]


def printed_bytes(text: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary file stands for."""
    return bytes(ord(c) if ord(c) < 256 else _HIDDEN[ord(c) - 256] for c in text)


def read_merges(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]]]:
    """Tokens with their ids, and the merges in their order, from a byte-level tokenizer's JSON file."""
    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    made = {c for pair in merges for c in (*pair, "".join(pair))}
    tokens = {printed_bytes(t): i for t, i in model["vocab"].items() if len(t) == 1 or t in made}
    return tokens, [(printed_bytes(a), printed_bytes(b)) for a, b in merges]


class BytePairs:
    """A vocabulary of byte strings whose ranks are both their ids and the order of merges.

    Any two neighbours whose joined bytes are a token can merge, and a word that is a token is taken
    whole; with ``merges``, only the pairs listed there merge, and nothing else makes a token.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, merges: list[tuple[bytes, bytes]] | None = None):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the bytes {missing}")
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        listed: list[bytes | None] = [None] * self.size
        for token, rank in ranks.items():
            listed[rank] = token
        self.tokens = pa.array(listed, pa.binary())
        self.listed_only = merges is not None
        pairs = merges if self.listed_only else [(t[:i], t[i:]) for t in ranks for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        made = np.array([ranks[a + b] for a, b in pairs], np.int32)
        if self.listed_only and (np.diff(made) <= 0).any():
            raise ValueError("ids do not follow the order of the merges")
        self._store_pairs(np.array([ranks[a] * (self.size + 1) + ranks[b] for a, b in pairs], np.int64), made)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SPREAD) >> self.shift).astype(np.int64)

    def _store_pairs(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Put each pair into the first free slot from its own on; ``reach`` is the farthest any had to go."""
        bits = max(8, (8 * len(keys)).bit_length())
        self.shift, self.reach = np.uint64(64 - bits), 0
        self.keys = np.full((1 << bits) + 64, -1, np.int64)
        self.ranks = np.full(len(self.keys), _NONE, np.int32)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            at = slots[left] + self.reach
            taken, first = np.unique(at, return_index=True)
            first = first[self.keys[taken] < 0]
            self.keys[at[first]], self.ranks[at[first]] = keys[left[first]], ranks[left[first]]
            left, self.reach = np.delete(left, first), self.reach + 1

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; the largest integer where two tokens don't merge."""
        keys = a.astype(np.int64) * (self.size + 1) + b
        slots = self._slots(keys)
        out = np.where(self.keys[slots] == keys, self.ranks[slots], _NONE)
        for step in range(1, self.reach):
            out = np.where(self.keys[slots + step] == keys, self.ranks[slots + step], out)
        return out

    def merge_rows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every row to its end. Rows are padded with ``size``; returns them and their lengths."""
        done = np.full(ids.shape, self.size, np.int32)
        rows, ranks = np.arange(len(ids)), self.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            low = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            if (ended := low == _NONE).any():
                done[rows[ended], : ids.shape[1]] = ids[ended]
                keep = ~ended
                rows, ids, ranks, at, low = rows[keep], ids[keep], ranks[keep], at[keep], low[keep]
                if not len(rows):
                    break
            every, width = np.arange(len(rows)), ids.shape[1] - 1
            source = np.arange(width) + (np.arange(width) > at[:, None])
            ids = np.take_along_axis(ids, source, 1)
            ids[every, at] = low
            ranks = np.take_along_axis(ranks, source[:, : width - 1], 1)
            for left in (at - 1, at):
                some = (left >= 0) & (left < width - 1)
                ranks[every[some], left[some]] = self.rank(ids[every[some], left[some]], ids[every[some], left[some] + 1])
        return done, (done != self.size).sum(1)

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long word. A round takes all places of the lowest rank, from the left, up to one after which another pair may come first."""
        ranks = self.rank(ids[:-1], ids[1:])
        while len(ranks) and (low := ranks.min()) < _NONE:
            at = np.flatnonzero(ranks == low)
            runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
            merged = np.full(len(at), low, np.int32)
            before = np.where(np.diff(at, prepend=-2) == 2, low, ids[at - 1])
            after = ids[np.minimum(at + 2, len(ids) - 1)]
            early = (self.rank(before, merged) <= low) & (at > 0) | (self.rank(merged, after) <= low) & (at + 2 < len(ids))
            if early.any():
                at = at[: early.argmax() + 1]
            ids[at] = low
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, ranks, at = ids[keep], ranks[keep[1:]], at - np.arange(len(at))
            for left in (at - 1, at):
                left = left[(left >= 0) & (left < len(ids) - 1)]
                ranks[left] = self.rank(ids[left], ids[left + 1])
        return ids

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of distinct words, one after another, and each word's number of tokens."""
        words = words.cast(pa.binary())
        starts = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        sizes, counts = np.diff(starts), np.zeros(len(words), np.int64)
        whole = pc.fill_null(pc.index_in(words, value_set=self.tokens), -1).to_numpy(zero_copy_only=False)
        if self.listed_only:
            whole = np.where(sizes == 1, whole, -1)
        counts[whole >= 0] = 1
        parts = [(np.flatnonzero(whole >= 0), whole[whole >= 0].astype(np.int32))]
        least = 0
        for width in WIDTHS:
            some = np.flatnonzero((whole < 0) & (sizes > least) & (sizes <= width))
            least = width
            if len(some):
                place = np.arange(width)
                inside = place < sizes[some, None]
                ids = np.where(inside, self.letters[letters[np.where(inside, starts[some, None] + place, 0)]], self.size).astype(np.int32)
                merged, counts[some] = self.merge_rows(ids)
                parts.append((np.repeat(some, counts[some]), merged[merged != self.size]))
        for word in np.flatnonzero((whole < 0) & (sizes > least)):
            ids = self.merge_long(self.letters[letters[starts[word] : starts[word + 1]]])
            counts[word] = len(ids)
            parts.append((np.full(len(ids), word), ids))
        owner, ids = (np.concatenate(x) for x in zip(*parts))
        return ids[np.argsort(owner, kind="stable")], counts

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text; none for null."""
        cut = regex.compile(self.pattern).findall
        words = [cut(text) if text else () for text in texts.to_pylist()]
        number = np.fromiter(map(len, words), np.int64, len(words))
        spelled = pa.array(itertools.chain.from_iterable(words), pa.string(), size=int(number.sum())).dictionary_encode()
        ids, counts = self.encode_words(spelled.dictionary)
        used = spelled.indices.to_numpy()
        sizes, first = counts[used], (np.cumsum(counts) - counts)[used]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[np.concatenate([[0], np.cumsum(number)])], pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of token ids stands for; none for null."""
        ids = pc.fill_null(ids, pa.scalar([], ids.type)) if ids.null_count else ids
        spelled = self.tokens.take(ids.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
        at = np.frombuffer(spelled.buffers()[1], np.int32)[ends] if len(spelled) else np.zeros(len(ends), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(at, np.int32)), spelled.buffers()[2] or pa.py_buffer(b"")])


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT) -> DataFrame:
    """``df`` with ``token_ids``, the ids of each whole text, without special tokens.

    Ids are those of merging each word's bytes by rank. Null and empty texts have an empty list.
    An existing column ``token_ids`` is replaced. The vocabulary is broadcast.
    """
    model = share(df.sparkSession, BytePairs(ranks, pattern))

    def start():
        pairs = model()
        return lambda texts: [pairs.encode(texts)]

    return with_columns(df, [text], "token_ids array<int>", start)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded``, the bytes that the token ids stand for; they need not be whole characters.

    Null and empty lists give no bytes; an existing column ``decoded`` is replaced.
    """
    model = share(df.sparkSession, BytePairs(ranks))

    def start():
        pairs = model()
        return lambda lists: [pairs.decode(lists)]

    return with_columns(df, [ids], "decoded binary", start)


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of its ids and decoded bytes."""
    ranks = read_ranks()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    done = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return done.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )

"""SentencePiece segmentations drawn without replacement, and decoding.

All ways to cut a text into pieces form a lattice. Each way gets a Gumbel-perturbed log
probability, and those with the largest are a sample without replacement. They are found best first
(perturbed A* search; Kool, van Hoof and Welling, 2019): the largest value of a set of ways is known
before they are listed, so each next sample only opens the set that holds it. Pieces never cross
from a word into the blanks after it, so lattices are built once per distinct word of a batch.
"""

from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.batches import share, with_columns
from docframe.llm.words import mix, powers
from docframe.session import read_table

_BLANK = 0x2581
_CHUNK = 250_000
_FILTER_BITS = 20
_BASE = 0x9E3779B97F4A7C15
_DOWN = pow(_BASE, -1, 1 << 64)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Steps(NamedTuple):
    """Pieces of one way through each text, in text order; ``left`` is the share of other choices at that place."""

    doc: np.ndarray
    word: np.ndarray
    slot: np.ndarray
    place: np.ndarray
    size: np.ndarray
    logp: np.ndarray
    left: np.ndarray
    barred: np.ndarray


class PieceLattice:
    """The vocabulary of a model, and segmentations of texts drawn from it.

    A merge-based vocabulary has ranks instead of probabilities; a piece of rank r is taken as
    likely as 1 / (r + 10), to the power ``sharpness``. A piece without a rank counts as rank 0.
    """

    def __init__(self, model: bytes, sharpness: float = 2.0):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        texts = [sp.id_to_piece(i) for i in ids]
        self.longest = max(map(len, texts))
        self.byte_id = sp.piece_to_id("<0x00>")
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        sums, down = self._sums(letters)
        hashes = (sums[first[1:]] - sums[first[:-1]]) * down[first[:-1]]
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int32)[order]
        ranks = np.array([max(0.0, -sp.get_score(i)) if sp.get_score(i) > -1e8 else 0.0 for i in ids])
        self.weights = -sharpness * np.log(ranks + 10)[order]
        self.byte_weight = -sharpness * np.log(len(ids) + 10)
        #: Where hashes with the same first bits begin, and how many have the same at most.
        prefix = (self.hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
        alike = np.bincount(prefix, minlength=1 << _FILTER_BITS)
        self.near, self.alike = (np.cumsum(alike) - alike).astype(np.int32), int(alike.max())
        #: Which hashes pieces, and all beginnings of pieces, have.
        self.filter = np.zeros((2, 1 << _FILTER_BITS), bool)
        self.filter[0, hashes >> np.uint64(64 - _FILTER_BITS)] = True
        for k in range(1, self.longest + 1):
            begin = first[:-1][np.diff(first) >= k]
            self.filter[1, (sums[begin + k] - sums[begin]) * down[begin] >> np.uint64(64 - _FILTER_BITS)] = True

    @staticmethod
    def _sums(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Running sums from which the hash of any stretch of letters follows."""
        up, down = (powers(np.uint64(b), len(letters)) for b in (_BASE, _DOWN))
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(mix(letters + np.uint64(1)) * up[:-1], out=sums[1:])
        return sums, down

    def load(self, texts: list[str | None], seeds: np.ndarray) -> None:
        """Build the lattices of the distinct words of some texts."""
        shown = ["▁" + t.replace(" ", "▁") if t else "" for t in texts]
        self.letters = letters = np.frombuffer("".join(shown).encode("utf-32-le"), np.uint32)
        self.seeds, self.docs = seeds, len(texts)
        self.doc_start = np.concatenate([[0], np.cumsum([len(t) for t in shown])])
        blank = letters == _BLANK
        begins = np.zeros(len(letters) + 1, bool)
        begins[:-1] = blank & ~np.concatenate([[False], blank[:-1]])
        begins[self.doc_start] = True
        cut = np.flatnonzero(begins)
        begin, end = cut[:-1], cut[1:]
        sums, down = self._sums(letters)
        _, example, self.kind = np.unique(mix((sums[end] - sums[begin]) * down[begin]) + (end - begin).astype(np.uint64), return_index=True, return_inverse=True)
        self.begin, self.word_doc = begin, np.searchsorted(self.doc_start, begin, "right") - 1

        # Places with equally many letters to the end of their word lie side by side, those of long words
        # first: the places k letters on are then a slice as well, and no step has to look them up.
        size = (end - begin)[example]
        order = np.argsort(-size, kind="stable")
        rank = np.empty(len(size), np.int64)
        rank[order] = np.arange(len(size))
        deepest = int(size.max(initial=0))
        reach = len(size) - np.cumsum(np.bincount(size, minlength=deepest + 1)) + np.bincount(size, minlength=deepest + 1)
        self.row = np.concatenate([[0], np.cumsum(reach)])
        n = int(self.row[-1])
        self.rest = np.repeat(np.arange(deepest + 1), reach)
        self.start = self.row[size] + rank
        self.size = size
        last = end[example][order]
        source = np.minimum(last[np.arange(n) - self.row[self.rest]] - self.rest, max(len(letters) - 1, 0))
        edges, open_ = [], np.arange(reach[0] if n else 0, n)
        for k in range(1, self.longest + 1):
            open_ = open_[np.searchsorted(open_, self.row[min(k, deepest + 1)]) :]
            at = source[open_]
            h = (sums[at + k] - sums[at]) * down[at]
            short = (h >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
            maybe, more = self.filter[0, short], self.filter[1, short]
            at, h, place = open_[maybe], h[maybe], self.near[short[maybe]]
            open_ = open_[more]
            for _ in range(self.alike - 1):
                place = place + (self.hashes[np.minimum(place, len(self.hashes) - 1)] < h)
            place = np.minimum(place, len(self.hashes) - 1)
            known = self.hashes[place] == h
            edges.append((at[known], place[known]))
        width = max([k for k, (at, _) in enumerate(edges, 1) if len(at)], default=1)
        self.piece = np.full((n, width), -1, np.int32)
        weight = np.full((width, n), -np.inf, np.float32)
        for k, (at, place) in enumerate(edges[:width]):
            self.piece[at, k], weight[k, at] = self.ids[place], self.weights[place]
        spelled = np.flatnonzero((self.rest > 0) & (self.piece[:, 0] < 0))
        weight[0, spelled] = self.byte_weight * _utf8_size(letters[source[spelled]])

        total, share_ = np.zeros(n, np.float32), np.ones((width, n), np.float32)
        for d in range(1, deepest + 1):
            a, b, k = self.row[d], self.row[d + 1], min(d, width)
            ways, upto = weight[:k, a:b], share_[:k, a:b]
            for j in range(k):
                before = self.row[d - j - 1]
                ways[j] += total[before : before + b - a]
            top = ways.max(0)
            np.exp(ways - top, out=upto)
            for j in range(1, k):
                upto[j] += upto[j - 1]
            whole = upto[-1].copy()
            upto /= whole
            total[a:b] = top + np.log(whole)
            ways -= total[a:b]
        self.logp, self.sums = np.ascontiguousarray(weight.T), np.ascontiguousarray(share_.T)

    def _on(self, slot: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The places so many letters further on in the same words."""
        rest = self.rest[slot]
        return slot - self.row[rest] + self.row[rest - letters]

    def _uniform(self, doc: np.ndarray, place: np.ndarray, draw: int) -> np.ndarray:
        """A number in (0, 1) that depends on the text's seed, the place and the draw alone."""
        x = mix(self.seeds[doc] + mix(place.astype(np.uint64) * np.uint64(64) + np.uint64(draw)))
        return ((x >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52

    def _walk(self, word: np.ndarray, slot: np.ndarray, barred: np.ndarray, draw: int) -> Steps:
        """Draw pieces from each place to the end of its word; ``barred`` choices are out at the first."""
        found = []
        while len(word):
            doc = self.word_doc[word]
            place = self.begin[word] + self.size[self.kind[word]] - self.rest[slot] - self.doc_start[doc]
            u = np.minimum(self._uniform(doc, place, draw), 1 - 1e-7).astype(np.float32)
            upto, size = self.sums[slot], np.zeros(len(slot), np.int64)
            for k in range(upto.shape[1] - 1):
                size += upto[:, k] < u
            left = -np.expm1(self.logp[slot, size].astype(np.float64))
            if len(some := np.flatnonzero(barred)):
                p = np.exp(self.logp[slot[some]].astype(np.float64))
                p[(barred[some, None] >> np.arange(p.shape[1])) & 1 == 1] = 0
                sums = np.cumsum(p, 1)
                size[some] = (sums < (u[some] * sums[:, -1])[:, None]).sum(1)
                left[some] = sums[:, -1] - p[np.arange(len(some)), size[some]]
            left[left < 1e-6] = 0
            barred = barred | (1 << size)
            found.append(Steps(doc, word, slot, place, size + 1, self.logp[slot, size], left, barred))
            slot = self._on(slot, size + 1)
            on = self.rest[slot] > 0
            word, slot, barred = word[on], slot[on], np.zeros(int(on.sum()), np.int64)
        return _joined(found)

    def samples(self, count: int) -> tuple[list[Steps], np.ndarray, np.ndarray]:
        """Up to ``count`` ways for each text, their log probabilities (-inf if there is none) and inclusion scores."""
        words = np.flatnonzero(np.diff(np.append(self.begin, len(self.letters))) > 0)
        bound = -np.log(-np.log(self._uniform(np.arange(self.docs), np.zeros(self.docs), 0)))
        way = self._walk(words, self.start[self.kind[words]], np.zeros(len(words), np.int64), 1)
        ways, logp, fresh = [way], [np.bincount(way.doc, way.logp, self.docs)], way
        #: The most promising unopened sets of each text: largest value, way, and step of that way.
        front = np.full((self.docs, count, 3), -np.inf)
        for j in range(count):
            before = np.concatenate([[0], np.cumsum(ways[j].logp)])[:-1]
            head = np.searchsorted(ways[j].doc, np.arange(self.docs))
            before = before - np.append(before, 0)[head][ways[j].doc]
            step = np.flatnonzero((ways[j].place >= fresh) & (ways[j].left > 0)) if j else np.flatnonzero(way.left > 0)
            doc = ways[j].doc[step]
            mass = before[step] + np.log(ways[j].left[step])
            noise = np.log(-np.log(self._uniform(doc, ways[j].place[step], 2 * j + 2)))
            value = -np.logaddexp(-bound[doc], noise - mass)
            order = np.lexsort((-value, doc))
            rank = np.arange(len(order)) - np.searchsorted(doc[order], doc[order])
            order, rank = order[rank < count], rank[rank < count]
            new = np.full((self.docs, count, 3), -np.inf)
            new[doc[order], rank] = np.stack([value[order], np.full(len(order), j), step[order]], 1)
            both = np.concatenate([front, new], 1)
            front = np.take_along_axis(both, np.argsort(-both[:, :, 0], axis=1, kind="stable")[:, :count, None], 1)
            if j == count - 1:
                break
            bound, source, at = front[:, 0].T
            front = np.concatenate([front[:, 1:], np.full((self.docs, 1, 3), -np.inf)], 1)
            kept, first, words, slots, barred = [], np.full(self.docs, np.inf), [], [], []
            for k in range(j + 1):
                mine = np.flatnonzero((source == k) & np.isfinite(bound))
                opened = at[mine].astype(np.int64)
                first[mine] = ways[k].place[opened]
                here = np.flatnonzero((source[ways[k].doc] == k) & (ways[k].place < first[ways[k].doc]) & np.isfinite(bound[ways[k].doc]))
                kept.append(Steps(*(x[here] for x in ways[k])))
                words.append(ways[k].word[opened]), slots.append(ways[k].slot[opened]), barred.append(ways[k].barred[opened])
            later = np.flatnonzero((self.begin - self.doc_start[self.word_doc] > first[self.word_doc]) & (np.diff(np.append(self.begin, len(self.letters))) > 0))
            words, slots = np.concatenate([*words, later]), np.concatenate([*slots, self.start[self.kind[later]]])
            drawn = self._walk(words, slots, np.concatenate([*barred, np.zeros(len(later), np.int64)]), 2 * j + 3)
            ways.append(_joined([*kept, drawn]))
            logp.append(np.where(np.isfinite(bound), np.bincount(ways[-1].doc, ways[-1].logp, self.docs), -np.inf))
            fresh = first[ways[-1].doc]
        logp = np.stack(logp, 1)
        with np.errstate(over="ignore"):
            inclusion = -np.expm1(-np.exp(np.clip(logp - front[:, :1, 0], -745, 700)))
        return ways, logp, inclusion

    def piece_ids(self, way: Steps) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a way's pieces and how many each text has; letters outside the vocabulary give bytes."""
        ids = self.piece[way.slot, way.size - 1]
        spelled = np.flatnonzero(ids < 0)
        letters = self.letters[way.place[spelled] + self.doc_start[way.doc[spelled]]]
        n = np.ones(len(ids), np.int64)
        n[spelled] = _utf8_size(letters)
        out = np.repeat(ids, n)
        data = np.frombuffer(letters.tobytes().decode("utf-32-le").encode(), np.uint8)
        out[out < 0] = data.astype(np.int32) + self.byte_id
        return out, np.bincount(way.doc, n, self.docs).astype(np.int64)


def _utf8_size(letters: np.ndarray) -> np.ndarray:
    return 1 + (letters > 0x7F).astype(np.int64) + (letters > 0x7FF) + (letters > 0xFFFF)


def _joined(parts: list[Steps]) -> Steps:
    """Steps in the order of their texts."""
    if not parts:
        return Steps(*(np.zeros(0, np.int64) for _ in range(5)), np.zeros(0), np.zeros(0), np.zeros(0, np.int64))
    joined = Steps(*(np.concatenate(x) for x in zip(*parts)))
    order = np.argsort((joined.doc << 40) | joined.place, kind="stable")
    return Steps(*(x[order] for x in joined))


def sample_segmentations(df: DataFrame, key: str, text: str = "text", count: int = 2, seed: int = 0, model: str | None = None, sharpness: float = 2.0, verify: bool = False) -> DataFrame:
    """``df`` with up to ``count`` distinct segmentations of each whole text, drawn at random.

    Adds ``piece_ids`` (one list of ids per sample), ``log_probs`` and ``inclusions`` (the chance
    that a sample this likely is among those drawn, given the best one left out; for unbiased
    estimates, weigh by probability over inclusion). Draws depend on ``seed``, ``key`` and the text
    alone, so a repeated task draws the same. Texts with fewer ways have fewer samples; null and
    empty texts have one without pieces. The sign "▁" in a text counts as a blank.
    With ``verify`` each segmentation is decoded at once, and ``restored`` lists whether it gives back the
    whole text. Existing columns of these names are replaced.
    """
    data = Path(model or default_model()).read_bytes()
    shared = share(df.sparkSession, data)
    seeded = df.withColumn("_seed", F.xxhash64(F.lit(seed), F.col(f"`{key}`")))

    def start():
        lattice = PieceLattice(shared(), sharpness)
        decoder = PieceTexts(shared()) if verify else None

        def chunk(texts: list[str | None], seeds: np.ndarray):
            lattice.load(texts, seeds)
            ways, logp, inclusion = lattice.samples(count)
            real = np.isfinite(logp)
            found = [lattice.piece_ids(w) for w in ways]
            sizes = np.stack([n for _, n in found], 1)
            starts = np.stack([np.cumsum(n) - n for _, n in found], 1) + np.cumsum([0, *(len(i) for i, _ in found[:-1])])
            size, start_ = sizes[real], starts[real]
            ends = np.concatenate([[0], np.cumsum(size)])
            take = np.arange(ends[-1]) + np.repeat(start_ - ends[:-1], size)
            outer = pa.array(np.concatenate([[0], np.cumsum(real.sum(1))]), pa.int32())
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([i for i, _ in found])[take], pa.int32()))
            made = [ids, pa.array(logp[real]), pa.array(inclusion[real])]
            if decoder:
                whole = pa.array([(t or "").replace("▁", " ") for t in texts], pa.string())
                made.append(pc.equal(decoder.texts(ids), whole.take(pa.array(np.nonzero(real)[0]))))
            return [pa.ListArray.from_arrays(outer, x) for x in made]

        def work(column, seeds):
            texts, seeds, made, begin, room = column.to_pylist(), seeds.to_numpy().view(np.uint64), [], 0, 0
            for i, t in enumerate(texts):
                room += len(t or "")
                if room >= _CHUNK or i == len(texts) - 1:
                    made.append(chunk(texts[begin : i + 1], seeds[begin : i + 1]))
                    begin, room = i + 1, 0
            return [pa.concat_arrays(x) for x in zip(*made)]

        return work

    added = "piece_ids array<array<int>>, log_probs array<double>, inclusions array<double>" + ", restored array<boolean>" * verify
    return with_columns(seeded, [text, "_seed"], added, start).drop("_seed")


class PieceTexts:
    """Decodes whole columns of id lists: the bytes of all pieces lie in one array and are copied by place."""

    def __init__(self, model: bytes):
        self.sp = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        shown = [self._bytes(sp, i) for i in range(sp.get_piece_size())] + [b""]
        self.size = np.array([len(x) for x in shown])
        self.at = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(shown), np.uint8)
        self.blank = np.array([x[:1] == b" " for x in shown])

    @staticmethod
    def _bytes(sp: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
        if sp.is_byte(i):
            return bytes([int(sp.id_to_piece(i)[3:5], 16)])
        return b"" if sp.is_control(i) else sp.decode([i]).encode() if sp.is_unknown(i) else sp.id_to_piece(i).replace("▁", " ").encode()

    def texts(self, column: pa.ListArray) -> pa.Array:
        n = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ids = pc.fill_null(column.flatten(), -1).to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.cumsum(n)])
        size, at = self.size[ids], self.at[ids]
        head = first[:-1][n > 0]
        head = head[self.blank[ids[head]]]
        size[head] -= 1
        at[head] += 1
        ends = np.concatenate([[0], np.cumsum(size)])
        data = self.data[np.repeat(at - ends[:-1], size) + np.arange(ends[-1])]
        made = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends[first]), pa.py_buffer(data)])
        try:
            made = made.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no text: the model's own decoder replaces them
            made = pa.array([self.sp.decode([i for i in x or [] if i is not None]) for x in column.to_pylist()], pa.string())
        return pc.if_else(column.is_valid(), made, None)


def decode_pieces(df: DataFrame, ids: str, text: str = "decoded", model: str | None = None) -> DataFrame:
    """``df`` with the text that each list of piece ids stands for; null for null, and null ids stand for nothing."""
    shared = share(df.sparkSession, Path(model or default_model()).read_bytes())

    def start():
        decoder = PieceTexts(shared())
        return lambda column: (decoder.texts(column),)

    return with_columns(df, [ids], f"`{text}` string", start)


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document: their lengths, checksums, log probabilities and inclusion scores.

    ``restored`` says whether each of them, decoded, gives back the whole text.
    """
    drawn = sample_segmentations(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", verify=True)
    return drawn.select(
        "doc_id",
        F.transform("piece_ids", F.size).alias("n_pieces"),
        F.transform("piece_ids", lambda x: F.xxhash64(x)).alias("checksums"),
        "log_probs",
        "inclusions",
        F.forall("restored", lambda x: x).alias("restored"),
    )

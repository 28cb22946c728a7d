"""Find and remove passages of test items in training texts.

A generalised suffix automaton over the words of all items reads each text once and knows, after
every word, the longest passage ending there that some item contains.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.batches import share, with_columns
from docframe.llm.words import LETTERS_DIGITS, mix, pieces
from docframe.session import read_table

_FILTER_BITS = 20


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that hold each window.

    A window is ``window`` consecutive words of an item, or all words of a shorter item.
    """

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self._mark(items)
        self.shortest = min([window, *(len(w) for _, w in items)])
        pairs = [p for _, w in items for p in (zip(w, w[1:]) if self.shortest > 1 else ((x, 0) for x in w))]
        a = np.array(pairs, np.uint64).reshape(-1, 2)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._slots(a[:, 0], a[:, 1])] = True

    def _slots(self, first: np.ndarray, second) -> np.ndarray:
        return (mix(first * np.uint64(3) + second) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def _extend(self, last: int, word: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        known = nxt[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is not None:
            return self._clone(last, word, known)
        new = len(nxt)
        nxt.append({}), link.append(0), length.append(length[last] + 1)
        while last != -1 and word not in nxt[last]:
            nxt[last][word] = new
            last = link[last]
        if last != -1:
            q = nxt[last][word]
            link[new] = q if length[q] == length[last] + 1 else self._clone(last, word, q)
        return new

    def _clone(self, state: int, word: int, old: int) -> int:
        """A copy of ``old`` for the shorter passages that reach it through ``state``."""
        new = len(self.next)
        self.next.append(dict(self.next[old]))
        self.link.append(self.link[old]), self.length.append(self.length[state] + 1)
        self.link[old] = new
        while state != -1 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _holder(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _mark(self, items: list[tuple[str, list[int]]]) -> None:
        self.items: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            size, state = min(self.window, len(words)), 0
            for i, w in enumerate(words):
                state = self.next[state][w]
                if i + 1 >= size:
                    self.items.setdefault(self._holder(state, size), {}).setdefault(size, set()).add(name)
        #: For each state, itself and its shorter suffixes that end a window.
        self.ends: list[tuple[int, ...]] = [()] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[s] = ((s,) if s in self.items else ()) + self.ends[self.link[s]]

    def runs(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Begin and end of word runs that may hold a window: all their word pairs are in items."""
        if self.shortest == 1:
            fits = self.filter[self._slots(words, np.uint64(0))]
        else:
            fits = np.zeros(len(words), bool)
            fits[:-1] = self.filter[self._slots(words[:-1], words[1:])]
            ends = first[1:] - 1
            fits[ends[ends >= first[:-1]]] = False
        edge = np.zeros(len(words) + 1, bool)
        edge[first] = True
        before = np.concatenate([[False], fits])
        after = np.concatenate([fits, [False]])
        begin, end = np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after))
        end = end + (self.shortest > 1)
        keep = end - begin >= self.shortest
        return np.stack([begin[keep], end[keep]], 1)

    def find(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside windows, in order and disjoint, and the items they come from."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = length = 0
        for i, w in enumerate(words):
            while state and w not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if w not in self.next[state]:
                continue
            state, length = self.next[state][w], length + 1
            longest = 0
            for s in self.ends[state]:
                for size, names in self.items[s].items():
                    if size <= length:
                        longest = max(longest, size)
                        found |= names
            if longest:
                begin = i + 1 - longest
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, i + 1))
        return spans, found


def item_words(texts: list[str | None]) -> list[list[int]]:
    """The hashed words of each text."""
    import pyarrow as pa

    out: list[list[int]] = []
    for p in pieces(pa.array(texts, pa.string()), LETTERS_DIGITS):
        out += [p.hash[a:b].tolist() for a, b in zip(p.first[:-1], p.first[1:])]
    return out


def mark_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, block_bytes: int = 1 << 20) -> DataFrame:
    """``docs`` with what they share with test items.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case. A window
    is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``n_hit`` (words inside an occurrence of any window), ``spans`` (begin and end
    of the hit passages as byte positions in the UTF-8 text, one after the other) and ``items``
    (sorted ids, as text, of the items with an occurring window). Null and empty texts have no
    words; null and empty items match nothing; items may repeat. Existing columns of these names
    are replaced. Items are taken in blocks of about ``block_bytes`` of text, one pass each, so
    an automaton's size is bounded however many items there are.
    """
    known = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("id is not null and text is not null").distinct()
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    out = docs
    for b in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).collect()
        automaton = ItemAutomaton(zip([r["id"] for r in rows], item_words([r["text"] for r in rows])), window)
        out = _pass(out, share(docs.sparkSession, automaton), text, first=b == 0)
    return out


def _pass(docs: DataFrame, shared, text: str, first: bool) -> DataFrame:
    inputs = [text] if first else [text, "spans", "items"]

    def start():
        automaton = shared()

        def work(column, *earlier):
            n_words, n_hit, spans, items = [], [], [], []
            old = [x.to_pylist() for x in earlier]
            for p in pieces(column, LETTERS_DIGITS):
                runs = automaton.runs(p.hash, p.first)
                owner = np.searchsorted(p.first, runs[:, 0], "right") - 1
                hits: dict[int, list] = {}
                for i, (a, b) in zip(owner.tolist(), runs.tolist()):
                    found, names = automaton.find(p.hash[a:b].tolist())
                    if found:
                        hits.setdefault(i, []).append(([(a + x, a + y) for x, y in found], names))
                for i in range(p.texts):
                    lo, hi = int(p.first[i]), int(p.first[i + 1])
                    inside = [s for s, _ in hits.get(i, ())]
                    names = set().union(*(n for _, n in hits.get(i, ())))
                    own = [s for group in inside for s in group]
                    if old:
                        kept = np.array(old[0][p.row + i], np.int64).reshape(-1, 2) + int(p.offsets[i])
                        own += [(int(np.searchsorted(p.begin, x)), int(np.searchsorted(p.end, y, "right"))) for x, y in kept]
                        names |= set(old[1][p.row + i])
                    own = _joined(own)
                    n_words.append(hi - lo)
                    n_hit.append(sum(b - a for a, b in own))
                    spans.append([int(x - p.offsets[i]) for a, b in own for x in (p.begin[a], p.end[b - 1])])
                    items.append(sorted(names))
            return n_words, n_hit, spans, items

        return work

    return with_columns(docs, inputs, "n_words long, n_hit long, spans array<long>, items array<string>", start)


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_contamination(docs: DataFrame, items: DataFrame, text: str = "text", max_share: float = 0.5, **options) -> DataFrame:
    """``docs`` without the passages of test items, in the same columns.

    Hit passages are cut out of the text, a blank taking their place; texts with more than
    ``max_share`` of their words hit go altogether. Other texts, null ones too, stay as they are.
    """
    packed = docs.select(F.struct("*").alias("_row"), F.col(f"`{text}`").alias("_text"))
    marked = mark_contamination(packed, items, "_text", **options)

    edges = F.concat(F.array(F.lit(0).cast("long")), "spans", F.array(F.octet_length("_text").cast("long")))
    part = "substring(cast(_text as binary), cast(_edges[2 * i] + 1 as int), cast(_edges[2 * i + 1] - _edges[2 * i] as int))"
    rest = F.expr(f"array_join(transform(sequence(0, int(size(spans) / 2)), i -> cast({part} as string)), ' ')")
    kept = marked.where(F.col("n_hit") <= max_share * F.col("n_words")).withColumn("_edges", edges)
    cleaned = F.when(F.size("spans") > 0, rest).otherwise(F.col("_text"))
    return kept.select([cleaned.alias(c) if c.lower() == text.lower() else F.col(f"_row.`{c}`") for c in docs.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark items in windows of ten words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )

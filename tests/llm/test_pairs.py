"""Near duplicates, contamination and neighbours against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from docframe.llm.decontamination import mark_contamination, remove_contamination
from docframe.llm.near_duplicates import drop_near_duplicates, near_duplicates
from docframe.llm.neighbours import nearest_neighbours
from tests.llm.texts import ODD, words


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def edited(text: str, changes: int, seed: int) -> str:
    rng, parts = random.Random(seed), text.split(" ")
    for _ in range(changes):
        parts[rng.randrange(len(parts))] = f"edit{rng.randrange(10**6)}"
    return " ".join(parts)


def copies() -> list[tuple[int | None, str | None]]:
    """Groups of texts with growing edits, some sharing most words and some nearly similar enough."""
    rows = [(100 * g + k, edited(words(60 + 300 * (g % 3), g), k % 6, k)) for g in range(8) for k in range(12)]
    return rows + [(1000 + g, words(60, g).upper()) for g in range(3)] + ODD


def test_near_duplicates_match_all_pairs(spark):
    rows = copies()
    got = {(r["doc_id"], r["n_shingles"]): (r["component_id"], r["kept"]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: shingles(t) for i, t in rows if i is not None}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    want = {(i, len(s)): (root[i], root[i] == i) for i, s in sets.items()}
    assert {k: v for k, v in got.items() if k[0] is not None} == want
    assert len({r for r, _ in want.values()}) < len(want) - 20
    assert got[None, 1] == (None, True)


def test_dropping_copies_keeps_columns_and_rows_without_words(spark):
    df = spark.createDataFrame(copies(), "doc_id long, text string").withColumn("n", F.lit("clash")).withColumn("keys", F.lit(1))
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert {901, 902, 903, None} <= set(ids) and 1000 not in ids


def contaminated(text: str | None, items: list[tuple[str, str | None]], window: int) -> tuple[int, int, set[str]]:
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = split(text), set(), set()
    for name, item in items:
        parts = split(item)
        size = min(window, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(name)
    return len(own), len(hit), found


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_contamination_matches_brute_force(spark, block_bytes):
    items = [("a", words(40, 1)), ("b", words(12, 2)), ("short", "Only three words"), ("b2", words(12, 2)), ("none", None), ("empty", "--")]
    texts = [words(30, 9) + ", " + " ".join(words(40, 1).split()[5:25]).upper() + "! " + words(5, 8), "it has only three, words", words(12, 2), words(9, 1), words(50, 7)]
    rows = list(enumerate(texts)) + ODD
    marked = mark_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes)
    got = sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], sorted(r["items"])) for r in marked.collect())
    assert got == sorted((str(i), n, hit, sorted(found)) for i, t in rows for n, hit, found in [contaminated(t, items, 10)])
    assert sum(hit > 0 for _, _, hit, _ in got) == 3


def test_removing_contamination_cuts_the_passage(spark):
    passage = words(12, 2)
    docs = spark.createDataFrame([(1, f"Before it. {passage} After it, {words(20, 3)}", "x"), (2, passage, "y"), (3, None, "z")], "doc_id long, text string, spans string")
    out = {r["doc_id"]: r["text"] for r in remove_contamination(docs, spark.createDataFrame([("b", passage)], "item_id string, text string")).collect()}
    assert set(out) == {1, 3} and passage not in out[1] and out[1].startswith("Before it.") and out[1].endswith(words(20, 3))


def test_neighbours_find_most_of_the_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(60, 16)), 20, 0) + 0.4 * rng.normal(size=(1200, 16))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (5003, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), block_rows=300, least=100).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q in range(0, 1200, 50):
        cosine = unit @ unit[q]
        best = [i for i in np.lexsort((np.arange(1200), -cosine.round(12))) if i != q][:5]
        right += len(set(best) & {i for i, _ in got[q]})
        assert all(abs(s - cosine[i]) < 1e-12 for i, s in got[q]) and len(got[q]) == 5
    assert right >= 0.9 * 5 * 24
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0

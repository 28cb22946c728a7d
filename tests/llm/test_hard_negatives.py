"""Hard negatives against scores of all pairs, and the blocks that anchors read."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from docframe.llm.hard_negatives import best_in_windows, blocks_to_read, dealt, hard_negatives, hilbert_places, in_curve_order, pack

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, anchors, positives=5, negatives=10):
    fine = {(i, lab, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, v, lab in rows if lab is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, lab, v in fine:
        if not anchors(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in fine if i != a and len(w) == len(v))
        for score, p, _ in [s for s in scored if s[2] == lab][:positives]:
            inside = [(s, i) for s, i, other in scored if other != lab and 30 * -score <= 100 * -s <= 90 * -score]
            out |= {(a, p, r, i, -score, -s) for r, (s, i) in enumerate(inside[:negatives], 1)}
    return out


def made(n: int, seed: int, dims: int = 8, labels: int = 4):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((labels, dims))
    return [(i, (centres[i % labels] * 0.3 + rng.standard_normal(dims)).astype(np.float32).tolist(), int(i % labels)) for i in range(n)]


def test_matches_scores_of_all_pairs(spark):
    rows = made(400, 1)
    rows += [(1000 + i, rows[7][1], 3) for i in range(60)] + [(2000 + i, rows[8][1], i % 3) for i in range(40)]
    odd = [(3000, None, 1), (3010, rows[0][1], None), (3020, [1.0, None] * 4, 1), (3030, [float("nan")] * 8, 1), (3040, [float("inf")] * 8, 2), (3050, [0.0] * 8, 1), (3060, [], 1), (3070, [1.0, 2.0], 1), rows[0], rows[0]]
    df = spark.createDataFrame(rows + odd, SCHEMA).withColumn("id", F.lit("clash")).withColumn("v", F.lit("clash"))
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0, block_rows=64).collect()]
    want = brute(rows + odd, lambda i: i % 10 == 0)
    assert len(want) > 1000 and len(got) == len(set(got)) and set(got) == want


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame(made(20, 2), SCHEMA), F.lit(False)).count() == 0


def test_the_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        places = [p.tobytes() for p in hilbert_places(cells, bits)]
        steps = np.abs(np.diff(cells[sorted(range(len(cells)), key=places.__getitem__)], axis=0)).sum(1)
        assert len(set(places)) == len(cells) and (steps == 1).all()


def test_clustered_vectors_need_few_blocks(spark):
    rng = np.random.default_rng(5)
    centres = 20 * rng.standard_normal((16, 8))
    rows = [(i, i % 2, (centres[i % 16] + rng.standard_normal(8)).round().tolist()) for i in range(1600)]
    df = spark.createDataFrame(rows, "id long, label long, v array<double>")
    blocks = pack(in_curve_order(df, 50), 50).withColumn("block", F.monotonically_increasing_id()).cache()
    asked = df.where("id < 16").withColumn("lows", F.array(F.lit(2000.0))).withColumn("highs", F.array(F.lit(1e9)))
    sets = pack(asked.repartition(16, "id"), 1).withColumn("anchor_set", F.monotonically_increasing_id()).cache()
    assert blocks_to_read(sets, blocks, True).count() < 0.35 * 16 * blocks.count()
    found = best_in_windows(asked, blocks, 5, True)
    v, label = np.array([r[2] for r in rows]), np.arange(1600) % 2
    for anchor in range(16):
        scores = v @ v[anchor]
        want = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != anchor and label[i] == label[anchor] and s >= 2000)[:5]
        assert [(-r["score"], r["id"]) for r in found.where(F.col("anchor_id") == anchor).orderBy("rank").collect()] == want


def test_a_block_that_most_anchors_read_is_shared_among_tasks(spark):
    # Block 0 is read by all of 900 anchor sets, the others by one each; every tenth set is small.
    rows = [(a, b, 10 if a % 10 == 0 else 1000) for a in range(900) for b in {0, a}]
    pairs, tasks = dealt(spark.createDataFrame(rows, "anchor_set long, block long, scores long"))
    found = pairs.collect()
    assert sorted((r["anchor_set"], r["block"]) for r in found) == sorted(r[:2] for r in rows)
    scores, work = {r[:2]: r[2] for r in rows}, [0] * tasks
    for r in found:
        work[r["task"]] += scores[r["anchor_set"], r["block"]]
    assert tasks > 50 and max(work) == sorted(work)[tasks // 2]


def test_anchors_are_scored_in_the_tasks_they_are_dealt_to(spark):
    df = spark.createDataFrame([(i, lab, v) for i, v, lab in made(640, 3)], "id long, label long, v array<double>")
    blocks = pack(in_curve_order(df, 80), 80).withColumn("block", F.monotonically_increasing_id()).cache()
    asked = df.where("id < 64").withColumn("lows", F.array(F.lit(float("-inf")))).withColumn("highs", F.array(F.lit(float("inf"))))
    plan = best_in_windows(asked, blocks, 5, False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("direct_shuffle_partition_id(task") == 2

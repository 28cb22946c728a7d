"""Career logs, unusual durations, searches and running sums, against plain Python and reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest

from docframe.operators import running_sums
from docframe.plans import sequences as Q
from docframe.session import Workspace
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("slices", [1, 7])
def test_running_sums_share_a_key_that_holds_most_rows(spark, slices):
    rng = random.Random(slices)
    rows = [(rng.choice([None, "a", "b", *["hot"] * 9]), i, rng.randrange(-5, 50)) for i in range(900)]
    with Workspace(spark, "sums") as kept:
        got = running_sums(spark.createDataFrame(rows, "k string, at long, v long"), ["k"], ["at"], {"total": "v"}, kept, slices).collect()
        parts = {r["_slice"] for r in spark.read.parquet(f"{kept.base}/*").where("k = 'hot'").select("_slice").distinct().collect()}
    assert len(parts) >= min(slices, 4)
    totals: Counter = Counter()
    want = {}
    for k, at, v in rows:
        totals[k] += v
        want[at] = totals[k]
    assert len(got) == len(rows) and {r["at"]: r["total"] for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_equal_their_sql(spark, tables_root, folder):
    src = f"{tables_root}/{folder}"
    assert_matches_sql(Q.member_career_log(spark, src), src, Q.MEMBER_CAREER_LOG_SQL)
    assert_matches_sql(Q.duration_outliers(spark, src), src, Q.DURATION_OUTLIERS_SQL)


def test_career_log_of_a_hot_member(spark):
    rng = random.Random(4)
    rows = [("hot" if i % 5 else "b", i, dt.date(2000, 1, 1) + dt.timedelta(days=rng.randrange(1500)), rng.randrange(10_000)) for i in range(500)]
    with Workspace(spark, "log") as kept:
        got = Q.career_log(spark.createDataFrame(rows, "member string, eva long, activity_date date, duration_seconds long"), kept, slices=6).collect()
    assert len(got) == len(rows)
    for r in got:
        own = [x for x in rows if x[0] == r["member"]]
        upto = [x[3] for x in own if (x[2], x[1]) <= (r["activity_date"], r["eva"])]
        year = [x[3] for x in own if 0 <= (r["activity_date"] - x[2]).days <= 364]
        assert (r["activity_number"], r["total_seconds"], r["year_seconds"]) == (len(upto), sum(upto), sum(year))


def best_matches(docs: dict[str, str | None], search: str, k: int) -> list[tuple[str, float]]:
    words = {i: [w.lower() for w in re.findall(r"[^\W_]+", t or "")] for i, t in docs.items()}
    words = {i: w for i, w in words.items() if w}
    mean = sum(map(len, words.values())) / len(words)
    held = {t: sum(t in w for w in words.values()) for t in set(re.findall(r"\w+", search.lower()))}
    scores = {}
    for i, own in words.items():
        found = [(own.count(t), n) for t, n in held.items() if t in own]
        if found:
            scores[i] = round(sum(math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(own) / mean) for f, n in found), 6)
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]

"""Member graph jobs and approximate statistics against plain Python statements."""

from __future__ import annotations

import collections
import math

from docframe.plans import activities as A
from docframe.plans import graphs as G
from tests.conftest import write_table

RECORD_SCHEMA = "_id string, eva int, country string, crew string, vehicle string, date string, duration string, purpose string"
CREWS = ["a  b", "b  c", "c  d  d", "x  y", "solo", "y  x  z", "a  b", None, "   "]


def _records(spark, data_dir, crews=CREWS):
    rows = [(f"{i:024x}", i, "USA", c, "ISS", "", "1:00", "") for i, c in enumerate(crews)]
    write_table(spark, data_dir, "eva_records", rows, RECORD_SCHEMA)


def test_components_and_distances(spark, data_dir):
    _records(spark, data_dir)
    comp = {r.member: (r.component, r.component_size) for r in G.crew_partner_components(spark, data_dir).collect()}
    assert comp == {
        "a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
        "x": ("x", 3), "y": ("x", 3), "z": ("x", 3), "solo": ("solo", 1),
    }
    hops = {r.member: r.hops for r in G.crew_partner_distance(spark, data_dir, source="a").collect()}
    assert hops == {"a": 0, "b": 1, "c": 2, "d": 3}
    assert G.crew_partner_distance(spark, data_dir, source="nobody").count() == 0


def test_rank_solves_the_stationary_equation(spark, data_dir):
    _records(spark, data_dir)
    got = {r.member: (r.rank, r.partners) for r in G.crew_partner_rank(spark, data_dir).collect()}
    w = collections.defaultdict(collections.Counter)
    for crew in CREWS:
        names = sorted(set(m for m in (crew or "").split("  ") if m.strip() == m and m))
        for a in names:
            for b in names:
                if a != b:
                    w[a][b] += 1
    nodes = sorted(got)
    n = len(nodes)
    for v in nodes:
        flow = sum(got[u][0] * w[u][v] / sum(w[u].values()) for u in nodes if w[u])
        dangling = sum(got[u][0] for u in nodes if not w[u]) / n
        assert math.isclose(got[v][0], 0.15 / n + 0.85 * (flow + dangling), rel_tol=1e-9)
        assert got[v][1] == len(w[v])
    assert math.isclose(sum(r for r, _ in got.values()), 1.0, rel_tol=1e-9)


def test_sketches_and_sample(spark, data_dir):
    crews = [f"m{i % 50}  m{(i * 7) % 50}  hot" for i in range(400)]
    _records(spark, data_dir, crews)
    row = A.crew_member_count_approx(spark, data_dir).first()
    assert row.member_rows == 1200 and abs(row.distinct_members - 51) <= 3
    top = {r.member: r.est_rows for r in A.top_members_approx(spark, data_dir).collect()}
    assert top["hot"] == 400 and all(v >= 12 for v in top.values())
    q = {r.member: (r.nr_evas, r.p50, r.p90) for r in A.member_duration_quantiles_approx(spark, data_dir).collect()}
    assert q["hot"] == (400, 3600, 3600)
    s1 = A.mean_duration_sample(spark, data_dir, fraction=0.5, seed=1).first()
    s2 = A.mean_duration_sample(spark, data_dir, fraction=0.5, seed=1).first()
    assert s1 == s2 and s1.est_mean == 3600.0 and 500 < s1.sample_rows < 700


def test_name_variants(spark, data_dir):
    crews = ["Ada One  ADA ONE", "Ada One  Bo Two", "Ada One   Ada  One"]  # made-up names
    _records(spark, data_dir, crews)
    got = {r.canonical: (list(r.variants), r.mentions) for r in A.member_name_variants(spark, data_dir).collect()}
    assert got == {"ada one": (["ADA ONE", "Ada One", "Ada One"], 4)}

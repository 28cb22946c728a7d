"""Nearest facilities against distances of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from docframe.plans.geography import EARTH_RADIUS_KM, nearest_facilities, nearest_on_sphere, reach_on_curve
from docframe.session import Workspace


def all_pairs(points: list[tuple[str, float, float]], k: int) -> dict[tuple[str, int], float]:
    names = sorted({p[0] for p in points})
    number = {n: i for i, n in enumerate(names)}
    lat, lon = np.radians([p[1] for p in points]), np.radians([p[2] for p in points])
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat)[:, None] * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    distance = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))
    best = np.full((len(names), len(names)), np.inf)
    owner = np.array([number[p[0]] for p in points])
    np.minimum.at(best, (owner[:, None], owner), distance)
    np.fill_diagonal(best, np.inf)
    return {(n, r): d for n, row in zip(names, np.sort(best, 1)) for r, d in enumerate(row[:k], 1) if np.isfinite(d)}


def compare(rows, want: dict[tuple[str, int], float]) -> None:
    assert len({(r[0], r[2]) for r in rows}) == len(rows) and all(r[0] != r[2] for r in rows)
    got = {(r[0], r[1]): r[3] for r in rows}
    assert got.keys() == want.keys()
    for key, d in want.items():
        assert got[key] == pytest.approx(d, rel=1e-6, abs=1e-3)


@pytest.mark.parametrize("k", [1, 5])
def test_crowds_lonely_places_poles_and_the_date_line(spark, k):
    rng = np.random.default_rng(k)
    crowd = [(f"c{i}", 40 + rng.normal() / 500, -75 + rng.normal() / 500) for i in range(300)]
    spread = [(f"s{i}", float(np.degrees(np.arcsin(rng.uniform(-1, 1)))), rng.uniform(-180, 180)) for i in range(60)]
    edges = [(f"e{i}", lat, lon) for i, (lat, lon) in enumerate([(90, 0), (90, 120), (89.9, -60), (-90, 5), (0, 180), (0, -180), (0.1, 179.9), (0.1, -179.9), (0, 0)])]
    same = [(f"x{i}", 10.0, 10.0) for i in range(40)] + [("x1", 40.0, -75.0), ("c5", -30.0, 20.0)]
    points = [(n, float(a), float(b)) for n, a, b in crowd + spread + edges + same]
    with Workspace(spark, "near") as kept:
        rows = nearest_on_sphere(spark.createDataFrame(points, "name string, lat double, lon double"), "name", "lat", "lon", k, kept).collect()
    compare(rows, all_pairs(points, k))


def test_reach_holds_enough_names_and_is_short():
    """Also for names with many places and for places at either end."""
    rng = np.random.default_rng(1)
    names, along = np.concatenate([rng.integers(0, 400, 600), np.full(900, 7), [401, 402]]), np.arange(1502.0) / 1e4
    places = np.stack([along, along * 0, along * 0], 1)
    reach = reach_on_curve(names, places, 3)
    for i in range(0, 1502, 7):
        nearest = sorted(np.abs(along[names == n] - along[i]).min() for n in set(names) - {names[i]})
        assert reach[i] >= nearest[2] - 1e-12
        assert names[i] == 7 or reach[i] == pytest.approx(nearest[2]) or i > 1499
    assert (reach_on_curve(names[:5] * 0, places[:5], 3) == 2).all()


def test_fewer_others_than_asked_for(spark):
    points = [("a", 0.0, 0.0), ("b", 0.0, 180.0), ("a", 1.0, 0.0)]
    with Workspace(spark, "near") as kept:
        df = spark.createDataFrame(points, "name string, lat double, lon double")
        compare(nearest_on_sphere(df, "name", "lat", "lon", 5, kept).collect(), all_pairs(points, 5))
        assert nearest_on_sphere(df.where("name = 'a'"), "name", "lat", "lon", 5, kept).count() == 0
        assert nearest_on_sphere(df.limit(0), "name", "lat", "lon", 5, kept).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facilities_of_the_stored_tables(spark, tables_root, folder):
    src, points = f"{tables_root}/{folder}", []
    for r in spark.read.parquet(f"{src}/sites.parquet").select("facility", "location.latitude", "location.longitude").distinct().collect():
        try:
            lat, lon = float(r[1]), float(r[2])
        except (TypeError, ValueError):
            continue
        if r[0] is not None and abs(lat) <= 90 and abs(lon) <= 180:
            points.append((r[0], lat, lon))
    compare(nearest_facilities(spark, src).collect(), all_pairs(points, 5))

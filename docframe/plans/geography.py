"""Which facilities lie close to each other."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.functions.text import is_decimal_text
from docframe.operators import flatten_sites
from docframe.plans.common import shuffle_width, sites
from docframe.session import Workspace, run_dir
from docframe.sources import Collection

EARTH_RADIUS_KM = 6371.0
#: Levels of the grid in which points meet; cells of the last are about three metres wide.
LEVELS = range(23)
#: The level whose cells, about 100 km wide, are the regions for which it is known what levels are asked for.
_REGIONS = 7
#: Points whose neighbours on the curve one task looks at, and how many of these to each side for every one asked for.
_SLICE, _ASIDE = 200_000, 6
_AXES = ("x", "y", "z")


def _cell(level: Column, place: Column) -> Column:
    """The number of the cell, along one axis, that holds a coordinate between -1 and 1."""
    return F.floor((place + 1) / 2 * F.pow(F.lit(2.0), level))


def _length(differences: list[Column]) -> Column:
    return F.sqrt(reduce(lambda total, d: total + d * d, differences, F.lit(0.0)))


def _along_curve() -> Column:
    """Where a place comes on a curve that visits every cell of every level as a whole (Morton order)."""
    bits = [F.shiftleft(F.shiftright(_cell(F.lit(20), F.col(a)), i).bitwiseAND(1), 3 * i + n) for n, a in enumerate(_AXES) for i in range(21)]
    return reduce(lambda total, bit: total.bitwiseOR(bit), bits)


def reach_on_curve(names: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """For places in the order of the curve, a distance within which ``k`` other names lie; 2, which is everywhere, if there are fewer.

    A few neighbours to each side are looked at, more where these have too few names, and one place each of
    ``k + 1`` names where a single name has places all around.
    """
    reach, left = np.full(len(names), 2.0), np.arange(len(names))
    for aside in (_ASIDE * k, 8 * _ASIDE * k):
        for own in np.array_split(left, len(left) * (2 * aside + 1) // 1_000_000 + 1):
            near = own[:, None] + np.arange(-aside, aside + 1)
            inside = (near >= 0) & (near < len(names))
            near = near.clip(0, len(names) - 1)
            away = np.sqrt(sum((places[near, a] - places[own, a][:, None]) ** 2 for a in range(3)))
            away[~inside | (names[near] == names[own][:, None])] = np.inf
            # Of a name with several places only the closest counts.
            order = np.lexsort((away, names[near]))
            sorted_names, away = np.take_along_axis(names[near], order, 1), np.take_along_axis(away, order, 1)
            away[:, 1:][sorted_names[:, 1:] == sorted_names[:, :-1]] = np.inf
            found = np.partition(away, k - 1, 1)[:, k - 1]
            reach[own] = np.where(np.isfinite(found), found, 2.0)
        left = left[reach[left] == 2.0]
    some = np.unique(names, return_index=True)[1][: k + 1]
    if len(some) > k:
        away = np.sqrt(sum((places[left, a][:, None] - places[some, a]) ** 2 for a in range(3)))
        away[names[left][:, None] == names[some]] = 0
        reach[left] = away.max(1)
    return reach


def _with_reach(placed: DataFrame, k: int) -> DataFrame:
    """Each point with a distance within which ``k`` others lie, from its neighbours on the curve."""

    def run(batches):
        table = pa.Table.from_batches(batches, schema)
        places = np.stack([table[a].to_numpy() for a in _AXES], 1)
        names = table["name"].combine_chunks().dictionary_encode().indices.to_numpy() if len(table) else np.zeros(0, int)
        yield from table.append_column("reach", pa.array(reach_on_curve(names, places, k))).to_batches(10_000)

    schema = pa.schema([("name", pa.string()), *[(a, pa.float64()) for a in _AXES]])
    along = placed.withColumn("_along", _along_curve())
    order = ["_along", *_AXES, "name"]
    ranged = along.repartitionByRange(max(1, math.ceil(placed.count() / _SLICE)), *order).sortWithinPartitions(*order)
    return ranged.drop("_along").mapInArrow(run, "name string, x double, y double, z double, reach double")


def _region() -> Column:
    """One number for the level of a cell and the region that it lies in; larger cells are regions of their own."""
    parts = [F.floor(F.col(f"c{a}") / F.pow(F.lit(2.0), F.greatest(F.col("level") - _REGIONS, F.lit(0)))) + 1 for a in _AXES]
    return reduce(lambda total, part: total * 256 + part, parts) * 32 + F.col("level")


def nearest_on_sphere(points: DataFrame, name: str, latitude: str, longitude: str, k: int, kept: Workspace) -> DataFrame:
    """For each name its ``k`` closest others and their distance: ``name``, ``rank``, ``neighbour``, ``distance_km``.

    A name may have several points; the closest pair counts. Points become places on the unit sphere, so
    neither poles nor the date line matter. On a curve through all places, a point's neighbours say how far
    the search must reach. The point then meets the cubic cells that this ball touches, at the level of a
    grid where cells are two to four times as wide as the ball's radius. The others come to the levels that
    are asked for in their region, not to all. Of names at the very same point only ``k + 1`` are
    candidates: the others are no nearer to anything. A lonely point beside a dense town meets the part of
    the town within its reach.
    """
    tasks = shuffle_width(points.sparkSession)
    lat, lon = F.radians(latitude), F.radians(longitude)
    placed = points.select(
        F.col(name).alias("name"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )
    placed = kept.store(placed.distinct())
    # The small addition leaves room for rounding.
    asked = kept.store(_with_reach(placed, k)).withColumn("reach", F.col("reach") + 1e-12)
    asked = asked.withColumn("level", F.least(F.greatest(F.floor(-F.log2("reach")), F.lit(0)), F.lit(LEVELS[-1])).cast("int"))
    for a in _AXES:
        low, high = (_cell(F.col("level"), F.col(a) + sign * F.col("reach")) for sign in (-1, 1))
        asked = asked.withColumn(f"c{a}", F.explode(F.sequence(low, high)))

    copies = Window.partitionBy(*_AXES).orderBy("name")
    others = placed.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    others = others.withColumn("level", F.explode(F.array(*map(F.lit, LEVELS))))
    others = others.select(F.col("name").alias("neighbour"), *[F.col(a).alias(f"o{a}") for a in _AXES], "level", *[_cell(F.col("level"), F.col(a)).alias(f"c{a}") for a in _AXES])
    # There are so many regions on Earth, however many points.
    wanted = asked.select(_region().alias("_region")).distinct()
    others = others.withColumn("_region", _region()).join(F.broadcast(wanted), "_region", "left_semi").drop("_region")

    # Few bytes meet in many pairs here, so the number of tasks is set and not left to the size of the rows.
    cells = ["level", *[f"c{a}" for a in _AXES]]
    apart, across = (_length([F.col(a) + sign * F.col(f"o{a}") for a in _AXES]) for sign in (-1, 1))
    met = asked.repartition(tasks, *cells).join(others, cells).where((apart <= F.col("reach")) & (F.col("name") != F.col("neighbour")))
    met = met.select("name", "neighbour", (2 * EARTH_RADIUS_KM * F.atan2(apart, across)).alias("distance_km"))
    pairs = met.repartition(tasks, "name").groupBy("name", "neighbour").agg(F.min("distance_km").alias("distance_km"))
    order = Window.partitionBy("name").orderBy("distance_km", "neighbour")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("name", "rank", "neighbour", "distance_km")


def nearest_facilities(spark: SparkSession, data_dir: str, k: int = 5, found: Collection | None = None) -> DataFrame:
    """For each facility its ``k`` closest other facilities and their great-circle distance in kilometres.

    Facilities without usable coordinates take no part.
    """
    flat = flatten_sites(sites(spark, data_dir)).where(F.col("facility").isNotNull() & is_decimal_text("latitude", -90, 90) & is_decimal_text("longitude", -180, 180))
    points = flat.select("facility", *[F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")])
    found = found or Collection(f"{run_dir(spark, 'nearest_facilities')}/found")
    with Workspace(spark, "nearest_facilities") as kept:
        found.replace(nearest_on_sphere(points, "facility", "latitude", "longitude", k, kept).withColumnRenamed("name", "facility"))
    return found.read(spark)

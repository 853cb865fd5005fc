"""Which towers no LTE tower of their network covers, on a sphere where every tower reaches its own distance.

Positions are points on the unit sphere in space, so poles and the date line need
no special care. Space is cut into cubes, at a level of sides that fits the reach
of each LTE tower. A cube that a tower covers whole settles every position in it
at once. Positions left over are compared with the towers whose edge runs through
their cube. Where a cube holds many of both, it is first cut into smaller cubes,
most of which lie wholly inside or outside every reach, so the work does not grow
with the square of the density.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.geometry import is_finite
from geotally.operators.towers import filter_lte, filter_non_lte
from geotally.session import job_folder
from geotally.sources.tables import discard, saved

EARTH_RADIUS_M = 6_371_000.0
#: Reaches below this chord (about 6 m) use the same, finest cubes.
_LEAST_CHORD = 1e-6
#: Rounding of cube bounds, well below a centimetre.
_MARGIN = 1e-10
#: A cube with more than this many sites and positions is cut into smaller ones.
CROWD = 32
#: Cubes of this level (about 10 cm) are not cut further.
_FINEST = 26
#: Reaches start with cubes of every fourth level, so that a position is listed in few of them.
_ROOT_LEVELS = 4
#: A cut makes the sides of a cube this many levels finer.
_CUT_LEVELS = 2

_AXES = ["cx", "cy", "cz"]
_CUBE = ["mcc", "net", "level", *_AXES]
_SPOT = ["mcc", "net", "lon", "lat"]

_GAP_COLUMNS = ["radio", "mcc", "net", "area", "cell", "lon", "lat"]


def sphere_point(lon: Column, lat: Column) -> list[Column]:
    """Position on the unit sphere in space."""
    lon, lat = F.radians(lon), F.radians(lat)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres; 0 for equal positions."""
    dlat, dlon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.sin(dlat) * F.sin(dlat) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlon) * F.sin(dlon)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))))


def _touched(sites: DataFrame, level: Column, cubes: Callable[[str], Column]) -> DataFrame:
    """The cubes of a level that a site's reach touches, with ``whole`` where it covers all of the cube.

    ``cubes`` lists the places to try along an axis, from the site's position, its ``chord`` and the ``side`` of a cube.
    """
    true_chord = 2 * F.sin(F.least(F.col("range") / (2 * EARTH_RADIUS_M), F.lit(1.5707963267948966)))
    x, y, z = sphere_point(F.col("lon"), F.col("lat"))
    placed = sites.withColumns({"x": x, "y": y, "z": z, "true_chord": true_chord}).withColumn("chord", F.greatest("true_chord", F.lit(_LEAST_CHORD)))
    placed = placed.withColumn("level", level.cast("int")).withColumn("side", F.pow(F.lit(2.0), -F.col("level")))
    for c in _AXES:
        placed = placed.withColumn(c, F.explode(cubes(c)))
    near = far = low = high = F.lit(0.0)
    for c in _AXES:
        at, start, end = F.col(c[1]), F.col(c) * F.col("side"), (F.col(c) + 1) * F.col("side")
        gap, reach = F.greatest(start - at, at - end, F.lit(0.0)), F.greatest(at - start, end - at)
        near, far = near + gap * gap, far + reach * reach
        inner, outer = F.greatest(start, -end, F.lit(0.0)), F.greatest(F.abs(start), F.abs(end))
        low, high = low + inner * inner, high + outer * outer
    on_sphere = (low <= 1 + _MARGIN) & (high >= 1 - _MARGIN)
    return (placed.where(on_sphere & (F.sqrt(near) <= F.col("chord") + _MARGIN))
            .select(*_CUBE, "lon", "lat", "range", (F.sqrt(far) <= F.col("true_chord") - _MARGIN).alias("whole")))


def _around(c: str) -> Column:
    at, side, reach = F.col(c[1]), F.col("side"), F.col("chord") + _MARGIN
    return F.sequence(F.floor((at - reach) / side), F.floor((at + reach) / side))


def _within(c: str) -> Column:
    """The parts of a cube that has been cut, as far as the reach goes."""
    at, side, reach, parts = F.col(c[1]), F.col("side"), F.col("chord") + _MARGIN, 1 << _CUT_LEVELS
    first, last = parts * F.col(c), parts * F.col(c) + parts - 1
    low, high = F.greatest(first, F.floor((at - reach) / side)), F.least(last, F.floor((at + reach) / side))
    return F.when(low <= high, F.sequence(low, F.greatest(low, high)))


def covered_spots(spots: DataFrame, sites: DataFrame, folder: str, crowd: int = CROWD) -> DataFrame:
    """The spots ``(mcc, net, lon, lat)`` within ``range`` of a site of their network; both without repeats."""
    spark = spots.sparkSession
    x, y, z = sphere_point(F.col("lon"), F.col("lat"))
    left = spots.select(*_SPOT, x.alias("x"), y.alias("y"), z.alias("z"))
    edges = _touched(sites, _ROOT_LEVELS * F.floor(-F.log2("chord") / _ROOT_LEVELS), _around)  # a side is at least the reach
    found, step = [], 0
    while True:
        edges = saved(edges, f"{folder}/edges={step}")
        levels = [r.level for r in edges.select("level").distinct().collect()]  # a few
        listed = left.withColumn("level", F.explode(F.lit(levels).cast("array<int>"))).withColumn("side", F.pow(F.lit(2.0), -F.col("level")))
        listed = listed.withColumns({c: F.floor(F.col(c[1]) / F.col("side")) for c in _AXES}).drop("side")
        held = edges.groupBy(*_CUBE).agg(F.max("whole").alias("whole"), F.count("*").alias("sites"))
        places = saved(listed.join(held, _CUBE), f"{folder}/places={step}")
        open_cubes = (places.where("not whole").groupBy(*_CUBE, "sites").agg(F.count("*").alias("spots"))
                      .select(*_CUBE, ((F.least("sites", "spots") > crowd) & (F.col("level") < _FINEST)).alias("crowded")))
        rest = saved(edges.drop("whole").join(open_cubes, _CUBE), f"{folder}/rest={step}")
        near = rest.where("not crowded").select(*_CUBE, F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"), "range")
        reached = (places.where("not whole").join(near, _CUBE)
                   .where(great_circle_m(F.col("lon"), F.col("lat"), F.col("s_lon"), F.col("s_lat")) <= F.col("range")))
        found.append(saved(places.where("whole").select(*_SPOT).union(reached.select(*_SPOT)).distinct(), f"{folder}/covered={step}"))
        crowded = rest.where("crowded")
        if crowded.isEmpty():
            return reduce(DataFrame.union, found)
        again = places.join(crowded.select(*_CUBE).distinct(), _CUBE, "left_semi").select(*left.columns).distinct()
        left = saved(again.join(found[-1], _SPOT, "left_anti"), f"{folder}/left={step}")
        edges = _touched(crowded, F.col("level") + _CUT_LEVELS, _within)
        for name in (f"edges={step}", f"places={step}", f"rest={step - 1}", f"left={step - 1}"):
            discard(f"{folder}/{name}", spark)
        step += 1


def lte_coverage_gaps(towers: DataFrame) -> DataFrame:
    """Non-LTE towers outside the range of every LTE tower of the same country and network code.

    Returns radio, mcc, net, area, cell, lon, lat unchanged, repeats kept. Rows
    without a network code or a finite position are left out. An LTE tower
    without a range covers nothing, one of range 0 its own position.
    """
    folder = job_folder(towers.sparkSession, "coverage-gaps")
    lon, lat = F.col("lon").cast("double"), F.col("lat").cast("double")
    located = towers.where(F.col("net").isNotNull() & is_finite(lon) & is_finite(lat))
    network = [F.coalesce("mcc", F.lit(-1)).alias("mcc"), "net"]
    sites = filter_lte(located).where("range >= 0").groupBy(*network, lon.alias("lon"), lat.alias("lat")).agg(F.max("range").alias("range"))
    candidates = filter_non_lte(located)
    spots = candidates.select(*network, lon.alias("lon"), lat.alias("lat")).distinct()
    covered = covered_spots(spots, sites, folder).select(*(F.col(c).alias(f"c_{c}") for c in _SPOT))
    return (candidates.join(covered, (F.coalesce("mcc", F.lit(-1)) == F.col("c_mcc")) & (F.col("net") == F.col("c_net"))
                            & (lon == F.col("c_lon")) & (lat == F.col("c_lat")), "left_anti").select(*_GAP_COLUMNS))

"""Islands of connected coverage: towers reachable from one another in short hops.

Towers of a network lie in square cells so small that any two in a cell are
within one hop, so a cell is a single node however many towers it holds. Nearby
cells are first compared by the outermost towers of each, which joins nearly all
neighbours. Only pairs of cells that are still in different islands, and whose
towers could be close enough, are then compared tower by tower, with a
nearest-neighbour search rather than all pairs.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.geometry import euclidean_distance, is_finite
from geotally.operators.components import components
from geotally.operators.nearest import CentroidTable
from geotally.session import job_folder
from geotally.sources.tables import saved

#: A cell's diagonal must stay below one hop.
_CELLS_PER_HOP = 10 / 7
#: Cells this many columns or rows away can hold a tower within one hop.
_NEAR = 2
_NETWORK = ["mcc", "net"]


def _outermost() -> Column:
    """The towers of a cell that lie farthest to its sides and corners."""
    at = F.struct("x", "y")
    keys = [F.col("x"), F.col("y"), F.col("x") + F.col("y"), F.col("x") - F.col("y")]
    return F.array_distinct(F.array(*(f(at, k) for k in keys for f in (F.min_by, F.max_by))))


def _same_network() -> Column:
    return F.col("one.mcc").eqNullSafe(F.col("other.mcc")) & F.col("one.net").eqNullSafe(F.col("other.net"))


def _near_cells(cells: DataFrame, hop: float) -> DataFrame:
    """Pairs of cells whose bounds leave room for a hop: ``a, b`` and whether outermost towers are within one."""
    steps = [(i, j) for i in range(_NEAR + 1) for j in range(-_NEAR, _NEAR + 1) if (i, j) > (0, 0)]
    step = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps)))
    moved = cells.withColumn("step", step).withColumns({"nx": F.col("cx") + F.col("step.i"), "ny": F.col("cy") + F.col("step.j")}).alias("one")
    pairs = moved.join(cells.alias("other"), _same_network() & (F.col("one.nx") == F.col("other.cx")) & (F.col("one.ny") == F.col("other.cy")))
    gap = [F.greatest(F.col(f"other.min_{c}") - F.col(f"one.max_{c}"), F.col(f"one.min_{c}") - F.col(f"other.max_{c}"), F.lit(0.0)) for c in "xy"]
    touching = F.exists("one.edge", lambda p: F.exists("other.edge", lambda q: euclidean_distance(p["x"], p["y"], q["x"], q["y"]) <= hop))
    return (pairs.where(F.sqrt(gap[0] * gap[0] + gap[1] * gap[1]) <= hop * (1 + 1e-9))
            .select(F.col("one.id").alias("a"), F.col("other.id").alias("b"), touching.alias("linked")))


def _linked_by_search(pairs: DataFrame, positions: DataFrame, hop: float) -> DataFrame:
    """Those of the cell pairs ``(a, b)`` that hold two towers within one hop."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        own, other = group[group["first"]], group[~group["first"]]
        table = CentroidTable([0] * len(other), range(len(other)), other["x"], other["y"])
        _, distance = table.nearest(own["x"].to_numpy() * 0, own["x"].to_numpy(), own["y"].to_numpy())
        return group[["a", "b"]].head(1 if (distance <= hop).any() else 0)

    sides = [pairs.select("a", "b", F.col(c).alias("id"), F.lit(c == "a").alias("first")) for c in "ab"]
    towers = sides[0].union(sides[1]).join(positions.select("id", "x", "y"), "id").select("a", "b", "first", "x", "y")
    return towers.groupBy("a", "b").applyInPandas(search, "a long, b long")


def coverage_islands(towers: DataFrame, hop: float = 0.01) -> DataFrame:
    """One row for each largest set of a network's towers connected by hops of at most ``hop`` degrees.

    Returns mcc, net, lon and lat of the westernmost tower (of several the
    southernmost), reports (rows, repeats included), max_lon, min_lat, max_lat.
    Rows without a network code or a finite position are left out.
    """
    folder, cell = job_folder(towers.sparkSession, "islands"), hop / _CELLS_PER_HOP
    x, y = F.col("lon").cast("double"), F.col("lat").cast("double")
    located = towers.where(F.col("net").isNotNull() & is_finite(x) & is_finite(y))
    positions = saved(located.groupBy(*_NETWORK, x.alias("x"), y.alias("y")).agg(F.count("*").alias("reports"))
                      .withColumns({"cx": F.floor(F.col("x") / cell), "cy": F.floor(F.col("y") / cell)}), f"{folder}/positions")
    bounds = [f(c).alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in "xy"]
    cells = saved(positions.groupBy(*_NETWORK, "cx", "cy")
                  .agg(F.sum("reports").alias("reports"), F.min(F.struct("x", "y")).alias("west"), *bounds, _outermost().alias("edge"))
                  .withColumn("id", F.monotonically_increasing_id()), f"{folder}/cells")

    near = saved(_near_cells(cells, hop), f"{folder}/near")
    links = near.where("linked").select("a", "b")
    joined = components(links, "islands-touching")
    part = {c: joined.select(F.col("id").alias(c), F.col("component_id").alias(f"of_{c}")) for c in "ab"}
    apart = (near.where("not linked").join(part["a"], "a", "left").join(part["b"], "b", "left")
             .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"))
    own = positions.join(cells.select(*(F.col(c).alias(f"c_{c}") for c in (*_NETWORK, "cx", "cy")), "id"),
                         F.col("mcc").eqNullSafe(F.col("c_mcc")) & (F.col("net") == F.col("c_net")) & (F.col("cx") == F.col("c_cx")) & (F.col("cy") == F.col("c_cy")))
    found = saved(_linked_by_search(saved(apart, f"{folder}/apart"), own, hop), f"{folder}/found")
    islands = components(joined.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(found), "islands")

    whole = cells.join(islands, "id", "left").groupBy(*_NETWORK, F.coalesce("component_id", "id").alias("island")).agg(
        F.min("west").alias("west"), F.sum("reports").cast("long").alias("reports"),
        F.max("max_x").alias("max_lon"), F.min("min_y").alias("min_lat"), F.max("max_y").alias("max_lat"))
    return whole.select(*_NETWORK, F.col("west.x").alias("lon"), F.col("west.y").alias("lat"), "reports", "max_lon", "min_lat", "max_lat")

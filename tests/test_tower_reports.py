"""Coverage, islands, histories and damaged exports."""

from __future__ import annotations

import math
import random

import pytest

from geotally.operators.coverage import EARTH_RADIUS_M, covered_spots, lte_coverage_gaps
from geotally.operators.history import tower_history
from geotally.operators.islands import coverage_islands
from geotally.plans import towers as P
from geotally.schemas import TOWER, TOWER_COLUMNS
from geotally.sources.towers import scan_damaged_towers, scan_towers
from tests.support import assert_same_rows, sql_frame, tables_dir


def tower(**values) -> tuple:
    row = {"radio": "GSM", "mcc": 1, "net": 1, "area": 1, "cell": 1, "lon": 0.0, "lat": 0.0, "range": 0, "samples": 1, "changeable": 0, "created": 0, "updated": 0} | values
    return tuple(row.get(c) for c in TOWER_COLUMNS)


def plain_islands(rows: list[tuple], hop: float = 0.01) -> list[tuple]:
    """Islands of (mcc, net, lon, lat) rows by visiting every pair."""
    left, out = sorted(rows), []
    while left:
        island, queue = [], [left.pop(0)]
        while queue:
            a = queue.pop()
            island.append(a)
            near = [b for b in left if b[:2] == a[:2] and math.sqrt((b[2] - a[2]) ** 2 + (b[3] - a[3]) ** 2) <= hop]
            for b in near:
                left.remove(b)
            queue += near
        west = min(r[2:] for r in island)
        out.append((*island[0][:2], *west, len(island), max(r[2] for r in island), min(r[3] for r in island), max(r[3] for r in island)))
    return out


def located(spark, sf: str) -> list[tuple]:
    rows = spark.read.parquet(f"{tables_dir(sf)}/cell_towers.parquet").selectExpr("mcc", "net", "double(lon) x", "double(lat) y").collect()
    return [tuple(r) for r in rows if r.net is not None and r.x is not None and r.y is not None and math.isfinite(r.x) and math.isfinite(r.y)]


def test_islands_match_all_pairs_of_the_export(spark):
    assert_same_rows(P.coverage_islands(spark, tables_dir("sf0.001")), plain_islands(located(spark, "sf0.001")))


def test_islands_of_crowded_cells_and_thin_bridges(spark):
    draw = random.Random(4)
    spots = [(draw.choice([1, 2]), None if i % 50 == 0 else 1, draw.uniform(0, 0.12), draw.uniform(0, 0.12)) for i in range(600)]
    spots += [(1, 1, 0.05, 0.05)] * 200 + [(3, 1, 0.0069, 0.0), (3, 1, 0.0169, 0.0), (3, 1, 0.0269001, 0.0)]
    rows = [tower(mcc=m, net=n, lon=x, lat=y) for m, n, x, y in spots]
    towers = spark.createDataFrame(rows, TOWER)
    own = [(r.mcc, r.net, r.x, r.y) for r in towers.selectExpr("mcc", "net", "double(lon) x", "double(lat) y").collect() if r.net is not None]
    assert_same_rows(coverage_islands(towers), plain_islands(own))
    assert coverage_islands(towers.limit(0)).collect() == []


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_coverage_gaps_match_sql(spark, sf):
    d = tables_dir(sf)
    assert_same_rows(P.lte_coverage_gaps(spark, d), sql_frame(d, P.LTE_COVERAGE_GAPS_SQL))


def test_crowded_coverage_is_cut_until_few_pairs_are_left(spark, scratch):
    draw = random.Random(8)
    sites = {(1, 1, draw.uniform(0, 0.1), draw.uniform(0, 0.1)): draw.choice([0, 40, 900, 1500]) for _ in range(400)}
    spots = [(1, 1, draw.uniform(-0.02, 0.12), draw.uniform(-0.02, 0.12)) for _ in range(800)] + [next(iter(sites)), (2, 1, 0.05, 0.05)]

    def metres(a: tuple, b: tuple) -> float:
        (x, y), (u, v) = (map(math.radians, p[2:]) for p in (a, b))
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))

    expected = {s for s in spots if any(s[:2] == t[:2] and metres(s, t) <= reach for t, reach in sites.items())}
    kind = "mcc long, net long, lon double, lat double"
    found = covered_spots(spark.createDataFrame(spots, kind), spark.createDataFrame([(*s, r) for s, r in sites.items()], f"{kind}, range long"), f"{scratch}/cubes", crowd=4)
    assert {tuple(r) for r in found.collect()} == expected
    crowded = spark.read.parquet(f"{scratch}/cubes/rest=*").where("not crowded").join(spark.read.parquet(f"{scratch}/cubes/places=*"), ["mcc", "net", "level", "cx", "cy", "cz"])
    assert crowded.count() < len(sites) * len(spots) / 20


def test_coverage_near_poles_and_date_line(spark):
    sites = [(179.99, 10.0, 5_000), (20.0, 89.99, 40_000), (5.0, 5.0, 0), (7.0, 7.0, None), (0.0, -60.0, 30_000_000)]
    others = {"date line": (-179.99, 10.0), "pole": (-160.0, 89.9), "same place": (5.0, 5.0), "no range": (7.0, 7.0)}
    rows = [tower(radio="LTE", net=k, lon=x, lat=y, range=r) for k, (x, y, r) in enumerate(sites)]
    rows += [tower(net=k, lon=x, lat=y, cell=k) for k, (x, y) in enumerate(others.values())]
    rows += [tower(net=0, lon=-179.9, lat=10.0, cell=10), tower(net=4, lon=170.0, lat=60.0, cell=11), tower(net=9, cell=12), tower(radio=None, net=9), tower(net=0, lon=None)]
    assert sorted(r.cell for r in lte_coverage_gaps(spark.createDataFrame(rows, TOWER)).collect()) == [3, 10, 12]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_histories_match_sql(spark, sf):
    d = tables_dir(sf)
    assert_same_rows(P.tower_history(spark, d), sql_frame(d, P.TOWER_HISTORY_SQL))


def test_a_value_that_returns_starts_a_new_version(spark):
    nan = float("nan")
    steps = [(1, 5.0, 9), (2, 5.0, 9), (3, 6.0, 9), (3, 5.0, 9), (4, 5.0, 9), (5, nan, None), (6, nan, None), (6, nan, None)]
    rows = [tower(updated=t, lon=x, range=r) for t, x, r in steps]
    random.Random(1).shuffle(rows)
    found = tower_history(spark.createDataFrame(rows, TOWER)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, str(r.lon), r.range, r.reports) for r in found] == [
        (1, 3, "5.0", 9, 2), (3, 4, "6.0", 9, 1), (4, 5, "5.0", 9, 1), (5, None, "nan", None, 2)]


def test_damaged_lines_are_kept_with_a_reason(spark, scratch):
    # Made-up export lines; all but the first three are deliberately corrupted.
    lines = ["LTE,1,2,3,4,5,1.5,NaN,9,1,0,7,8,-3", " \"LTE\",,,,,,,,,,,,,", ",1,2,3,4,5,-1.5E-3,2,9,1,0,7,8,0",
             "LTE,1,2", "LTE,1,2,3,4,5,1.5,2,9,1,0,7,8,0,x", "LTE,1,2,3,4,5,1.5,2,9,abc,0,7,8,0", "LTE,1.5,2,3,4,5,1.5,2,9,1,0,7,8,0",
             "LTE,1,2,3,4,5,east,2,9,1,0,7,8,0", "LTE,99999999999999999999,2,3,4,5,1,2,9,1,0,7,8,0", "LTE, 1,2,3,4,5,1,2,9,1,0,7,8,0"]
    with open(f"{scratch}/towers.csv", "w") as f:
        f.write("\n".join([",".join(TOWER_COLUMNS), *lines]) + "\n")
    rows = scan_damaged_towers(spark, f"{scratch}/towers.csv")
    assert sorted((r.line, r.reason) for r in rows.where("line is not null").collect()) == sorted(
        (line, "fields" if line.count(",") != 13 else "number") for line in lines[3:])
    assert rows.select("samples").where("samples is not null").count() == 2
    sound = rows.where("reason is null").collect()
    assert {r.radio for r in sound} == {"LTE", " \"LTE\"", None} and {r.averageSignal for r in sound} == {-3, None, 0}
    both = P.load_damaged_export(spark, f"{scratch}/towers.csv", f"{scratch}/tables")
    assert_same_rows(both, rows)
    assert spark.read.parquet(f"{scratch}/tables/damaged").count() == 7 and spark.read.parquet(f"{scratch}/tables/sound").count() == 3


def test_each_line_of_an_export_is_split_once(spark, scratch):
    with open(f"{scratch}/towers.csv", "w") as f:
        f.write(",".join(TOWER_COLUMNS) + "\nLTE,1,2,3,4,5,1.5,2,9,1,0,7,8,0\n")
    rows = scan_damaged_towers(spark, f"{scratch}/towers.csv").where("reason is null")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_quotation_marks_in_an_export_are_text(spark, scratch):
    with open(f"{scratch}/towers.csv", "w") as f:
        f.write(",".join(TOWER_COLUMNS) + '\n"LTE",1,2,3,4,5,1.5,2,9,1,0,7,8,0\nLTE,1,2,3,4,5,1.5,2,9,1,0,7,8,0\n')
    assert sorted(r.radio for r in scan_towers(spark, f"{scratch}/towers.csv").collect()) == ['"LTE"', "LTE"]


def test_quarantine_writes_two_tables(spark, scratch):
    d = tables_dir("sf0.001")
    bad = P.quarantine_towers(spark, d, f"{scratch}/split")
    clean = spark.read.parquet(f"{scratch}/split/clean")
    assert clean.columns == TOWER_COLUMNS and spark.read.parquet(f"{scratch}/split/quarantine").count() == bad.count()
    assert clean.count() + bad.count() == spark.read.parquet(f"{d}/cell_towers.parquet").count()

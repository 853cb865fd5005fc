"""k-means: the nearest-centroid kernel, the hand-made tower file, the demo
point set, brute-force SQL on the tables, and the laws of the rounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geotally.operators import kmeans as KM
from geotally.operators import towers as TW
from geotally.operators.nearest import CentroidTable, GridIndex
from geotally.plans import clustering as C
from geotally.plans import points as PP
from geotally.sources.towers import scan_towers
from tests.support import assert_same_rows, sql_frame, tables_dir

# ------------------------------------------------------------ kernel


def brute_nearest(ids, xs, ys, px, py):
    out = []
    for x, y in zip(px, py):
        if not (math.isfinite(x) and math.isfinite(y)):
            out.append((-1, None))
            continue
        d = np.sqrt((xs - x) * (xs - x) + (ys - y) * (ys - y))
        ok = np.isfinite(d)
        if not ok.any():
            out.append((-1, None))
            continue
        m = d[ok].min()
        out.append((int(ids[ok][d[ok] == m].min()), float(m)))
    return out


coords = st.one_of(st.floats(-60, 60, allow_nan=False).map(lambda v: round(v, 1)),
                   st.sampled_from([float("nan"), 0.0, 13.5, 13.5]))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), coords, coords), max_size=40),
       st.lists(st.tuples(coords, coords), min_size=1, max_size=80))
def test_grid_search_equals_brute_force(centroids, points):
    ids = np.array([c[0] for c in centroids], dtype=np.int64)
    xs = np.array([c[1] for c in centroids], dtype=float)
    ys = np.array([c[2] for c in centroids], dtype=float)
    px = np.array([p[0] for p in points], dtype=float)
    py = np.array([p[1] for p in points], dtype=float)
    table = CentroidTable(np.zeros(len(ids), np.int64), ids, xs, ys)
    row, dist = table.nearest(np.zeros(len(px), np.int64), px, py)
    got = [(-1 if r < 0 else int(table.id[r]), None if r < 0 else float(d)) for r, d in zip(row, dist)]
    assert got == brute_nearest(ids, xs, ys, px, py)


def test_points_in_runs_of_neighbours_need_no_grid(monkeypatch):
    monkeypatch.delattr(GridIndex, "_level")
    rng = np.random.default_rng(3)
    xs, ys = rng.uniform(0, 10, (2, 60)).round(1)
    ids = rng.integers(0, 40, 60)  # some share an id
    px, py = (np.repeat(np.arange(10), 300) + rng.uniform(0, 1, 3000)).round(1), rng.uniform(4, 5, 3000).round(1)
    table = CentroidTable(np.zeros(60), ids, xs, ys)
    row, distance = table.nearest(np.zeros(3000, np.int64), px, py)
    assert list(zip(table.id[row].tolist(), distance.tolist())) == brute_nearest(ids, xs, ys, px, py)


def test_groups_only_see_their_own_centroids():
    table = CentroidTable([0, 1], [5, 9], [0.0, 10.0], [0.0, 10.0])
    row, _ = table.nearest(np.array([1, 0, 2]), np.array([0.0, 9.0, 0.0]), np.array([0.0, 9.0, 0.0]))
    assert [int(table.id[r]) if r >= 0 else -1 for r in row] == [9, 5, -1]


# ------------------------------------------------------------ hand-made tower file

TOWER_CSV = """radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal
LTE,262,1,10,100,0,13.0,52.0,1000,1,1,0,0,0
LTE,262,2,10,200,0,14.0,52.0,1000,1,1,0,0,0
LTE,262,12,10,300,0,20.0,60.0,1000,1,1,0,0,0
GSM,262,1,10,1,0,13.0,52.25,1000,1,1,0,0,0
UMTS,262,2,10,2,0,13.5,52.0,1000,1,1,0,0,0
GSM,262,2,10,3,0,14.0,52.25,1000,1,1,0,0,0
GSM,262,2,10,4,0,14.0,52.25,1000,1,1,0,0,0
lte,262,3,10,5,0,14.25,52.0,1000,1,1,0,0,0
"""
POINTS = [(13.0, 52.25), (13.5, 52.0), (14.0, 52.25), (14.0, 52.25), (14.25, 52.0)]


def tower_file(spark, scratch, text=TOWER_CSV):
    path = f"{scratch}/towers.csv"
    with open(path, "w") as f:
        f.write(text)
    return scan_towers(spark, path)


def labels_of(run):
    return sorted((r.centroid, r.lon, r.lat) for r in run.assignments.collect())


def centroids_of(run):
    return {int(r.id): (round(r.x, 6), round(r.y, 6)) for r in run.fit.centroids.itertuples()}


@pytest.mark.parametrize("options, labels, centroids", [
    ({}, [100, 100, 200, 200, 200], {100: (13.25, 52.125), 200: (14.083333, 52.166667)}),
    ({"k": 99}, [100, 100, 200, 200, 200], {100: (13.25, 52.125), 200: (14.083333, 52.166667)}),
    ({"k": 1}, [100] * 5, {100: (13.75, 52.15)}),
])
def test_hand_made_towers(spark, scratch, options, labels, centroids):
    run = C.cluster_tower_rows(tower_file(spark, scratch), **options)
    assert labels_of(run) == sorted(zip(labels, *zip(*POINTS)))
    assert centroids_of(run) == centroids


def test_network_substring_keeps_1_2_and_12(spark, scratch):
    run = C.cluster_tower_rows(tower_file(spark, scratch), mnc="12")
    assert labels_of(run) == sorted(zip([100, 100, 200, 200], *zip(*POINTS[:4])))
    assert centroids_of(run) == {100: (13.25, 52.125), 200: (14.0, 52.25)}


def test_network_exact_12_has_no_points(spark, scratch):
    assert C.cluster_tower_rows(tower_file(spark, scratch), mnc="12", match="exact").assignments.count() == 0


def test_point_without_seeds_gets_minus_one(spark, scratch):
    run = C.cluster_tower_rows(tower_file(spark, scratch), mnc="3")
    assert labels_of(run) == [(-1, 14.25, 52.0)]
    assert len(run.fit.centroids) == 0


def test_seeds_sharing_an_id_merge(spark, scratch):
    run = C.cluster_tower_rows(tower_file(spark, scratch, TOWER_CSV.replace(",200,", ",100,")))
    assert [c for c, _, _ in labels_of(run)] == [100] * 5
    assert centroids_of(run) == {100: (13.75, 52.15)}


def test_coordinates_are_widened_from_float(spark, scratch):
    text = TOWER_CSV + "GSM,262,1,10,9,0,13.405,52.0,1000,1,1,0,0,0\n"
    lons = [r.lon for r in C.cluster_tower_rows(tower_file(spark, scratch, text)).assignments.collect()]
    assert 13.404999732971191 in lons


def test_nan_and_null_coordinates_get_minus_one(spark, scratch):
    text = TOWER_CSV + "GSM,262,1,10,9,0,NaN,52.0,1000,1,1,0,0,0\nGSM,262,1,10,9,0,,52.0,1000,1,1,0,0,0\n"
    rows = C.cluster_tower_rows(tower_file(spark, scratch, text)).assignments.filter(
        F.col("lon").isNull() | F.isnan("lon")).collect()
    assert sorted(r.centroid for r in rows) == [-1, -1]


def test_k_below_one_is_rejected(spark, scratch):
    with pytest.raises(ValueError):
        C.cluster_tower_rows(tower_file(spark, scratch), k=0)


# ------------------------------------------------------------ the demo point set

# Demo data set: 4 starting centroids (id, x, y) and 40 points (x, y) that need five rounds to settle.
DEMO_CENTROIDS = [(1, -31.85, -44.77), (2, 35.16, 17.46), (3, -5.16, 21.93), (4, -24.06, 6.81)]
DEMO_POINTS = [
    (-14.22, -48.01), (-22.78, 37.10), (56.18, -42.99), (35.04, 50.29), (-9.53, -46.26),
    (-34.35, 48.25), (55.82, -57.49), (21.03, 54.64), (-13.63, -42.26), (-36.57, 32.63),
    (50.65, -52.40), (24.48, 34.04), (-2.69, -36.02), (-38.80, 36.58), (24.00, -53.74),
    (32.41, 24.96), (-4.32, -56.92), (-22.68, 29.42), (59.02, -39.56), (24.47, 45.07),
    (5.23, -41.20), (-23.00, 38.15), (44.55, -51.50), (14.62, 59.06), (7.41, -56.05),
    (-26.63, 28.97), (47.37, -44.72), (29.07, 51.06), (0.59, -31.89), (-39.09, 20.78),
    (42.97, -48.98), (34.36, 49.08), (-21.91, -49.01), (-46.68, 46.04), (48.52, -43.67),
    (30.05, 49.25), (4.03, -43.56), (-37.85, 41.72), (38.24, -48.32), (20.83, 57.85),
]


def test_demo_set_settles_in_five_rounds(spark):
    points = spark.createDataFrame(DEMO_POINTS, "x double, y double")
    seeds = pd.DataFrame(DEMO_CENTROIDS, columns=["id", "x", "y"]).assign(g=0)
    sizes = {}
    result = KM.fit(points, seeds, 10, on_round=lambda r, new: sizes.__setitem__(
        r, dict(zip(new["id"], new["n"]))))
    assert [sizes[r].get(i) for r in range(1, 6) for i in (1, 2, 3, 4)] == [
        11, 18, 5, 6, 15, 9, 9, 7, 17, 3, 10, 10, 11, 9, 10, 10, 10, 10, 10, 10]
    final = {int(r.id): (round(r.x, 3), round(r.y, 3)) for r in result.centroids.itertuples()}
    assert final == {1: (-4.904, -45.118), 2: (46.732, -48.337), 3: (26.636, 47.53), 4: (-32.843, 35.964)}
    assert result.stable_round == 6
    labels = [r.centroid for r in KM.label(points, result.centroids).collect()]
    assert labels == [1, 4, 2, 3] * 10
    sse = KM.assignment_summary(points, result.centroids).toPandas()["sse"].sum()
    assert round(float(sse), 5) == 5326.02666


# ------------------------------------------------------------ SQL checks on the tables

CLUSTER_ORACLES = [
    ("cluster_towers", C.CLUSTER_TOWERS_SQL), ("kmeans_centroids", C.KMEANS_CENTROIDS_SQL),
    ("cluster_towers_exact_network", C.CLUSTER_TOWERS_EXACT_NETWORK_SQL),
    ("cluster_towers_network_substring", C.CLUSTER_TOWERS_NETWORK_SUBSTRING_SQL),
    ("cluster_towers_k500", C.CLUSTER_TOWERS_K500_SQL), ("assign_points", C.ASSIGN_POINTS_SQL),
    ("assign_to_seeds", C.ASSIGN_TO_SEEDS_SQL), ("kmeans_sse", C.KMEANS_SSE_SQL),
    ("cluster_summary", C.CLUSTER_SUMMARY_SQL), ("cluster_members", C.CLUSTER_MEMBERS_SQL),
    ("plot_cluster_members", C.CLUSTER_MEMBERS_SQL), ("kmeans_round_trace", C.KMEANS_ROUND_TRACE_SQL),
    ("cluster_towers_per_network", C.CLUSTER_TOWERS_PER_NETWORK_SQL),
    ("cluster_grid_partitioned", C.CLUSTER_GRID_PARTITIONED_SQL), ("kmeans_resume", C.KMEANS_RESUME_SQL),
    ("recluster_after_update", C.RECLUSTER_AFTER_UPDATE_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, sql", CLUSTER_ORACLES, ids=[o[0] for o in CLUSTER_ORACLES])
def test_clustering_matches_brute_force_sql(spark, tables, name, sql):
    d = tables_dir(tables)
    assert_same_rows(getattr(C, name)(spark, d), sql_frame(d, sql))


POINT_ORACLES = [("nearest_centroid", PP.NEAREST_CENTROID_SQL), ("centroid_sums", PP.CENTROID_SUMS_SQL),
                 ("centroid_means", PP.CENTROID_MEANS_SQL), ("cluster_points_sse", PP.CLUSTER_POINTS_SSE_SQL)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, sql", POINT_ORACLES, ids=[o[0] for o in POINT_ORACLES])
def test_point_reports_match_sql(spark, tables, name, sql):
    d = tables_dir(tables)
    assert_same_rows(getattr(PP, name)(spark, d), sql_frame(d, sql), rel=1e-9, abs_=1e-6)


def test_sweep_goes_on_from_the_setting_before(spark, monkeypatch):
    d, fit, rounds = tables_dir("sf0.001"), KM.fit, []
    settings = [(20, 2), (20, 5), (20, 1), (10, 3)]
    alone = [C.cluster_towers_sweep(spark, d, settings=[s]).first() for s in settings]
    monkeypatch.setattr(KM, "fit", lambda points, seeds, n, **options: rounds.append(n) or fit(points, seeds, n, **options))
    assert_same_rows(C.cluster_towers_sweep(spark, d, settings=settings), alone)
    assert rounds == [2, 3, 1, 3]


def test_sweep_rows_match_sql_for_small_settings(spark):
    d = tables_dir("sf0.001")
    got = {(r.k, r.iterations): r for r in C.cluster_towers_sweep(spark, d, settings=[(50, 10), (250, 3)]).collect()}
    for k, rounds in [(50, 10), (250, 3)]:
        sql = C.kmeans_sql(C.TOWER_POINTS_SQL, C.TOWER_SEEDS_SQL + f" ORDER BY id, x, y LIMIT {k}", rounds, """
            SELECT count(DISTINCT f.id), count(f.id), count(*) - count(f.id), coalesce(sum(f.d * f.d), 0.0)
            FROM q LEFT JOIN f USING (pid)""")
        clusters, assigned, unassigned, sse = sql_frame(d, sql)[0]
        row = got[(k, rounds)]
        assert (row.clusters, row.assigned, row.unassigned) == (clusters, assigned, unassigned)
        assert math.isclose(row.sse, sse, rel_tol=1e-9)


def _numpy_loop(ids, xs, ys, px, py, cap, stop=True):
    """Plain Lloyd rounds with numpy; stops at the first repeat when ``stop``."""
    cents = (ids.copy(), xs.copy(), ys.copy())
    for r in range(1, cap + 1):
        table = CentroidTable(np.zeros(len(cents[0]), np.int64), *cents)
        row, _ = table.nearest(np.zeros(len(px), np.int64), px, py)
        lab = np.where(row >= 0, table.id[np.maximum(row, 0)], -1)
        keep = lab >= 0
        frame = pd.DataFrame({"id": lab[keep], "x": px[keep], "y": py[keep]}).groupby("id").agg(
            x=("x", "sum"), y=("y", "sum"), n=("x", "size"))
        new = (frame.index.to_numpy(), (frame.x / frame.n).to_numpy(), (frame.y / frame.n).to_numpy())
        if stop and r >= 2 and len(new[0]) == len(cents[0]) and all(np.array_equal(a, b) for a, b in zip(new, cents)):
            return new, r
        cents = new
    return cents, cap


def test_until_stable_matches_a_plain_loop(spark):
    d = tables_dir("sf0.001")
    towers = spark.read.parquet(f"{d}/cell_towers.parquet")
    seeds = C.tower_seeds(towers)
    pts = C.tower_points(towers).toPandas()
    (ids, xs, ys), rounds = _numpy_loop(
        seeds["id"].to_numpy(), seeds["x"].to_numpy(), seeds["y"].to_numpy(),
        pts["lon"].to_numpy(float), pts["lat"].to_numpy(float), 250)
    got = C.kmeans_until_stable(spark, d).toPandas().sort_values("id")
    assert set(got["rounds"]) == {rounds}
    assert np.array_equal(got["id"].to_numpy(), ids)
    assert np.allclose(got["x"].to_numpy(), xs, rtol=1e-12) and np.allclose(got["y"].to_numpy(), ys, rtol=1e-12)


# ------------------------------------------------------------ laws


def test_one_label_per_point_and_ids_from_seeds(spark):
    d = tables_dir("odd")
    towers = spark.read.parquet(f"{d}/cell_towers.parquet")
    out = C.cluster_towers(spark, d)
    assert out.count() == C.tower_points(towers).count()
    seed_ids = {int(i) for i in C.tower_seeds(towers)["id"]} | {-1}
    assert {r.centroid for r in out.select("centroid").distinct().collect()} <= seed_ids


def test_squared_error_never_rises_with_distinct_seed_ids(spark):
    d = tables_dir("sf0.001")
    rows = PP.cluster_points_sse(spark, d).orderBy("round").collect()
    assert all(b.sse <= a.sse + 1e-9 for a, b in zip(rows, rows[1:]))
    assert all(b.clusters <= a.clusters for a, b in zip(rows, rows[1:]))


def test_result_does_not_depend_on_partitioning(spark):
    d = tables_dir("sf0.001")
    towers = spark.read.parquet(f"{d}/cell_towers.parquet")
    one = C.cluster_tower_rows(towers.repartition(1)).assignments
    seven = C.cluster_tower_rows(towers.repartition(7, "cell")).assignments
    assert_same_rows(one, seven, rel=0, abs_=0)


def test_resume_equals_uninterrupted(spark, scratch):
    d = tables_dir("sf0.001")
    resumed = C.kmeans_resume(spark, d, state_dir=f"{scratch}/state")
    assert_same_rows(resumed, C.kmeans_centroids(spark, d), rel=0, abs_=0)
    state = KM.KMeansState(spark, f"{scratch}/state")
    assert state.completed_rounds()[:4] == [1, 2, 3, 4]


def test_mini_batch_and_sampled_label_every_point_with_a_final_centroid(spark):
    d = tables_dir("sf0.001")
    n = C.tower_points(spark.read.parquet(f"{d}/cell_towers.parquet")).count()
    for out in (C.mini_batch_kmeans(spark, d), C.sampled_kmeans(spark, d)):
        assert out.count() == n
        assert out.filter(F.col("centroid").isNull()).count() == 0


def test_sampled_fit_equals_a_plain_loop_on_the_same_sample(spark):
    d = tables_dir("sf0.001")
    towers = spark.read.parquet(f"{d}/cell_towers.parquet")
    sample = C.tower_points(towers).sample(withReplacement=False, fraction=0.1, seed=17).toPandas()
    seeds = C.tower_seeds(towers)
    (ids, xs, ys), _ = _numpy_loop(seeds["id"].to_numpy(), seeds["x"].to_numpy(), seeds["y"].to_numpy(),
                                   sample["lon"].to_numpy(float), sample["lat"].to_numpy(float), 10, stop=False)
    everyone = C.tower_points(towers).toPandas()
    table = CentroidTable(np.zeros(len(ids), np.int64), ids, xs, ys)
    row, _ = table.nearest(np.zeros(len(everyone), np.int64), everyone["lon"].to_numpy(float),
                           everyone["lat"].to_numpy(float))
    expected = everyone.assign(centroid=np.where(row >= 0, table.id[np.maximum(row, 0)], -1))[["centroid", "lon", "lat"]]
    assert_same_rows(C.sampled_kmeans(spark, d), expected, rel=0, abs_=0)


def test_mini_batch_lowers_the_error_of_the_seed_assignment(spark):
    d = tables_dir("sf0.01")

    def sse(frame):
        f = frame[frame.centroid >= 0]
        c = f.groupby("centroid")[["lon", "lat"]].transform("mean")
        return float(((f.lon - c.lon) ** 2 + (f.lat - c.lat) ** 2).sum())

    assert sse(C.mini_batch_kmeans(spark, d).toPandas()) < sse(C.assign_to_seeds(spark, d).toPandas())


def test_round_plan_has_no_cross_join_and_no_point_shuffle(spark):
    d = tables_dir("sf0.001")
    pts = C.tower_points(spark.read.parquet(f"{d}/cell_towers.parquet"))
    sums, _ = KM.round_sums(pts, C.tower_seeds(spark.read.parquet(f"{d}/cell_towers.parquet")), "lon", "lat")
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan, plan
    assert "MapInArrow" in plan and "HashAggregate" in plan, plan


def test_distributed_centroids_give_the_same_clustering(spark):
    # A budget of 10 centroids keeps every set distributed, for all ten rounds.
    d = tables_dir("sf0.001")
    run = C.cluster_tower_rows(spark.read.parquet(f"{d}/cell_towers.parquet"), max_centroids=10)
    assert KM.centroid_count(run.fit.centroids) > 10
    assert_same_rows(run.assignments, C.cluster_towers(spark, d))
    assert_same_rows(run.centroids, C.kmeans_centroids(spark, d))


@pytest.mark.parametrize("job", [
    C.assign_to_seeds, C.kmeans_sse, C.cluster_summary, C.cluster_towers_per_network, C.mini_batch_kmeans])
def test_jobs_give_the_same_result_beyond_the_broadcast_budget(spark, scratch, job):
    towers = spark.read.parquet(f"{tables_dir('sf0.001')}/cell_towers.parquet").where("lon between 5 and 15")
    towers.write.parquet(f"{scratch}/cell_towers.parquet")
    options = {"rounds": 2} if job is C.mini_batch_kmeans else {}
    assert_same_rows(job(spark, scratch, max_centroids=3, **options), job(spark, scratch, **options))


@pytest.mark.parametrize("size", [300, 1_000_000])
def test_search_by_strips_equals_the_search_of_all_centroids(spark, size):
    from geotally.operators import partitioned as PT
    from geotally.operators.nearest import CentroidTable, GridIndex
    draw = np.random.default_rng(1)
    points = pd.DataFrame({"g": draw.integers(0, 4, 5000), "x": np.round(draw.normal(0, 5, 5000), 1), "y": np.round(draw.normal(0, 5, 5000), 1)})
    points = points.drop_duplicates().assign(w=1)
    cents = pd.DataFrame({"g": draw.integers(0, 3, 1500), "id": draw.integers(0, 900, 1500), "x": np.round(draw.normal(3, 2, 1500), 1), "y": np.round(draw.normal(0, 3, 1500), 1)})
    table = CentroidTable(cents.g, cents.id, cents.x, cents.y)
    rows, distance = table.nearest(points.g.to_numpy(), points.x.to_numpy(), points.y.to_numpy())
    want = {(g, x, y): (int(table.id[k]), d) for g, x, y, k, d in zip(points.g, points.x, points.y, rows, distance) if k >= 0}
    found = PT.nearest(spark.createDataFrame(points), spark.createDataFrame(cents), size).collect()
    assert {(r.g, r.x, r.y): (r.id, r.distance) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_clustering_with_more_seeds_than_points(spark, sf):
    d = tables_dir(sf)
    found = C.cluster_towers_large_k(spark, d)
    assert_same_rows(found, sql_frame(d, C.CLUSTER_TOWERS_LARGE_K_SQL))


def test_cluster_moves_match_sql(spark):
    d = tables_dir("sf0.001")
    rows = C.kmeans_cluster_moves(spark, d)
    assert_same_rows(rows, sql_frame(d, C.KMEANS_CLUSTER_MOVES_SQL))
    assert [r.round for r in rows.collect()] == list(range(1, 12))


def test_mini_batches_depend_only_on_the_rows(spark):
    d = tables_dir("sf0.001")
    towers = spark.read.parquet(f"{d}/cell_towers.parquet")
    points = C.tower_points(towers.withColumn("draw", F.xxhash64(*towers.columns)), keep=["draw"])
    seeds = TW.seed_candidates(towers)
    two, nine = (KM.fit_mini_batch(points.repartition(n), seeds, 3, x="lon", y="lat", draw="draw") for n in (2, 9))
    assert_same_rows(two, nine)


def test_mini_batches_deal_distributed_centroids_to_placed_points(spark, monkeypatch):
    # The search for loose points shuffles and writes every centroid several times.
    monkeypatch.delattr(KM.PT, "nearest")
    seeds = spark.createDataFrame([(i, float(i), 0.0) for i in range(20)] + [(30, 3.0, 0.0)], "id long, x double, y double")
    points = spark.createDataFrame([(i + 0.25, 1.0) for i in range(20)] * 2, "x double, y double")
    found = KM.fit_mini_batch(points, seeds, rounds=2, fraction=1.0, max_centroids=5).toPandas().set_index("id")
    assert found.weight.to_dict() == {i: 4.0 if i < 20 else 0.0 for i in [*range(20), 30]}
    assert np.allclose(found.x[range(20)], np.arange(20) + 0.25) and found.x[30] == 3.0


def test_gathered_centroids_are_plain_numbers(spark):
    points = spark.createDataFrame([(0.0, 1.0), (0.0, 2.0), (9.0, 9.0)], "x double, y double")
    seeds = pd.DataFrame({"id": [1, 2], "x": [0.0, 9.0], "y": [0.0, 9.0]})
    found = KM.fit(points, seeds, iterations=1).centroids.sort_values("id")
    assert found[["id", "x", "y", "n"]].to_numpy().tolist() == [[1, 0, 1.5, 2], [2, 9, 9, 1]]
    assert not [c for c, kind in found.dtypes.items() if kind == object]


def test_partitioned_search_handles_ties_nan_and_empty_groups(spark):
    from geotally.operators import partitioned as PT
    cents = spark.createDataFrame([(0, 7, 0.0, 0.0), (0, 3, 2.0, 0.0), (0, 9, 2.0, 0.0), (1, 5, 50.0, 50.0),
                                   (0, 8, float("nan"), 1.0)], "g long, id long, x double, y double")
    pts = spark.createDataFrame([(0, 1.0, 0.0), (0, 1.0, 0.0), (0, 2.0, 0.0), (1, -40.0, -40.0), (2, 0.0, 0.0),
                                 (0, float("nan"), 0.0), (0, None, 0.0)], "g long, x double, y double")
    got = sorted((r.g, r.x, r.centroid) for r in PT.label(pts, cents, group="g").collect()
                 if r.x is not None and r.x == r.x)
    assert got == [(0, 1.0, 3), (0, 1.0, 3), (0, 2.0, 3), (1, -40.0, 5), (2, 0.0, -1)]
    odd = [r.centroid for r in PT.label(pts, cents, group="g").collect() if r.x is None or r.x != r.x]
    assert odd == [-1, -1]


@pytest.mark.parametrize("size", [200, 1_000_000])
def test_placed_points_serve_every_round_and_stay_where_they_are(spark, size):
    from geotally.operators import partitioned as PT
    draw = np.random.default_rng(2)
    points = spark.createDataFrame(pd.DataFrame({"g": draw.integers(0, 4, 4000), "x": np.round(draw.normal(0, 5, 4000), 1), "y": np.round(draw.normal(0, 5, 4000), 1)}))
    placed = PT.PlacedPoints(points, spark.createDataFrame([(0, 1, 0.0, 0.0)], "g long, id long, x double, y double"), "x", "y", "g", size)
    for k in (900, 40):
        cents = pd.DataFrame({"g": draw.integers(0, 3, k), "id": np.arange(k), "x": np.round(draw.normal(3, 2, k), 1), "y": np.round(draw.normal(0, 3, k), 1)})
        sums, _ = KM.round_sums(points, spark.createDataFrame(cents), group="g", placed=placed)
        assert_same_rows(sums, KM.round_sums(points, cents, group="g")[0])
        placed.release()
    placed.close()

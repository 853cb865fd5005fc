"""Tower clustering jobs: k-means over non-LTE towers seeded at LTE towers.

Seeds are the towers whose radio is exactly 'LTE' with non-null coordinates
(id = cell, x = lon, y = lat widened to double); the points are all other
towers with a non-null radio, repeats kept. Each job is a function of
(spark, tables_dir) over the ``cell_towers`` (and ``tower_diffs``) tables;
:func:`cluster_tower_rows` is the reusable core that takes any tower
DataFrame, for example one read from the CSV export.

With the default k (every seed) both the number of points and the number of
centroids grow with the input. Up to ``max_centroids`` centroids are broadcast;
beyond that they stay distributed and every job gives the same result (see
:mod:`geotally.operators.kmeans`). Clustering per network or per map square
keeps every point's search inside its own group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.functions.geometry import is_finite
from geotally.operators import kmeans as KM
from geotally.operators import towers as TW
from geotally.schemas import TOWER_KEY
from geotally.session import job_folder
from geotally.sources.assignments import scan_assignments, write_assignments
from geotally.sources.tables import discard, read_table, saved

# The five benchmark settings (k, rounds) used for timing.
BENCHMARK_SETTINGS = [(500, 10), (500, 50), (500, 250), (50, 10), (250, 10)]

CENTROIDS = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()),
                          T.StructField("y", T.DoubleType())])


@dataclass
class TowerClustering:
    assignments: DataFrame     # centroid, lon, lat (lazy final pass)
    fit: KM.FitResult          # final centroids and number of rounds
    points: DataFrame          # lon, lat of every clustered point
    centroids: DataFrame       # id, x, y after the last round


def _towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_towers")


def tower_points(towers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return TW.filter_non_lte(towers).select(*keep, F.col("lon").cast("double").alias("lon"),
                                            F.col("lat").cast("double").alias("lat"))


def tower_seeds(towers: DataFrame, k: int | None = None,
                max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> KM.Centroids:
    candidates = TW.seed_candidates(towers)
    if k is not None:
        candidates = TW.seed_first_k(candidates, k)
    return KM.within_budget(candidates, max_centroids, at_most=k)


def cluster_tower_rows(towers: DataFrame, k: int | None = None, iterations: int = 10,
                       mnc: str | None = None, match: str = "substring",
                       stop_when_stable: bool = True, state: KM.KMeansState | None = None,
                       max_centroids: int = KM.DEFAULT_MAX_CENTROIDS, **fit_options) -> TowerClustering:
    """Filter by network, seed at LTE towers, run the rounds, label every point."""
    towers = TW.filter_network(towers, mnc, match)
    points = tower_points(towers)
    seeds = tower_seeds(towers, k, max_centroids)
    result = KM.fit(points, seeds, iterations, x="lon", y="lat", stop_when_stable=stop_when_stable,
                    state=state, max_centroids=max_centroids, **fit_options)
    labelled = KM.label(points, result.centroids, x="lon", y="lat")
    spark = towers.sparkSession
    return TowerClustering(labelled.select("centroid", "lon", "lat"), result, points,
                           centroid_frame(spark, result.centroids))


def centroid_frame(spark: SparkSession, centroids: KM.Centroids) -> DataFrame:
    """Final centroids as a DataFrame: id, x, y."""
    if isinstance(centroids, DataFrame):
        return centroids.select("id", "x", "y")
    rows = centroids[["id", "x", "y"]].astype({"id": "int64", "x": "float64", "y": "float64"})
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False), CENTROIDS)


# --------------------------------------------------------------------- jobs


def cluster_towers(spark: SparkSession, tables_dir: str,
                   max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Every non-LTE tower with its final cluster id: centroid, lon, lat (all seeds, 10 rounds)."""
    return cluster_tower_rows(_towers(spark, tables_dir), max_centroids=max_centroids).assignments


def cluster_towers_exact_network(spark: SparkSession, tables_dir: str, mnc: str = "1,6,78") -> DataFrame:
    """Tower clustering restricted to networks listed exactly in ``mnc``."""
    return cluster_tower_rows(_towers(spark, tables_dir), mnc=mnc, match="exact").assignments


def cluster_towers_network_substring(spark: SparkSession, tables_dir: str, mnc: str = "12") -> DataFrame:
    """Tower clustering keeping networks whose code occurs inside the text ``mnc``."""
    return cluster_tower_rows(_towers(spark, tables_dir), mnc=mnc, match="substring").assignments


def cluster_towers_k500(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tower clustering with the 500 lowest seeds and 10 rounds, the headline benchmark setting."""
    return cluster_tower_rows(_towers(spark, tables_dir), k=500).assignments


def kmeans_centroids(spark: SparkSession, tables_dir: str,
                     max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """The centroids left after 10 rounds of the default tower clustering: id, x, y."""
    return cluster_tower_rows(_towers(spark, tables_dir), max_centroids=max_centroids).centroids


def assign_points(spark: SparkSession, tables_dir: str,
                  max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Label the later reports (tower_diffs) with clusters fitted on cell_towers."""
    run = cluster_tower_rows(_towers(spark, tables_dir), max_centroids=max_centroids)
    later = tower_points(read_table(spark, tables_dir, "tower_diffs"))
    return KM.label(later, run.fit.centroids, x="lon", y="lat").select("centroid", "lon", "lat")


def assign_to_seeds(spark: SparkSession, tables_dir: str,
                    max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Each non-LTE tower's nearest LTE tower (zero rounds): centroid, lon, lat, distance."""
    towers = _towers(spark, tables_dir)
    seeds = tower_seeds(towers, max_centroids=max_centroids)
    labelled = KM.label(tower_points(towers), seeds, x="lon", y="lat", with_distance=True)
    return labelled.select("centroid", "lon", "lat", "distance")


def members_of(assignments: DataFrame) -> DataFrame:
    """One row per centroid value: centroid, n, members sorted by lon then lat.

    Nulls sort first and NaN after numbers. Every cluster's members end up in
    one row, which is what a plot of each cluster needs; the partial collect
    runs inside each task before the shuffle.
    """
    grouped = assignments.groupBy("centroid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("lon", "lat"))).alias("members"))
    return grouped.select("centroid", "n", "members")


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every cluster of the default tower clustering."""
    return members_of(cluster_towers(spark, tables_dir))


def plot_cluster_members(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the clustering as CSV with a header, read it back, gather members per cluster."""
    output = output or job_folder(spark, "assignments")
    write_assignments(cluster_towers(spark, tables_dir), output)
    return members_of(scan_assignments(spark, output))


def _quality(points: DataFrame, centroids: KM.Centroids) -> DataFrame:
    """One row over the labelled points: labels (distinct ids), assigned, sse."""
    summary = KM.assignment_summary(points, centroids, x="lon", y="lat")
    return summary.agg(F.count_distinct("id").alias("labels"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("assigned"),
                       F.coalesce(F.sum("sse"), F.lit(0.0)).alias("sse"))


def kmeans_sse(spark: SparkSession, tables_dir: str,
               max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Quality of the default clustering: clusters, assigned, unassigned, sse."""
    run = cluster_tower_rows(_towers(spark, tables_dir), max_centroids=max_centroids)
    total = F.lit(run.points.count())
    return _quality(run.points, run.fit.centroids).select(F.lit(KM.centroid_count(run.fit.centroids)).cast("long").alias("clusters"), "assigned",
                                (total - F.col("assigned")).cast("long").alias("unassigned"), "sse")


def cluster_towers_sweep(spark: SparkSession, tables_dir: str,
                         settings: list[tuple[int, int]] | None = None,
                         stop_when_stable: bool = True) -> DataFrame:
    """One row per (k, rounds) setting: k, iterations, clusters, assigned, unassigned, sse.

    A setting goes on from the centroids of the one before if that has the same k and no more rounds.
    """
    towers = _towers(spark, tables_dir)
    settings = settings or BENCHMARK_SETTINGS
    points = KM.spread(tower_points(towers))
    place = KM.curve_place(tower_seeds(towers, max(k for k, _ in settings)), "lon", "lat")
    points = points.repartitionByRange(3 * points.rdd.getNumPartitions(), place).sortWithinPartitions(place).persist()  # shared by all settings
    total = points.count()
    rows, last_k, done, centroids = [], None, 0, None
    for k, rounds in settings:
        if k != last_k or rounds < done:
            last_k, done, centroids = k, 0, tower_seeds(towers, k)
        centroids = KM.fit(points, centroids, rounds - done, x="lon", y="lat", stop_when_stable=stop_when_stable).centroids
        done = rounds
        q = _quality(points, centroids).first()
        rows.append((k, rounds, q.labels, q.assigned, total - q.assigned, q.sse))
    points.unpersist()
    return spark.createDataFrame(
        rows, "k long, iterations long, clusters long, assigned long, unassigned long, sse double")


def cluster_summary(spark: SparkSession, tables_dir: str,
                    max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Per final centroid: n, x, y, bounding box of its points and their squared error."""
    run = cluster_tower_rows(_towers(spark, tables_dir), max_centroids=max_centroids)
    labelled = KM.label(run.points, run.fit.centroids, x="lon", y="lat", with_distance=True)
    stats = labelled.filter(F.col("centroid") >= 0).groupBy("centroid").agg(
        F.count(F.lit(1)).alias("n"), F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.sum(F.col("distance") * F.col("distance")).alias("sse"))
    cents = centroid_frame(spark, run.fit.centroids).withColumnRenamed("id", "centroid")
    out = cents.join(stats, "centroid", "left")
    return out.select("centroid", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "x", "y",
                      "min_lon", "max_lon", "min_lat", "max_lat",
                      F.coalesce("sse", F.lit(0.0)).alias("sse"))


def recluster_after_update(spark: SparkSession, tables_dir: str,
                           max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Clusters of the tower export before and after later reports are merged into it.

    Both runs take the most recent report of every tower and start anew. One row
    per cluster of either run: id, then x, y and n (its towers) before and after,
    null in the run that lacks the cluster.
    """
    folder = job_folder(spark, "recluster")
    base, later = _towers(spark, tables_dir), read_table(spark, tables_dir, "tower_diffs")
    found = []
    for name, sources in (("before", [base]), ("after", [base, later])):
        towers = saved(_latest_positions(sources), f"{folder}/{name}")
        run = cluster_tower_rows(towers, max_centroids=max_centroids)
        sizes = run.assignments.groupBy(F.col("centroid").alias("id")).agg(F.count(F.lit(1)).alias("n"))
        found.append(run.centroids.join(sizes, "id", "left").select("id", F.col("x").alias(f"x_{name}"), F.col("y").alias(f"y_{name}"),
                                                                    F.coalesce("n", F.lit(0)).alias(f"n_{name}")))
    return found[0].join(found[1], "id", "full")


def _latest_positions(sources: list[DataFrame]) -> DataFrame:
    """Key and position of every tower by its latest report; on a tie the later source wins, then the greater position."""
    rows = [s.select(*TOWER_KEY, F.struct("updated", F.lit(i).alias("source"), "lon", "lat").alias("report")) for i, s in enumerate(sources)]
    latest = reduce(DataFrame.union, rows).groupBy(*TOWER_KEY).agg(F.max("report").alias("report"))
    return latest.select(*TOWER_KEY, "report.lon", "report.lat")


def kmeans_round_trace(spark: SparkSession, tables_dir: str, iterations: int = 10,
                       max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Every round's centroids: round, id, n (points that produced it), x, y."""
    state = KM.KMeansState(spark, job_folder(spark, "kmeans-trace"))
    cluster_tower_rows(_towers(spark, tables_dir), iterations=iterations, stop_when_stable=False, state=state,
                       max_centroids=max_centroids)
    return state.history().select("round", "id", F.col("n").cast("long").alias("n"), "x", "y")


def cluster_towers_large_k(spark: SparkSession, tables_dir: str,
                           max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Tower clustering of the export in which LTE towers outnumber all others: centroid, lon, lat."""
    return cluster_tower_rows(read_table(spark, tables_dir, "dense_towers"), max_centroids=max_centroids).assignments


def kmeans_cluster_moves(spark: SparkSession, tables_dir: str, iterations: int = 10,
                         max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """How many points changed cluster in each assignment: round, moved.

    Every point carries its last label, -1 before the first round, from one
    assignment to the next. The last row is the final assignment.
    """
    towers = _towers(spark, tables_dir)
    folder = job_folder(spark, "cluster-moves")
    state = KM.KMeansState(spark, f"{folder}/fit")
    seeds = tower_seeds(towers, max_centroids=max_centroids)
    KM.fit(tower_points(towers), seeds, iterations, x="lon", y="lat", stop_when_stable=False, state=state, max_centroids=max_centroids)
    labelled, moved = tower_points(towers).withColumn("last", F.lit(-1).cast("long")), []
    for r in range(iterations + 1):
        centroids = seeds if r == 0 else KM.within_budget(state.read(r), max_centroids)
        now = saved(KM.label(labelled, centroids, x="lon", y="lat"), f"{folder}/labels={r + 1}")
        moved.append((r + 1, now.where("centroid != last").count()))
        discard(f"{folder}/labels={r}", spark)
        labelled = now.drop("last").withColumnRenamed("centroid", "last")
    return spark.createDataFrame(moved, "round long, moved long")


def kmeans_until_stable(spark: SparkSession, tables_dir: str, max_rounds: int = 250,
                        max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Run rounds until no point changes cluster (at most ``max_rounds``): id, x, y, rounds."""
    run = cluster_tower_rows(_towers(spark, tables_dir), iterations=max_rounds, stop_when_stable=True,
                             max_centroids=max_centroids)
    rounds = run.fit.stable_round or run.fit.rounds
    return centroid_frame(spark, run.fit.centroids).withColumn("rounds", F.lit(rounds).cast("long"))


def kmeans_resume(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                  iterations: int = 10, stop_after: int = 4,
                  max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Fit with state saved every round, stop after ``stop_after`` rounds, then
    resume from the saved state alone and finish: final id, x, y."""
    path = state_dir or job_folder(spark, "kmeans-resume")
    towers = _towers(spark, tables_dir)
    cluster_tower_rows(towers, iterations=iterations, state=KM.KMeansState(spark, path), stop_after=stop_after,
                       max_centroids=max_centroids)
    resumed = cluster_tower_rows(towers, iterations=iterations, state=KM.KMeansState(spark, path),
                                 max_centroids=max_centroids)
    return centroid_frame(spark, resumed.fit.centroids)


def mini_batch_kmeans(spark: SparkSession, tables_dir: str, rounds: int = 10, fraction: float = 0.1,
                      seed: int = 17, max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Approximate tower clustering: every round moves the centroids using a
    random tenth of the points only, drawn by a hash of the whole tower row, then
    every point is labelled with the final centroids: centroid, lon, lat."""
    towers = _towers(spark, tables_dir)
    drawn = tower_points(towers.withColumn("draw", F.xxhash64(*towers.columns)), keep=["draw"])
    centroids = KM.fit_mini_batch(drawn, TW.seed_candidates(towers), rounds, fraction, seed, x="lon", y="lat", draw="draw",
                                  max_centroids=max_centroids)
    return KM.label(tower_points(towers), KM.within_budget(centroids, max_centroids), x="lon", y="lat").select("centroid", "lon", "lat")


def sampled_kmeans(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 17,
                   iterations: int = 10, max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Fit on a random sample of the points (all seeds), then label every
    point with the fitted centroids: centroid, lon, lat."""
    towers = _towers(spark, tables_dir)
    points = tower_points(towers)
    sample = points.sample(withReplacement=False, fraction=fraction, seed=seed)
    result = KM.fit(sample, tower_seeds(towers, max_centroids=max_centroids), iterations, x="lon", y="lat",
                    max_centroids=max_centroids)
    return KM.label(points, result.centroids, x="lon", y="lat").select("centroid", "lon", "lat")


# ------------------------------------------------------- clustering by group


def cluster_by_group(towers: DataFrame, keys: list[str], iterations: int = 10,
                     max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Cluster the rows of every group (given by ``keys`` columns) on their own.

    All groups run in the same rounds and each point is compared only with its
    own group's centroids, so a huge group is spread over all tasks like any
    other rows. Groups are numbered in a small table; towers of a group without
    seeds get -1.
    """
    spark = towers.sparkSession
    has_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    cand = TW.seed_candidates(towers.filter(has_keys), keep=keys)
    codes = saved(cand.select(*keys).distinct().withColumn("g", F.monotonically_increasing_id()), job_folder(spark, "groups"))
    seeds = KM.within_budget(cand.join(codes, keys).select("g", "id", "x", "y"), max_centroids)
    coded = tower_points(towers, keep=keys).join(codes, on=keys, how="left")
    result = KM.fit(coded, seeds, iterations, x="lon", y="lat", group="g", max_centroids=max_centroids)
    labelled = KM.label(coded, result.centroids, x="lon", y="lat", group="g")
    return labelled.select(*keys, "centroid", "lon", "lat")


def cluster_towers_per_network(spark: SparkSession, tables_dir: str,
                               max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Each (mcc, net) clustered on its own towers: mcc, net, centroid, lon, lat."""
    towers = _towers(spark, tables_dir).filter(F.col("net").isNotNull())
    return cluster_by_group(towers, ["mcc", "net"], max_centroids=max_centroids)


def cluster_grid_partitioned(spark: SparkSession, tables_dir: str,
                             max_centroids: int = KM.DEFAULT_MAX_CENTROIDS) -> DataFrame:
    """Each 1-degree square clustered on its own towers: gx, gy, centroid, lon, lat."""
    lon, lat = F.col("lon").cast("double"), F.col("lat").cast("double")
    located = is_finite(lon) & is_finite(lat)
    towers = _towers(spark, tables_dir).select(
        "*", F.when(located, F.floor(lon)).cast("long").alias("gx"),
        F.when(located, F.floor(lat)).cast("long").alias("gy"))
    seeded = cluster_by_group(towers.filter(F.col("gx").isNotNull()), ["gx", "gy"],
                              max_centroids=max_centroids)
    unplaced = tower_points(towers.filter(F.col("gx").isNull()), keep=["gx", "gy"]).select(
        "gx", "gy", F.lit(-1).cast("long").alias("centroid"), "lon", "lat")
    return seeded.unionByName(unplaced)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL: brute-force k-means unrolled round by round.
# Every round compares every point with every centroid of its group.

TOWER_POINTS_SQL = """SELECT CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y
  FROM cell_towers WHERE radio IS NOT NULL AND radio <> 'LTE'"""

TOWER_SEEDS_SQL = """SELECT cell AS id, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y
  FROM cell_towers WHERE radio = 'LTE' AND lon IS NOT NULL AND lat IS NOT NULL"""


def _assign_sql(name: str, pts: str, cents: str, grouped: bool) -> str:
    on = "p.g = c.g" if grouped else "TRUE"
    return f"""{name} AS MATERIALIZED (
  SELECT pid, first(id ORDER BY d, id) AS id, min(d) AS d FROM (
    SELECT p.pid, c.id, sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y)) AS d
    FROM {pts} p JOIN {cents} c ON {on} WHERE isfinite(p.x) AND isfinite(p.y))
  WHERE isfinite(d) GROUP BY pid)"""


def kmeans_ctes(points_sql: str, seeds_sql: str, rounds: int, grouped: bool = False,
                final_points_sql: str | None = None) -> list[str]:
    """CTEs p (points with pid), c0..cR (centroids with n), a1..aR (labels with
    distance) and f (the final labels of ``final_points_sql`` or of p, in q)."""
    g = "p.g, " if grouped else ""
    ctes = [f"p AS MATERIALIZED (SELECT row_number() OVER () AS pid, * FROM ({points_sql}))",
            f"c0 AS MATERIALIZED (SELECT *, CAST(NULL AS BIGINT) AS n FROM ({seeds_sql}))"]
    for r in range(1, rounds + 1):
        ctes.append(_assign_sql(f"a{r}", "p", f"c{r - 1}", grouped))
        ctes.append(f"""c{r} AS MATERIALIZED (
  SELECT {g}a.id, sum(p.x) / count(*) AS x, sum(p.y) / count(*) AS y, count(*) AS n
  FROM a{r} a JOIN p USING (pid) GROUP BY {g}a.id)""")
    if final_points_sql is None:
        ctes.append("q AS (SELECT * FROM p)")
    else:
        ctes.append(f"q AS MATERIALIZED (SELECT row_number() OVER () AS pid, * FROM ({final_points_sql}))")
    ctes.append(_assign_sql("f", "q", f"c{rounds}", grouped))
    return ctes


def kmeans_sql(points_sql: str, seeds_sql: str, rounds: int, select: str, grouped: bool = False,
               final_points_sql: str | None = None) -> str:
    return "WITH " + ",\n".join(kmeans_ctes(points_sql, seeds_sql, rounds, grouped, final_points_sql)) + "\n" + select


def labels_select(columns: str = "q.x AS lon, q.y AS lat") -> str:
    return f"SELECT CAST(coalesce(f.id, -1) AS BIGINT) AS centroid, {columns} FROM q LEFT JOIN f USING (pid)"


def unrolled_kmeans_sql(points_sql: str, seeds_sql: str, rounds: int, output: str = "labels",
                        names: tuple[str, str] = ("lon", "lat")) -> str:
    """Labels (centroid and the point's coordinates) or final centroids (id, x, y)."""
    if output == "centroids":
        return kmeans_sql(points_sql, seeds_sql, rounds, f"SELECT id, x, y FROM c{rounds}")
    return kmeans_sql(points_sql, seeds_sql, rounds,
                      labels_select(f"q.x AS {names[0]}, q.y AS {names[1]}"))


def _network_filtered(sql: str, condition: str) -> str:
    return sql.replace("FROM cell_towers WHERE", f"FROM cell_towers WHERE {condition} AND")


_EXACT = "net IN (1, 6, 78)"
_SUBSTRING_12 = "net IS NOT NULL AND contains('12', CAST(net AS VARCHAR))"

CLUSTER_TOWERS_SQL = unrolled_kmeans_sql(TOWER_POINTS_SQL, TOWER_SEEDS_SQL, 10)
KMEANS_CENTROIDS_SQL = unrolled_kmeans_sql(TOWER_POINTS_SQL, TOWER_SEEDS_SQL, 10, output="centroids")
KMEANS_RESUME_SQL = KMEANS_CENTROIDS_SQL
CLUSTER_TOWERS_EXACT_NETWORK_SQL = unrolled_kmeans_sql(
    _network_filtered(TOWER_POINTS_SQL, _EXACT), _network_filtered(TOWER_SEEDS_SQL, _EXACT), 10)
CLUSTER_TOWERS_NETWORK_SUBSTRING_SQL = unrolled_kmeans_sql(
    _network_filtered(TOWER_POINTS_SQL, _SUBSTRING_12), _network_filtered(TOWER_SEEDS_SQL, _SUBSTRING_12), 10)
CLUSTER_TOWERS_K500_SQL = unrolled_kmeans_sql(
    TOWER_POINTS_SQL, TOWER_SEEDS_SQL + " ORDER BY id, x, y LIMIT 500", 10)

ASSIGN_POINTS_SQL = kmeans_sql(
    TOWER_POINTS_SQL, TOWER_SEEDS_SQL, 10, labels_select(),
    final_points_sql=TOWER_POINTS_SQL.replace("cell_towers", "tower_diffs"))

ASSIGN_TO_SEEDS_SQL = kmeans_sql(
    TOWER_POINTS_SQL, TOWER_SEEDS_SQL, 0,
    "SELECT CAST(coalesce(f.id, -1) AS BIGINT) AS centroid, q.x AS lon, q.y AS lat, f.d AS distance "
    "FROM q LEFT JOIN f USING (pid)")

KMEANS_SSE_SQL = kmeans_sql(TOWER_POINTS_SQL, TOWER_SEEDS_SQL, 10, """SELECT
  (SELECT count(*) FROM c10) AS clusters, count(f.id) AS assigned, count(*) - count(f.id) AS unassigned,
  coalesce(sum(f.d * f.d), 0.0) AS sse
FROM q LEFT JOIN f USING (pid)""")

CLUSTER_SUMMARY_SQL = kmeans_sql(TOWER_POINTS_SQL, TOWER_SEEDS_SQL, 10, """SELECT c.id AS centroid,
  coalesce(s.n, 0) AS n, c.x, c.y, s.min_lon, s.max_lon, s.min_lat, s.max_lat, coalesce(s.sse, 0.0) AS sse
FROM c10 c LEFT JOIN (
  SELECT f.id, count(*) AS n, min(q.x) AS min_lon, max(q.x) AS max_lon, min(q.y) AS min_lat,
         max(q.y) AS max_lat, sum(f.d * f.d) AS sse
  FROM f JOIN q USING (pid) GROUP BY f.id) s ON s.id = c.id""")



def _latest_clusters_sql(sources: str) -> str:
    """Clusters (id, x, y, n) of the latest report of every tower in ``sources``."""
    latest = f"""(SELECT * FROM ({sources}) QUALIFY row_number() OVER (PARTITION BY radio, mcc, net, area, cell
  ORDER BY updated DESC NULLS LAST, source DESC, lon DESC NULLS LAST, lat DESC NULLS LAST) = 1) cell_towers"""
    points, seeds = (sql.replace("cell_towers", latest) for sql in (TOWER_POINTS_SQL, TOWER_SEEDS_SQL))
    return kmeans_sql(points, seeds, 10, """SELECT c.id, c.x, c.y, coalesce(s.n, 0) AS n
FROM c10 c LEFT JOIN (SELECT id, count(*) AS n FROM f GROUP BY id) s USING (id)""")


_BASE_SQL = "SELECT *, 0 AS source FROM cell_towers"
RECLUSTER_AFTER_UPDATE_SQL = f"""SELECT id, b.x AS x_before, b.y AS y_before, b.n AS n_before,
  a.x AS x_after, a.y AS y_after, a.n AS n_after
FROM ({_latest_clusters_sql(_BASE_SQL)}) b
FULL JOIN ({_latest_clusters_sql(_BASE_SQL + " UNION ALL BY NAME SELECT *, 1 AS source FROM tower_diffs")}) a USING (id)"""

CLUSTER_MEMBERS_SQL = kmeans_sql(TOWER_POINTS_SQL, TOWER_SEEDS_SQL, 10, """SELECT centroid, count(*) AS n,
  list({'lon': lon, 'lat': lat} ORDER BY lon NULLS FIRST, lat NULLS FIRST) AS members
FROM (""" + labels_select() + ") GROUP BY centroid")

KMEANS_ROUND_TRACE_SQL = kmeans_sql(TOWER_POINTS_SQL, TOWER_SEEDS_SQL, 10, "\nUNION ALL\n".join(
    f"SELECT CAST({r} AS BIGINT) AS round, id, n, x, y FROM c{r}" for r in range(1, 11)))

_NETWORK_POINTS_SQL = """SELECT mcc * 1000000 + net AS g, mcc, net, CAST(lon AS DOUBLE) AS x,
  CAST(lat AS DOUBLE) AS y FROM cell_towers WHERE net IS NOT NULL AND radio IS NOT NULL AND radio <> 'LTE'"""
_NETWORK_SEEDS_SQL = """SELECT mcc * 1000000 + net AS g, cell AS id, CAST(lon AS DOUBLE) AS x,
  CAST(lat AS DOUBLE) AS y FROM cell_towers
  WHERE net IS NOT NULL AND radio = 'LTE' AND lon IS NOT NULL AND lat IS NOT NULL"""
CLUSTER_TOWERS_PER_NETWORK_SQL = kmeans_sql(
    _NETWORK_POINTS_SQL, _NETWORK_SEEDS_SQL, 10,
    "SELECT q.mcc, q.net, CAST(coalesce(f.id, -1) AS BIGINT) AS centroid, q.x AS lon, q.y AS lat "
    "FROM q LEFT JOIN f USING (pid)", grouped=True)

_SQUARE = """CASE WHEN isfinite(lon) AND isfinite(lat) THEN CAST(floor(CAST(lon AS DOUBLE)) AS BIGINT) END AS gx,
  CASE WHEN isfinite(lon) AND isfinite(lat) THEN CAST(floor(CAST(lat AS DOUBLE)) AS BIGINT) END AS gy"""
_GRID_POINTS_SQL = f"""SELECT gx * 100000 + gy AS g, * FROM (SELECT {_SQUARE}, CAST(lon AS DOUBLE) AS x,
  CAST(lat AS DOUBLE) AS y FROM cell_towers WHERE radio IS NOT NULL AND radio <> 'LTE')"""
_GRID_SEEDS_SQL = f"""SELECT gx * 100000 + gy AS g, id, x, y FROM (SELECT {_SQUARE}, cell AS id,
  CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y FROM cell_towers
  WHERE radio = 'LTE' AND lon IS NOT NULL AND lat IS NOT NULL)"""
CLUSTER_GRID_PARTITIONED_SQL = kmeans_sql(
    _GRID_POINTS_SQL, _GRID_SEEDS_SQL, 10,
    "SELECT q.gx, q.gy, CAST(coalesce(f.id, -1) AS BIGINT) AS centroid, q.x AS lon, q.y AS lat "
    "FROM q LEFT JOIN f USING (pid)", grouped=True)

CLUSTER_TOWERS_LARGE_K_SQL = CLUSTER_TOWERS_SQL.replace("FROM cell_towers", "FROM dense_towers")

_LABELS = [f"SELECT pid, id FROM a{r}" for r in range(1, 11)] + ["SELECT pid, id FROM f"]
KMEANS_CLUSTER_MOVES_SQL = kmeans_sql(TOWER_POINTS_SQL, TOWER_SEEDS_SQL, 10, "\nUNION ALL\n".join(
    f"""SELECT {r + 1} AS round, count(*) AS moved FROM p LEFT JOIN ({now}) n USING (pid) LEFT JOIN ({before}) b USING (pid)
WHERE coalesce(n.id, -1) <> coalesce(b.id, -1)""" for r, (before, now) in enumerate(zip(["SELECT -1 AS pid, -1 AS id", *_LABELS], _LABELS))))

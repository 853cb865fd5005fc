"""Tower table reports: filters, projections, counts, clean-up and merges.

Each report is a function of (spark, tables_dir) over ``cell_towers`` (and
``tower_diffs``); reports that write files put them under the job folder of
the session (see :mod:`geotally.session`) unless a target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.formatting import two_decimals
from geotally.operators import coverage, history, islands
from geotally.operators import towers as TW
from geotally.operators.merge import TowerTable
from geotally.schemas import TOWER_COLUMNS, TOWER_KEY
from geotally.session import job_folder
from geotally.sources.tables import read_table
from geotally.sources.towers import scan_damaged_towers, scan_towers, write_towers

# A network parameter naming three networks of one country.
EXAMPLE_NETWORKS = "1,6,78"
# A city-sized box around Berlin and its surroundings: lon 10..16, lat 48..54 degrees.
AREA_BOX = (10.0, 16.0, 48.0, 54.0)


def _towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_towers")


def filter_network(spark: SparkSession, tables_dir: str, mnc: str = EXAMPLE_NETWORKS) -> DataFrame:
    """Towers whose net, as text, occurs inside ``mnc`` (14 columns)."""
    return TW.filter_network(_towers(spark, tables_dir), mnc, "substring")


def filter_network_exact(spark: SparkSession, tables_dir: str, mnc: str = EXAMPLE_NETWORKS) -> DataFrame:
    """Towers whose net is one of the comma-separated codes in ``mnc``."""
    return TW.filter_network(_towers(spark, tables_dir), mnc, "exact")


def filter_lte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exactly-'LTE' towers."""
    return TW.filter_lte(_towers(spark, tables_dir))


def filter_non_lte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tower with a non-null radio other than exactly 'LTE'."""
    return TW.filter_non_lte(_towers(spark, tables_dir))


def towers_to_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LTE towers as centroids: id, x, y."""
    return TW.towers_to_centroids(TW.filter_lte(_towers(spark, tables_dir)))


def towers_to_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-LTE towers as bare points: x, y."""
    return TW.towers_to_points(TW.filter_non_lte(_towers(spark, tables_dir)))


def count_lte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lte_towers."""
    return TW.count_lte(_towers(spark, tables_dir))


def seed_first_k(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """The first k seed candidates by (id, x, y)."""
    return TW.seed_first_k(TW.seed_candidates(_towers(spark, tables_dir)), k)


def towers_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mcc, net, radio, reports, towers."""
    return TW.towers_by_network(_towers(spark, tables_dir))


def tower_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """gx, gy, towers per 0.01-degree square."""
    return TW.tower_density_grid(_towers(spark, tables_dir))


def tower_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cell, towers, reports for LTE cell ids shared by different towers."""
    return TW.tower_id_conflicts(_towers(spark, tables_dir))


def euclidean_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance each re-reported tower moved between the export and a later report."""
    return TW.euclidean_moves(_towers(spark, tables_dir), read_table(spark, tables_dir, "tower_diffs"))


def tower_moves_by_network(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """How far re-reported towers moved, per (mcc, net): pairs, moved (distance > 0),
    approximate median and exact maximum distance, over pairs with a finite distance.

    The median comes from a mergeable quantile summary, so a network holding
    most reports is summarised inside every task before the shuffle.
    """
    moves = TW.euclidean_moves(_towers(spark, tables_dir), read_table(spark, tables_dir, "tower_diffs"))
    finite = moves.filter(F.col("distance").isNotNull() & ~F.isnan("distance"))
    return finite.groupBy("mcc", "net").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("distance") > 0, True)).alias("moved"),
        F.percentile_approx("distance", 0.5, accuracy).alias("median_distance"),
        F.max("distance").alias("max_distance"))


def format_two_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lon, lat and their two-decimal texts for every located tower."""
    lon, lat = F.col("lon").cast("double"), F.col("lat").cast("double")
    located = _towers(spark, tables_dir).select(lon.alias("lon"), lat.alias("lat")).filter(
        F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lon") & ~F.isnan("lat"))
    return located.select("lon", "lat", two_decimals(F.col("lon")).alias("lon_text"),
                          two_decimals(F.col("lat")).alias("lat_text"))


def approx_tower_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate q50, q90, q99 of the coverage range per radio (rank error 1/accuracy).

    percentile_approx keeps a mergeable quantile summary per task, so a radio
    holding most rows is summarised in parallel before the shuffle.
    """
    towers = _towers(spark, tables_dir).filter(F.col("radio").isNotNull() & F.col("range").isNotNull())
    q = F.percentile_approx("range", [0.5, 0.9, 0.99], accuracy)
    return towers.groupBy("radio").agg(q.alias("q")).select(
        "radio", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def quarantine_towers(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write usable towers to the table ``<output>/clean`` and the others, with a reason, to ``<output>/quarantine``.

    Returns the quarantined rows (14 columns and reason).
    """
    output = output or job_folder(spark, "quarantine")
    towers = _towers(spark, tables_dir).withColumn("reason", TW.quarantine_reason())
    towers.where("reason is null").drop("reason").write.mode("overwrite").parquet(f"{output}/clean")
    towers.where("reason is not null").write.mode("overwrite").parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine").select(*TOWER_COLUMNS, "reason")


def clean_towers(spark: SparkSession, quarantine_output: str) -> DataFrame:
    """The clean table written by :func:`quarantine_towers`."""
    return spark.read.parquet(f"{quarantine_output}/clean").select(*TOWER_COLUMNS)


def load_damaged_export(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Load tower CSV files with damaged lines into the tables ``<output>/sound`` and ``<output>/damaged``.

    Returns both read back as one table: the 14 columns, reason and line.
    """
    output = output or job_folder(spark, "export")
    rows = scan_damaged_towers(spark, path)
    rows.where("reason is null").select(*TOWER_COLUMNS).write.mode("overwrite").parquet(f"{output}/sound")
    rows.where("reason is not null").select("line", "reason").write.mode("overwrite").parquet(f"{output}/damaged")
    both = spark.read.parquet(f"{output}/sound").unionByName(spark.read.parquet(f"{output}/damaged"), allowMissingColumns=True)
    return both.select(*TOWER_COLUMNS, "reason", "line")


def tower_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every tower over the export and the later reports."""
    both = (t.select(*TOWER_KEY, "updated", "lon", "lat", "range") for t in (_towers(spark, tables_dir), read_table(spark, tables_dir, "tower_diffs")))
    return history.tower_history(next(both).union(next(both)))


def coverage_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each network's groups of towers connected by hops of at most 0.01 degrees."""
    return islands.coverage_islands(_towers(spark, tables_dir))


def lte_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older towers that no LTE tower of their network covers."""
    return coverage.lte_coverage_gaps(_towers(spark, tables_dir))


def dedup_towers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest report of every tower (14 columns)."""
    return TW.latest_per_tower(_towers(spark, tables_dir))


def upsert_towers(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge tower_diffs into a tower table that starts as cell_towers.

    Only the parts of the table that hold reported towers are written anew;
    merging the same reports again leaves it unchanged.
    """
    table = TowerTable(spark, table_path or job_folder(spark, "towers"))
    if not table.exists():
        table.replace(_towers(spark, tables_dir))
    table.upsert(read_table(spark, tables_dir, "tower_diffs"))
    return table.read()


def extract_area_towers(spark: SparkSession, tables_dir: str, output: str | None = None,
                        box: tuple[float, float, float, float] = AREA_BOX) -> DataFrame:
    """Cut the towers inside a lon/lat box and write them as tower CSV.

    Returns the extract read back with the tower CSV reader.
    """
    output = output or job_folder(spark, "extract")
    write_towers(TW.in_box(_towers(spark, tables_dir), *box), output)
    return scan_towers(spark, output)



# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the tables registered as views.

_ALL = ", ".join(TOWER_COLUMNS)

FILTER_NETWORK_SQL = f"""SELECT {_ALL} FROM cell_towers
WHERE net IS NOT NULL AND contains('{EXAMPLE_NETWORKS}', CAST(net AS VARCHAR))"""

FILTER_NETWORK_EXACT_SQL = f"SELECT {_ALL} FROM cell_towers WHERE net IN (1, 6, 78)"

FILTER_LTE_SQL = f"SELECT {_ALL} FROM cell_towers WHERE radio = 'LTE'"

FILTER_NON_LTE_SQL = f"SELECT {_ALL} FROM cell_towers WHERE radio IS NOT NULL AND radio <> 'LTE'"

TOWERS_TO_CENTROIDS_SQL = """SELECT cell AS id, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y
FROM cell_towers WHERE radio = 'LTE'"""

TOWERS_TO_POINTS_SQL = """SELECT CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y
FROM cell_towers WHERE radio IS NOT NULL AND radio <> 'LTE'"""

COUNT_LTE_SQL = "SELECT count(*) AS lte_towers FROM cell_towers WHERE radio = 'LTE'"

SEED_FIRST_K_SQL = """SELECT cell AS id, CAST(lon AS DOUBLE) AS x, CAST(lat AS DOUBLE) AS y
FROM cell_towers WHERE radio = 'LTE' AND lon IS NOT NULL AND lat IS NOT NULL
ORDER BY id, x, y LIMIT 500"""

TOWERS_BY_NETWORK_SQL = """SELECT mcc, net, radio, count(*) AS reports,
       count(DISTINCT (area, cell)) AS towers
FROM cell_towers GROUP BY mcc, net, radio"""

TOWER_DENSITY_GRID_SQL = """SELECT CAST(floor(CAST(lon AS DOUBLE) * 100) AS BIGINT) AS gx,
       CAST(floor(CAST(lat AS DOUBLE) * 100) AS BIGINT) AS gy, count(*) AS towers
FROM cell_towers WHERE isfinite(lon) AND isfinite(lat) GROUP BY 1, 2"""

TOWER_ID_CONFLICTS_SQL = """SELECT cell, count(DISTINCT (mcc, net, area)) AS towers, count(*) AS reports
FROM cell_towers WHERE radio = 'LTE' GROUP BY cell
HAVING count(DISTINCT (mcc, net, area)) >= 2"""

EUCLIDEAN_DISTANCE_SQL = """SELECT b.radio, b.mcc, b.net, b.area, b.cell,
       b.updated AS base_updated, d.updated AS diff_updated,
       sqrt((CAST(d.lon AS DOUBLE) - CAST(b.lon AS DOUBLE)) * (CAST(d.lon AS DOUBLE) - CAST(b.lon AS DOUBLE))
          + (CAST(d.lat AS DOUBLE) - CAST(b.lat AS DOUBLE)) * (CAST(d.lat AS DOUBLE) - CAST(b.lat AS DOUBLE)))
         AS distance
FROM cell_towers b JOIN tower_diffs d
  ON b.radio = d.radio AND b.mcc = d.mcc AND b.net = d.net AND b.area = d.area AND b.cell = d.cell"""

QUARANTINE_TOWERS_SQL = f"""SELECT * FROM (
  SELECT {_ALL},
         CASE WHEN radio IS NULL THEN 'radio' WHEN net IS NULL THEN 'net'
              WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) THEN 'position' END AS reason
  FROM cell_towers) WHERE reason IS NOT NULL"""

TOWER_HISTORY_SQL = """WITH r AS (
  SELECT * FROM cell_towers UNION ALL BY NAME SELECT * FROM tower_diffs),
one AS (
  SELECT radio, mcc, net, area, cell, updated, lon, lat, "range" FROM r
  QUALIFY row_number() OVER (PARTITION BY radio, mcc, net, area, cell, updated
    ORDER BY lon DESC NULLS LAST, lat DESC NULLS LAST, "range" DESC NULLS LAST) = 1),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lon IS DISTINCT FROM lag(lon) OVER w OR lat IS DISTINCT FROM lag(lat) OVER w
              OR "range" IS DISTINCT FROM lag("range") OVER w THEN 1 ELSE 0 END AS fresh
  FROM one WINDOW w AS (PARTITION BY radio, mcc, net, area, cell ORDER BY updated)),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY radio, mcc, net, area, cell ORDER BY updated) AS version FROM marked),
versions AS (
  SELECT radio, mcc, net, area, cell, version, min(updated) AS valid_from, arg_min(struct_pack(a := lon, b := lat, c := "range"), updated) AS spot,
         count(*) AS reports FROM numbered GROUP BY ALL)
SELECT radio, mcc, net, area, cell, valid_from,
       lead(valid_from) OVER (PARTITION BY radio, mcc, net, area, cell ORDER BY version) AS valid_to,
       spot.a AS lon, spot.b AS lat, spot.c AS "range", reports
FROM versions"""

LTE_COVERAGE_GAPS_SQL = """WITH t AS (
  SELECT *, radians(CAST(lon AS DOUBLE)) AS l, radians(CAST(lat AS DOUBLE)) AS b
  FROM cell_towers WHERE net IS NOT NULL AND isfinite(lon) AND isfinite(lat))
SELECT radio, mcc, net, area, cell, lon, lat FROM t c
WHERE radio <> 'LTE' AND NOT EXISTS (
  SELECT 1 FROM t s WHERE s.radio = 'LTE' AND s.mcc = c.mcc AND s.net = c.net
    AND 2 * 6371000 * asin(sqrt(least(1, power(sin((s.b - c.b) / 2), 2) + cos(s.b) * cos(c.b) * power(sin((s.l - c.l) / 2), 2)))) <= s."range")"""

EXTRACT_AREA_TOWERS_SQL = f"""SELECT {_ALL} FROM cell_towers
WHERE lon BETWEEN 10.0 AND 16.0 AND lat BETWEEN 48.0 AND 54.0 AND NOT isnan(lon) AND NOT isnan(lat)"""

FORMAT_TWO_DECIMALS_SQL = """SELECT CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat,
       printf('%.2f', CAST(lon AS DOUBLE)) AS lon_text, printf('%.2f', CAST(lat AS DOUBLE)) AS lat_text
FROM cell_towers WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)"""

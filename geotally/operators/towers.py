"""Operators over tower rows (the 14 export columns).

Filters are plain column predicates, so Catalyst pushes them into the scan
where the file format allows (the radio test and the network list both reach
Parquet as pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions.geometry import euclidean_distance, is_finite
from geotally.schemas import TOWER_COLUMNS, TOWER_KEY

SEED_RADIO = "LTE"
# Above this many candidate codes the substring test is evaluated per row instead of as a list.
_MAX_LISTED_CODES = 4096


def network_codes_in_text(mnc: str) -> list[int] | None:
    """Every integer whose decimal text (no sign padding or leading zeros, as
    Java and Spark print a long) occurs somewhere inside ``mnc``.

    Turning the substring rule into a finite list lets it run as an IN filter
    that Parquet can push down. Returns None if the list would be huge.
    """
    found = set()
    n = len(mnc)
    for i in range(n):
        for j in range(i + 1, min(n, i + 20) + 1):
            piece = mnc[i:j]
            try:
                value = int(piece)
            except ValueError:
                continue
            if str(value) == piece and -(2 ** 63) <= value < 2 ** 63:
                found.add(value)
    if len(found) > _MAX_LISTED_CODES:
        return None
    return sorted(found)


def parse_network_list(mnc: str) -> list[int]:
    """'1, 6,78' -> [1, 6, 78]; blanks around items are ignored."""
    return [int(p.strip()) for p in mnc.split(",") if p.strip()]


def filter_network(towers: DataFrame, mnc: str | None, match: str = "substring") -> DataFrame:
    """Keep towers of the networks named by ``mnc``; all towers when it is None.

    ``match="substring"`` keeps a tower when its net, written as decimal text,
    occurs anywhere in ``mnc`` (so '1,6,78' also keeps 7 and 8); this is the
    default rule. ``match="exact"`` reads ``mnc`` as a comma-separated
    list of integers. Rows with a null net are dropped either way.
    """
    if mnc is None:
        return towers
    net = F.col("net")
    if match == "exact":
        return towers.filter(net.isin(parse_network_list(mnc)))
    if match != "substring":
        raise ValueError("match must be 'substring' or 'exact'")
    codes = network_codes_in_text(mnc)
    if codes is not None:
        return towers.filter(net.isin(codes))
    return towers.filter(net.isNotNull() & F.lit(mnc).contains(net.cast("string")))


def filter_lte(towers: DataFrame) -> DataFrame:
    """Rows whose radio is exactly 'LTE' (case and spaces count): the seed candidates."""
    return towers.filter(F.col("radio") == F.lit(SEED_RADIO))


def filter_non_lte(towers: DataFrame) -> DataFrame:
    """Rows with a non-null radio other than exactly 'LTE': the points to cluster."""
    return towers.filter(F.col("radio").isNotNull() & (F.col("radio") != F.lit(SEED_RADIO)))


def towers_to_centroids(lte: DataFrame) -> DataFrame:
    """(id = cell, x = lon, y = lat), floats widened exactly to double."""
    return lte.select(F.col("cell").alias("id"), F.col("lon").cast("double").alias("x"),
                      F.col("lat").cast("double").alias("y"))


def towers_to_points(towers: DataFrame) -> DataFrame:
    """(x = lon, y = lat) as double; identity dropped, repeats kept."""
    return towers.select(F.col("lon").cast("double").alias("x"), F.col("lat").cast("double").alias("y"))


def seed_candidates(towers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """LTE towers with non-null coordinates as (keep..., id, x, y)."""
    keep = keep or []
    lte = filter_lte(towers).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return lte.select(*keep, F.col("cell").alias("id"), F.col("lon").cast("double").alias("x"),
                      F.col("lat").cast("double").alias("y"))


def seed_first_k(candidates: DataFrame, k: int) -> DataFrame:
    """The first k candidates by (id, x, y) ascending, NaN after numbers.

    Planned as a top-k: every task keeps k rows and one merge picks the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return candidates.orderBy("id", "x", "y").limit(k)


def count_lte(towers: DataFrame) -> DataFrame:
    """One row: lte_towers, the number of exactly-'LTE' rows."""
    return filter_lte(towers).agg(F.count(F.lit(1)).alias("lte_towers"))


def towers_by_network(towers: DataFrame) -> DataFrame:
    """Reports and distinct (area, cell) towers per (mcc, net, radio) as stored.

    Two aggregation steps (first per tower, then per group) keep a hot group
    from landing whole in one task before it is reduced.
    """
    per_tower = towers.groupBy("mcc", "net", "radio", "area", "cell").agg(
        F.count(F.lit(1)).alias("reports"))
    return per_tower.groupBy("mcc", "net", "radio").agg(
        F.sum("reports").cast("long").alias("reports"), F.count(F.lit(1)).alias("towers"))


def tower_density_grid(towers: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Rows per grid square gx = floor(lon * 100), gy = floor(lat * 100)."""
    lon, lat = F.col("lon").cast("double"), F.col("lat").cast("double")
    located = towers.filter(is_finite(lon) & is_finite(lat))
    cells = located.select(F.floor(lon * F.lit(float(cells_per_degree))).cast("long").alias("gx"),
                           F.floor(lat * F.lit(float(cells_per_degree))).cast("long").alias("gy"))
    return cells.groupBy("gx", "gy").agg(F.count(F.lit(1)).alias("towers"))


def tower_id_conflicts(towers: DataFrame) -> DataFrame:
    """LTE cell ids used by at least two (mcc, net, area) triples (null net is a value)."""
    per_triple = filter_lte(towers).groupBy("cell", "mcc", "net", "area").agg(
        F.count(F.lit(1)).alias("reports"))
    per_cell = per_triple.groupBy("cell").agg(F.count(F.lit(1)).alias("towers"),
                                              F.sum("reports").cast("long").alias("reports"))
    return per_cell.filter(F.col("towers") >= 2)


def quarantine_reason() -> F.Column:
    """Why a row cannot be clustered: 'radio', 'net' or 'position' (first failing rule), else null."""
    bad_position = (F.col("lon").isNull() | F.col("lat").isNull()
                    | F.isnan(F.col("lon")) | F.isnan(F.col("lat")))
    return (F.when(F.col("radio").isNull(), F.lit("radio"))
            .when(F.col("net").isNull(), F.lit("net"))
            .when(bad_position, F.lit("position")))


def in_box(towers: DataFrame, lon_min: float, lon_max: float, lat_min: float, lat_max: float) -> DataFrame:
    """Rows whose lon and lat lie in the closed box (null and NaN never do)."""
    lon, lat = F.col("lon"), F.col("lat")
    return towers.filter(lon.between(lon_min, lon_max) & lat.between(lat_min, lat_max)
                         & ~F.isnan(lon) & ~F.isnan(lat))


def latest_per_tower(towers: DataFrame, prefer: str | None = None) -> DataFrame:
    """One row per tower key (null equals null): the row with the greatest
    ``updated``; on a tie the greater ``prefer`` value wins, then the rest of
    the row decides, so the choice does not depend on partitioning.

    A max over a struct is a partial aggregate, so a tower with very many
    reports is reduced inside each task before the shuffle.
    """
    rest = [c for c in TOWER_COLUMNS if c not in TOWER_KEY and c != "updated"]
    order = ["updated"] + ([prefer] if prefer else []) + rest
    best = towers.groupBy(*TOWER_KEY).agg(F.max(F.struct(*order)).alias("best"))
    return best.select(*[F.col(c) if c in TOWER_KEY else F.col(f"best.{c}").alias(c) for c in TOWER_COLUMNS])


def euclidean_moves(base: DataFrame, diffs: DataFrame) -> DataFrame:
    """Every (export row, later report) pair of the same tower with the planar distance moved."""
    b = base.select(*TOWER_KEY, F.col("updated").alias("base_updated"),
                    F.col("lon").cast("double").alias("lon1"), F.col("lat").cast("double").alias("lat1"))
    d = diffs.select(*TOWER_KEY, F.col("updated").alias("diff_updated"),
                     F.col("lon").cast("double").alias("lon2"), F.col("lat").cast("double").alias("lat2"))
    pairs = b.join(d, on=TOWER_KEY, how="inner")
    moved = euclidean_distance(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2"))
    return pairs.select(*TOWER_KEY, "base_updated", "diff_updated", moved.alias("distance"))

"""Tower reports: SQL checks, the network rule, merges and clean-up laws, plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geotally.operators import towers as TW
from geotally.operators.merge import TowerTable, merge_reports
from geotally.plans import towers as TP
from geotally.schemas import TOWER_COLUMNS, TOWER_KEY
from tests.support import assert_same_rows, sql_frame, tables_dir

ORACLES = [
    "filter_network", "filter_network_exact", "filter_lte", "filter_non_lte", "towers_to_centroids",
    "towers_to_points", "count_lte", "seed_first_k", "towers_by_network", "tower_density_grid",
    "tower_id_conflicts", "euclidean_distance", "quarantine_towers", "format_two_decimals",
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ORACLES)
def test_tower_reports_match_sql(spark, tables, name):
    d = tables_dir(tables)
    assert_same_rows(getattr(TP, name)(spark, d), sql_frame(d, getattr(TP, name.upper() + "_SQL")), rel=0, abs_=0)


def test_substring_rule_as_a_code_list():
    assert TW.network_codes_in_text("1,6,78") == [1, 6, 7, 8, 78]
    assert TW.network_codes_in_text("12") == [1, 2, 12]
    assert TW.network_codes_in_text("007") == [0, 7]
    assert TW.network_codes_in_text("-5x") == [-5, 5]
    assert TW.parse_network_list(" 1, 6 ,78,") == [1, 6, 78]


def test_network_filter_is_pushed_to_the_scan(spark):
    towers = spark.read.parquet(f"{tables_dir('sf0.001')}/cell_towers.parquet")
    plan = TW.filter_lte(TW.filter_network(towers, "1,6,78")).select("lon")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(radio), EqualTo(radio,LTE)" in plan or "EqualTo(radio,LTE)" in plan, plan
    assert "In(net" in plan, plan


def test_filters_split_the_non_null_radio_rows(spark):
    d = tables_dir("odd")
    towers = spark.read.parquet(f"{d}/cell_towers.parquet")
    assert (TP.filter_lte(spark, d).count() + TP.filter_non_lte(spark, d).count()
            == towers.filter(F.col("radio").isNotNull()).count())


def test_quarantine_and_clean_tables_partition_the_input(spark, scratch):
    d = tables_dir("odd")
    out = f"{scratch}/q"
    bad = TP.quarantine_towers(spark, d, output=out)
    clean = TP.clean_towers(spark, out)
    assert_same_rows(bad.drop("reason").unionByName(clean), spark.read.parquet(f"{d}/cell_towers.parquet"),
                     rel=0, abs_=0)
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"radio", "net", "position"}


def _check_latest(result, sources):
    """One row per key; it is a row of the inputs; nothing newer exists for its key."""
    keys = result.groupBy(*TOWER_KEY).count()
    assert keys.filter(F.col("count") > 1).count() == 0
    same_row = [result[c].eqNullSafe(sources[c]) for c in TOWER_COLUMNS]
    assert result.join(sources, same_row, how="left_anti").count() == 0
    newest = sources.groupBy(*TOWER_KEY).agg(F.max("updated").alias("m"))
    joined = result.join(newest, [result[k].eqNullSafe(newest[k]) for k in TOWER_KEY])
    assert joined.filter(F.col("updated") != F.col("m")).count() == 0
    assert joined.count() == result.count() == newest.count()


def test_dedup_keeps_latest_report_per_tower(spark):
    d = tables_dir("odd")
    towers = spark.read.parquet(f"{d}/cell_towers.parquet")
    _check_latest(TP.dedup_towers(spark, d), towers)


def test_upsert_prefers_later_reports_and_is_idempotent(spark, scratch):
    d = tables_dir("odd")
    base = spark.read.parquet(f"{d}/cell_towers.parquet")
    diffs = spark.read.parquet(f"{d}/tower_diffs.parquet")
    merged = TP.upsert_towers(spark, d, table_path=f"{scratch}/t")
    _check_latest(merged, base.unionByName(diffs))
    table = TowerTable(spark, f"{scratch}/t")
    table.upsert(diffs)
    assert_same_rows(table.read(), merged, rel=0, abs_=0)
    assert table.versions() == [1, 2, 3]


def test_report_wins_a_tie_with_the_table(spark):
    row = ("GSM", 262, 1, 10, 5, None, 13.0, 52.0, 100, 1, 1, 0, 7, 0)
    later = ("GSM", 262, 1, 10, 5, None, 14.0, 53.0, 100, 1, 1, 0, 7, 0)
    schema = spark.read.parquet(f"{tables_dir('sf0.001')}/cell_towers.parquet").schema
    got = merge_reports(spark.createDataFrame([row], schema), spark.createDataFrame([later], schema)).collect()
    assert len(got) == 1 and got[0].lon == 14.0


def test_approx_quantiles_meet_the_rank_bound(spark):
    d = tables_dir("sf0.01")
    got = {r.radio: r for r in TP.approx_tower_quantiles(spark, d).collect()}
    towers = spark.read.parquet(f"{d}/cell_towers.parquet").filter(
        F.col("radio").isNotNull() & F.col("range").isNotNull())
    for radio, values in towers.groupBy("radio").agg(F.sort_array(F.collect_list("range")).alias("v")).collect():
        n = len(values)
        row = got[radio]
        for p, q in [(0.5, row.q50), (0.9, row.q90), (0.99, row.q99)]:
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(i - p * n) <= 0.01 * n + 1 for i in positions), (radio, p, q)
        assert row.q50 <= row.q90 <= row.q99


def test_tower_moves_by_network(spark):
    d = tables_dir("odd")
    got = {(r.mcc, r.net): r for r in TP.tower_moves_by_network(spark, d).collect()}
    exact = sql_frame(d, TP.EUCLIDEAN_DISTANCE_SQL)
    groups = {}
    for radio, mcc, net, area, cell, bu, du, dist in exact:
        if dist is not None and dist == dist:
            groups.setdefault((mcc, net), []).append(dist)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        row = got[key]
        assert row.pairs == len(values) and row.moved == sum(v > 0 for v in values)
        assert row.max_distance == values[-1]
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == row.median_distance]
        assert any(abs(i - 0.5 * n) <= 0.01 * n + 1 for i in positions)


@pytest.mark.parametrize("condition, clean", [("radio is null", 0), ("radio is not null and net is not null and lon = lon and lat = lat", None)])
def test_a_side_of_the_quarantine_without_rows_is_an_empty_table(spark, scratch, condition, clean):
    towers = spark.read.parquet(f"{tables_dir('odd')}/cell_towers.parquet").where(condition).where("not isnan(lon) and not isnan(lat)")
    towers.write.parquet(f"{scratch}/cell_towers.parquet")
    held = TP.quarantine_towers(spark, scratch, f"{scratch}/split")
    kept = TP.clean_towers(spark, f"{scratch}/split")
    assert held.columns == [*TOWER_COLUMNS, "reason"] and kept.columns == TOWER_COLUMNS
    assert kept.count() == (towers.count() if clean is None else clean)
    assert held.count() == towers.count() - kept.count()

"""Streaming jobs: final results equal the batch jobs; stop and restart lose nothing."""

from __future__ import annotations

import numpy as np

from geotally.operators import kmeans as KM
from geotally.operators.merge import TowerTable
from geotally.plans import clustering as C
from geotally.plans import points as PP
from geotally.plans import streams as S
from geotally.plans import words as WP
from geotally.streaming import jobs as J
from geotally.streaming.tables import KeyedTable, run_to_end
from tests.support import assert_same_rows, sql_frame, tables_dir


def landing(spark, frame, folder, parts):
    """Write a table as several files, as a stream of arrivals would."""
    frame.repartition(parts).write.mode("append").parquet(folder)


def test_word_count_survives_a_restart(spark, scratch):
    d = tables_dir("sf0.001")
    lines = spark.read.parquet(f"{d}/text_lines.parquet")
    first, second = lines.randomSplit([0.5, 0.5], seed=1)
    src, work = f"{scratch}/in", f"{scratch}/work"
    landing(spark, first, src, 3)

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
        run_to_end(J.start_word_count(stream, f"{work}/counts", f"{work}/checkpoint"))

    run()
    landing(spark, second, src, 2)   # more lines arrive while the job is stopped
    run()
    run()                            # a restart with nothing new changes nothing
    got = KeyedTable(spark, f"{work}/counts", ["word"]).read()
    assert_same_rows(got, sql_frame(d, WP.WORD_COUNT_SQL))


def test_streaming_word_count_matches_batch(spark):
    d = tables_dir("odd")
    assert_same_rows(S.streaming_word_count(spark, d), sql_frame(d, WP.WORD_COUNT_SQL))


def test_daily_reports_match_batch(spark):
    d = tables_dir("odd")
    assert_same_rows(S.streaming_daily_reports(spark, d), sql_frame(d, S.STREAMING_DAILY_REPORTS_SQL))


def test_assign_points_restart_adds_no_duplicates(spark, scratch):
    d = tables_dir("sf0.001")
    points = spark.read.parquet(f"{d}/points.parquet")
    centres = KM.within_budget(spark.read.parquet(f"{d}/centers.parquet"))
    src, work = f"{scratch}/in", f"{scratch}/work"
    landing(spark, points, src, 4)
    for _ in range(2):
        stream = spark.readStream.schema(points.schema).option("maxFilesPerTrigger", 1).parquet(src)
        run_to_end(J.start_assign_points(stream, centres, f"{work}/out", f"{work}/checkpoint"))
    assert_same_rows(spark.read.parquet(f"{work}/out"), sql_frame(d, PP.NEAREST_CENTROID_SQL))


def test_streaming_upsert_equals_batch_upsert_and_replay_is_harmless(spark, scratch):
    d = tables_dir("odd")
    diffs = spark.read.parquet(f"{d}/tower_diffs.parquet")
    src, work = f"{scratch}/in", f"{scratch}/work"
    landing(spark, diffs, src, 3)
    table = TowerTable(spark, f"{work}/towers")
    table.replace(spark.read.parquet(f"{d}/cell_towers.parquet"))
    stream = spark.readStream.schema(diffs.schema).option("maxFilesPerTrigger", 1).parquet(src)
    run_to_end(J.start_upsert_towers(stream, table, f"{work}/checkpoint"))
    streamed = table.read()
    table.upsert(diffs)  # the same reports again, as after a replayed batch
    assert_same_rows(table.read(), streamed, rel=0, abs_=0)
    batch = TowerTable(spark, f"{scratch}/batch")
    batch.replace(spark.read.parquet(f"{d}/cell_towers.parquet"))
    batch.upsert(diffs)
    assert streamed.count() == batch.read().count()
    assert_same_rows(streamed.select("radio", "mcc", "net", "area", "cell", "updated"),
                     batch.read().select("radio", "mcc", "net", "area", "cell", "updated"), rel=0, abs_=0)


def test_streaming_kmeans_one_batch_is_a_weighted_mean(spark):
    d = tables_dir("sf0.001")
    got = S.streaming_kmeans(spark, d).toPandas().set_index("id").sort_index()
    start = C.cluster_tower_rows(spark.read.parquet(f"{d}/cell_towers.parquet")).fit.centroids
    later = C.tower_points(spark.read.parquet(f"{d}/tower_diffs.parquet"))
    sums = KM.assignment_summary(later, start, x="lon", y="lat").toPandas().set_index("id")
    base = start.set_index("id").sort_index()
    n = sums["n"].reindex(base.index).fillna(0)
    sx = sums["sum_x"].reindex(base.index).fillna(0.0)
    expected_x = np.where(n > 0, (base["x"] * base["n"] + sx) / (base["n"] + n), base["x"])
    assert np.allclose(got["x"].to_numpy(), expected_x, rtol=1e-12)
    assert np.allclose(got["weight"].to_numpy(), (base["n"] + n).to_numpy())


def test_streaming_assign_points_matches_batch(spark):
    d = tables_dir("odd")
    assert_same_rows(S.streaming_assign_points(spark, d), sql_frame(d, PP.NEAREST_CENTROID_SQL))


def test_assign_points_to_centroids_too_many_to_broadcast(spark, scratch):
    d = tables_dir("odd")
    points = spark.read.parquet(f"{d}/points.parquet")
    centres = KM.within_budget(spark.read.parquet(f"{d}/centers.parquet"), max_centroids=3)
    landing(spark, points, f"{scratch}/in", 2)
    for _ in range(2):
        stream = spark.readStream.schema(points.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        run_to_end(J.start_assign_points(stream, centres, f"{scratch}/out", f"{scratch}/checkpoint"))
    assert_same_rows(spark.read.parquet(f"{scratch}/out").drop("batch"), sql_frame(d, PP.NEAREST_CENTROID_SQL))


def _files(table):
    return {f for f in table.read().inputFiles()}


def test_a_small_batch_leaves_other_buckets_alone(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k", "day"], buckets=16)
    rows = [(f"w{i}", None if i % 7 == 0 else i, i) for i in range(200)] + [(None, None, -1)]
    table.upsert(spark.createDataFrame(rows, "k string, day int, n int"))
    before, first = _files(table), table.read()
    change = spark.createDataFrame([(500, None, None), (501, "w7", None)], "n int, k string, day int")
    table.upsert(change)
    after = _files(table)
    assert 0 < len(after - before) <= 2 and len(before - after) <= 2
    want = {(k, d): n for k, d, n in rows} | {(None, None): 500, ("w7", None): 501}
    assert {(r.k, r.day): r.n for r in table.read().collect()} == want and table.read().count() == len(want)
    assert first.count() == len(rows)  # the version before stays readable
    assert table.upsert(change.limit(0)) == 2
    again = KeyedTable(spark, f"{scratch}/t", ["k", "day"], buckets=5)  # the table keeps its own number of buckets
    again.upsert(change)
    assert {(r.k, r.day): r.n for r in again.read().collect()} == want


def test_replaced_buckets_are_deleted_once_no_kept_version_has_them(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], buckets=1)
    for n in range(5):
        table.upsert(spark.createDataFrame([(1, n)], "k int, n int"))
    assert [r.n for r in table.read().collect()] == [4] and [r.n for r in table.read(4).collect()] == [3]
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/t/rows").count() == 2


def test_a_table_of_no_rows(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"])
    table.upsert(spark.createDataFrame([], "k int, n int"))
    assert table.read().collect() == [] and table.read().columns == ["k", "n"]
    table.upsert(spark.createDataFrame([(1, 2)], "k int, n int"))
    assert [tuple(r) for r in table.read().collect()] == [(1, 2)]

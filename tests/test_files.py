"""Readers, writers and the generator: exact round trips, headers, overwrite, malformed rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from geotally.functions.formatting import two_decimals
from geotally.plans import points as PP
from geotally.plans import towers as TP
from geotally.plans.clustering import cluster_tower_rows
from geotally.sources import (
    centroid_lines, from_rows, generate_centers, generate_points, point_lines, scan_assignments,
    scan_centroids, scan_points, scan_text, scan_towers, scan_word_counts, write_assignments,
    write_centroids, write_points, write_towers, write_word_counts,
)
from geotally.sources.synthetic import DEFAULT_RANGE
from tests.support import assert_same_rows, sql_frame, tables_dir


def write_bytes(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_scan_text_splits_only_at_line_feeds(spark, scratch):
    write_bytes(f"{scratch}/books/a.txt", b"one\r\ntwo\x0bthree\x0cfour\n\n  \xc2\xa0x\r\r\nlast")
    write_bytes(f"{scratch}/books/b.txt", b"only line\n")
    got = sorted(r.text for r in scan_text(spark, f"{scratch}/books").collect())
    assert got == sorted(["one", "two\x0bthree\x0cfour", "", "   x\r", "last", "only line"])


def test_scan_text_round_trips_the_corpus(spark, scratch):
    d = tables_dir("odd")
    lines = spark.read.parquet(f"{d}/text_lines.parquet")
    (lines.repartitionByRange("book", "line_no").sortWithinPartitions("book", "line_no")
     .select("book", "text").write.partitionBy("book").text(f"{scratch}/books"))
    got = scan_text(spark, f"{scratch}/books")
    expected = lines.select(F.regexp_replace("text", r"\r\z", "").alias("text"))
    assert_same_rows(got, expected)


def test_tower_csv_round_trip_is_exact(spark, scratch):
    d = tables_dir("odd")
    towers = spark.read.parquet(f"{d}/cell_towers.parquet")
    write_towers(towers, f"{scratch}/csv")
    got = scan_towers(spark, f"{scratch}/csv")
    assert got.schema == towers.schema or [f.dataType for f in got.schema] == [f.dataType for f in towers.schema]
    assert_same_rows(got, towers, rel=0, abs_=0)
    assert got.filter(F.col("radio") == " LTE").count() == towers.filter(F.col("radio") == " LTE").count() > 0
    for part in glob.glob(f"{scratch}/csv/part-*.csv"):
        with open(part) as f:
            assert f.readline().strip() == "radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal"


def test_tower_csv_binds_by_position_and_fails_on_malformed_rows(spark, scratch):
    header = "a,b,c,d,e,f,g,h,i,j,k,l,m,n\n"
    write_bytes(f"{scratch}/ok/t.csv", (header + "LTE,262,1,10,100,,13.405,52.0,,1,1,0,0,\n").encode())
    row = scan_towers(spark, f"{scratch}/ok").first()
    assert row.radio == "LTE" and row.unit is None and row.range is None and row.averageSignal is None
    assert float(row.lon) == 13.404999732971191
    write_bytes(f"{scratch}/bad/t.csv", (header + "LTE,262,1,10,100,0,east,52.0,1,1,1,0,0,0\n").encode())
    with pytest.raises(Exception):
        scan_towers(spark, f"{scratch}/bad").collect()


@pytest.mark.parametrize("row", [
    "GSM,262,1,10,100,0,13.4,52.0,1,abc,1,0,0,0",   # samples is not a number
    "GSM,262,1,10,100,0,13.4,52.0",                 # six fields are missing
])
def test_malformed_tower_rows_fail_queries_that_do_not_read_the_field(spark, scratch, row):
    write_bytes(f"{scratch}/t.csv", f"a,b,c,d,e,f,g,h,i,j,k,l,m,n\nLTE,262,1,10,1,0,13.0,52.0,1,1,1,0,0,0\n{row}\n".encode())
    towers = scan_towers(spark, f"{scratch}/t.csv")
    with pytest.raises(Exception):
        towers.count()
    with pytest.raises(Exception):
        cluster_tower_rows(towers).assignments.collect()


def test_generated_points_get_labels_of_their_starting_centres(spark, scratch):
    d = tables_dir("sf0.001")
    out = PP.generate_and_cluster(spark, d, f"{scratch}/generated").cache()
    assert out.count() == spark.read.parquet(f"{d}/points.parquet").count()
    centres = scan_centroids(spark, f"{scratch}/generated/centers")
    assert out.where("centroid < 0").count() == 0
    assert out.join(centres, out.centroid == centres.id, "left_anti").count() == 0


def test_point_and_centroid_files_round_trip(spark, scratch):
    d = tables_dir("sf0.001")
    points = spark.read.parquet(f"{d}/points.parquet")
    centers = spark.read.parquet(f"{d}/centers.parquet")
    write_points(points, f"{scratch}/points")
    write_centroids(centers, f"{scratch}/centers")
    assert_same_rows(scan_points(spark, f"{scratch}/points"), points, rel=0, abs_=0)
    assert_same_rows(scan_centroids(spark, f"{scratch}/centers"), centers, rel=0, abs_=0)
    assert_same_rows(from_rows(spark, [tuple(r) for r in centers.collect()]), centers, rel=0, abs_=0)


def test_two_decimal_lines(spark):
    df = spark.createDataFrame([(7, -3.1, 0.0), (8, 0.125, 13.404999732971191), (9, -0.001, 12345.675)],
                               "id long, x double, y double")
    assert [r.value for r in point_lines(df).collect()] == ["-3.10 0.00", "0.12 13.40", "-0.00 12345.67"]
    assert [r.value for r in centroid_lines(df).collect()][0] == "7 -3.10 0.00"
    assert [r.t for r in df.select(two_decimals(F.col("x")).alias("t")).collect()] == ["-3.10", "0.12", "-0.00"]


def test_write_points_centers_replaces_old_content(spark, scratch):
    d = tables_dir("sf0.001")
    write_bytes(f"{scratch}/out/points/old.txt", b"stale\n")
    got = PP.write_points_centers(spark, d, output=f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out/points/old.txt")
    assert_same_rows(got, sql_frame(d, """
        SELECT 'points', printf('%.2f', x) || ' ' || printf('%.2f', y) FROM points UNION ALL
        SELECT 'centers', CAST(id AS VARCHAR) || ' ' || printf('%.2f', x) || ' ' || printf('%.2f', y) FROM centers"""))


def test_word_counts_header_in_every_file_and_overwrite(spark, scratch):
    write_bytes(f"{scratch}/wc/old.csv", b"stale,1\n")
    counts = spark.createDataFrame([("a", 2), ("b", 1), ("c", 5)], "word string, occurences long").repartition(3)
    write_word_counts(counts, f"{scratch}/wc")
    assert not os.path.exists(f"{scratch}/wc/old.csv")
    parts = [p for p in glob.glob(f"{scratch}/wc/part-*.csv") if os.path.getsize(p) > 0]
    assert parts
    for part in parts:
        with open(part) as f:
            assert f.readline() == "word,occurences\n"
    assert_same_rows(scan_word_counts(spark, f"{scratch}/wc"), counts)


def test_assignments_round_trip_with_null_and_nan(spark, scratch):
    rows = spark.createDataFrame([(1, 13.404999732971191, 52.1), (-1, None, 52.0), (-1, float("nan"), 1.0)],
                                 "centroid long, lon double, lat double")
    write_bytes(f"{scratch}/a/old.csv", b"x\n")
    write_assignments(rows, f"{scratch}/a")
    assert not os.path.exists(f"{scratch}/a/old.csv")
    assert_same_rows(scan_assignments(spark, f"{scratch}/a"), rows, rel=0, abs_=0)


def test_extract_area_round_trips_through_tower_csv(spark, scratch):
    d = tables_dir("odd")
    got = TP.extract_area_towers(spark, d, output=f"{scratch}/extract")
    assert_same_rows(got, sql_frame(d, TP.EXTRACT_AREA_TOWERS_SQL), rel=0, abs_=0)


def test_generator_does_not_depend_on_partitioning(spark):
    a = generate_points(spark, 5000, 7, seed=11, num_partitions=1)
    b = generate_points(spark, 5000, 7, seed=11, num_partitions=9)
    assert_same_rows(a, b, rel=0, abs_=0)
    assert_same_rows(generate_centers(spark, 7, num_partitions=1), generate_centers(spark, 7, num_partitions=3),
                     rel=0, abs_=0)


def test_centres_are_uniform_on_the_range(spark):
    centres = generate_centers(spark, 2000, seed=3).collect()
    assert [c.id for c in sorted(centres, key=lambda c: c.id)] == list(range(1, 2001))
    assert all(-DEFAULT_RANGE / 2 <= c.x < DEFAULT_RANGE / 2 and -DEFAULT_RANGE / 2 <= c.y < DEFAULT_RANGE / 2
               for c in centres)
    mean_x = sum(c.x for c in centres) / len(centres)
    assert abs(mean_x) < 3.0


def test_generated_points_scatter_around_hidden_means(spark):
    # One partition keeps row ids in order, so row i belongs to cluster i mod k.
    n, k = 40000, 4
    pts = generate_points(spark, n, k, stddev=0.01, seed=5, num_partitions=1) \
        .withColumn("c", F.monotonically_increasing_id() % k)
    per = pts.groupBy("c").agg(F.stddev("x").alias("sx"), F.stddev("y").alias("sy"), F.count("*").alias("n"))
    for r in per.collect():
        assert r.n == n // k
        assert 0.95 < r.sx < 1.05 and 0.95 < r.sy < 1.05


def test_command_line_jobs(spark, scratch):
    from geotally.cli import main
    write_bytes(f"{scratch}/text/a.txt", b"Don't stop, don't!\nwell-known\n")
    main(["word-count", "--input", f"{scratch}/text", "--output", f"{scratch}/wc"], spark=spark)
    got = {r.word: r.occurences for r in scan_word_counts(spark, f"{scratch}/wc").collect()}
    assert got == {"dont": 2, "stop": 1, "wellknown": 1}
    towers = spark.read.parquet(f"{tables_dir('sf0.001')}/cell_towers.parquet")
    write_towers(towers, f"{scratch}/towers")
    main(["cluster-towers", "--input", f"{scratch}/towers", "--output", f"{scratch}/labels", "--k", "50",
          "--iterations", "3"], spark=spark)
    assert scan_assignments(spark, f"{scratch}/labels").count() == \
        towers.filter("radio IS NOT NULL AND radio <> 'LTE'").count()
    main(["generate", "--points", "300", "--k", "3", "--output", f"{scratch}/gen"], spark=spark)
    main(["cluster-points", "--points", f"{scratch}/gen/points", "--centroids", f"{scratch}/gen/centers",
          "--output", f"{scratch}/gen-labels"], spark=spark)
    assert spark.read.option("header", True).csv(f"{scratch}/gen-labels").count() == 300

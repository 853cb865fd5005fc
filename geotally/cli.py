"""Command-line entry points (``python -m geotally <job> ...``).

    word-count      --input TEXT_PATH --output CSV_PATH
    cluster-towers  --input TOWER_CSV [--output CSV_PATH] [--mnc CODES] [--match substring|exact]
                    [--k N] [--iterations N]
    cluster-points  --points PATH --centroids PATH [--output CSV_PATH] [--iterations N]
    generate        --points N --k K --output PATH [--stddev S] [--range R] [--seed N]

Inputs and outputs are any paths Spark can read and write. Submit with
spark-submit (``--py-files`` a zip of the package) on a cluster; the session
settings (master, memory, shared checkpoint folder) come from the submitter.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from geotally.operators import words as W
from geotally.plans.clustering import cluster_tower_rows
from geotally.plans.points import cluster_point_files
from geotally.sources import (
    generate_centers, generate_points, scan_text, scan_towers, write_assignments, write_centroids,
    write_points, write_word_counts,
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="geotally")
    jobs = p.add_subparsers(dest="job", required=True)

    wc = jobs.add_parser("word-count", help="count normalised words of text files")
    wc.add_argument("--input", required=True)
    wc.add_argument("--output", required=True)

    ct = jobs.add_parser("cluster-towers", help="k-means over non-LTE towers seeded at LTE towers")
    ct.add_argument("--input", required=True)
    ct.add_argument("--output")
    ct.add_argument("--mnc", help="network codes; by default a code is kept if its text occurs in MNC")
    ct.add_argument("--match", choices=["substring", "exact"], default="substring")
    ct.add_argument("--k", type=int)
    ct.add_argument("--iterations", type=int, default=10)

    cp = jobs.add_parser("cluster-points", help="k-means over 'x y' point files from 'id x y' centroids")
    cp.add_argument("--points", required=True)
    cp.add_argument("--centroids", required=True)
    cp.add_argument("--output")
    cp.add_argument("--iterations", type=int, default=10)

    gen = jobs.add_parser("generate", help="write synthetic Gaussian clusters and starting centres")
    gen.add_argument("--points", type=int, required=True)
    gen.add_argument("--k", type=int, required=True)
    gen.add_argument("--output", required=True)
    gen.add_argument("--stddev", type=float, default=0.08)
    gen.add_argument("--range", type=float, default=100.0)
    gen.add_argument("--seed", type=int, default=4650285087650871364)
    return p


def _emit(df, output: str | None, writer) -> None:
    if output:
        writer(df, output)
    else:
        for row in df.toLocalIterator():
            print(",".join("" if v is None else str(v) for v in row))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"geotally-{args.job}").getOrCreate()
    if args.job == "word-count":
        write_word_counts(W.word_counts(scan_text(spark, args.input)), args.output)
    elif args.job == "cluster-towers":
        run = cluster_tower_rows(scan_towers(spark, args.input), k=args.k, iterations=args.iterations,
                                 mnc=args.mnc, match=args.match)
        _emit(run.assignments, args.output, write_assignments)
    elif args.job == "cluster-points":
        labels = cluster_point_files(spark, args.points, args.centroids, args.iterations)
        _emit(labels, args.output, lambda df, path: df.write.mode("overwrite").option("header", True).csv(path))
    elif args.job == "generate":
        write_points(generate_points(spark, args.points, args.k, args.stddev, args.range, args.seed),
                     f"{args.output}/points")
        write_centroids(generate_centers(spark, args.k, args.range, args.seed), f"{args.output}/centers")
    return 0


if __name__ == "__main__":
    sys.exit(main())

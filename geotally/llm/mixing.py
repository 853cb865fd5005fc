"""Mix sources to target weights by Poisson replication.

A source that should supply r times its own text has each of its documents
repeated a Poisson number of times with mean r. The number comes from inverting
the distribution at a uniform draw hashed from the document's id, so it is the
same in every run and needs no look at other documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.session import job_folder
from geotally.sources.tables import read_table

#: Sources up to this number are joined as a broadcast table (under 100 MB with usual rates), more by a shuffle.
BROADCAST_SOURCES = 100_000


def poisson_table(rate: float) -> list[float]:
    """Cumulative probabilities of 0, 1, 2, ... up to where the rest is below 1e-15."""
    if not rate > 0:
        return [1.0]
    k = np.arange(int(rate + 12 * rate**0.5 + 20))
    return np.cumsum(np.exp(k * np.log(rate) - rate - np.array([lgamma(x + 1) for x in k]))).tolist()


def source_rates(docs: DataFrame, source: str, text: str, weights: Mapping[str, float] | None, target_bytes: int | None) -> DataFrame:
    """Per source: its bytes, mean repetitions ``rate`` and their cumulative distribution ``odds``.

    Without ``weights`` all sources weigh the same; sources that ``weights``
    leaves out weigh nothing. The mix holds ``target_bytes`` of text, by default
    as much as the input.
    """
    sizes = docs.groupBy(docs[source].alias("source")).agg(F.sum(F.coalesce(F.octet_length(docs[text]), F.lit(0)) + F.lit(1)).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select("source", "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = sizes.agg(F.sum("bytes"), F.sum("weight")).first()
    goal = float(target_bytes if target_bytes is not None else total[0] or 0) / float(total[1] or 1)

    def with_odds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            f["odds"] = [poisson_table(r) for r in f["rate"]]
            yield f

    rates = sizes.select("source", "bytes", (F.col("weight") * goal / F.col("bytes")).alias("rate"))
    return rates.mapInPandas(with_odds, "source string, bytes long, rate double, odds array<double>")


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, target_bytes: int | None = None, seed: int = 17,
                doc_id: str = "doc_id", text: str = "text", source: str = "source", copy: str = "copy") -> DataFrame:
    """Repeat or drop documents so that every source supplies its share of the text, in a random global order.

    Returns the columns of ``docs`` and ``copy``, which numbers the repetitions
    of a document from 1 (a column of that name is replaced). A null source is a
    source of its own, which no weight can name. Rows that share an id are
    repeated equally often. Null texts count as empty.
    """
    folder = job_folder(docs.sparkSession, "source-rates")
    source_rates(docs, source, text, weights, target_bytes).write.parquet(folder)
    rates = docs.sparkSession.read.parquet(folder).select(F.col("source").alias("__source"), F.col("odds").alias("__odds"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)
    joined = docs.join(rates, F.col(source).eqNullSafe(F.col("__source"))).withColumn("__draw", draw)
    times = joined.withColumn("__times", F.size(F.filter("__odds", lambda p: p < F.col("__draw")))).where("__times > 0")
    copies = times.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("__times"))))
    place = F.xxhash64(F.col(doc_id), F.col(copy), F.lit(seed + 1))
    kept = [c for c in docs.columns if c.lower() != copy.lower()]
    return copies.withColumn("__place", place).select(*kept, copy, "__place").repartition("__place").sortWithinPartitions("__place").drop("__place")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table remixed so that every source supplies the same amount of text."""
    return mix_sources(read_table(spark, tables_dir, "documents"))

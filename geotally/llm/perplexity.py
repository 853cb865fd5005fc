"""Quality classifier: perplexity under a Kneser-Ney language model of trusted text.

The model is an interpolated modified Kneser-Ney model over bytes. Its counts
are tables: each order's continuation counts come from the next higher order,
and joins on context and suffix turn counts into probabilities. For scoring the
tables are sharded by the two bytes before the predicted one, which all orders
above two share, so any number of bounded shards together score a text exactly.

A text is rejected when its cross-entropy lies above a quantile, per language,
of that of trusted texts that the model was not trained on.

A few insults hardly change the average of a long text. So a second model can
learn from unwanted texts, and a text is also rejected when runs of bytes that
are much likelier there than in trusted text make up more of it than of nearly
all trusted texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.text import grouped, utf8
from geotally.session import job_folder
from geotally.sources.tables import read_table

ORDER = 5


@dataclass(frozen=True)
class PerplexitySettings:
    """``quantile`` of trusted texts passes; one trusted text in ``held_out`` is
    kept from training to find it. A language with fewer than ``least_texts`` of
    those uses the quantile over all languages. ``prior_bytes`` of average text
    are added to each text, so that chance does not reject short ones. A byte
    counts as unwanted by what its log likelihood ratio exceeds ``margin``."""

    quantile: float = 0.998
    held_out: int = 4
    least_texts: int = 30
    prior_bytes: int = 150
    margin: float = 1.0
    shard_rows: int = 4_000_000
    broadcast_ids: int = 5_000_000


def grams(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The last ``ORDER`` bytes up to every byte as one integer; bytes before a text count as 0."""
    out = raw.astype(np.int64)
    place = np.arange(len(raw)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER):
        out[back:] |= np.where(place[back:] >= back, raw[:-back], 0).astype(np.int64) << (8 * back)
    return out


def count_grams(texts: DataFrame) -> DataFrame:
    """Counts ``(gram, n)`` of all ``ORDER``-byte runs of a one-column table of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pd.Series(dtype=np.int64)
        for group in grouped(batches, 0, 4 << 20):
            codes, found = pd.factorize(grams(*utf8(group.column(0))))
            total = total.add(pd.Series(np.bincount(codes, minlength=len(found)), index=found), fill_value=0)
            if len(total) > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(total.index, pa.int64()), pa.array(total.to_numpy(np.int64))], ["gram", "n"])
                total = pd.Series(dtype=np.int64)
        if len(total):
            yield pa.RecordBatch.from_arrays([pa.array(total.index, pa.int64()), pa.array(total.to_numpy(np.int64))], ["gram", "n"])

    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2, and 3 or more."""
    row = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (float(x) for x in row)
    if not min(n1, n2, n3, n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1))


def train(texts: DataFrame, folder: str) -> DataFrame:
    """Fit the model on a one-column table of texts and write it to ``folder``.

    Returns rows ``(size, key, kind, value)``: for ``kind`` 0 the log
    probability of the last of ``size`` bytes after the others, for ``kind`` 1
    the log weight that the context ``key`` leaves to shorter contexts.
    """
    spark = texts.sparkSession
    count_grams(texts).write.parquet(f"{folder}/counts={ORDER}")
    levels = {ORDER: spark.read.parquet(f"{folder}/counts={ORDER}")}
    for size in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))
        levels[size + 1].groupBy(suffix.alias("gram")).agg(F.count("*").alias("n")).write.parquet(f"{folder}/counts={size}")
        levels[size] = spark.read.parquet(f"{folder}/counts={size}")

    lower, out = None, []
    for size in range(1, ORDER + 1):
        d = discounts(levels[size])
        taken: Column = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        rows = levels[size].select("gram", "n", taken.alias("taken"), F.shiftright("gram", 8).alias("context"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("left")).select("context", "total", (F.col("left") / F.col("total")).alias("left"))
        known = rows.join(contexts, "context")
        if lower is None:
            p = known.withColumn("below", F.lit(1 / 256))
        else:
            p = known.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")),
                           F.col("gram").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1)) == F.col("suffix"))
        p.select("gram", ((F.col("n") - F.col("taken")) / F.col("total") + F.col("left") * F.col("below")).alias("p")).write.parquet(f"{folder}/p={size}")
        lower = spark.read.parquet(f"{folder}/p={size}")
        out += [lower.select(F.lit(size).alias("size"), F.col("gram").alias("key"), F.lit(0).alias("kind"), F.log("p").alias("value")),
                contexts.select(F.lit(size).alias("size"), F.col("context").alias("key"), F.lit(1).alias("kind"), F.log("left").alias("value"))]
    model = out[0]
    for part in out[1:]:
        model = model.union(part)
    model.write.parquet(f"{folder}/model")
    return spark.read.parquet(f"{folder}/model")


def _shards(model: DataFrame, rows: int) -> tuple[np.ndarray, list[DataFrame]]:
    """Shard of each pair of preceding bytes, and the rows of each shard; orders 1 and 2 go to all."""
    last = F.when(F.col("kind") % 2 == 0, F.shiftright("key", 8)).otherwise(F.col("key")).bitwiseAND(F.lit(0xFFFF))
    long = model.where("size > 2").withColumn("pair", last)
    sizes = long.groupBy("pair").agg(F.count("*").alias("n")).toPandas()  # at most 65,536 rows
    of_pair, filled, shard = np.zeros(1 << 16, np.int64), 0, 0
    for pair, n in zip(sizes["pair"], sizes["n"]):
        if filled and filled + n > rows:
            filled, shard = 0, shard + 1
        of_pair[pair], filled = shard, filled + n
    if not shard:
        return of_pair, [model]
    lookup = model.sparkSession.createDataFrame(pd.DataFrame({"pair": np.arange(1 << 16), "shard": of_pair}))
    dealt = long.join(F.broadcast(lookup), "pair")
    short = model.where("size <= 2")
    return of_pair, [short.union(dealt.where(F.col("shard") == k).select(*short.columns)) for k in range(shard + 1)]


_NOTHING = np.array([-1]), np.zeros(1)


class _Tables:
    """One shard of the models as sorted arrays."""

    def __init__(self, parts: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]):
        self.parts = parts

    def find(self, size: int, kind: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own, values = self.parts.get((size, kind), _NOTHING)
        at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
        return own[at] == keys, values[at]

    def log_p(self, found: np.ndarray, model: int = 0) -> np.ndarray:
        """Log probability of the last byte of each ``ORDER``-byte run; the second model has kinds 2 and 3."""
        out, open_ = np.zeros(len(found)), np.ones(len(found), bool)
        for size in range(ORDER, 0, -1):
            at = np.flatnonzero(open_)
            key = found[at] & ((1 << 8 * size) - 1)
            hit, value = self.find(size, 2 * model, key)
            out[at[hit]] += value[hit]
            open_[at[hit]] = False
            at, key = at[~hit], key[~hit]
            hit, value = self.find(size, 2 * model + 1, key >> 8)
            out[at[hit]] += value[hit]
        out[open_] -= np.log(256)
        return out


def score(docs: DataFrame, model: DataFrame, settings: PerplexitySettings = PerplexitySettings()) -> DataFrame:
    """Bytes and negative log likelihood ``(id, lang, bytes, loss, unwanted)`` of texts given as (id, lang, text).

    ``unwanted`` sums how much likelier bytes are under the second model, if there is one. Rows that share id and language are scored as one text.
    """
    of_pair, shards = _shards(model, settings.shard_rows)
    out = None
    for k, shard in enumerate(shards):
        rows = shard.orderBy("size", "kind", "key").toArrow()
        size, kind, key, value = (rows[c].to_numpy() for c in ("size", "kind", "key", "value"))
        table = size.astype(np.int64) * 4 + kind
        cuts = [0, *(np.flatnonzero(np.diff(table)) + 1).tolist(), len(table)]
        parts = {(int(size[i]), int(kind[i])): (key[i:j], value[i:j]) for i, j in zip(cuts, cuts[1:]) if j > i}
        del rows
        if (1, 0) not in parts:
            raise ValueError("the model is empty: there is no trusted text to learn from")
        tables, both = docs.sparkSession.sparkContext.broadcast(_Tables(parts)), (1, 2) in parts

        def run(batches: Iterator[pa.RecordBatch], k=k, tables=tables, both=both) -> Iterator[pa.RecordBatch]:
            for group in grouped(batches, 2):
                raw, offsets = utf8(group.column(2))
                codes, found = pd.factorize(grams(raw, offsets))
                mine = of_pair[(found >> 8) & 0xFFFF] == k
                loss = np.where(mine, -tables.value.log_p(found), 0.0)
                more = np.where(mine, np.maximum(loss + tables.value.log_p(found, 1) - settings.margin, 0.0), 0.0) if both else np.zeros(len(found))
                sums, over = (np.concatenate(([0.0], np.cumsum(x[codes]))) for x in (loss, more))
                seen = np.concatenate(([0], np.cumsum(mine[codes])))
                yield pa.RecordBatch.from_arrays([group.column(0), group.column(1), pa.array(np.diff(seen[offsets])), pa.array(np.diff(sums[offsets])), pa.array(np.diff(over[offsets]))],
                                                 ["id", "lang", "bytes", "loss", "unwanted"])

        kind = docs.schema["id"].dataType.simpleString()
        part = docs.mapInArrow(run, f"id {kind}, lang string, bytes long, loss double, unwanted double")
        out = part if out is None else out.union(part)
    return out.groupBy("id", "lang").agg(F.sum("bytes").alias("bytes"), F.sum("loss").alias("loss"), F.sum("unwanted").alias("unwanted"))


def _listed(listed: DataFrame, s: PerplexitySettings) -> DataFrame:
    """The different ids of a one-column table, sent to every executor if they are few enough, so that joining moves no text."""
    ids = listed.select(F.col(listed.columns[0]).alias("id")).where("id is not null").distinct()
    return F.broadcast(ids) if ids.count() <= s.broadcast_ids else ids


def perplexity_filter(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                      settings: PerplexitySettings = PerplexitySettings(), unwanted: DataFrame | None = None) -> DataFrame:
    """Perplexity and verdict ``(doc_id, perplexity, threshold, kept)`` of every document.

    ``trusted`` is a one-column table of ids of documents known to be good; the
    model learns from all of their text but what is held out to set thresholds.
    Null and empty texts have no perplexity and are rejected. Rows that share id
    and language are judged as one. No documents give no rows; documents without any
    trusted text among them fail. Texts of any length are scored whole, and columns
    other than the three named ones are ignored.
    ``threshold`` applies to the perplexity with the prior text added.
    ``unwanted`` is a one-column table of ids of documents whose kind of text is
    to go even where it is fluent; without it, perplexity alone decides.
    """
    spark, s = docs.sparkSession, settings
    folder = job_folder(spark, "perplexity")
    own = docs.select(docs[doc_id].alias("id"), docs[lang].cast("string").alias("lang"), docs[text].alias("text"))
    if own.isEmpty():
        return own.selectExpr("id as doc_id", "0D as perplexity", "0D as threshold", "false as kept")
    near = _listed(trusted, s)
    aside = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(s.held_out)) == 0
    model = train(own.join(near.where(~aside), "id", "left_semi").select("text"), folder)
    if unwanted is not None:
        model = model.union(train(own.join(_listed(unwanted, s), "id", "left_semi").select("text"), f"{folder}/unwanted").withColumn("kind", F.col("kind") + 2))
    score(own, model, s).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")

    sample = scores.where("bytes > 0").join(near.where(aside), "id", "left_semi")
    total = sample.agg(F.sum("loss"), F.sum("bytes")).first()
    mean = (total[0] or 0.0) / (total[1] or 1)
    loss = (F.col("loss") + s.prior_bytes * mean) / (F.col("bytes") + s.prior_bytes)
    share = F.col("unwanted") / (F.col("bytes") + s.prior_bytes)
    both = [F.percentile_approx(loss, s.quantile, 10_000).alias("limit"), F.percentile_approx(share, s.quantile, 10_000).alias("most")]
    pooled = [float("inf") if x is None else x for x in sample.agg(*both).first()]
    limits = sample.groupBy(F.col("lang").alias("of")).agg(*both, F.count("*").alias("n")).where(F.col("n") >= s.least_texts).drop("n")
    judged = scores.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").withColumns(
        {"limit": F.coalesce("limit", F.lit(pooled[0])), "most": F.coalesce("most", F.lit(pooled[1]))})
    return judged.select(F.col("id").alias("doc_id"), F.when(F.col("bytes") > 0, F.exp(F.col("loss") / F.col("bytes"))).alias("perplexity"),
                         F.exp("limit").alias("threshold"), ((F.col("bytes") > 0) & (loss <= F.col("limit")) & (share <= F.col("most"))).alias("kept"))


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that the ``labels`` table marks as good and not toxic."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def toxic_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that the ``labels`` table marks as toxic."""
    return read_table(spark, tables_dir, "labels").where("toxic = 1").select("doc_id")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table by models of its trusted and its toxic documents."""
    return perplexity_filter(read_table(spark, tables_dir, "documents"), trusted_ids(spark, tables_dir), unwanted=toxic_ids(spark, tables_dir))

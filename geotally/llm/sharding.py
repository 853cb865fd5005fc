"""Stable shards for records by weighted rendezvous hashing.

Every shard draws a score for each key from a hash of key and shard, and the
highest score wins. A new shard therefore only takes records over to itself, and
no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.sources.tables import read_table

#: Numbering splits every shard into this many ranges of records, so no task sees a whole shard.
NUMBERING_BUCKETS = 256


def _score(key_hash: Column, shard: int, weight: float) -> Column:
    draw = (F.shiftrightunsigned(F.xxhash64(key_hash, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
    return F.lit(-float(weight)) / F.log(draw)


def with_shards(rows: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", grown: str | None = None,
                grown_weight: float = 1.0) -> DataFrame:
    """Add the shard of every row, from 0 to ``len(weights) - 1``, by its key alone.

    A shard gets rows in proportion to its weight. ``grown`` names a second
    column for the shard after one more, of ``grown_weight``, has joined. Equal
    keys share a shard; null keys count as one key. Columns of the new names
    are replaced.
    """
    if not weights or min(weights) <= 0 or grown_weight <= 0:
        raise ValueError("every shard needs a weight above 0")
    key_hash = F.xxhash64(rows[key].cast("string"))
    scores = F.array(*(_score(key_hash, i, w) for i, w in enumerate(weights)))
    found = (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    added = {shard: found}
    if grown:
        added[grown] = F.when(_score(key_hash, len(weights), grown_weight) > F.array_max(scores), len(weights)).otherwise(found)
    return rows.withColumns(added)


def with_slots(rows: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in an order fixed by hash and key.

    Each shard is numbered in ``NUMBERING_BUCKETS`` parts; a table of at most
    shards x buckets counts gives each part its first number.
    """
    part = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(NUMBERING_BUCKETS)).cast("int")
    dealt = rows.withColumn("__part", part)
    counts = dealt.groupBy(F.col(shard).alias("__shard"), F.col("__part").alias("__own")).agg(F.count("*").alias("__n"))
    before = Window.partitionBy("__shard").orderBy("__own").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("__shard", "__own", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    within = Window.partitionBy(shard, "__part").orderBy(key)
    numbered = dealt.withColumn("__at", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(firsts), (F.col(shard) == F.col("__shard")) & (F.col("__part") == F.col("__own")))
            .withColumn(slot, (F.col("__first") + F.col("__at")).cast("long"))
            .drop("__part", "__shard", "__own", "__first", "__at"))


def shard_documents(docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` equal shards by its id.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: size is
    the UTF-8 length plus 8 bytes, ``slot`` numbers the documents of a shard
    from 0, and ``grown_shard`` is the place with one more shard. A null text
    counts as empty. Other columns are ignored, and repeated rows each get a slot.
    """
    content = F.coalesce(docs[text], F.lit(""))
    own = docs.select(docs[doc_id].alias("doc_id"), (F.octet_length(content) + 8).cast("long").alias("size"),
                      F.crc32(content.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = with_slots(with_shards(own, "doc_id", [1.0] * shards, grown="grown_shard"), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of the whole ``documents`` table."""
    return shard_documents(read_table(spark, tables_dir, "documents"))

"""Turn the ``documents`` table into token ids of clean, distinct and well-mixed text.

Each stage takes the rows its predecessor kept, and its result is written before
the next one starts, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.llm.bpe import default_vocabulary, encode, read_ranks
from geotally.llm.line_dedup import without_repeated_lines
from geotally.llm.minhash_dedup import minhash_dedup
from geotally.llm.mixing import mix_sources
from geotally.llm.perplexity import perplexity_filter, toxic_ids, trusted_ids
from geotally.session import job_folder
from geotally.sources.tables import read_table


def _drop(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return docs.join(verdicts.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds unlikely, and toxic ones."""
    return _drop(docs, perplexity_filter(docs, trusted_ids(spark, sf_dir), unwanted=toxic_ids(spark, sf_dir)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match an earlier line."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _drop(docs, minhash_dedup(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source supplies the same amount of text, in random order."""
    return mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids; the vocabulary lies in the folder named by TOKENIZER_DIR."""
    return encode(docs, read_ranks(default_vocabulary()))


STAGES = [
    ("quality classifier", keep_fluent),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written as Parquet and read again."""
    folder = job_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs

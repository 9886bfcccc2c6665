"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, root) and returns the documents it keeps, in their
own columns; the last adds the ``shard``.  Between stages the documents are written
to the cluster's shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm import contamination, mixing, quality, sharding, simhash
from roster.llm.tables import documents, stored

SHARDS = 40


def drop_poor_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule.

    Null and empty texts have too few words and go; equal rows stay or go together.
    """
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest id, one without an id last.

    Different texts under one id are documents of their own; of rows with equal id and text one stays.
    """
    return simhash.keep_one_per_group(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark items; every text is judged by itself, and null and empty texts stay."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, longer ones with better odds.

    A null source is a source of its own; equal rows are drawn alike.
    """
    return mixing.mix(docs, mixing.length_favour(F.col("text")))


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the shard that each belongs to; equal texts, null among them, share one."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

"""Named jobs over the text tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm import (
    archives,
    clustering,
    contamination,
    licences,
    mixing,
    odd_sketch,
    personal_data,
    quality,
    repeats,
    sharding,
    simhash,
)
from roster.llm.tables import documents


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(documents(spark, root), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 40 shards of near equal bytes; equal texts stay together."""
    index = sharding.shard_index(documents(spark, root), shards=40)
    return index.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality measures and whether the filter keeps it."""
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    measured = quality.quality_measures(documents(spark, root).select("doc_id", "text", "lang"))
    measured = measured.select("row.doc_id", "measures.*", failed.alias("base_failed"), (~failed & quality.verdict(m)).alias("kept"))
    return measured.drop("n_judged_words", "n_units", "n_spaced_words")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words that the mix takes from it."""
    sizes = mixing.mix_sizes(documents(spark, root), mixing.length_favour(F.col("text")))
    return sizes.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark item, exactly or with few edits."""
    return contamination.contaminated(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """The ``pages`` table packed into web archives and read back, a row per record."""
    records = archives.archive_round_trip(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The passages of documents that match a licence template, wherever they stand in the text."""
    return licences.find_licences(documents(spark, root))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts of personal data by format and all spans, those found by context included."""
    found = personal_data.personal_data(documents(spark, root))

    def count(kind: int, name: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{name}")

    counts = [count(*kind) for kind in enumerate(personal_data.KINDS)]
    every = personal_data.joined(F.sort_array(F.concat("spans", "added")))
    return found.select("doc_id", *counts, F.sha2(personal_data.joined(F.col("spans")), 256).alias("base_sha256"), every.alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes covered by earlier passages of 100 bytes, and the hash of what is left."""
    kept = repeats.without_repeats(documents(spark, root))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id of those that share 85% of their word shingles, directly or over others."""
    groups = odd_sketch.similar_groups(documents(spark, root), shingle=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector of ``embeddings`` with its cluster after five rounds of k-means, and how tight the clusters are."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return clustering.cluster_vectors(vectors, clusters=40, rounds=5, dims=64, scale=256, salt="2:")

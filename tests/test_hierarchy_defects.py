"""Orphans, cycles and deep chains on made-up hierarchies."""

from pyspark.sql import functions as F

from roster.operators.hierarchy import chain_lengths, defects


def _found(chains):
    return sorted((r["node_id"], r["defect"]) for r in defects(chains, "team", max_depth=2).collect())


def test_each_defect_is_named(spark):
    edges = [("top", None), ("a", "top"), ("b", "a"), ("c", "b"), ("lost", "gone"), ("x", "y"), ("y", "x"), ("into", "x"), ("self", "self"), ("self", "self")]
    cycles = [("into", "cycle"), ("self", "cycle"), ("x", "cycle"), ("y", "cycle")]
    chains = chain_lengths(spark.createDataFrame(edges, "node string, parent string"))
    assert _found(chains) == sorted([("c", "too_deep"), ("lost", "orphan"), *cycles])


def test_a_missing_parent_counts_as_a_step_if_kept(spark):
    edges = spark.createDataFrame([("a", "gone"), ("b", "a"), ("c", "b")], "node string, parent string")
    assert {r["node"]: r["steps"] for r in chain_lengths(edges, keep_missing=True).collect()} == {"a": 1, "b": 2, "c": 3}
    assert {r["node"]: r["steps"] for r in chain_lengths(edges).collect()} == {"a": 0, "b": 1, "c": 2}


def test_an_empty_hierarchy_has_no_defects(spark):
    assert _found(chain_lengths(spark.createDataFrame([], "node string, parent string"))) == []


def test_a_long_chain_and_a_large_cycle(spark):
    chain = spark.range(100_000).select(F.concat(F.lit("n"), "id").alias("node"), F.when(F.col("id") > 0, F.concat(F.lit("n"), F.col("id") - 1)).alias("parent"))
    ring = spark.range(10_000).select(F.concat(F.lit("r"), "id").alias("node"), F.concat(F.lit("r"), (F.col("id") + 1) % 10_000).alias("parent"))
    chains = chain_lengths(chain.union(ring))
    row = chains.agg(F.sum(F.col("cycle").cast("int")), F.max(F.when(~F.col("cycle"), F.col("steps")))).first()
    assert tuple(row) == (10_000, 99_999)
    assert chains.filter("cycle and node like 'n%'").count() == 0

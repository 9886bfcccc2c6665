"""Mixing document sources to target weights by Pareto order sampling.

A source whose target is r times its size is due r copies of each document: the
whole part of r is certain, the rest is the chance of one more.  Documents are
ranked by their random odds divided by the odds of that chance, and taken in this
order until the target is reached: a sample of fixed size with unequal chances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster.llm.quality import WHITE_SPACE
from roster.llm.tables import stored

WEIGHTS, SHARE, MOST = (5.0, 2.0, 1.0), 1.5, 2.0
BINS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(0)).otherwise(F.size(F.split(trimmed, WHITE_SPACE))).cast("long")


def draw(seed: int, *columns: Column) -> Column:
    """A number in (0, 1) that depends on the seed and the values alone."""
    return (F.xxhash64(F.lit(seed), *columns).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Per ``source``: ``source_size`` and ``target``.

    Sources in code point order, null last, get the weights in turn and share
    ``share`` times the total size.  No target exceeds ``most`` times its source;
    what is cut off goes to the others by weight.  Filling the sources in order of
    limit per weight, the common level is the highest that any of them would set.
    The windows run over one row per source.
    """
    everyone = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", (F.sum("source_size").over(everyone) * F.lit(float(share)) - filled) / open_weight)
        .withColumn("target", F.least("limit", F.max("level").over(everyone) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def sampling_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Per ``source`` what ``copies`` needs: ``certain`` copies, the ``odds`` of one more and the rank to ``cut`` at.

    ``sizes`` has ``source``, ``size``, ``drawn`` (see ``draw``) and ``favour``, by
    which a document's odds are multiplied.  The cut is found in two steps, the bin
    of ranks in which the target is reached and the document within it, so no task
    ranks a whole source.
    """
    due = F.try_divide(F.col("target"), F.col("source_size"))
    targets = source_targets(sizes, weights, share, most)
    targets = targets.withColumn("certain", F.coalesce(F.floor(due), F.lit(0)))
    targets = targets.withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size"))
    chance = F.coalesce(F.try_divide(F.col("rest"), F.col("source_size")), F.lit(0.0))
    targets = stored(targets.withColumn("odds", chance / (1 - chance)), "mix-targets")

    open_docs = sizes.join(targets.where("rest > 0").withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    ranked = open_docs.where("size > 0").select("source", "size", "rest", rank().alias("rank"))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * BINS))
    bins = ranked.groupBy("source", "rest", "bin").agg(F.sum("size").alias("size"))
    upto = Window.partitionBy("source").orderBy("bin")
    reached = bins.withColumn("before", F.sum("size").over(upto) - F.col("size"))
    reached = reached.where("before < rest and before + size >= rest").select(F.col("source").alias("of"), "bin", "before")
    reached = stored(reached, "mix-bins")
    within = ranked.join(reached, ranked["source"].eqNullSafe(reached["of"]) & (ranked["bin"] == reached["bin"])).drop(reached["bin"])
    taken = F.sum("size").over(Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    within = within.withColumn("left_out", F.col("before") + taken - F.col("size") / 2 > F.col("rest"))
    cuts = within.groupBy("source", "bin").agg(F.min(F.when(F.col("left_out"), F.col("rank"))).alias("cut"))
    cuts = cuts.select(F.col("source").alias("of"), F.coalesce("cut", (F.col("bin") + 1) / F.lit(BINS)).alias("cut"))
    plan = targets.join(cuts, targets["source"].eqNullSafe(cuts["of"]), "left").drop("of")
    # a source without a cut is taken whole as often as is certain, and once more only if its last bin was not filled
    return stored(plan.withColumn("cut", F.coalesce("cut", F.when(F.col("rest") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))), "mix-plan")


def rank() -> Column:
    """Random odds over inclusion odds, brought into 0 to 1 in the same order."""
    ratio = F.try_divide(F.col("drawn") / (1 - F.col("drawn")), F.col("odds") * F.col("favour"))
    return ratio / (1 + ratio)


def copies() -> Column:
    """How often the mix takes a document, from its ``drawn`` and ``favour`` and its source's plan."""
    return F.col("certain") + F.when(rank() < F.col("cut"), F.lit(1)).otherwise(F.lit(0))


def length_favour(text: Column) -> Column:
    """Odds that grow slowly with the length: 1 for empty texts, 4 for 10,000 characters."""
    return F.log10(F.coalesce(F.length(text), F.lit(0)) + F.lit(10.0))


def mix_sizes(docs: DataFrame, favour: Column | None = None, seed: int = 17, **targets: object) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` (its source's) and ``copies``.

    A null text has size 0; a null source is a source of its own, the last.
    Repeated rows are drawn alike.  An empty table gives no rows.  ``favour``, a
    positive number by document, multiplies its odds of one more copy; without it
    all documents of a source have the same odds.
    """
    favour = F.lit(1.0) if favour is None else favour
    sizes = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), draw(seed, F.col("doc_id"), F.col("text")).alias("drawn"), favour.alias("favour")
    )
    sizes = stored(sizes, "mix-sizes")
    plan = sampling_plan(sizes, **targets).withColumnRenamed("source", "of")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "size", "source_size", "target", copies().alias("copies"))


def mix(docs: DataFrame, favour: Column | None = None, seed: int = 17, **targets: object) -> DataFrame:
    """``docs`` with every row as often as the mix takes it (see ``mix_sizes``), in its own columns."""
    favour = F.lit(1.0) if favour is None else favour
    row = docs.select(
        F.struct(docs["*"]).alias("row"), "source", draw(seed, F.col("doc_id"), F.col("text")).alias("drawn"), favour.alias("favour")
    )
    sizes = row.select("source", "drawn", "favour", word_count(F.col("row.text")).alias("size"))
    plan = sampling_plan(stored(sizes, "mix-sizes"), **targets).withColumnRenamed("source", "of")
    taken = row.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("row", copies().alias("copies"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")

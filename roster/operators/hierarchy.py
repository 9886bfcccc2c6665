"""Ancestor walks over adjacency lists (department to parent, worker to manager).

The walk doubles path length each round: a node's path of length L is
extended by the path of its last node, so a chain of depth D needs about
log2(D) self-joins instead of D.  Each round is checkpointed to the shared
checkpoint folder, which keeps the plan from doubling with the data.
The join key is the last node of a path; many paths can end at the same
ancestor (a top manager), which adaptive execution splits as a skewed join
while the other side stays one row per node.

Rules of the walk: it stops at a NULL parent; at a parent with no row of its
own (which is either kept as the last element or dropped, by option); and
before a node already on the path, the start node included (a cycle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster.session import shared_dir


def _cut_at_repeat(path: Column, start: Column) -> Column:
    """Prefix of ``path`` before the first element equal to ``start`` or to an earlier element."""
    marks = F.transform(
        path,
        lambda x, i: F.when((x == start) | (F.array_position(path, x) < i + 1), i),
    )
    first = F.array_min(F.filter(marks, lambda v: v.isNotNull()))
    return F.when(first.isNull(), path).otherwise(F.slice(path, 1, first))


def walk_ancestors(
    edges: DataFrame,
    node: str = "node",
    parent: str = "parent",
    keep_missing: bool = False,
    max_depth: int | None = None,
) -> DataFrame:
    """Ancestor path of every node, nearest first.

    ``edges`` has one row per node with its parent (NULL at a top).  Returns
    ``node``, ``parent``, ``has_parent_row``, ``path`` (array of ancestor ids,
    unbounded length) and ``cycle`` (the walk ended because the next node was
    already on the path).  With ``keep_missing`` a parent that has no row is
    listed as the last ancestor; without it the walk stops before it.

    With ``max_depth`` the doubling stops once paths can hold that many
    ancestors (about log2(max_depth) rounds) and paths are cut to it; the
    ``cycle`` flag then covers cycles met within that depth only.  Without it
    the walk runs until every path has ended, which detection of cycles and
    over-deep chains needs.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    nodes = edges.select(F.col(node).alias("node"), F.col(parent).alias("parent")).dropDuplicates(["node"])
    present = nodes.select(F.col("node").alias("_p"))
    base = nodes.join(present, nodes["parent"] == present["_p"], "left")
    has_row = base["_p"].isNotNull()
    self_loop = F.coalesce(F.col("parent") == F.col("node"), F.lit(False))
    usable = F.col("parent").isNotNull() & ~self_loop & (has_row | F.lit(keep_missing))
    state = base.select(
        "node",
        "parent",
        has_row.alias("has_parent_row"),
        F.when(usable, F.array(F.col("parent"))).otherwise(F.array().cast("array<string>")).alias("path"),
        (usable & has_row).alias("open"),
        self_loop.alias("cycle"),
    ).checkpoint()
    length = 1
    while (max_depth is None or length < max_depth) and state.filter("open").limit(1).count() > 0:
        b = state.select(
            F.col("node").alias("b_node"),
            F.col("path").alias("b_path"),
            F.col("open").alias("b_open"),
            F.col("cycle").alias("b_cycle"),
        )
        joined = state.join(b, state["open"] & (F.try_element_at(state["path"], F.lit(-1)) == b["b_node"]), "left")
        found = F.col("b_node").isNotNull()
        combined = F.when(found, F.concat(F.col("path"), F.col("b_path"))).otherwise(F.col("path"))
        joined = joined.withColumn("_combined", combined)
        joined = joined.withColumn("_cut", _cut_at_repeat(F.col("_combined"), F.col("node")))
        was_cut = F.size("_cut") < F.size("_combined")
        state = joined.select(
            "node",
            "parent",
            "has_parent_row",
            F.col("_cut").alias("path"),
            (found & F.col("b_open") & (F.size("b_path") == length) & ~was_cut).alias("open"),
            (F.col("cycle") | was_cut | (found & F.col("b_cycle"))).alias("cycle"),
        ).checkpoint()
        length *= 2
    if max_depth is not None:
        state = state.withColumn("path", F.slice("path", 1, max_depth))
    return state.drop("open")


def closure_pairs(walk: DataFrame, max_depth: int = 15, include_self: bool = True) -> DataFrame:
    """(node, ancestor, distance) pairs from a walk, limited to ``max_depth`` steps."""
    pairs = walk.select("node", F.posexplode(F.slice("path", 1, max_depth)).alias("_pos", "ancestor"))
    pairs = pairs.select("node", "ancestor", (F.col("_pos") + 1).cast("int").alias("distance"))
    if include_self:
        pairs = walk.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("distance")).unionByName(pairs)
    return pairs


def chain_lengths(edges: DataFrame, node: str = "node", parent: str = "parent", keep_missing: bool = False) -> DataFrame:
    """Steps from every node to the end of its chain, and whether it runs into a cycle.

    ``edges`` as in ``walk_ancestors``.  Returns ``node``, ``parent``,
    ``has_parent_row``, ``steps`` (meaningless in a cycle) and ``cycle``.  A
    parent without a row counts as a step with ``keep_missing``.

    Each round replaces a node's pointer by that of the node it points to, so
    the pointers reach twice as far and rows keep their size, however long a
    chain is.  Once they reach as far as there are nodes left with a pointer,
    one more round ends every chain that has an end; the rest are cycles.
    """
    shared_dir(edges.sparkSession)
    nodes = edges.select(F.col(node).alias("node"), F.col(parent).alias("parent")).dropDuplicates(["node"])
    present = nodes.select(F.col("node").alias("_p"))
    has_row = F.col("_p").isNotNull()
    state = nodes.join(present, nodes["parent"] == present["_p"], "left").select(
        "node",
        "parent",
        has_row.alias("has_parent_row"),
        F.col("_p").alias("_pointer"),
        (has_row | (F.lit(keep_missing) & F.col("parent").isNotNull())).cast("bigint").alias("steps"),
    ).checkpoint()
    reach, last = 1, False
    while not last:
        left = state.filter(F.col("_pointer").isNotNull()).count()
        if left == 0:
            break
        last = left <= reach
        ahead = state.select(F.col("node").alias("_n"), F.col("_pointer").alias("_next"), F.col("steps").alias("_more"))
        state = state.join(ahead, state["_pointer"] == ahead["_n"], "left").select(
            "node",
            "parent",
            "has_parent_row",
            F.col("_next").alias("_pointer"),
            (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps"),
        ).checkpoint()
        reach *= 2
    return state.withColumn("cycle", F.col("_pointer").isNotNull()).drop("_pointer")


def defects(chains: DataFrame, hierarchy: str, max_depth: int = 15) -> DataFrame:
    """Orphans, cycles and chains of more than ``max_depth`` steps among ``chain_lengths`` rows."""
    found = F.array_compact(
        F.array(
            F.when(F.col("parent").isNotNull() & ~F.col("has_parent_row"), "orphan"),
            F.when(F.col("cycle"), "cycle"),
            F.when(~F.col("cycle") & (F.col("steps") > max_depth), "too_deep"),
        )
    )
    return chains.select(F.lit(hierarchy).alias("hierarchy"), F.col("node").alias("node_id"), F.explode(found).alias("defect"))

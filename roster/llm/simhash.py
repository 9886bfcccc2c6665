"""Near-duplicate documents by SimHash fingerprints searched with BK-trees.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles, so documents that differ in few words differ in few
bits.  Pairs within ``radius`` bits are found with BK-trees: a node's children
are keyed by their Hamming distance to it, and a search with radius r follows
only the edges within r of the query's distance.

The trees are sharded.  The 64 bits are cut into ``radius + 2`` blocks; two
fingerprints within the radius agree on two blocks at least, so each pair of
blocks, with its value, names a shard, and no link crosses shards unseen.  A shard
with very many fingerprints gets several trees of bounded size, and each of its
fingerprints is sent to all of them.  Trees are made where their shard's rows are;
no fingerprints pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster.llm.components import connected_components
from roster.llm.tables import stored

CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, A-Z lower-cased; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words = [b" ".join(words)]
        grams = iter(words)
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        count = min(CHUNK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g, _ in zip(grams, range(count))), np.uint64, count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


class BKTree:
    """Fingerprints as nodes; ``children[n]`` maps a Hamming distance to the child at that distance."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.children: list[dict[int, int]] = [{} for _ in codes]
        values = codes.tolist()
        for new in range(1, len(values)):
            node = 0
            while (child := self.children[node].get(d := (values[node] ^ values[new]).bit_count())) is not None:
                node = child
            self.children[node][d] = new

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each node with the positions of the queries at most ``radius`` bits from it."""
        open_nodes = [(0, np.arange(len(queries)))] if len(self.codes) else []
        while open_nodes:
            node, near = open_nodes.pop()
            away = np.bitwise_count(queries[near] ^ self.codes[node]).astype(np.int16)
            yield node, near[away <= radius]
            for edge, child in self.children[node].items():
                follow = near[np.abs(away - edge) <= radius]
                if len(follow):
                    open_nodes.append((child, follow))


def _tree_links(tree: BKTree, queries: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all that lie within the radius, without those that close a loop.

    The tree's own codes are the first of ``queries``.
    """
    label, links = np.arange(len(queries)), []
    for node, near in tree.within(queries, radius):
        groups = np.unique(label[near])
        if len(groups) > 1:
            links += [(int(queries[groups[0]]), int(queries[g])) for g in groups[1:]]
            label[np.isin(label, groups)] = groups[0]
    return links


def _search(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows (shard, guest, code) in that order: a shard's tree nodes come before its guests."""
    shard, members, guests, tree = None, [], [], None

    def found() -> Iterator[pa.RecordBatch]:
        nonlocal tree
        own = np.array(members, np.int64).view(np.uint64)
        if len(members) + len(guests) > 1 and len(members):
            tree = tree or BKTree(own)
            links = _tree_links(tree, np.concatenate([own, np.array(guests, np.int64).view(np.uint64)]), radius)
            if links:
                ends = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])
        guests.clear()

    for batch in batches:
        for key, guest, code in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != shard:
                yield from found()
                shard, tree = key, None
                members.clear()
            (guests if guest else members).append(code)
            if len(guests) >= CHUNK:
                yield from found()
    yield from found()


def near_links(codes: DataFrame, radius: int = 2, tree_size: int = 1 << 14) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``code`` values within ``radius`` bits."""
    blocks = np.linspace(0, 64, radius + 3).astype(int)
    masks = [sum(((1 << int(blocks[i + 1])) - 1) ^ ((1 << int(blocks[i])) - 1) for i in pair) for pair in combinations(range(radius + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = codes.select(
        "code",
        F.posexplode(F.array(*(F.col("code").bitwiseAND(F.lit(m)) for m in signed))).alias("blocks", "value"),
    )
    large = (
        keyed.groupBy("blocks", "value")
        .count()
        .where(F.col("count") > tree_size)
        .select("blocks", "value", F.ceil(F.col("count") / tree_size).cast("int").alias("trees"))
    )
    placed = keyed.join(large, ["blocks", "value"], "left").withColumn(
        "own", F.pmod(F.xxhash64("code"), F.coalesce("trees", F.lit(1))).cast("int")
    )
    # a link between two trees of a shard is found in the tree of the lower number
    sent = placed.select("blocks", "value", "code", "own", F.explode(F.sequence(F.lit(0), F.col("own"))).alias("tree"))
    shards = (
        sent.select(
            F.struct("blocks", "value", "tree").alias("shard"), (F.col("tree") < F.col("own")).alias("guest"), "code"
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "guest", "code")
    )
    keys = shards.select(F.concat_ws(":", "shard.blocks", "shard.value", "shard.tree").alias("shard"), "guest", "code")
    return keys.mapInArrow(lambda batches: _search(batches, radius), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Per document: its id, ``code`` (the fingerprint as a signed long) and ``component_id``.

    ``component_id`` is the smallest id that is reached over links of at most
    ``radius`` differing bits.  Every row of ``docs`` gives one row: a null text
    counts as empty, texts without words have fingerprint 0 and are linked like
    others, a null id is never a component's id unless all its ids are null.
    Other columns of ``docs`` are not read.
    """

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "code"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, code long"
    rows = stored(rows.mapInArrow(codes, schema), "fingerprints")
    first = rows.groupBy("code").agg(F.min("id").alias("first"))
    groups = connected_components(near_links(first.select("code")))
    members = stored(groups.join(first, groups["node"] == first["code"]).select("component", "code", "first"), "linked")
    linked = members.groupBy("component").agg(F.min("first").alias("linked"))
    linked = members.join(linked, "component").select("code", "linked")
    group_of = first.join(linked, "code", "left").select("code", F.coalesce("linked", "first").alias("component_id"))
    return rows.join(group_of, "code").select(F.col("id").alias(id_col), "code", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest ``doc_id``.

    A document is known by its id and its text, so different texts that share an id
    are judged apart; of equal ids the smaller text hash goes first.  Documents
    without an id come after all others.  Of rows with equal id and text one stays,
    and a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    key = F.struct(number.alias("number"), F.xxhash64(text).alias("part"))
    rows = docs.select(F.struct(docs["*"]).alias("row"), key.alias("key"))
    groups = near_duplicate_groups(rows.select("key", "row.text"), "key", "text", shingle, radius)
    kept = groups.where("key = component_id").select("key").distinct()
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")

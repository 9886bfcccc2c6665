"""Near-duplicate documents by the Jaccard similarity of their shingle sets, found with odd sketches.

1. Every document becomes the set of its distinct word shingles, each a 64-bit
   hash.  Equal sets are one node from here on, however many documents share them.
2. MinHash values, cut into bands, bring together what may be similar: nodes that
   share a band, directly or over others, form a family.
3. Odd sketches decide within a family which pairs to look at.  A sketch folds
   MinHash samples of the set into a bitmap of parities, so the bits that differ
   between two sketches count the samples that only one of the sets has.
4. Pairs that the sketches leave are confirmed on the full sets.

A family's sets are sent once, to the task that compares them.  Families too large
for that are compared band by band, and what is still too large is cut into blocks,
of which every two meet in a task of their own.  Tasks return links that connect what
belongs together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster.llm.components import connected_components
from roster.llm.tables import stored

# A pair at similarity 0.85 shares none of 24 bands of 4 values in 2 of 100 million cases.
BANDS, ROWS = 24, 4
SAMPLE_BITS, SKETCH = 10, 1024
PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
FACTORS = np.random.default_rng(7).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
CHUNK = 1 << 12


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with every bit depending on all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, shingle: int = 3) -> np.ndarray:
    """Sorted hashes of the text's distinct word shingles, A-Z lower-cased.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        grams = mixed(grams * PRIMES[0] + hashes[i : len(words) - width + 1 + i])
    return np.unique(grams)


def band_values(grams: np.ndarray) -> np.ndarray:
    """One value per band of MinHash values; sets that agree on a band's values agree on its value."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), CHUNK):
        np.minimum(least, (short[start : start + CHUNK, None] * FACTORS).min(0), out=least)
    value = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        value = mixed(value * PRIMES[1] + column)
    return value


def odd_sketch(grams: np.ndarray) -> tuple[bytes, int]:
    """Parity bitmap of the set's MinHash samples, and their number.

    A sample is the smallest hash among those with the same first bits; small sets are nearly sampled whole.
    """
    _, first = np.unique(grams >> np.uint64(64 - SAMPLE_BITS), return_index=True)
    places = (grams[first] * PRIMES[2]) >> np.uint64(54)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH) & 1).tobytes(), len(first)


def most_odd_bits(sizes: np.ndarray, samples: np.ndarray, size: int, sampled: int, similarity: float) -> np.ndarray:
    """How many bits the sketches of two sets may differ in if the sets are as similar as asked.

    The expected number, and six deviations of the samples and four of the folding on top.
    """
    union = (sizes + size) / (1 + similarity)
    bins = 1 << SAMPLE_BITS
    drawn = bins * -np.expm1(-union / bins)
    spread = np.sqrt(drawn * similarity * (1 - similarity) * (1 - drawn / union))
    apart = np.maximum(samples + sampled - 2 * (similarity * drawn - 6 * spread - 2), 0)
    kept = (1 - 2 / SKETCH) ** apart
    return SKETCH / 2 * (1 - kept) + 4 * np.sqrt(SKETCH / 4 * (1 - kept**2))


def linked_pairs(
    sets: list[np.ndarray], sketches: np.ndarray, samples: np.ndarray, blocks: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Links between the sets that connect all that are similar, none between what is connected already.

    With two blocks, only pairs across them are compared.
    """
    sizes, label = np.array([len(s) for s in sets]), np.arange(len(sets))
    across = blocks.min() != blocks.max()
    for i, own in enumerate(sets):
        later = np.arange(i + 1, len(sets))
        fits = (label[later] != label[i]) & (np.minimum(sizes[later], sizes[i]) * 100 >= np.maximum(sizes[later], sizes[i]) * percent)
        later = later[fits & (blocks[later] != blocks[i])] if across else later[fits]
        odd = np.bitwise_count(sketches[later] ^ sketches[i]).sum(1, dtype=np.int64)
        near = later[odd <= most_odd_bits(sizes[later], samples[later], len(own), int(samples[i]), percent / 100)]
        for j in near.tolist():
            if label[i] == label[j]:
                continue
            other = sets[j]
            at = np.searchsorted(own, other)
            common = int((own[np.minimum(at, len(own) - 1)] == other).sum())
            if 100 * common >= percent * (len(own) + len(other) - common):
                yield i, j
                label[label == label[j]] = label[i]


def _compare(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows (cell, node, block, text), sorted by cell and node."""
    cell, nodes, blocks, sets = None, [], [], []

    def found() -> Iterator[pa.RecordBatch]:
        if len(nodes) > 1:
            sketches, samples = zip(*map(odd_sketch, sets), strict=True)
            sketches = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(nodes), -1)
            links = list(linked_pairs(sets, sketches, np.array(samples), np.array(blocks), percent))
            if links:
                ends = [pa.array([nodes[pair[k]] for pair in links], pa.binary()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])
        for column in (nodes, blocks, sets):
            column.clear()

    for batch in batches:
        for key, node, block, text in zip(*batch.columns, strict=True):
            if (key := key.as_py()) != cell:
                yield from found()
                cell = key
            if not nodes or nodes[-1] != node.as_py():  # else the same row again
                nodes.append(node.as_py())
                blocks.append(block.as_py())
                sets.append(shingle_set(text.as_py(), shingle))
    yield from found()


def _links(nodes: DataFrame, texts: DataFrame, shingle: int, percent: int, most_sets: int, most_grams: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar ``nodes``, whose texts are found by ``hash`` and ``id``."""
    banded = nodes.select("node", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("sharing")).where("sharing > 1")
    banded = stored(banded.join(shared.drop("sharing"), "band"), "bands")
    families = connected_components(banded.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    member = banded.select("node", "n").distinct().join(families, "node")
    blocks = F.ceil(F.greatest(F.count("*") / most_sets, F.sum("n") / most_grams)).cast("int").alias("blocks")
    member = stored(member.join(member.groupBy("component").agg(blocks), "component"), "families")
    whole = member.where("blocks = 1").select(F.hex("component").alias("cell"), "node", "blocks")
    large = banded.join(member.where("blocks > 1").select("node"), "node")
    by_band = large.join(large.groupBy("band").agg(blocks), "band").select(F.col("band").cast("string"), "node", "blocks")
    placed = whole.union(by_band).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # the cell of two blocks is named by the lower and the higher one
    met = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cells = met.select(F.concat_ws(":", "cell", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "node", "block")
    cells = cells.join(nodes.select("node", "sample.hash", F.col("sample.id").alias("of")), "node")
    rows = cells.join(texts, (texts["hash"] == cells["hash"]) & texts["id"].eqNullSafe(cells["of"]))
    rows = rows.select("cell", "node", "block", "text").repartition("cell").sortWithinPartitions("cell", "node")
    return rows.mapInArrow(lambda batches: _compare(batches, shingle, percent), "a binary, b binary")


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    percent: int = 85,
    most_sets: int = 1 << 11,
    most_grams: int = 1 << 24,
) -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets share at least ``percent`` hundredths of their
    union; ``component_id`` is the smallest id reached over links.  Every row of
    ``docs`` gives one row, repeated rows and ids included.  A null text or one
    without words has no shingles and is linked with nothing, so its component is
    its own id.  A null id is a component's id only if all of its ids are null.
    An empty table gives none, and other columns of ``docs`` are not read.  At most
    ``most_sets`` sets with ``most_grams`` shingles in all are compared at once in a
    task, or a single pair if that is larger.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(2):
                grams = shingle_set(text.as_py(), shingle)
                out.append((len(grams), xxhash.xxh3_128_digest(grams.tobytes()), band_values(grams).view(np.int64) if len(grams) else []))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "hash", "n", "node", "bands"])

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.col(text_col).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(texts.mapInArrow(described, f"id {kind}, hash long, n long, node binary, bands array<long>"), "shingle-sets")
    filled = rows.where("n > 0")
    # equal sets are equal in all that comes from them, so any of their rows will do
    sample, same = F.min(F.struct("hash", "id")).alias("sample"), [F.first(c).alias(c) for c in ("n", "bands")]
    first = stored(filled.groupBy("node").agg(F.min("id").alias("first"), sample, *same), "distinct-sets")
    groups = connected_components(_links(first, texts, shingle, percent, most_sets, most_grams))
    first = first.select("node", "first")
    members = stored(groups.join(first, "node"), "linked")
    least = members.groupBy("component").agg(F.min("first").alias("linked"))
    group_of = first.join(members.join(least, "component").select("node", "linked"), "node", "left")
    group_of = group_of.select("node", F.coalesce("linked", "first").alias("component_id"))
    grouped = filled.select("id", "n", "node").join(group_of, "node").select("id", "n", "component_id")
    every = grouped.union(rows.where("n = 0").select("id", "n", "id"))
    return every.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")

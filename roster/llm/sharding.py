"""Contiguous shards of near equal size over atomic groups of documents.

Documents with equal texts form a group that stays together.  Groups are ordered
by the hash of their text, so every shard is a like mixture and a document's place
follows from its own text.  The shards are the contiguous partition whose largest
shard is as small as possible: the capacity is found by binary search, each trial
filling the shards greedily.

The trials need only the running size at the places where a shard may end.  Spark
first sums the sizes over equal ranges of the hash; only the ranges in which a
shard ends for some capacity that is still possible are then split further, down
to single groups.  What reaches the driver is bounded by the numbers of ranges and
shards, not by the documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster.llm.tables import stored


class Range(NamedTuple):
    """Groups whose hash is in [start, start + 2**bits), their size together, and whether they are one group."""

    start: int
    bits: int
    size: int
    single: bool


def _smallest(low: int, high: int, fits: Callable[[int], bool]) -> int:
    """The smallest capacity in (low, high] that fits; ``high`` does."""
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def _fill(ranges: list[Range], ends: list[int], capacity: int, shards: int, anywhere: bool) -> list[int]:
    """Fill shards greedily; the number of ranges that lie wholly before each shard's end.

    ``anywhere``: a range of several groups may be cut at any point, so no real
    partition gets further; else only between ranges, so a real one gets as far.
    """
    done, cuts = 0, []
    for _ in range(shards):
        k = bisect_right(ends, done + capacity) - 1
        cuts.append(k)
        done = done + capacity if anywhere and k < len(ranges) and not ranges[k].single else ends[k]
    return cuts


def _even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Cuts between ranges, as even as ``capacity`` allows: no shard exceeds it."""
    latest, earliest = [0], [len(ends) - 1]
    for _ in range(shards):
        latest.append(bisect_right(ends, ends[latest[-1]] + capacity) - 1)
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts = [0]
    for i in range(1, shards):
        even = ends[cuts[-1]] + (ends[-1] - ends[cuts[-1]]) / (shards - i + 1)
        k = bisect_left(ends, even)
        k -= k > 0 and even - ends[k - 1] < ends[k] - even
        reach = bisect_right(ends, ends[cuts[-1]] + capacity) - 1
        cuts.append(min(max(k, earliest[shards - i], cuts[-1]), reach))
    return cuts[1:]


def shard_starts(sizes: DataFrame, shards: int, bits: int = 12) -> list[int]:
    """The hashes at which the second and later shards start.

    ``sizes`` has ``place``, the hash, and ``size``.  ``2 ** bits`` ranges are
    summed first; those that matter are split in 64 until the capacity is exact.
    """

    def summed(rows: DataFrame, width: int) -> list[Range]:
        start = F.call_function("shiftleft", F.call_function("shiftright", F.col("place"), F.lit(width)), F.lit(width))
        sums = rows.groupBy(start.alias("start")).agg(F.sum("size"), F.min("place") == F.max("place"))
        return [Range(start, width, int(size), single) for start, size, single in sums.collect()]

    ranges = sorted(summed(sizes, 64 - bits))
    while ranges:
        ends = list(accumulate((r.size for r in ranges), initial=0))
        fits = lambda anywhere: lambda c: _fill(ranges, ends, c, shards, anywhere)[-1] == len(ranges)
        least = _smallest(-1, ends[-1], fits(True))
        enough = _smallest(least - 1, ends[-1], fits(False))
        if least == enough:
            return [ranges[k].start if k < len(ranges) else (1 << 63) - 1 for k in _even_cuts(ends, enough, shards)]
        first, last = _fill(ranges, ends, least, shards, False), _fill(ranges, ends, enough, shards, True)
        open_ = {k for a, b in zip(first, last, strict=True) for k in range(a, min(b + 1, len(ranges))) if not ranges[k].single}
        width = max(ranges[k].bits for k in open_)
        split = {ranges[k].start for k in open_ if ranges[k].bits == width}
        inside = F.call_function("shiftleft", F.call_function("shiftright", F.col("place"), F.lit(width)), F.lit(width))
        finer = summed(sizes.where(inside.isin(sorted(split))), max(0, width - 6))
        ranges = sorted([r for r in ranges if r.bits != width or r.start not in split] + finer)
    return []


def place(text: Column) -> Column:
    """A document's place in the order: the hash of its text, a null text as an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def stored_size(text: Column, overhead: int = 16) -> Column:
    """Bytes of the text in UTF-8 and of its record's frame."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")


def shard_of(where: Column, starts: list[int]) -> Column:
    """The shard of a place: how many later shards start at or before it."""
    later = F.array(*map(F.lit, starts)) if starts else F.array().cast("array<long>")
    return F.size(F.filter(later, lambda start: start <= where))


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with the column ``shard``, 0 to ``shards - 1``; an earlier column of that name is replaced.

    Equal texts share a shard; a null text counts as empty.
    """
    where = place(F.col("text"))
    starts = shard_starts(stored(docs.select(where.alias("place"), stored_size(F.col("text")).alias("size")), "shard-sizes"), shards)
    return docs.withColumn("shard", shard_of(where, starts))


def shard_index(docs: DataFrame, shards: int, parts: int = 64) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its gapless number in the shard.

    Slots are numbered within ``parts`` parts of each shard and moved up by the
    counts of the parts before, so no task numbers a whole shard.
    """
    text = F.col("text")
    rows = docs.select(
        "doc_id", stored_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), place(text).alias("place")
    )
    rows = stored(rows, "shard-sizes")
    part = F.pmod(F.xxhash64("doc_id", "place"), F.lit(parts)).alias("part")
    placed = rows.select("*", shard_of(F.col("place"), shard_starts(rows, shards)).alias("shard"), part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").count()
    counts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "place"))
    numbered = placed.withColumn("number", number).join(counts, ["shard", "part"])
    slot = (F.col("before") + F.col("number") - 1).alias("slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot)

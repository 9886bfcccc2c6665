"""Passages that repeat within or between documents, found to the byte.

A window of ``WINDOW`` bytes is repeated if the same bytes also start earlier: in a
document of a smaller id, or earlier in the same one.  A document is known by its
id ``doc`` and, as texts may share an id or have none, by its text's hash ``part``.  Every window belongs to its
anchor, the part of ``GRAM`` bytes with the smallest hash, so equal windows have
equal anchors at the same offset.  Windows next to each other mostly share their
anchor and are handled as one passage:

1. passages with equal anchor and content are equal in all their windows; all but
   the first are repeated as a whole;
2. where one anchor has passages of different content, the first of each are
   fetched, and each is streamed through a run-compressed index of those before it:
   matching statistics of ``WINDOW`` bytes or more mark its repeated windows.

An anchor with more than ``MANY`` passages, such as a common phrase, would keep one task
busy for long.  Its windows are grouped by their own hashes, over all tasks.

Documents move only for the second step and for cutting out what was found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster.llm.run_index import RunIndex
from roster.llm.tables import stored

WINDOW, GRAM = 100, 32
MANY = 1000
BLOCK, STRETCH = 1 << 20, 1 << 14
_random = np.random.default_rng(7)
_BYTE = _random.integers(0, 1 << 63, 256, np.uint64)
_FACTOR = _random.integers(0, 1 << 63, 12, np.uint64) | np.uint64(1)


def _mix(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    h = a * _FACTOR[k]
    h += b
    h ^= h >> np.uint64(31)
    return h


def hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At every start the hash of ``GRAM`` bytes and that of ``WINDOW`` bytes, a stretch at a time that fits the processor's cache."""
    starts = range(0, max(1, len(text) - WINDOW + 1), STRETCH)
    grams, windows = zip(*(_stretch_hashes(text[at : at + STRETCH + WINDOW - 1]) for at in starts), strict=True)
    return np.concatenate([*(gram[:STRETCH] for gram in grams[:-1]), grams[-1]]), np.concatenate(windows)


def _stretch_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of one stretch, by doubling lengths."""
    by_length, n = {1: _BYTE[text]}, 1
    while 2 * n <= WINDOW:
        by_length[2 * n] = _mix(by_length[n][:-n], by_length[n][n:], n.bit_length())
        n *= 2
    last = by_length[n]
    return by_length[GRAM], _mix(last[: len(text) - WINDOW + 1], last[WINDOW - n :], 11)


def _anchors(gram: np.ndarray, windows: int) -> np.ndarray:
    """For every window the first place of its smallest gram hash."""
    wide, n = WINDOW - GRAM + 1, 1
    # the upper bits of the hash, and below them the place
    bits = np.uint64(len(gram).bit_length())
    best = gram >> bits << bits
    best |= np.arange(len(gram), dtype=np.uint64)
    while 2 * n <= wide:
        best, n = np.minimum(best[:-n], best[n:]), 2 * n
    best = np.minimum(best[:windows], best[wide - n : wide - n + windows])
    best &= (np.uint64(1) << bits) - np.uint64(1)
    return best.astype(np.intp)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts with, per piece, its document, its place there and its length; long texts overlap by a window."""
    docs, places, parts, size = [], [], [], 0
    for batch in batches:
        for doc, part_of, text in zip(*batch.columns, strict=True):
            text = text.as_py()
            for at in range(0, max(1, len(text) - WINDOW + 1), BLOCK):
                part = text[at : at + BLOCK + WINDOW - 1]
                if len(part) >= WINDOW:
                    docs.append((doc.as_py(), part_of.as_py()))
                    places.append(at)
                    parts.append(part)
                    size += len(part)
                if size >= BLOCK:
                    yield np.frombuffer(b"".join(parts), np.uint8), np.array(docs), np.array(places), np.array(list(map(len, parts)))
                    docs, places, parts, size = [], [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(docs), np.array(places), np.array(list(map(len, parts)))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for text, docs, places, lengths in _blocks(batches):
        gram, window = hashes(text)
        anchor = _anchors(gram, len(window))
        ends = np.cumsum(lengths)
        piece = np.repeat(np.arange(len(docs)), lengths)[: len(window)]
        inside = np.arange(len(window)) + WINDOW <= ends[piece]
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])]) | ~inside
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(window)) - 1
        first, last = first[inside[first]], last[inside[first]]
        shape = ((anchor[first] - first) << 8 | last - first).astype(np.uint64)
        content = _mix(_mix(window[first], window[last], 9), shape, 10)
        own = piece[first]
        start = first - (ends - lengths)[own] + places[own]
        group, (doc, part) = gram[anchor[first]], docs[own].astype(np.int64).T.copy()
        # of equal passages here only the first is compared with others; the rest get groups of their own
        order = np.lexsort((start, part, doc, content))
        fresh = np.diff(content[order], prepend=~content[order[:1]]) != 0
        head = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        repeat = np.empty(len(order), bool)
        repeat[order] = (doc[order] != doc[head]) | (part[order] != part[head]) | (start[order] != start[head])
        group = np.where(repeat, _mix(_mix(doc.view(np.uint64) ^ part.view(np.uint64), start.astype(np.uint64), 6), content, 5), group)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(group.view(np.int64)),
                pa.array(content.view(np.int64)),
                pa.array(doc),
                pa.array(part),
                pa.array((start << 16 | (anchor[first] - first) << 8 | last - first + 1).astype(np.int64)),
                pa.array(repeat),
            ],
            ["anchor", "content", "doc", "part", "place", "known"],
        )


def _fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted passages; those of frequent anchors as single windows under their own hashes, without bytes."""
    names = ["anchor", "doc", "part", "place", "passage"]
    for batch in batches:
        for doc, part, text, wanted in zip(*batch.columns, strict=True):
            text, wanted = text.as_py(), wanted.as_py()
            passages = [text[w["place"] >> 16 :][: (w["place"] & 255) + WINDOW - 1] for w in wanted]
            single = [w["many"] for w in wanted]
            anchors = [w["anchor"] for w, apart in zip(wanted, single, strict=True) if not apart]
            places = [w["place"] for w, apart in zip(wanted, single, strict=True) if not apart]
            kept = [passage for passage, apart in zip(passages, single, strict=True) if not apart]
            if any(single):
                apart = [(w["place"], passage) for w, passage in zip(wanted, passages, strict=True) if w["many"]]
                window = hashes(np.frombuffer(b"".join(passage for _, passage in apart), np.uint8))[1].view(np.int64)
                begin = 0
                for place, passage in apart:
                    n = place & 255
                    anchors += window[begin : begin + n].tolist()
                    places += [start << 16 | 1 for start in range(place >> 16, (place >> 16) + n)]
                    begin += len(passage)
                kept += [None] * (len(anchors) - len(kept))
            columns = [pa.array(anchors, pa.int64()), *(pa.array([c.as_py()] * len(anchors), pa.int64()) for c in (doc, part))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(places, pa.int64()), pa.array(kept, pa.binary())], names)


def _laid_out(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts at ``starts`` one after another, each followed by ``end``, and where the ends lie."""
    ends = np.cumsum(lengths + 1) - 1
    taken = symbols[np.repeat(starts - (ends - lengths), lengths + 1) + np.arange(ends[-1] + 1)]
    taken[ends] = end
    return taken, ends


def _repeated(table: pa.Table) -> pa.RecordBatch:
    """Repeated windows among the passages of each anchor.

    The n-th passage of an anchor is streamed through indexes of those before it,
    one for each bit that is set in n: of all pairs of numbers, each differs first in
    one bit.  A symbol in the anchor's place keeps apart what a bit does not compare.
    """
    anchor, doc, part, place = (table[c].to_numpy() for c in ("anchor", "doc", "part", "place"))
    passages = table["passage"].to_pylist()
    lengths = np.array(list(map(len, passages)))
    starts = np.cumsum(lengths + 1) - lengths - 1
    symbols = np.frombuffer(b" ".join([*passages, b""]), np.uint8).astype(np.int32) + 1
    _, group, size = np.unique(anchor, return_index=True, return_counts=True)
    number, size = np.arange(len(anchor)) - np.repeat(group, size), np.repeat(size, size)
    found = np.zeros(len(symbols), bool)
    for bit in range(int(size.max() - 1).bit_length()):
        symbols[starts + (place >> 8 & 255)] = 258 + (number >> bit + 1)
        later = np.flatnonzero(number >> bit & 1)
        earlier = np.flatnonzero((number >> bit & 1 == 0) & ((number >> bit) + 1 << bit < size))
        indexed, stops = _laid_out(symbols, starts[earlier], lengths[earlier], 0)
        streamed, ends = _laid_out(symbols, starts[later], lengths[later], 257)
        match, where = RunIndex(indexed).matching_statistics(streamed, ends, lengths[later])
        hit = np.flatnonzero(match >= WINDOW)
        k, n = np.searchsorted(ends, hit), np.searchsorted(stops, where[hit])
        here, there = hit - (ends - lengths[later])[k], where[hit] - (stops - lengths[earlier])[n]
        k, n = later[k], earlier[n]
        # rows of one document may both hold a place; it does not repeat itself
        apart = (doc[k] != doc[n]) | (part[k] != part[n]) | ((place[k] >> 16) + here != (place[n] >> 16) + there)
        found[(starts[k] + here)[apart]] = True
    edge = np.flatnonzero(np.diff(found, prepend=False, append=False))
    begin, run = edge[::2], edge[1::2] - edge[::2]
    row = np.searchsorted(starts, begin, "right") - 1
    return pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(part[row]), pa.array((place[row] >> 16) + begin - starts[row]), pa.array(run)], ["doc", "part", "start", "windows"])


def _equal_windows(table: pa.Table) -> pa.RecordBatch:
    """All but the first of the windows with equal hashes; a window that is listed twice does not repeat itself."""
    hashed, doc, part, place = (table[c].to_numpy() for c in ("anchor", "doc", "part", "place"))
    _, first, size = np.unique(hashed, return_index=True, return_counts=True)
    first = np.repeat(first, size)
    later = np.flatnonzero((doc != doc[first]) | (part != part[first]) | (place != place[first]))
    found = [doc[later], part[later], place[later] >> 16, np.ones(len(later), np.int64)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["doc", "part", "start", "windows"])


def _decided(table: pa.Table) -> Iterator[pa.RecordBatch]:
    single = table["passage"].is_null()
    for rows, repeated in ((table.filter(single), _equal_windows), (table.filter(pc.invert(single)), _repeated)):
        if len(rows):
            yield repeated(rows)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows; rows come in the order anchor, doc, part, place, and an anchor's are compared together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch) == 0:
            continue
        anchors = batch.column(0).to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != anchors[0]):
            ready = pa.Table.from_batches([*held, batch.slice(0, cut)])
            yield from _decided(ready)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from _decided(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the bytes that repeated windows cover."""
    names = ["doc", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        for doc, text, found in zip(*batch.columns, strict=True):
            text, spans, kept, done = text.as_py(), 0, [], -1
            for run in sorted((r["start"], r["start"] + r["windows"] + WINDOW - 1) for r in found.as_py() or []):
                if run[0] > done:
                    kept.append(text[max(done, 0) : run[0]])
                    spans += 1
                done = max(done, run[1])
            kept = b"".join([*kept, text[max(done, 0) :]])
            row = [doc.as_py(), len(text), len(text) - len(kept), spans, kept]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row[:4]] + [pa.array([kept], pa.binary())], names)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of repeated windows: ``doc``, ``part``, ``start`` and the number of ``windows``; ``docs`` has ``doc``, ``part`` and ``text`` (binary)."""
    passages = docs.mapInArrow(_passages, "anchor long, content long, doc long, part long, place long, known boolean")
    same = Window.partitionBy("anchor", "content").orderBy("doc", "part", "place")
    anchor = Window.partitionBy("anchor")
    here = F.struct("doc", "part", "place")
    ranked = passages.select(
        "*",
        (F.col("known") | (F.first(here).over(same) != here)).alias("repeat"),
        (F.min("content").over(anchor) != F.max("content").over(anchor)).alias("mixed"),
        (F.count("*").over(anchor) > MANY).alias("many"),
    )
    ranked = stored(ranked.where("repeat or mixed").select("anchor", "doc", "part", "place", "repeat", "many"), "repeats")
    whole = ranked.where("repeat").select("doc", "part", F.expr("place >> 16").alias("start"), F.expr("place & 255").alias("windows"))
    wanted = ranked.where("not repeat").distinct().groupBy("doc", "part").agg(F.collect_list(F.struct("anchor", "place", "many")).alias("wanted"))
    fetched = docs.dropDuplicates(["doc", "part"]).join(wanted, ["doc", "part"]).select("doc", "part", "text", "wanted").mapInArrow(_fetched, "anchor long, doc long, part long, place long, passage binary")
    in_order = fetched.repartition("anchor").sortWithinPartitions("anchor", "doc", "part", "place")
    return whole.union(in_order.mapInArrow(_compared, "doc long, part long, start long, windows long"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    Bytes are those of UTF-8; a null text is empty, texts shorter than a window keep
    everything.  Rows of equal id and text are copies of one document and don't repeat
    each other.  Different texts of one id are documents of their own, in the order of
    their hashes; those without an id come after all others.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(number.alias("doc"), F.xxhash64(text).alias("part"), text.cast("binary").alias("text"))
    found = repeated_windows(texts).groupBy("doc", "part").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    cut = texts.join(found, ["doc", "part"], "left").select("doc", "text", "found")
    kept = cut.mapInArrow(_cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("doc", "doc_id").withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))

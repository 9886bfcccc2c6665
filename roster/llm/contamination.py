"""Benchmark items that occur in documents, exactly or with few edits.

An item is cut into sections, and of each section some pieces of ``PIECE`` bytes are looked for,
the rarest ones and a few more than its share of the edits.  In a copy within the limit, one
section has no more than that share.  An edit spoils at most one piece, so that section still has
the others, each moved by no more than the number of edits.  Places with that many pieces of a
section are compared with its parts and then with the whole item by exact edit distance, so no
copy within the limit is missed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of fewer bytes are looked for as they are, as whole words; others have more pieces than edits.
SHORT = 16
PIECE, HASH_BITS = 4, 20
#: A copy of a section keeps this many of the pieces looked for, or as many as the section can have.
SECTION, ENOUGH = 256, 6
BLOCK_BYTES = 16 << 20
_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_CHUNK, _MARGIN, _LANES = 1 << 16, 1 << 9, 1 << 13
#: Where the place in the text and the section begin in a number that has the piece in its lowest bits.
_PLACE_AT, _SECTION_AT = 6, 24
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def normalised(text: bytes | None) -> bytes:
    """A-Z lower-cased and white space as blanks; positions stay the same."""
    return (text or b"").lower().translate(_SPACE)


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Smallest edit distance of the item to any part of the text, with bit-parallel columns."""
    size = len(item)
    full, high = (1 << size) - 1, 1 << (size - 1)
    match: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        match[c] |= 1 << i
    plus, minus, score = full, 0, size
    best = size
    for c in text:
        equal = match.get(c, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += bool(up & high) - bool(down & high)
        best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
    return best


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """At every start the hash of ``PIECE`` bytes; equal bytes have equal hashes."""
    n = max(0, len(text) - PIECE + 1)
    code = np.zeros(n, np.uint32)
    for k in range(PIECE):
        code |= text[k : k + n].astype(np.uint32) << np.uint32(8 * k)
    return (code * np.uint32(2654435761) >> np.uint32(32 - HASH_BITS)).astype(np.intp)


def rarest_pieces(cost: np.ndarray, spare: np.ndarray, count: int | None = None) -> np.ndarray:
    """Per row the starts of its ``count`` pieces, with ``spare`` bytes left out between or around them, of least total cost.

    ``cost`` has a column for every start.  Without ``count``, as many pieces as fit.
    """
    count = count or cost.shape[1] // PIECE
    skips = np.arange(cost.shape[1] - PIECE * (count - 1))
    allowed, steps = np.where(skips <= spare[:, None], 0.0, np.inf), []
    total = allowed
    for k in range(count):
        # the cheapest way to have left out at most so many bytes before this piece
        least = np.minimum.accumulate(total, axis=1)
        steps.append(np.maximum.accumulate(np.where(total == least, skips, 0), axis=1))
        total = least + cost[:, PIECE * k : PIECE * k + len(skips)] + allowed
    skipped, starts = np.argmin(total, axis=1), np.empty((len(cost), count), np.int64)
    for k in reversed(range(count)):
        starts[:, k] = PIECE * k + skipped
        skipped = steps[k][np.arange(len(cost)), skipped]
    return starts


def _runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first``, ``first`` + 1 and so on, ``count`` numbers for each row."""
    runs = np.repeat(first - np.cumsum(count) + count, count)
    runs += np.arange(len(runs))
    return runs


class ItemIndex:
    """The rarest pieces of all items, by hash.

    An item is cut into sections of at most ``SECTION`` bytes, and these into parts of at most 64, a machine word of letters.
    """

    def __init__(self, items: list[tuple[object, bytes]], most: float):
        self.items = items
        self.slack = [int(most * len(item)) if len(item) >= SHORT else 0 for _, item in items]
        self.letters = np.frombuffer(b"".join(item for _, item in items), np.uint8)
        sections, at = [], 0
        for n, (_, item) in enumerate(items):
            count = -(-len(item) // SECTION) if len(item) >= PIECE else 0
            cuts = [len(item) * k // count for k in range(count + 1)] if count else []
            sections += [(n, cut, at + cut, end - cut, self.slack[n] // count) for cut, end in zip(cuts, cuts[1:], strict=False)]
            at += len(item)
        table = np.array(sections, np.int64).reshape(-1, 5)
        pieces = np.minimum(table[:, 3] // PIECE, table[:, 4] + ENOUGH)
        order = np.argsort(pieces - table[:, 4], kind="stable")
        #: Per section its item, its places in the item and in ``letters``, its share of the edits and the pieces
        #: that a copy keeps, fewest first.
        self.item, self.offset, begin, length, self.edits = table[order].T
        pieces = pieces[order]
        self.needed = pieces - self.edits
        #: Per part its place in the section and in ``letters`` and its size; those of a section follow each other.
        self.parts = -(-length // 64)
        self.first_part = np.cumsum(self.parts) - self.parts
        own, k = np.repeat(np.arange(len(length)), self.parts), _runs(np.zeros_like(self.parts), self.parts)
        self.inside = length[own] * k // self.parts[own]
        self.begin, self.size = begin[own] + self.inside, length[own] * (k + 1) // self.parts[own] - self.inside

        hashed = gram_hashes(np.append(self.letters, np.zeros(PIECE, np.uint8)))
        common = np.bincount(hashed, minlength=1 << HASH_BITS)
        keys, places = [np.zeros(0, np.intp)], [np.zeros(0, np.int64)]
        for size, count in np.unique(np.stack([length, pieces]), axis=1).T.tolist():
            alike = np.flatnonzero((length == size) & (pieces == count))
            for some in np.split(alike, range(1024, len(alike), 1024)):
                grams = hashed[begin[some][:, None] + np.arange(size - PIECE + 1)]
                starts = rarest_pieces(common[grams], np.full(len(some), size - PIECE * count), count)
                keys.append(np.take_along_axis(grams, starts, axis=1).ravel())
                places.append(((some[:, None] << _SECTION_AT) + (_MARGIN - starts << _PLACE_AT) + np.arange(count)).ravel())
        key = np.concatenate(keys)
        self.places = np.concatenate(places)[np.argsort(key, kind="stable")]
        self.count = np.bincount(key, minlength=1 << HASH_BITS).astype(np.int32)
        self.first = np.cumsum(self.count) - self.count

    def proposals(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(section, first, last): the section may begin between these places of the text, as enough of its pieces lie there."""
        kinds, edges = np.unique(self.needed, return_index=True)
        edges = np.append(edges, len(self.needed)) << _SECTION_AT
        widest = int(self.edits.max(initial=0)) + 1 << _PLACE_AT
        for at in range(0, len(text), _CHUNK):
            hashed = gram_hashes(text[at : at + _CHUNK + _MARGIN])
            count = self.count.take(hashed)
            hits = np.flatnonzero(count)
            count = count[hits]
            # a piece found at its place in a copy gives the start of the section, up to the edits before it
            found = self.places.take(_runs(self.first[hashed[hits]], count))
            found += np.repeat(hits << _PLACE_AT, count)
            found.sort()
            bounds, near = np.searchsorted(found, edges).tolist(), [np.zeros(0, np.intp)]
            for needed, begin, end in zip(kinds.tolist(), bounds, bounds[1:], strict=False):
                if end - begin >= needed:
                    near.append(begin + np.flatnonzero(found[begin + needed - 1 : end] - found[begin : end - needed + 1] < widest))
            near = np.concatenate(near)
            section = found[near] >> _SECTION_AT
            near = near[(found[near + self.needed[section] - 1] >> _PLACE_AT) - (found[near] >> _PLACE_AT) <= self.edits[section]]
            if not len(near):
                continue
            place = found[near] >> _PLACE_AT
            edits = self.edits[found[near] >> _SECTION_AT]
            apart = np.flatnonzero(np.diff(place) > edits[1:])
            first, last = np.append(0, apart + 1), np.append(apart, len(place) - 1)
            # a piece that the text repeats there counts once
            count = np.searchsorted(found, place[last] + edits[last] + 1 << _PLACE_AT) - near[first]
            pieces = found[_runs(near[first], count)] & (1 << _PLACE_AT) - 1
            pieces += np.repeat(np.arange(len(first)) << _PLACE_AT, count)
            section = found[near[first]] >> _SECTION_AT
            enough = np.bincount(np.unique(pieces) >> _PLACE_AT, minlength=len(first)) >= self.needed[section]
            section, first, last = section[enough], place[first[enough]], place[last[enough]]
            start = at - _MARGIN - (section << _SECTION_AT - _PLACE_AT)
            yield section, first + start, last + start

    def plausible(self, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, start, stop) of the parts of the text that may hold the item, as the parts of a section are there within its share of the edits."""
        found = list(self.proposals(text))
        if not found:
            return
        section, first, last = map(np.concatenate, zip(*found, strict=True))
        place = np.repeat(np.arange(len(section)), self.parts[section])
        part = _runs(self.first_part[section], self.parts[section])
        begin = (first - self.edits[section])[place] + self.inside[part]
        width = (last - first + 2 * self.edits[section])[place] + self.size[part]
        total = np.zeros(len(section), np.int64)
        # of about the same width, those of one part are neighbours, so that its letters are at hand
        order = np.lexsort((part, -(width >> 3)))
        for at in range(0, len(part), _LANES):
            some = order[at : at + _LANES]
            some = some[np.argsort(-width[some], kind="stable")]
            known, row = np.unique(part[some], return_inverse=True)
            best = _least_edits(text, begin[some], width[some], row, self.letters, self.begin[known], self.size[known])
            np.add.at(total, place[some], best)
        for k in np.flatnonzero(total <= self.edits[section]).tolist():
            n = int(self.item[section[k]])
            before = int(self.offset[section[k]]) + self.slack[n]
            yield n, int(first[k]) - before, int(last[k]) - before + len(self.items[n][1]) + 2 * self.slack[n]


def _least_edits(text: np.ndarray, place: np.ndarray, width: np.ndarray, row: np.ndarray, letters: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Per place the smallest edit distance of its part to anything in the next ``width`` bytes of the text; widest first.

    Part ``row`` has the ``size[row]`` letters from ``begin[row]`` on.  It takes the upper bits of a word;
    the lower ones match everything.
    """
    below = _BITS[64 - size] - np.uint64(1)
    match = np.repeat(below, 256)
    for i in range(int(size.max())):
        has = np.flatnonzero(size > i)
        match[has * 256 + letters[begin[has] + i]] |= _BITS[64 - size[has] + i]
    plus, minus = ~below[row], np.zeros(len(row), np.uint64)
    score = size[row].astype(np.int8)
    best = least = score.copy()
    row, place = row * 256, place.copy()
    equal, diagonal, up, down = np.empty((4, len(row)), np.uint64)
    rises, falls = np.empty((2, len(row)), bool)
    for step in range(int(width[0])):
        if step % 16 == 0:
            live = int(np.searchsorted(-width, -step))
            place, row, plus, minus, score, best, equal, diagonal, up, down, rises, falls = (
                x[:live] for x in (place, row, plus, minus, score, best, equal, diagonal, up, down, rises, falls)
            )
        match.take(row + text.take(place, mode="clip"), out=equal, mode="clip")
        place += 1
        np.bitwise_and(equal, plus, out=diagonal)
        diagonal += plus
        diagonal ^= plus
        diagonal |= equal
        np.bitwise_or(diagonal, plus, out=up)
        np.invert(up, out=up)
        up |= minus
        np.bitwise_and(plus, diagonal, out=down)
        # the highest bit is the sign
        np.less(up.view(np.int64), 0, out=rises)
        np.less(down.view(np.int64), 0, out=falls)
        score += rises.view(np.int8)
        score -= falls.view(np.int8)
        np.minimum(best, score, out=best)
        up += up
        down += down
        equal |= minus
        np.bitwise_and(up, equal, out=minus)
        np.bitwise_or(equal, up, out=plus)
        np.invert(plus, out=plus)
        plus |= down
    return least


def _as_words(item: bytes) -> re.Pattern[bytes]:
    letter = rb"[a-z0-9\x80-\xff]"
    return re.compile(b"(?<!" + letter + b")" + re.escape(item) + b"(?!" + letter + b")")


def _matches(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    tiny = [(item_id, _as_words(item)) for item_id, item in index.items if len(item) < PIECE]
    for batch in batches:
        texts = [normalised(t.as_py()) for t in batch.column(1)]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        rows: dict[tuple[int, object], int] = {(d, item_id): 0 for item_id, word in tiny for d, t in enumerate(texts) if word.search(t)}
        text = np.frombuffer(b"\0".join(texts), np.uint8)
        for number, begin, stop in index.plausible(text):
            item_id, item = index.items[number]
            slack = int(index.slack[number])
            for doc in range(int(np.searchsorted(begins, max(0, begin), "right")) - 1, min(len(texts), int(np.searchsorted(begins, stop)))):
                start = int(begins[doc])
                if len(item) < SHORT:
                    if _as_words(item).search(texts[doc], max(0, begin - start), max(0, stop - start + 1)):
                        rows[doc, item_id] = 0
                    continue
                near = texts[doc][max(0, begin - start) : max(0, stop - start)]
                if len(near) >= len(item) - slack and (edits := 0 if item in near else edit_distance_within(item, near)) <= slack:
                    rows[doc, item_id] = min(edits, rows.get((doc, item_id), edits))
        docs = batch.column(0).take(pa.array([d for d, _ in rows], pa.int64()))
        yield pa.RecordBatch.from_arrays([docs, pa.array([i for _, i in rows], pa.int64()), pa.array(rows.values(), pa.int64())], ["doc_id", "item_id", "edits"])


def contaminated(docs: DataFrame, items: DataFrame, most: float = 0.2) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id``, ``item_id``, ``edits``.

    An item is held if its edit distance in bytes to a part of the text is at most
    ``most`` of its length, A-Z in lower case and white space as blanks.  Null or
    empty texts hold nothing; items of fewer than 16 bytes must stand there without
    edits and as whole words.  A repeated document gives its rows again.  The items
    are sent to the executors in blocks of a bounded size.
    """
    items = items.where(F.octet_length("text") > 0).select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    if most > 0.2:
        raise ValueError("copies with more than a fifth of the bytes edited may keep no piece")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(item_id, normalised(text)) for item_id, text in part])

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            return _matches(batches, ItemIndex(shared.value, most))

        rows = texts.mapInArrow(match, "doc_id long, item_id long, edits long")
        found = rows if found is None else found.union(rows)
    return found


def without_contaminated(docs: DataFrame, items: DataFrame, most: float = 0.2) -> DataFrame:
    """``docs`` without those that hold a benchmark item.

    Each text is judged by itself, whatever its id: rows that share an id or have
    none stay or go by their own text.  Repeated rows stay or go together, null and
    empty texts stay.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    held = contaminated(texts, items, most).select(F.col("doc_id").alias("held")).distinct()
    return docs.join(held, F.xxhash64(docs["text"]) == held["held"], "left_anti")

"""Words that are misspellings of more frequent ones, found with a variable-length gram index.

Words one edit apart share most of their grams, but short grams have long lists of
words and long grams are easily broken by an edit.  So the gram at each place of a word is
as short as its frequency allows: it grows, up to ``LONGEST`` characters, while more
than a set number of places have it.  The grams that had to grow are the dictionary.

An edit changes only grams that cover its place; the most that cover one place of a word
is its bound.  Of any bound + 1 grams of a word, one is left in every word an edit away,
so only the lists of its rarest bound + 1 grams are merged.  What meets there at about the
same place, with about the same length, is compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster.llm.tables import stored

SHORTEST, LONGEST = 2, 5
END = "\n"
# The dictionary has at most this many grams of each length; it is sent to all tasks.
DICTIONARY = 1 << 16
WIDE, ROWS = 64, 1 << 16


def letter_runs(docs: DataFrame, text_col: str = "text", shortest: int = 1) -> DataFrame:
    """``docs`` with a row per maximal run of Latin letters of the text, as ``run``, with A-Z lower-cased.

    Runs of fewer than ``shortest`` letters are left out; a null text has none.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(text_col, F.lit(f"([A-Za-zÀ-ÿ]{{{shortest},}})"))
    found = docs.withColumn("run", F.explode(runs)).drop(text_col)
    return found.withColumn("run", F.translate("run", capitals, capitals.lower()))


def frequent_grams(words: DataFrame, limit: int) -> dict[str, int]:
    """The grams that more than ``limit`` places of the distinct words have, with their number."""

    def grams(width: int) -> Column:
        marked = F.concat("word", F.lit(END))
        return F.transform(F.sequence(F.lit(1), F.length("word") + 2 - width), lambda i: F.substring(marked, i, F.lit(width)))

    every = F.flatten(F.array(*(grams(width) for width in range(SHORTEST, LONGEST + 1))))
    counts = words.select(F.explode(every).alias("gram")).groupBy("gram").count().where(F.col("count") > limit)
    return dict(counts.collect())


def rarest_grams(word: str, frequent: Mapping[str, int]) -> list[tuple[str, int]]:
    """The grams, with their places, of which every word one edit away has at least one."""
    marked, grams, covering = word + END, [], [0] * (len(word) + 2)
    for start in range(len(marked) - SHORTEST + 1):
        end = start + SHORTEST
        while end < min(len(marked), start + LONGEST) and marked[start:end] in frequent:
            end += 1
        grams.append((marked[start:end], start))
        covering[start] += 1
        covering[end] -= 1
    open_grams = most = 0
    for change in covering[: len(word)]:
        open_grams += change
        most = max(most, open_grams)
    return sorted(grams, key=lambda g: (frequent.get(g[0], 0), g))[: most + 1]


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``a`` of ``b``."""
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return a != b and a[same + 1 :] == b[same + 1 :]
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and a[same:] == b[same + 1 :]


def near_pairs(lists: np.ndarray, places: np.ndarray, blocks: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of equal ``lists`` that are one edit apart.

    Rows are sorted by list and place.  Every row is compared with the next of its list,
    all at once, then with the one after that, as long as their places differ by one at
    most.  Of a list that is compared in blocks, only rows of different blocks are paired.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.array([w[: WIDE + 1] for w in words], f"<U{WIDE + 1}").view(np.uint32).reshape(len(words), -1)
    # an edit takes and adds at most one letter each, so more differences in the letters used rule a pair out
    used = np.bitwise_or.reduce(np.uint64(1) << (letters & 63).astype(np.uint64), axis=1)
    left, found = np.arange(len(words)), [np.empty((2, 0), np.int64)]
    for ahead in range(1, len(words)):
        left = left[left + ahead < len(words)]
        left = left[(lists[left] == lists[left + ahead]) & (places[left + ahead] - places[left] <= 1)]
        if not len(left):
            break
        right = left + ahead
        fits = (np.bitwise_count(used[left] ^ used[right]) <= 2) & (np.abs(sizes[left] - sizes[right]) <= 1)
        fits &= (blocks[left] != blocks[right]) | (blocks[left] < 0)
        swap = sizes[left] > sizes[right]
        a, b = np.where(swap, right, left)[fits], np.where(swap, left, right)[fits]
        differ = letters[a] != letters[b]
        near = differ.sum(1) == 1
        longer = sizes[a] < sizes[b]
        # what is equal from the left, and from the right beside the letter left out, makes up the shorter word
        beside = letters[a[longer], :-1] == letters[b[longer], 1:]
        alike = np.cumprod(~differ[longer, :-1], axis=1).sum(1) + np.cumprod(beside[:, ::-1], axis=1).sum(1)
        near[longer] = alike >= WIDE
        wide = np.flatnonzero(sizes[b] > WIDE)
        near[wide] = [one_edit_apart(words[a[i]], words[b[i]]) for i in wide]
        found.append(np.stack([a[near], b[near]]))
    both = np.concatenate(found, axis=1)
    return both[0], both[1]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (cell, place, block, word, n), sorted by cell and place; whole cells are compared together."""

    def merged(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        cells = rows.column("cell").combine_chunks().dictionary_encode().indices.to_numpy()
        places, blocks, counts = (rows.column(c).to_numpy() for c in ("place", "block", "n"))
        words = rows.column("word").to_pylist()
        a, b = near_pairs(cells, places, blocks, words)
        for one, other in ((a, b), (b, a)):
            columns = [rows.column("word").take(pa.array(one)), rows.column("word").take(pa.array(other)), pa.array(counts[other])]
            yield from pa.table(columns, ["word", "near", "near_n"]).to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) >= ROWS:
            rows = pa.Table.from_batches(held)
            whole = pc.index(rows.column("cell"), rows.column("cell")[-1]).as_py()  # the last cell may go on
            if whole:
                yield from merged(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held:
        yield from merged(pa.Table.from_batches(held))


def near_words(words: DataFrame, list_size: int = 64, most_rows: int = 1 << 13) -> DataFrame:
    """Every two distinct words one edit apart, both ways: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct values of ``word``, of more than ``LONGEST`` characters, with
    their number ``n``.  Grams grow while over ``list_size`` places have them, or more where
    the dictionary would be too large.  Lists of over ``most_rows`` are merged in blocks.
    """
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    frequent = frequent_grams(words, max(list_size, math.ceil(places / DICTIONARY)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1 << 12):
                part = batch.slice(start, 1 << 12)
                grams = [rarest_grams(word, frequent) for word in part.column(0).to_pylist()]
                row = pa.array(np.repeat(np.arange(len(part)), [len(g) for g in grams]))
                flat = [g for of_word in grams for g in of_word]
                columns = [pa.array([g for g, _ in flat], pa.string()), pa.array([p for _, p in flat], pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, part.column(0).take(row), part.column(1).take(row)], ["gram", "place", "word", "n"])

    lists = stored(words.select("word", "n").mapInArrow(listed, "gram string, place int, word string, n long"), "gram-lists")
    large = lists.groupBy("gram").count().where(F.col("count") > most_rows)
    large = large.select("gram", F.ceil(F.col("count") / most_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    placed = lists.join(large, "gram", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
    # every two blocks of a list meet in a cell, named by the lower and the higher one
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.when(F.col("blocks") == 1, F.col("gram")).otherwise(F.concat_ws(":", "gram", F.least("own", "other"), F.greatest("own", "other")))
    block = F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("block")
    rows = met.select(cell.alias("cell"), "place", block, "word", "n")
    return rows.repartition("cell").sortWithinPartitions("cell", "place").mapInArrow(_merge, "word string, near string, near_n long").distinct()


def spelling_variants(words: DataFrame, word_col: str = "word", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Per distinct word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has a row per occurrence.  Words of fewer than ``shortest`` characters or
    ``least`` occurrences are left out, and nulls are.  Two words are near if one inserted,
    deleted or replaced character makes one of the other.  A word's form is the most
    frequent near word, of equally frequent ones the first by code point, if it is at least
    ``ratio`` times as frequent, else null.  Its root is reached by following forms to the
    last, and is the word itself if it has none.  An empty table gives no rows.
    """
    if shortest <= LONGEST or ratio < 2:
        raise ValueError(f"shortest has to be over {LONGEST}, and ratio over 1")
    counts = words.select(F.col(word_col).alias("word")).where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = counts.join(near, "word", "left").withColumn("fits", -F.col("best.less") >= ratio * F.col("n"))
    form, form_n = F.when(F.col("fits"), F.col("best.near")), F.when(F.col("fits"), -F.col("best.less"))
    found = found.select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form_n.alias("form_n"))
    found = stored(found, "forms")
    # each form is ``ratio`` times as frequent as the one before, which limits the chain; a round doubles what is followed
    top = counts.agg(F.max("n")).first()[0] or 1
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.ceil(math.log(top, ratio)))))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "roots")
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

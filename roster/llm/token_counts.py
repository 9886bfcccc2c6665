"""Token counts that follow edits without encoding whole documents again.

A byte-pair tokenizer first splits a text into pre-tokens and then encodes each on
its own.  A document's pre-tokens are kept as a tree: leaves hold the lengths and
token counts of a run of them, inner nodes the sums of their children.  An edit
splits the text again from the last pre-token that cannot have seen it until the
new boundaries meet the old ones, encodes what lies between, and updates the sums
on the way to the root.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match looks at most this many characters beyond its own end.
LOOK_AHEAD = 2
LEAF = 64
REMEMBERED = 1 << 20


class Tokenizer:
    """Splits into pre-tokens and counts the tokens of each; frequent ones are remembered."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.pattern, self.known = regex.compile(PATTERN), {}

    def count(self, piece: str) -> int:
        if (n := self.known.get(piece)) is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            n = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return n


class CountTree:
    """The pre-tokens of a text in leaves; ``sums[k]`` has characters and tokens below node k, node 1 is the root."""

    def __init__(self, tokenizer: Tokenizer, text: str, leaves: list[list[tuple[int, int]]] | None = None):
        self.tokenizer, self.text, self.encoded = tokenizer, text, 0
        if leaves is None:
            pieces = tokenizer.pattern.findall(text)
            counted = list(zip(map(len, pieces), map(tokenizer.count, pieces), strict=True))
            leaves = [counted[i : i + LEAF] for i in range(0, len(counted), LEAF)] or [[]]
        self.leaves = leaves
        self.first = 1 << (len(leaves) - 1).bit_length()
        self.sums = [(0, 0)] * (2 * self.first)
        self.sums[self.first : self.first + len(leaves)] = [self._total(leaf) for leaf in leaves]
        for node in range(self.first - 1, 0, -1):
            self._add(node)

    @staticmethod
    def _total(leaf: list[tuple[int, int]]) -> tuple[int, int]:
        return sum(n for n, _ in leaf), sum(t for _, t in leaf)

    def _add(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place`` (the last for the end), and where it starts."""
        node, start = 1, 0
        while node < self.first:
            node *= 2
            if place >= start + self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        return node - self.first, start

    def edit(self, start: int, stop: int, new: str) -> None:
        """Replace the characters from ``start`` to ``stop``; both are cut to the text."""
        start = min(max(start, 0), len(self.text))
        stop = min(max(stop, start), len(self.text))
        text, moved = self.text[:start] + new + self.text[stop:], len(new) - (stop - start)
        low, at = self.leaf_at(max(0, start - LOOK_AHEAD - 1))
        kept = []
        for length, tokens in self.leaves[low]:
            if at + length + LOOK_AHEAD > start:
                break
            kept.append((length, tokens))
            at += length
        if not kept and low:  # the leaf before may end too close to the edit
            low -= 1
            at -= self.sums[self.first + low][0]
            for length, tokens in self.leaves[low]:
                if at + length + LOOK_AHEAD > start:
                    break
                kept.append((length, tokens))
                at += length
        high, old = self.leaf_at(stop)
        ends = [old, *accumulate((n for n, _ in self.leaves[high]), initial=old)]
        fresh, place, rest = [], at, None
        for piece in self.tokenizer.pattern.finditer(text, at):
            if place >= start + len(new):
                while ends[-1] < place - moved and high + 1 < len(self.leaves):
                    high, old = high + 1, ends[-1]
                    ends = [old, *accumulate((n for n, _ in self.leaves[high]), initial=old)]
                if place - moved in ends[1:] and place - moved >= stop:
                    rest = self.leaves[high][ends.index(place - moved, 1) - 1 :]
                    break
            fresh.append((len(piece[0]), self.tokenizer.count(piece[0])))
            place = piece.end()
        if rest is None:
            high, rest = len(self.leaves) - 1, []
        self.encoded += place - at
        self.text = text
        self.leaves[low : high + 1] = [kept + fresh + rest] + [[] for _ in range(high - low)]
        for leaf in range(low, high + 1):
            self.sums[self.first + leaf] = self._total(self.leaves[leaf])
        a, b = self.first + low, self.first + high
        while a > 1:
            a, b = a // 2, b // 2
            for node in range(a, b + 1):
                self._add(node)

    def packed(self) -> bytes:
        """Lengths and counts of all pre-tokens in order, for storage beside the text."""
        return np.array([p for leaf in self.leaves for p in leaf], np.uint32).tobytes()

    @staticmethod
    def unpacked(tokenizer: Tokenizer, text: str, packed: bytes) -> CountTree:
        pieces = list(map(tuple, np.frombuffer(packed, np.uint32).reshape(-1, 2).tolist()))
        return CountTree(tokenizer, text, [pieces[i : i + LEAF] for i in range(0, len(pieces), LEAF)] or [[]])


def _each(df: DataFrame, ranks_file: str | None, schema: str, row) -> DataFrame:
    """``row(tokenizer, *values)`` for every row of ``df``; the vocabulary is sent to the executors."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = [row(tokenizer, *(v.as_py() for v in values)) for values in zip(*part.columns, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    return df.mapInArrow(run, schema)


def count_trees(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``tokens`` and ``tree``, to be kept until the documents are edited; a null text is empty."""

    def row(tokenizer: Tokenizer, doc_id: int, text: str) -> tuple:
        tree = CountTree(tokenizer, text)
        return doc_id, text, tree.tokens, tree.packed()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return _each(rows, ranks_file, "doc_id long, text string, tokens long, tree binary", row)


def apply_edits(trees: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """The rows of ``count_trees`` after their ``edits``, with the number of characters ``encoded`` again.

    ``edits`` is an array of structs (start, stop, new) in characters, applied in
    order, each to the text that the one before left; null or empty changes nothing.
    """

    def row(tokenizer: Tokenizer, doc_id: int, text: str, packed: bytes, edits: list[dict] | None) -> tuple:
        tree = CountTree.unpacked(tokenizer, text, packed)
        for edit in edits or []:
            tree.edit(edit["start"], edit["stop"], edit["new"] or "")
        return doc_id, tree.text, tree.tokens, tree.packed(), tree.encoded

    rows = trees.select("doc_id", "text", "tree", "edits")
    return _each(rows, ranks_file, "doc_id long, text string, tokens long, tree binary, encoded long", row)

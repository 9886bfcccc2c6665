"""Repeated passages and their index against brute force, on texts that each test makes."""

import random

import numpy as np
import pyarrow as pa

from roster.llm import repeats
from roster.llm.run_index import RunIndex, suffix_order


def test_matching_statistics():
    r = random.Random(1)
    for _ in range(60):
        known = ["".join(r.choices("abc"[: r.randint(1, 3)], k=r.randint(1, 30))) for _ in range(r.randint(1, 8))]
        asked = ["".join(r.choices("abcd", k=r.randint(1, 30))) if r.random() < 0.5 else r.choice(known)[2:] + "ab" for _ in range(5)]
        whole = "".join(text + "\0" for text in known)
        symbols = np.array(list(map(ord, whole)))
        assert suffix_order(symbols).tolist() == sorted(range(len(whole)), key=lambda i: (whole[i : whole.index("\0", i)], i))
        lengths = np.array(list(map(len, asked)))
        stream = np.array([ord(c) for text in asked for c in text + "Ĭ"])
        match, where = RunIndex(symbols).matching_statistics(stream, np.cumsum(lengths + 1) - 1, lengths)
        place = 0
        for text in asked:
            for i in range(len(text)):
                n = match[place + i]
                assert text[i : i + n] in whole and (i + n == len(text) or text[i : i + n + 1] not in whole)
                assert not n or whole[where[place + i] :][:n] == text[i : i + n]
            place += len(text) + 1


def test_many_contexts_of_one_phrase(spark):
    """One phrase in hundreds of surroundings, some of them shared; repeated rows and periodic texts."""
    r = random.Random(5)
    phrase = "".join(r.choices("abcdefgh", k=70))
    sides = ["".join(r.choices("xyzé ", k=60)) for _ in range(12)]
    texts = [f"{r.choice(sides)[r.randint(0, 50):]}{phrase}{r.choice(sides)[:r.randint(0, 60)]}" for _ in range(300)]
    texts += ["ab " * 400, "ab " * 90, "", None, "é" * 700]
    rows = list(enumerate(texts))
    r.shuffle(rows)
    rows.append(rows[0])
    seen, expected = set(), {}
    for i, text in sorted(set(rows)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    for parts in (1, 5):
        found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
        assert len(found) == len(rows) and all(x["kept"] == expected[x["doc_id"]] for x in found)


def test_frequent_phrase_is_decided_by_single_windows(spark):
    """A phrase with more surroundings than one task should compare never reaches the index, and nothing is missed."""
    r = random.Random(6)
    phrase = "".join(r.choices("abcdefgh", k=90))
    sides = ["".join(r.choices("xyz ", k=60)) for _ in range(40)]
    texts = [f"{r.choice(sides)[r.randint(0, 50):]}{phrase}{r.choice(sides)[:r.randint(0, 60)]}" for _ in range(1500)]
    expected, seen = {}, set()
    for i, text in enumerate(texts):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[i] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    found = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert {x["doc_id"]: x["kept"] for x in found} == expected
    rows = [(i, i, text.encode()) for i, text in enumerate(texts)]
    wanted = [[{"anchor": 5, "place": 1, "many": True}] for _ in rows]
    columns = [pa.array(c) for c in (*zip(*rows, strict=True), wanted)]
    pieces = list(repeats._fetched(iter([pa.RecordBatch.from_arrays(columns, ["doc", "part", "text", "wanted"])])))
    assert all(piece["passage"].null_count == len(piece) for piece in pieces)
    assert len({anchor for piece in pieces for anchor in piece["anchor"].to_pylist()}) == len({text[:100] for text in texts})


def test_texts_that_share_an_id_or_have_none(spark):
    r = random.Random(9)
    shared, *own = ("".join(r.choices("abcdefgh ", k=150)) for _ in range(9))
    texts = [(None, own[0] + shared), (None, own[1] + shared), (None, own[2]), (7, own[3] + shared), (7, own[4]), (7, own[5] + own[4]), (8, own[6])]
    found = repeats.without_repeats(spark.createDataFrame([*texts, texts[0]], "doc_id long, text string").repartition(3)).collect()
    kept = sorted((x["doc_id"] or 0, x["kept"].decode()) for x in found)
    first = [(7, own[3] + shared), (8, own[6]), (0, own[0]), (0, own[0]), (0, own[1]), (0, own[2])]
    either = ([(7, own[4]), (7, own[5])], [(7, ""), (7, own[5] + own[4])])
    assert kept in [sorted(first + pair) for pair in either]


def test_hashes_and_anchors_of_long_texts():
    """Equal windows have equal hashes and their anchor at the same place, wherever they stand in a text."""
    r = np.random.default_rng(8)
    piece = r.integers(97, 100, repeats.STRETCH // 2 + 77).astype(np.uint8)
    text = np.concatenate([piece, r.integers(97, 123, 1000).astype(np.uint8), piece, piece])
    gram, window = repeats.hashes(text)
    assert len(gram) == len(text) - repeats.GRAM + 1 and len(window) == len(text) - repeats.WINDOW + 1
    anchor = repeats._anchors(gram, len(window)) - np.arange(len(window))
    assert anchor.min() >= 0 and anchor.max() <= repeats.WINDOW - repeats.GRAM
    n, again = len(piece) - repeats.WINDOW + 1, len(piece) + 1000
    for begin in (again, again + len(piece)):
        assert (window[:n] == window[begin : begin + n]).all() and (anchor[:n] == anchor[begin : begin + n]).all()
    alone = [repeats.hashes(text[at : at + repeats.WINDOW])[1][0] for at in range(0, len(window), 501)]
    assert (window[::501] == alone).all()

"""The text corpus operators against brute force, on small rows that each test makes."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roster.llm import contamination, licences, mixing, personal_data, quality, repeats, sharding, simhash, token_counts

WORDS = "the of and to in is that it was for on are as with his they at be this from".split()
SCHEMA = "doc_id long, text string, source string, measures string, shard int, row string"


def prose(r, n):
    return " ".join(r.choice(WORDS) + r.choice(["", "", "er", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, nulls, empty and long ones, repeated rows and ids."""
    r = random.Random(4)
    base = prose(r, 300)
    rows = [(i, prose(r, r.randint(1, 80)), f"s{i % 4}") for i in range(60)]
    rows += [(100 + i, base, "s0") for i in range(20)]
    rows += [(200 + i, base.replace("the", "thy", 1) + " end", None) for i in range(5)]
    rows += [(300, None, "s1"), (301, "", None), (302, " \n\t ", "s2"), (None, prose(r, 40), "s3"), (None, None, None)]
    return [*rows, rows[0], (303, prose(r, 20_000), "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "own", 7, "x") for i, t, s in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_groups(docs, rows, none):
    def code(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    group = {(i, code(t)): code(t) for i, t, _ in rows}
    codes = set(group.values())
    root = {c: c for c in codes}
    for _ in codes:
        for a, b in combinations(codes, 2):
            if (a ^ b).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    least = {k: min((i for (i, c) in group if root[c] == k and i is not None), default=None) for k in root.values()}
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        c = row["code"] % (1 << 64)
        assert (row["doc_id"], c) in group and row["component_id"] == least[root[c]]
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))
    assert simhash.near_duplicate_groups(none).count() == 0


def test_large_shards_lose_no_link(spark):
    r = random.Random(1)
    centre = r.getrandbits(62)
    codes = sorted({centre ^ sum(1 << b for b in r.sample(range(60), r.randint(0, 4))) for _ in range(400)})
    links = simhash.near_links(spark.createDataFrame([(c,) for c in codes], "code long"), tree_size=20).collect()

    def components(pairs):
        root = {c: c for c in codes}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(root[a], root[b])
                changed |= root[a] != low or root[b] != low
                root[a] = root[b] = low
        return root

    near = [(a, b) for a, b in combinations(codes, 2) if (a ^ b).bit_count() <= 2]
    assert components([(x["a"], x["b"]) for x in links]) == components(near)


def test_quality_measures(docs, rows, none):
    found = quality.quality_measures(docs).select("row.doc_id", "row.text", "measures.*").collect()
    assert len(found) == len(rows)
    for m in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", m["text"] or "")
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, g in enumerate(grams) if len(words) < 1000 and grams.count(g) > 1 for k in range(5)}
        assert (m["n_words"], m["word_chars"]) == (len(words), sum(map(len, words)))
        assert len(words) >= 1000 or m["n_repeat_words"] == len(twice)
    assert quality.keep_good(docs).columns == docs.columns and quality.keep_good(none).count() == 0


def test_clean_texts_pass_the_quality_rules(spark):
    # all texts are made up for this test
    russian = "Утром мы вышли из дома и пошли к реке, чтобы посмотреть на лодки, которые стояли у старого моста. "
    russian += "Потом начался дождь, поэтому все вернулись домой раньше, чем хотели, и пили горячий чай."
    titled = "The garden in May\nRows of beans stood by the wall, and the soil was dark.\nThe garden in May"
    menu = "Go on | more\nIt is dry and the wind of May is here today.\nGo on | more"
    shouted = "THE DOG, (AND) THE CAT: “THE” SHIP WENT EAST. " + " ".join(f"quiet{k}" for k in range(30))
    junk = " ".join(f"zorb{k} quix{k}" for k in range(30))
    short = "Brown dogs chased seven cats around our house early yesterday."
    rows = [(1, short, "en"), (2, russian, "ru"), (3, russian, None), (4, titled, "en"), (5, shouted, "en-GB"), (6, junk, "en"), (7, menu, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {x["doc_id"] for x in quality.keep_good(docs).collect()} == {1, 2, 3, 4, 5}


def test_shards_are_minimax(spark, docs, rows, none):
    r = random.Random(8)
    sizes = [(r.getrandbits(64) - (1 << 63), r.choice([1, 5, 9, 300])) for _ in range(300)]
    starts = sharding.shard_starts(spark.createDataFrame(sizes, "place long, size long"), 7, bits=3)
    shards = [0] * 7
    for place, size in sizes:
        shards[sum(s <= place for s in starts)] += size

    def needed(capacity):
        used, filled = 1, 0
        for _, size in sorted(sizes):
            used, filled = (used + 1, size) if filled + size > capacity else (used, filled + size)
        return used

    assert needed(max(shards)) <= 7 < needed(max(shards) - 1)
    index = sharding.shard_index(docs, 5).collect()
    for shard in range(5):
        slots = sorted(x["slot"] for x in index if x["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(index) == len(rows)
    whole = sharding.with_shards(docs, 5)
    assert whole.columns == docs.columns and whole.groupBy("text").agg({"shard": "max"}).count() == docs.select("text").distinct().count()
    assert sharding.shard_index(none, 5).count() == 0


def test_mix_meets_its_targets(docs, rows, none):
    found = mixing.mix_sizes(docs).collect()
    assert len(found) == len(rows)
    total = sum(len((t or "").split()) for _, t, _ in rows)
    by_source = {}
    for x in found:
        by_source.setdefault((x["source_size"], x["target"]), []).append(x)
        assert x["copies"] <= 2
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * total)
    for (size, target), own in by_source.items():
        assert target <= 2 * size
        assert abs(sum(x["size"] * x["copies"] for x in own) - target) <= max(x["size"] for x in own)
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(none).count() == 0
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sizes(docs).collect()))


def test_favoured_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'one two three' as text", "cast(id % 2 as string) as source", "1.0 + 3 * (id div 2 % 2) as worth")
    taken = mixing.mix(docs, F.col("worth"), weights=[1.0, 1.0], share=0.5).groupBy("source", "worth").count().collect()
    count = {(x["source"], float(x["worth"])): x["count"] for x in taken}
    for source in "01":
        assert abs(count[source, 1.0] + count[source, 4.0] - 1000) <= 1
        assert count[source, 4.0] > 1.6 * count[source, 1.0]


def test_contamination_finds_edited_items(spark, none):
    r = random.Random(6)
    items = [(k, prose(r, 30)) for k in range(40)]
    texts = []
    for k, item in items:
        chars = list(item)
        for _ in range(len(chars) // 20):
            chars[r.randrange(len(chars))] = r.choice(["", "x", "yz"])
        texts += [(k, f"{prose(r, 50)} {''.join(chars)} {prose(r, 50)}"), (1000 + k, prose(r, 130))]
    texts += [(5000, None), (None, items[3][1].upper().replace(" ", "\n"))]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "short")], "item_id long, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(x["doc_id"], x["item_id"]) for x in contamination.contaminated(docs, benchmark).collect()}
    assert found == {(k, k) for k, _ in items} | {(None, 3)}
    assert contamination.without_contaminated(docs, benchmark).count() == 41
    assert contamination.contaminated(none, benchmark).count() == 0


def test_no_copy_within_the_limit_is_missed(spark):
    """Copies with a fifth of their bytes edited, at random or evenly spread, against the edit distance to every text."""
    r = random.Random(12)
    items = [(k, prose(r, 60)[: r.choice([16, 19, 40, 90, 230])]) for k in range(60)] + [(90, "Short one"), (91, "ox")]
    texts = [(900, "a short one, and an OX"), (901, "oxen of a short onerous day")]
    for k, item in items[:60]:
        n = len(item) // 5
        for spread in (0, 1):
            chars = list(item)
            for at in range(4, 5 * n, 5) if spread else r.sample(range(len(chars)), n):
                chars[at] = "#" if spread else r.choice(["", "#", chars[at] + "#"])
            texts.append((2 * k + spread, f"{prose(r, 9)} {''.join(chars)} {prose(r, 9)}"))
    expected = {(900, 90, 0), (900, 91, 0)}
    for doc, text in texts:
        for k, item in items[:60]:
            edits = contamination.edit_distance_within(item.lower().encode(), text.lower().encode())
            expected |= {(doc, k, edits)} if edits <= int(0.2 * len(item)) else set()
    tables = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {tuple(x) for x in contamination.contaminated(*tables).collect()}
    assert found == expected and len(expected) >= 122


def test_parts_of_items_are_compared_in_one_word():
    """Edit distances of many parts at once, up to a full word of 64 bytes, against those of one at a time."""
    r = random.Random(3)
    parts = [prose(r, 40)[:n].encode() for n in (64, 60, 33, 4)]
    sizes = np.array(list(map(len, parts)))
    text = " ".join(prose(r, 20) + part.decode().replace("e", "", 2) for part in parts for _ in range(3)).encode()
    places = np.arange(0, len(text) - 100, 7)
    row, width = places % 4, np.sort(r.choices(range(4, 100), k=len(places)))[::-1]
    found = contamination._least_edits(np.frombuffer(text, np.uint8), places, width, row, np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes, sizes)
    for place, wide, k, edits in zip(places, width, row, found, strict=True):
        # a place may be searched a little further than asked
        assert contamination.edit_distance_within(parts[k], text[place : place + wide + 16]) <= edits
        assert edits <= contamination.edit_distance_within(parts[k], text[place : place + wide])


def test_every_part_keeps_a_piece():
    items = [(n, bytes(range(1, 201)) * (n // 200 + 1)) for n in range(16, 1500)]
    index = contamination.ItemIndex([(n, item[:n]) for n, item in items], 0.2)
    assert index.needed.min() >= 1 and index.size.max() <= 64
    assert all(np.bincount(index.item, index.edits + 1) > index.slack)


def test_few_places_of_other_texts_are_compared():
    """Texts of the same syllables as the items share many pieces with them, but seldom enough in one place."""
    r = random.Random(8)
    syllables = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split()

    def chatter(size):
        return " ".join("".join(r.choices(syllables, k=r.randint(1, 5))) for _ in range(size))[:size].encode()

    index = contamination.ItemIndex([(n, chatter(r.randint(80, 400))) for n in range(200)], 0.2)
    text = np.frombuffer(chatter(300_000), np.uint8)
    assert sum(len(section) for section, _, _ in index.proposals(text)) < len(text) / 200


def test_long_items_are_found_by_one_section():
    """Copies of items of several sections, with a fifth of their bytes edited at random, evenly or all in one place."""
    r = random.Random(9)
    items = [(n, prose(r, 400)[:size].encode()) for n, size in enumerate((255, 257, 300, 511, 513, 900, 1500))]
    index, texts, begins = contamination.ItemIndex(items, 0.2), [], []
    for n, item in items:
        edits = len(item) // 5
        first = r.randrange(len(item) - edits)
        for places in (r.sample(range(len(item)), edits), range(4, 5 * edits, 5), range(first, first + edits)):
            for change in (lambda c: b"#", lambda c: b"", lambda c: c + b"#"):
                copy = [change(item[k : k + 1]) if k in set(places) else item[k : k + 1] for k in range(len(item))]
                begins.append((n, sum(map(len, texts)) + 2000, len(b"".join(copy))))
                texts.append(prose(r, 500)[:2000].encode().ljust(2000) + b"".join(copy))
    found = list(index.plausible(np.frombuffer(b"".join(texts), np.uint8)))
    for n, begin, size in begins:
        assert any(k == n and start <= begin and begin + size <= stop for k, start, stop in found)


def test_the_rarest_pieces_are_chosen():
    cost = np.random.default_rng(5).integers(0, 9, (40, 12))
    spare = np.arange(40) % 4
    for row, left, starts in zip(cost, spare, contamination.rarest_pieces(cost, spare), strict=True):
        ways = [(a, 4 + b, 8 + c) for a in range(left + 1) for b in range(a, left + 1) for c in range(b, left + 1)]
        assert tuple(starts) in ways and row[starts].sum() == min(row[list(w)].sum() for w in ways)
    for row, starts in zip(cost, contamination.rarest_pieces(cost, np.full(40, 7), 2), strict=True):
        ways = [(a, b) for a in range(8) for b in range(a + 4, 12)]
        assert tuple(starts) in ways and row[starts].sum() == min(row[list(w)].sum() for w in ways)


def test_repeats_to_the_byte(docs, rows, none):
    seen, expected = set(), {}
    for i, text in sorted({(i, t) for i, t, _ in rows if i is not None}):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[i] = (len(data), sum(gone), bytes(c for c, g in zip(data, gone, strict=True) if not g))
    found = repeats.without_repeats(docs).collect()
    assert len(found) == len(rows)
    for x in found:
        assert x["doc_id"] is None or expected[x["doc_id"]] == (x["n_bytes"], x["n_removed"], x["kept"])
    assert repeats.without_repeats(none).count() == 0


def test_licences(spark, none):
    mit = licences.LICENCES["MIT text"]
    paragraphs = mit.replace("subject to the following conditions:", "subject to the following conditions:\n\n# ")
    source = "import os\n" * 40 + "# " + paragraphs + "\n\n" + "\n".join(f"x{i} = f(y{i})" for i in range(400))
    r = random.Random(9)
    texts = [
        (1, "Words.\nreleased under the  MIT licence\n"),
        (2, "Released under the MIT License!"),
        (3, None),
        (4, licences.LICENCES["ISC text"]),
        (5, source),
        (6, prose(r, 50) + " and this is released under the MIT license, as " + prose(r, 50)),
        (7, licences.LICENCES["GPL-2.0"] + "\n" + licences.LICENCES["BSD-3-Clause text"] + prose(r, 30)),
        (8, ""),
        (9, "one"),
    ]
    rows = spark.createDataFrame([(i, t, "own") for i, t in texts], "doc_id long, text string, words string")
    found = licences.find_licences(rows).collect()
    expected = {(2, "MIT"), (4, "ISC text"), (5, "MIT text"), (6, "MIT"), (7, "GPL-2.0"), (7, "BSD-3-Clause text")}
    assert sorted((x["doc_id"], x["licence"]) for x in found) == sorted(expected)
    assert licences.find_licences(none).count() == 0


def test_licences_against_all_windows(spark):
    """Every window that scores enough lies at a match that is at least as good."""
    r = random.Random(3)
    templates = {"short": "a b c d e f", "long": "g h a b i j k l m n o p q r s t", "other": "a b c d e x"}
    letters = "a b c d e f g h i j k l m n o p q r s t x".split()

    def edited(text):
        return [w if r.random() > 0.06 else r.choice(letters) for w in text.split()]

    texts = []
    for i in range(60):
        words = []
        for _ in range(4):
            words += r.choices(letters, k=r.randint(0, 12)) + edited(r.choice(list(templates.values())))
        texts.append((i, " ".join(words)))
    found = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string"), templates).collect()
    pairs = lambda words: set(zip(words, words[1:], strict=False))
    seen = 0
    for i, text in texts:
        words = text.split()
        matches = [(x["start"], x["start"] + len(x["passage"].split()), x["score"]) for x in found if x["doc_id"] == i]
        for start, name in ((s, n) for s in range(len(words)) for n in templates):
            template = templates[name].split()
            own, wanted = pairs(words[start : start + len(template)]), pairs(template)
            score = 2 * len(own & wanted) / (len(own) + len(wanted))
            # a window that starts with a foreign pair is no better than the one after it
            if score >= 0.8 and tuple(words[start : start + 2]) in wanted:
                seen += 1
                assert any(a < start + len(template) and start < b for a, b, _ in matches)
        for x in (x for x in found if x["doc_id"] == i):
            own, wanted = pairs(x["passage"].split()), pairs(templates[x["licence"]].split())
            assert x["score"] == pytest.approx(2 * len(own & wanted) / (len(own) + len(wanted)))
            assert x["passage"].split() == words[x["start"] :][: len(x["passage"].split())]
    assert seen > 100


def test_personal_data_by_format_and_context(spark, none):
    # all addresses and numbers are made up for this test
    texts = [(k, f"Please write to person{k}@example.org today") for k in range(8)]
    texts += [(50, "Please write to person-at-9@@host today"), (51, "4111 1111 1111 1111 and +1 (555) 010-9999 from 300.1.1.1"), (52, None)]
    found = {x["doc_id"]: x for x in personal_data.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[3]["spans"]] == [(0, 16, 35)]
    assert [tuple(s) for s in found[50]["added"]] == [(0, 16, 33)] and not found[50]["spans"]
    assert [tuple(s) for s in found[51]["spans"]] == [(2, 0, 19), (3, 24, 41)] and not found[52]["spans"]
    assert personal_data.personal_data(none).count() == 0


def test_contexts_of_one_word(spark):
    # all addresses and numbers are made up for this test
    texts = [(k, f"mail person{k}@example.org mail other{k}@example.org") for k in range(4)] + [(9, "mail person-at-9@@host mail 7654321")]
    found = {x["doc_id"]: x for x in personal_data.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[9]["added"]] == [(0, 5, 22), (0, 28, 35)]


def test_counts_follow_edits():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        tokenizer = token_counts.Tokenizer(file.read())
    r, parts = random.Random(3), ["a", " ", "  ", "\n", "'", "'re", "ll", "é", "23", "?! ", " the", "s", "v"]
    for _ in range(300):
        tree = token_counts.CountTree(tokenizer, "".join(r.choices(parts, k=r.choice([0, 5, 400]))))
        for _ in range(4):
            start, size, new = r.randint(0, len(tree.text)), r.choice([0, 1, 30]), "".join(r.choices(parts, k=r.randint(0, 4)))
            text = tree.text[:start] + new + tree.text[start + size :]
            tree.edit(start, start + size, new)
            assert tree.text == text and tree.tokens == len(tokenizer.encoding.encode_ordinary(text))

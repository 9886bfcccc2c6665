"""The corpus pipeline as a whole and its stages, on made-up documents with odd rows."""

import random

import corpus_pipeline
from roster.llm import contamination, simhash

SCHEMA = "doc_id long, text string, source string, lang string, _id string, held string, row int"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(seed, n=60):
    """Made-up English: function words between random ones."""
    r = random.Random(seed)
    return " ".join(r.choice("the of and to in is that it was for".split()) if i % 3 == 0 else "".join(r.choices(LETTERS, k=6)) for i in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "en", "mine", "own", 7) for i, t, s in rows], SCHEMA)


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    copy, other, third, fourth = (prose(n) for n in range(4))
    rows = [(1, copy, "a"), (5, copy, "a"), (5, other, "a"), (5, other, "a"), (None, third, "a"), (None, fourth, None), (None, copy, "a")]
    docs = table(spark, rows)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {(x["doc_id"], x["text"], x["_id"]) for x in kept.collect()} == {(1, copy, "mine"), (5, other, "mine"), (None, third, "mine"), (None, fourth, "mine")}
    assert kept.count() == 4
    items = spark.createDataFrame([(1, " ".join(other.split()[10:40]))], "item_id long, text string")
    clean = contamination.without_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(x["text"] for x in clean.collect()) == sorted(t for _, t, _ in rows if t != other)


def test_pipeline_keeps_every_clean_text(spark, tmp_path):
    chinese = "".join(random.Random(1).choices("我们在城市里工作学习生活天气很好人民图书馆的书非常多可以每天去看", k=300))
    clean = [(i, prose(100 + i), f"s{i % 3}") for i in range(30)]
    clean += [(3, prose(200), "s0"), (None, prose(201), "s1"), (40, chinese, None)]
    odd = [(50, None, "s1"), (51, "", "s1"), (None, None, None), (52, clean[0][1], "s1"), (53, prose(300) + " " + prose(301), "s2")]
    table(spark, clean + odd).write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, prose(300))], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
    assert sorted(x["text"] for x in docs.collect()) == sorted(t for _, t, _ in clean)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard"]
    assert {x["text"] for x in result.collect()} <= {t for _, t, _ in clean}


def test_pipeline_on_an_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

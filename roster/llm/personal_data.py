"""Personal data in texts: fixed formats, and further identifiers found by their context.

E-mail and IP addresses, card and phone numbers are found by format.  They are the
seeds of a bootstrap: the words before a seed form a lexical pattern, patterns and
the instances they occur with form a graph, and confidence flows along it in
rounds, from instances to patterns and back.  Patterns of high confidence then mark
the identifiers behind them that no format knows.  Everything is Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]
# Possessive parts and look-behinds keep long runs without a match linear; the matches are the same without them.
_LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: One or two words, then something with a digit or an at sign; a lone word is given back by the optional part.
CONTEXT = r"(?<!\S)((?:[^\s0-9@]++\s++)?[^\s0-9@]++)\s++(\+[0-9][ ().0-9-]+[0-9]|[^\s]*[0-9@][^\s]*)"
_PLAIN = r"^[\p{Punct}&&[^+]]+|\p{Punct}+$"


def _located(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches as structs (start, stop, found) in code points, stop exclusive; the group must end the match."""
    all_ = lambda k: F.regexp_extract_all(text, F.lit(pattern), F.lit(k))
    steps = F.arrays_zip(F.split(text, pattern).alias("gap"), all_(0).alias("match"), all_(group).alias("found"))
    steps = F.filter(steps, lambda s: s["match"].isNotNull())
    none = F.array().cast("array<struct<start:int,stop:int,found:string>>")

    def add(done: Column, step: Column) -> Column:
        stop = done["at"] + F.length(step["gap"]) + F.length(step["match"])
        found = F.struct((stop - F.length(step["found"])).alias("start"), stop.alias("stop"), step["found"].alias("found"))
        return F.struct(stop.alias("at"), F.concat(done["all"], F.array(found)).alias("all"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("all")), add, lambda done: done["all"])


def _passes(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return n.between(9, 15)

    def luhn(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.least(n, F.lit(19))), luhn), F.lit(0), lambda a, b: a + b)
    return F.when(n.between(13, 19), total % 10 == 0).otherwise(F.lit(False))


def format_spans(text: Column) -> Column:
    """Spans (kind, start, stop, found) by format: by kind in the order of ``KINDS``, then by start."""

    def of(rank: int, kind: str) -> Column:
        passed = F.filter(_located(text, FORMATS[kind]), lambda s: _passes(kind, s["found"]))
        return F.transform(passed, lambda s: F.struct(F.lit(rank).alias("kind"), s["start"], s["stop"], s["found"]))

    spans = F.concat(*(of(rank, kind) for rank, kind in enumerate(KINDS)))
    none = F.array().cast("array<struct<kind:int,start:int,stop:int,found:string>>")
    return F.when(text.rlike("[0-9@]"), spans).otherwise(none)


def trusted_patterns(edges: DataFrame, rounds: int = 2, seeds: int = 3, least: float = 0.8) -> DataFrame:
    """``pattern`` and ``kind`` of the patterns with enough distinct seeds and confidence.

    ``edges`` has ``pattern``, ``instance`` and ``seed``, the kind or null.  A
    pattern's confidence is the mean over its instances, an instance's is the best
    of its patterns and 1 for seeds.
    """
    edges = edges.groupBy("pattern", "instance").agg(F.min("seed").alias("seed"))
    edges = stored(edges.withColumn("sure", F.when(F.col("seed").isNotNull(), 1.0).otherwise(0.0)), "pattern-graph")
    for _ in range(rounds):
        patterns = edges.groupBy("pattern").agg(F.avg("sure").alias("trust"))
        best = edges.join(patterns, "pattern").groupBy("instance").agg(F.max("trust").alias("trust"))
        sure = F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.col("trust"))
        edges = stored(edges.join(best, "instance").select("pattern", "instance", "seed", sure.alias("sure")), "pattern-graph")
    scored = edges.groupBy("pattern").agg(F.avg("sure").alias("trust"), F.count("seed").alias("seeds"), F.mode("seed", True).alias("kind"))
    return scored.where((F.col("trust") >= least) & (F.col("seeds") >= seeds)).select("pattern", "kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``spans`` by format and ``added`` by context, structs (kind, start, stop).

    ``kind`` is the place in ``KINDS``; an added span has that of most seeds of its
    pattern, at least five digits or an at sign, and touches no other span.  A null
    text counts as empty.  Every row gives one row; equal rows have equal spans.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("hash"), F.length(text).alias("n"))
    near = F.when(text.rlike("[0-9@]"), F.arrays_zip(_located(text, CONTEXT, 2).alias("at"), F.regexp_extract_all(text, F.lit(CONTEXT), F.lit(1)).alias("before")))
    rows = stored(docs.select("doc_id", key.alias("key"), format_spans(text).alias("spans"), near.alias("near")), "format-spans")
    flat = rows.select("key", "spans", F.explode("near").alias("near")).select("key", "spans", "near.at.*", "near.before").distinct()
    overlap = F.filter("spans", lambda s: (s["start"] < F.col("stop")) & (s["stop"] > F.col("start")))
    words = F.regexp_replace(F.lower("before"), r"\s+", " ")
    instance = F.regexp_replace("found", _PLAIN, "")
    graph = flat.select("key", "start", "stop", "found", words.alias("pattern"), instance.alias("instance"), F.get(overlap, F.lit(0))["kind"].alias("seed"))
    graph = stored(graph, "contexts")
    unseen = graph.where(F.col("seed").isNull() & (F.col("found").contains("@") | (F.length(F.regexp_replace("found", "[^0-9]", "")) >= 5)))
    marked = unseen.join(trusted_patterns(graph), "pattern")
    added = marked.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "stop"))).alias("added"))
    plain = F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["stop"]))
    none = F.array().cast("array<struct<kind:int,start:int,stop:int>>")
    return rows.select("doc_id", "key", plain.alias("spans")).join(added, "key", "left").select("doc_id", "spans", F.coalesce("added", none).alias("added"))


def joined(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

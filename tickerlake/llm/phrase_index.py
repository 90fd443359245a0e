"""Benchmark passages in training texts, found with a positional inverted index.

A passage is looked up by its rarest words, so only these are indexed: the index stores where
each of them stands in the training texts. Positions are moved back by each word's offset in the
passage, and only places where both lists agree are compared with the whole passage, in texts
that are read again. Frequent words are thus never expanded on their own.

* An exact match is a run of words equal to a window of the item (ten words, or the
  whole of a shorter item), longest run first.
* A near match has most of a window's words close together, in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.tables import Scratch, broadcast_if_small, stored
from tickerlake.llm.text import lower_ascii, row_key, split_words

# Words are runs of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


@dataclass(frozen=True)
class MatchRules:
    """``window``: words of an exact match. A near match has ``near_percent`` of a
    window's distinct words within ``near_reach`` words of its rarest word."""

    window: int = 10
    near_percent: int = 80
    near_reach: int = 15


def count_words(text: Column) -> Column:
    return F.size(split_words(text, SEPARATORS)).cast("long")


def _terms(text: Column) -> Column:
    return F.transform(split_words(lower_ascii(text), SEPARATORS), lambda w: F.xxhash64(w))


def postings_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, at, term)``: every word of every text."""
    return docs.select(row_key(key, text).alias("doc"), F.posexplode(_terms(F.col(f"`{text}`"))).alias("at", "term"))


def _rarest_words(terms: DataFrame, counts: DataFrame, rules: MatchRules) -> DataFrame:
    """``(item, probe, rank, offset, term, lists)``: the two rarest words of every window.

    Windows of an item with the same two words share one probe, named by its first window.
    """
    windows = terms.select("item", "offset", "term", F.explode(F.expr(
        f"sequence(greatest(0, offset - {rules.window - 1}), greatest(0, least(offset, n - {rules.window})))"
    )).alias("window"))
    rank = F.row_number().over(Window.partitionBy("item", "window").orderBy(F.coalesce("count", F.lit(0)), "offset"))
    rare = windows.join(counts, "term", "left").withColumn("rank", rank).where("rank <= 2")
    pairs = rare.groupBy("item", "window").agg(F.sort_array(F.collect_list(F.struct("rank", "offset", "term"))).alias("pair"))
    probes = pairs.groupBy("item", "pair").agg(F.min("window").alias("probe"))
    return probes.select("item", "probe", F.size("pair").alias("lists"), F.inline("pair"))


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text",
                  rules: MatchRules = MatchRules()) -> DataFrame:
    """Every match as ``(doc, item_key, kind, start, length)``, positions in words.

    ``doc`` is ``row_key`` of the document's row. ``kind`` is ``exact`` or ``near``; for
    near matches ``length`` is the number of distinct words found and ``start`` the place
    of the rarest one. Null and wordless texts and items match nothing; an item that
    occurs repeatedly gives one row per place; repeated rows share their matches.
    """
    known = items.select(row_key(item_key, item_text).alias("item"), F.col(f"`{item_key}`").alias(item_key),
                         _terms(F.col(f"`{item_text}`")).alias("terms")).distinct()
    scratch = Scratch(docs.sparkSession, "phrase_index")
    terms = scratch.store("terms", known.select("item", F.size("terms").alias("n"), F.posexplode("terms").alias("offset", "term")))
    words = docs.select(F.explode(_terms(F.col(f"`{text}`"))).alias("term")).groupBy("term").count()
    counts = scratch.store("counts", words.join(terms.select("term").distinct(), "term"))
    probes = scratch.store("probes", _rarest_words(terms, counts, rules))
    rare = broadcast_if_small(scratch.store("rare", probes.select("term").distinct()))
    postings = scratch.store("index", postings_of(docs, key, text).join(rare, "term"))

    # Both lists of a probe meet within reach of each other; exact matches are a special case.
    lists = probes.join(postings, "term").select("item", "probe", "lists", "rank", "doc", "at", (F.col("at") - F.col("offset")).alias("shift"))
    reach = max(rules.near_reach, rules.window)
    first = lists.where("rank = 1")
    second = lists.where("rank = 2").select("item", "probe", "doc", F.col("at").alias("at2"), F.col("shift").alias("shift2"))
    met = first.join(second, ["item", "probe", "doc"], "left").where(
        (F.col("lists") == 1) | (F.abs(F.col("at2") - F.col("at")) <= reach))
    places = scratch.store("places", met.groupBy("item", "probe", "doc", "at", "shift").agg(
        F.max((F.col("lists") == 1) | (F.col("shift") == F.col("shift2"))).alias("aligned")))
    scratch.drop("index")
    texts = broadcast_if_small(scratch.store("texts", places.select("doc").distinct()))
    near_by = scratch.store("near_by", postings_of(docs.join(texts, row_key(key, text) == texts["doc"], "left_semi"), key, text))

    exact = _exact_runs(places.where("aligned").select("item", "doc", "shift").distinct(), terms, near_by, rules)
    near = _near_places(places.select("item", "probe", "doc", "at"), terms, near_by, rules)
    found = exact.unionByName(near)
    return scratch.finish(found.join(known.select("item", item_key), "item").select("doc", item_key, "kind", "start", "length"))


def _exact_runs(aligned: DataFrame, terms: DataFrame, postings: DataFrame, rules: MatchRules) -> DataFrame:
    """Maximal runs of equal words, at least a window long, along each alignment."""
    expected = aligned.join(terms, "item").withColumn("at", F.col("shift") + F.col("offset"))
    equal = expected.join(postings, ["doc", "at", "term"]).select("doc", "item", "shift", "n", "offset").distinct()
    before = F.row_number().over(Window.partitionBy("doc", "item", "shift").orderBy("offset"))
    runs = equal.withColumn("run", F.col("offset") - before).groupBy("doc", "item", "shift", "n", "run").agg(
        (F.col("shift") + F.min("offset")).alias("start"), F.count("*").alias("length"))
    return runs.where(F.col("length") >= F.least("n", F.lit(rules.window))).select(
        "doc", "item", F.lit("exact").alias("kind"), F.col("start").cast("long"), "length")


def _near_places(places: DataFrame, terms: DataFrame, postings: DataFrame, rules: MatchRules) -> DataFrame:
    """Places with enough of a window's distinct words around its rarest word.

    Words are matched in bins as wide as the reach, so a frequent word of a long text
    is compared with its neighbourhood only.
    """
    reach = rules.near_reach
    window = places.select("item", "probe").distinct().join(terms, "item").where(
        F.col("offset").between(F.col("probe"), F.col("probe") + rules.window - 1)).select("item", "probe", "term").distinct()
    sizes = window.groupBy("item", "probe").agg(F.count("*").alias("words"))
    wanted = places.join(window, ["item", "probe"]).withColumn(
        "bin", F.explode(F.expr(f"sequence(at div {reach} - 1, at div {reach} + 1)")))
    binned = postings.select("doc", "term", F.col("at").alias("seen"), F.expr(f"at div {reach}").alias("bin"))
    found = wanted.join(binned, ["doc", "term", "bin"]).where(F.abs(F.col("seen") - F.col("at")) <= reach)
    counted = found.groupBy("doc", "item", "probe", "at").agg(F.count_distinct("term").alias("length"))
    return counted.join(sizes, ["item", "probe"]).where(
        100 * F.col("length") >= rules.near_percent * F.col("words")).select(
        "doc", "item", F.lit("near").alias("kind"), F.col("at").cast("long").alias("start"), "length").distinct()


def summarise_passages(matches: DataFrame, item_key: str = "item_id") -> DataFrame:
    """One row per document with matches: ``n_hit`` words inside exact matches, the sorted
    ids of exactly matched ``items`` and the number of items that match at least nearly.

    Words are counted by document and place, so no task holds a whole document's matches.
    """
    exact = matches.where("kind = 'exact'")
    hit = exact.select("doc", F.explode(F.expr("sequence(start, start + length - 1)")).alias("at")).distinct()
    items = matches.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.when(F.col("kind") == "exact", F.col(item_key).cast("string")))).alias("items"),
        F.count_distinct(item_key).alias("n_near_items"))
    return stored(items.join(hit.groupBy("doc").agg(F.count("*").alias("n_hit")), "doc", "left"), "benchmark_hits")

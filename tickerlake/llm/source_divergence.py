"""How much the sources of a language differ in their words, and which words set a source apart.

Counting is the costly part. A task takes the bytes of many texts at once and finds all terms with a few
array operations. Terms are bucketed by length: up to 8 bytes are packed into one 64-bit
number, up to 16 into two, so they can be radix-sorted as numbers, and equal terms are runs that
are counted at their ends. Longer terms are rare; each length has a bucket of its own, sorted by bytes.
The sort is stable, so a term's places stay in the order of texts, and its run also tells how many texts hold it.

Everything after that works on one row per language, source and term. Shares are whole billionths, so
results don't depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.tables import Scratch

# Bytes of texts that are counted at a time; a longer text is counted by itself.
CHUNK_BYTES = 2_000_000
WORD_BYTES = 8
BILLION = 1_000_000_000
# Terms whose shares are compared in one row.
TERMS_A_ROW = 1000


@dataclass(frozen=True)
class AuditRules:
    """``min_texts``: texts of a language that a term must occur in; ``smoothing`` is added to every
    count; ``top``: ranks of single terms that are reported for each source."""

    min_texts: int = 30
    smoothing: int = 5
    top: int = 50


def _byte_table() -> np.ndarray:
    """Lower-cased byte for every byte of a term, 0 for bytes between terms."""
    table = np.zeros(256, dtype=np.uint8)
    for low in range(ord("a"), ord("z") + 1):
        table[low] = table[low - 32] = low
    table[128:] = np.arange(128, 256)
    return table


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by unsigned columns, the first one counting most.

    Each pass sorts by 16 bits, for which a stable ``argsort`` is a radix sort.
    """
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        for shift in range(0, 8 * column.itemsize, 16):
            digit = (column >> column.dtype.type(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(body: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first eight bytes of each term as a number that sorts like them; short terms end in zeros."""
    every = np.ndarray(len(body) - WORD_BYTES + 1, dtype=">u8", buffer=body, strides=(1,))
    unused = (8 * np.maximum(WORD_BYTES - lengths, 0)).astype(np.uint64)
    return every[starts].astype(np.uint64) >> unused << unused


def _runs(columns: list[np.ndarray], group: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(places, groups, counts, texts)``: each run of equal terms of one group, by one of its places."""
    order = radix_order([*columns, group])
    changed = np.zeros(len(order) - 1, dtype=bool)
    for column in [*columns, group]:
        column = column[order]
        changed |= column[1:] != column[:-1]
    text = text[order]
    first = np.flatnonzero(np.concatenate([[True], changed]))
    new_text = np.concatenate([[True], changed | (text[1:] != text[:-1])])
    return order[first], group[order[first]], np.diff(first, append=len(order)), np.add.reduceat(new_text.astype(np.int64), first)


def count_terms(body: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(terms, groups, counts, texts)`` of texts that lie one behind the other in ``body``.

    ``ends`` holds each text's end and ``groups`` the number of its group.
    """
    folded = np.concatenate([_byte_table()[body], np.zeros(2 * WORD_BYTES, dtype=np.uint8)])
    inside = np.concatenate([[False], folded != 0])
    begins = inside[1:] & ~inside[:-1]
    cuts = ends[:-1][ends[:-1] < len(body)]
    begins[cuts] = inside[1:][cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return
    # A term ends at the next byte between terms, or where the next text begins.
    closes = inside[:-1] & ~inside[1:]
    closes[cuts] |= inside[:-1][cuts]
    lengths = np.flatnonzero(closes) - starts
    text = np.searchsorted(ends, starts, side="right")
    group = groups[text]

    for low, high in ((1, WORD_BYTES), (WORD_BYTES + 1, 2 * WORD_BYTES)):
        some = np.flatnonzero((lengths >= low) & (lengths <= high))
        if len(some):
            words = [_packed(folded, starts[some] + at, lengths[some] - at) for at in range(0, high, WORD_BYTES)]
            places, found, counts, texts = _runs(words, group[some], text[some])
            spelled = np.stack([word[places] for word in words], axis=1).astype(">u8")
            yield spelled.view(f"S{high}").ravel(), found, counts, texts

    long = np.flatnonzero(lengths > 2 * WORD_BYTES)
    for length in np.unique(lengths[long]):
        some = long[lengths[long] == length]
        spelled = np.lib.stride_tricks.sliding_window_view(folded, length)[starts[some]]
        spelled = np.ascontiguousarray(spelled).view(f"S{length}").ravel()
        terms, place = np.unique(spelled, return_inverse=True)
        places, found, counts, texts = _runs([place.astype(np.uint64)], group[some], text[some])
        yield terms[place[places]], found, counts, texts


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    _, offsets, body = texts.buffers()
    size = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(offsets, dtype=size)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(body or b"", dtype=np.uint8), bounds


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each language and term of a batch: its texts, and its occurrences by source."""
    for batch in batches:
        if not len(batch):
            continue
        lang, source = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
        pairs = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        known, group = np.unique(pairs, return_inverse=True)
        # Texts of a group come together, so that most of a group's terms are counted in one chunk.
        order = np.argsort(group, kind="stable")
        group = group[order].astype(np.uint32)
        body, bounds = _text_bytes(batch.column("body").take(pa.array(order)))
        start, found = 0, []
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + CHUNK_BYTES, side="right")) - 1)
            chunk, ends = body[bounds[start] : bounds[end]], bounds[start + 1 : end + 1] - bounds[start]
            found += [pa.table({
                "lang": known[groups] // len(source.dictionary), "source": known[groups] % len(source.dictionary),
                "term": pa.array(terms, pa.binary()), "n": counts.astype(np.int64), "texts": texts,
            }) for terms, groups, counts, texts in count_terms(chunk, ends, group[start:end])]
            start = end
        if found:
            rows = pa.concat_tables(found).group_by(["lang", "term"], use_threads=False).aggregate(
                [("texts", "sum"), ("source", "list"), ("n", "list")]).combine_chunks().to_batches()[0]
            sources = rows.column("source_list")
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(rows.column("lang")), rows.column("term").cast(pa.string()), rows.column("texts_sum"),
                pa.ListArray.from_arrays(sources.offsets, source.dictionary.take(sources.values)), rows.column("n_list"),
            ], names=["lang", "term", "texts", "sources", "counts"])


def _share(n: str, total: str, rules: AuditRules) -> Column:
    """A term's smoothed share of all occurrences in whole billionths, at least one."""
    return F.expr(f"1 + (CAST({BILLION} AS DECIMAL(19, 0)) * ({n} + {rules.smoothing})) div ({total} + {rules.smoothing} * terms)")


def _distances(groups: DataFrame, counts: DataFrame, words: DataFrame, rules: AuditRules) -> DataFrame:
    """``(lang, one, other, part_of)``: summed differences of two sources over some terms of their language.

    Shares are laid side by side, many terms a row, so two sources meet once for every thousand terms.
    """
    block = F.expr(f"pmod(xxhash64(term), 1 + terms div {TERMS_A_ROW})")
    dense = groups.join(words.select("lang", "term"), "lang").join(counts.select("lang", "source", "term", "n"), ["lang", "source", "term"], "left")
    shares = dense.withColumn("n", F.coalesce("n", F.lit(0))).select(
        "lang", "source", block.alias("block"), F.struct("term", _share("n", "total", rules).alias("share")).alias("item"))
    rows = shares.groupBy("lang", "block", "source").agg(F.sort_array(F.collect_list("item"))["share"].alias("shares"))
    other = rows.select("lang", "block", F.col("source").alias("other"), F.col("shares").alias("other_shares"))
    return rows.join(other, ["lang", "block"]).where("source < other").select("lang", "source", "other", F.expr(
        "aggregate(zip_with(shares, other_shares, (p, q) -> abs(p - q)), 0L, (sum, f) -> sum + f)").alias("value"))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  rules: AuditRules = AuditRules()) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` ranks the other sources of the language by the summed difference of all term
    shares, part ``term`` the terms that are more frequent in the source than in its language.
    Values are billionths; ranks start at 1 and equal values are ordered by item. Terms are runs of
    letters A-Z, lower-cased, and non-ASCII characters. Null texts, languages and
    sources count as empty strings. A language without frequent terms has pairs of distance 0 and no
    terms; one with a single source has no pairs. Repeated rows count repeatedly. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "source_divergence")
    named = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang, "lang"), (source, "source"), (text, "body"))])
    # Each batch of texts has one row for a term, so even the most frequent term is few rows here.
    found = named.withColumn("body", F.col("body").cast("binary")).mapInArrow(
        _count_batches, "lang string, term string, texts long, sources array<string>, counts array<long>").repartition("lang", "term")
    frequent = found.groupBy("lang", "term").agg(F.sum("texts").alias("all_texts")).where(F.col("all_texts") >= rules.min_texts)
    by_source = found.join(frequent, ["lang", "term"]).select("lang", "term", F.inline(F.arrays_zip("sources", "counts")))
    counts = scratch.store("counts", by_source.groupBy("lang", "term", F.col("sources").alias("source")).agg(F.sum("counts").alias("n")))

    words = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    languages = words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = scratch.store("groups", named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                           .join(languages, "lang", "left").na.fill(0))

    distances = _distances(groups, counts, words, rules).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = distances.union(distances.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("other")), "lang").where("source <> other")
    pairs = pairs.join(both, ["lang", "source", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    own = counts.join(words, ["lang", "term"]).join(groups, ["lang", "source"])
    excess = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        (_share("n", "total", rules) - _share("lang_n", "lang_total", rules)).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(excess.withColumn("rank", rank).where(F.col("rank") <= rules.top))

"""Near-duplicate documents: exact similarity groups from a Hamming join of MinHash signatures.

Texts are sets of word shingles. A set's signature has 80 components, of which the first 40
make 8 chunks of 5. By the pigeonhole principle two signatures that differ in at most 15 of
those have a chunk with one error at most, so leaving out each component of each chunk in turn
gives 40 keys of which they share at least one. Sets at the similarity threshold of 0.8 share
none with a probability of 2 in 100,000; more similar ones practically always share one.

Sets that share a key, and whose whole signatures (4 bits a component) are not further apart
than chance allows at the threshold, are candidates and are compared in full. Groups may be huge, so their
pairs are not enumerated: in each round every set is compared with one promising set of another
group, and the groups found are merged. A last step compares whatever still shares a key
across groups, so no link that could join two groups is missed. There, parity sketches (Mitzenmacher,
Pagh and Pham, 2014) rule out sets that are surely too different: flipping one bit for every
shingle leaves two sketches that differ in no more bits than the sets have different shingles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tickerlake.llm.components import components
from tickerlake.llm.tables import Scratch, broadcast_if_small
from tickerlake.llm.text import lower_ascii, once, split_words

CHUNKS, CHUNK = 8, 5
COMPONENTS, PER_LONG = 80, 16
PARITY_BITS = 1024  # the ten highest bits of a hash choose one
# Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 20_000


@dataclass(frozen=True)
class DuplicateRules:
    """``shingle`` words per shingle; sets are linked from ``percent`` similarity (Jaccard);
    ``rounds`` of one comparison per set come before the exhaustive step."""

    shingle: int = 5
    percent: int = 80
    rounds: int = 2


def shingle_set(text: Column, size: int) -> Column:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    hashes = F.transform(split_words(lower_ascii(text)), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        run = F.transform(F.slice(h, F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(0))),
                          lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, size)]))
        short = F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
        return F.sort_array(F.array_distinct(F.when(F.size(h) >= size, run).otherwise(short)))

    return once(hashes, runs)


@F.pandas_udf(StructType([StructField(name, ArrayType(LongType())) for name in ("keys", "marks", "parity")]))
def signatures(sets: pd.Series) -> pd.DataFrame:
    """``keys`` under which a set meets all others with at most one error in a chunk,
    ``marks``, four bits of every component, and the set's ``parity`` sketch."""
    random = np.random.default_rng(20)
    factors = random.integers(0, 2**63, (COMPONENTS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(0, 2**63, (COMPONENTS, 1), dtype=np.uint64)
    salts = random.integers(0, 2**63, (CHUNK, CHUNKS), dtype=np.uint64)
    words = np.uint64(2) ** (np.uint64(16) * np.arange(CHUNK - 1, dtype=np.uint64))
    nibbles = np.uint64(2) ** (np.uint64(4) * np.arange(PER_LONG, dtype=np.uint64))

    def sign(one: np.ndarray) -> tuple[np.ndarray, ...]:
        values = np.asarray(one).astype(np.int64).view(np.uint64)
        lowest = np.full(COMPONENTS, 2**32 - 1, dtype=np.uint64)
        for start in range(0, len(values), BLOCK):
            mixed = factors * values[None, start : start + BLOCK]
            mixed += offsets
            lowest = np.minimum(lowest, mixed.min(axis=1) >> np.uint64(32))
        # The smallest values are small numbers, so their low bits are the random ones.
        chunks = (lowest[: CHUNKS * CHUNK] & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK)
        left = [np.delete(chunks, i, axis=1) @ words for i in range(CHUNK)]
        marks = (lowest & np.uint64(0xF)).reshape(-1, PER_LONG) @ nibbles
        places = (values * factors[0]) >> np.uint64(54)
        parity = np.packbits(np.bincount(places.astype(np.int64), minlength=PARITY_BITS) & 1)
        return ((np.array(left) * factors[0]) ^ salts).ravel().view(np.int64), marks.view(np.int64), parity.view(np.int64)

    return pd.DataFrame([sign(one) for one in sets], columns=["keys", "marks", "parity"])


def _differing(a: Column, b: Column) -> Column:
    """Number of components in which two signatures' marks differ."""
    count = F.lit(0)
    for i in range(COMPONENTS // PER_LONG):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        x = x.bitwiseOR(F.shiftright(x, 1))
        x = x.bitwiseOR(F.shiftright(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        count = count + F.bit_count(x)
    return count


def _surely_apart(a: str, b: str, percent: int) -> Column:
    """Whether the parity sketches prove two sets less similar than ``percent``."""
    # Written out word by word, the join's code would be too long for the JVM to compile.
    bits = F.zip_with(f"parity_{a}", f"parity_{b}", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    flipped = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return (100 + percent) * flipped > (100 - percent) * (F.col(f"n_{a}") + F.col(f"n_{b}"))


def _most_differing(percent: int) -> int:
    """Sets of this similarity practically never differ in more components."""
    differs = (1 - percent / 100) * (1 - 2**-4)
    return int(COMPONENTS * differs + 4.7 * (COMPONENTS * differs * (1 - differs)) ** 0.5)


def _sets_of(named: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``(node, shingles)`` of the texts in ``named`` that have an id of ``wanted``.

    Ids are sent to the texts where possible, as texts are far larger. Sets are made after
    the join, so only for these texts. Where ids repeat, sets that nobody asked for are found too.
    """
    ids = broadcast_if_small(wanted.where(F.col("id").isNotNull()).select(F.xxhash64("id").alias("hash")))
    texts = named.join(ids, F.xxhash64(named["id"]) == ids["hash"], "left_semi")
    return texts.select(shingle_set(F.col("text"), size).alias("shingles")).select(
        F.xxhash64("shingles").alias("node"), "shingles").dropDuplicates(["node"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(one, "a").join(other, "b").withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.size("set_a") + F.size("set_b") - F.col("common"))).select("a", "b")


def _grouped(shared: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Adds ``group``, the component so far, to the sets under shared keys."""
    if groups is None:
        return shared.withColumn("group", F.col("node"))
    return shared.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")


def _similar_size(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _promising(grouped: DataFrame, percent: int, turn: int) -> DataFrame:
    """One partner in another group for each set: the likeliest of those its keys propose.

    Every key proposes a set of each of two groups, drawn anew in each turn.
    """
    drawn = F.struct(F.xxhash64(F.lit(turn), "key", "group").alias("by_group"), F.xxhash64(F.lit(turn), "key", "node").alias("by_node"),
                     "group", "node", "n", "marks")
    ends = grouped.groupBy("key").agg(F.min(drawn).alias("low"), F.max(drawn).alias("high")).where("low.group <> high.group")
    met = grouped.join(ends, "key").withColumn("other", F.when(F.col("group") == F.col("low.group"), F.col("high")).otherwise(F.col("low")))
    near = met.where(_similar_size("n", "other.n", percent)).select(
        "node", F.col("other.node").alias("partner"), _differing(F.col("marks"), F.col("other.marks")).alias("differing"))
    best = near.where(F.col("differing") <= _most_differing(percent)).groupBy("node").agg(
        F.min_by("partner", F.struct("differing", "partner")).alias("b"))
    return best.select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct()


def _remaining(grouped: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """All pairs in different groups that share a key and may be similar enough.

    A key's largest group is never compared with itself, so a key is cheap once nearly all
    of its sets belong together. A pair appears under the smallest of its common keys only.
    """
    sizes = grouped.groupBy("key", "group").count().groupBy("key").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    split = grouped.join(sizes.select("key", "largest"), "key").join(profiles, "node")

    def side(name: str) -> list[Column]:
        return [F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("group", "n", "marks", "keys", "parity")]]

    outside = split.where("group <> largest").select("key", *side("a"))
    return outside.join(split.select("key", "largest", *side("b")), "key").where(
        (F.col("group_a") != F.col("group_b")) & ((F.col("group_b") == F.col("largest")) | (F.col("a") > F.col("b")))
        & _similar_size("n_a", "n_b", percent) & (_differing(F.col("marks_a"), F.col("marks_b")) <= _most_differing(percent))
        & ~_surely_apart("a", "b", percent) & (F.array_min(F.array_intersect("keys_a", "keys_b")) == F.col("key"))
    ).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    rules: DuplicateRules = DuplicateRules()) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest key reachable over links, ``kept`` is true for the row
    that has it. Null and wordless texts have no shingles and are linked with nothing, so
    they are kept; rows with equal keys and texts are kept or dropped together. An empty
    table gives an empty result. Equal sets are one node, known by a 64-bit hash.
    """
    named = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    hashed = named.select("id", shingle_set(F.col("text"), rules.shingle).alias("shingles"))
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    rows = scratch.store("rows", hashed.select("id", F.size("shingles").cast("long").alias("n"), F.xxhash64("shingles").alias("node"),
                                signatures("shingles").alias("signature")).select("id", "n", "node", "signature.*"))
    members = scratch.store("members", rows.select("id", "n", "node"))

    # Different sets can only be this similar if they have enough shingles in common.
    fewest = -(-rules.percent // (100 - rules.percent)) if rules.percent < 100 else 2**31 - 1
    nodes = scratch.store("nodes", rows.where(F.col("n") >= fewest).groupBy("node").agg(
        F.min("id").alias("id"), *[F.any_value(c).alias(c) for c in ("n", "keys", "marks", "parity")]))
    scratch.drop("rows")
    # Only keys and numbers of sets are dealt out; few sets share a key, and only these need their marks.
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    met = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    meetings = scratch.store("meetings", keyed.join(met.select("key"), "key"))
    shared = scratch.store("shared", meetings.join(nodes.select("node", "id", "n", "marks"), "node"))
    scratch.drop("meetings")

    wanted = scratch.store("candidates", shared.select("id", "node").distinct())
    profiles = scratch.store("profiles", nodes.join(wanted.select("node"), "node", "left_semi").select("node", "keys", "parity"))
    scratch.drop("nodes")
    # One text of each candidate set is read again, which costs less than storing all sets.
    sets = scratch.store("sets", _sets_of(named, wanted, rules.shingle))

    links, groups = None, None
    for step in range(rules.rounds + 1):
        grouped = _grouped(shared, groups)
        pairs = _promising(grouped, rules.percent, step) if step < rules.rounds else _remaining(grouped, profiles, rules.percent)
        found = scratch.store(f"links_{step}", _linked(pairs, sets, rules.percent))
        links = found if links is None else links.union(found)
        groups = scratch.store(f"groups_{step}", components(links))
    grouped = _grouped(members, groups)
    lowest = grouped.where("n > 0").groupBy("group").agg(F.min("id").alias("lowest"))
    return scratch.finish(grouped.join(lowest, "group", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(f"`{key}`").eqNullSafe(F.col("component_id"))))

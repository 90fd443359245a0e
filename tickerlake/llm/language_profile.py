"""Quality rules: does a document look like text of its language?

Two rules decide, each on the whole text:

* the base rule rejects texts that are too short or mostly repeat themselves;
* the profile rule compares two histograms of the document, its classes of characters
  and its language's commonest words, with the language's own histograms in the
  corpus. The Jensen-Shannon distance (0: alike, 1: nothing in common) must stay
  under a threshold. Texts too short for a stable histogram are not judged by it, nor
  are documents whose language has no word list.

Everything is a built-in expression on one row, so documents are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.text import SPACE_CLASS, once, packed, split_words, unpacked

# Twelve of the commonest words of each language that has a profile.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "des", "auf"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
}

SYMBOLS = r"[#*$%&|<>]"
# Each class is cut out of what the classes before it left, so only the first pass
# reads the whole text.
CHARACTER_CLASSES = ("[a-z]", f"[{SPACE_CLASS}]", "[A-Z]", r"\p{L}", r"[.,;:!?'\"()\-]", "[0-9]", SYMBOLS)
SPACE, SYMBOL = CHARACTER_CLASSES.index(f"[{SPACE_CLASS}]"), CHARACTER_CLASSES.index(SYMBOLS)


@dataclass(frozen=True)
class ProfileRules:
    """Limits of both rules.

    ``class_distance`` and ``word_distance`` are the largest accepted distances. The
    latter is allowed on top of the distance that chance alone gives a text of so few words.
    """

    base_min_words: int = 50
    max_repeated_percent: int = 50
    profile_min_words: int = 50
    class_distance: float = 0.3
    word_distance: float = 0.1
    common_words: dict[str, tuple[str, ...]] = field(default_factory=lambda: COMMON_WORDS)


def _count_classes(docs: DataFrame) -> DataFrame:
    """Adds ``classes``, the characters of each class and then of none, in ``body``."""
    left = ["body", *[f"left_{i}" for i in range(len(CHARACTER_CLASSES))]]
    for before, after, one in zip(left, left[1:], CHARACTER_CLASSES):
        docs = docs.withColumn(after, F.regexp_replace(before, f"{one}+", ""))
    counts = [F.char_length(before) - F.char_length(after) for before, after in zip(left, left[1:])]
    return docs.withColumn("classes", F.array(*counts, F.char_length(left[-1]))).drop(*left[1:])


def _listed(lang: Column, common: dict[str, tuple[str, ...]]) -> Column:
    """The language's common words; null without a list."""
    found = F.lit(None).cast("array<string>")
    for code, words in common.items():
        found = F.when(lang == code, F.array(*map(F.lit, words))).otherwise(found)
    return found


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside three-word windows that the text has twice or more.

    A window is one number: its hash, then its place in as many low bits as the text
    needs (49 bits of hash are left in a text of 30,000 words). Sorted, equal windows
    are neighbours; sorted by place again, each adds the words its successor doesn't cover.
    """
    return (
        docs.withColumns({"hashes": F.expr("transform(words, w -> xxhash64(w))"),
                          "bits": F.length(F.bin(F.size("words")))})
        .withColumn("windows", F.expr("""
            sort_array(transform(slice(hashes, 1, greatest(0, size(hashes) - 2)), (h, i) ->
                shiftleft(xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)), bits) | i))"""))
        .withColumn("repeated", F.expr("""
            sort_array(transform(filter(windows, (w, i) ->
                shiftright(w, bits) <=> shiftright(get(windows, i - 1), bits)
                OR shiftright(w, bits) <=> shiftright(get(windows, i + 1), bits)),
                w -> w & (shiftleft(1L, bits) - 1)))"""))
        .withColumn("n_repeat_words", F.expr("""
            aggregate(transform(repeated, (at, i) -> least(3, coalesce(get(repeated, i + 1) - at, 3))),
                0L, (sum, n) -> sum + n)"""))
    )


def measure_texts(docs: DataFrame, text: str = "text", lang: str = "lang",
                  rules: ProfileRules = ProfileRules()) -> DataFrame:
    """All rows with the measures that both rules use.

    Added columns (replacing inputs of the same name): ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, the histograms ``class_shares``
    and ``word_shares`` as shares of their sum, and ``profile``, the language when it has
    a word list. A null or blank text has zero words and null shares.

    Profiles need every document's measures before any can be judged; write the result
    (or checkpoint it) so that texts are read once.
    """
    spelled = sorted({form for listed in rules.common_words.values() for word in listed
                      for form in (word, word.capitalize(), word.upper())})
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body")
    counts = once(F.transform(F.filter("words", lambda w: w.isin(*spelled)), F.lower),
                  lambda found: F.transform("listed", lambda c: F.size(F.filter(found, lambda w: w == c))))
    counted = (
        _count_classes(packed(docs, body, F.col(f"`{lang}`").alias("lang")))
        .withColumns({
            "words": split_words(F.col("body")),
            "listed": _listed(F.col("lang"), rules.common_words),
            "lines": F.filter(F.split("body", "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]")),
            "n_chars": F.char_length("body"),
        })
        .withColumn("counts", counts)
    )
    others = F.expr("array(size(words) - aggregate(counts, 0, (sum, n) -> sum + n))")
    measured = _repeated_words(counted.withColumn("common", F.concat("counts", others)))
    return unpacked(
        measured, docs.columns,
        n_words=F.size("words").cast("long"),
        word_chars=(F.col("n_chars") - F.get("classes", F.lit(SPACE))).cast("long"),
        n_symbols=F.get("classes", F.lit(SYMBOL)).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        n_repeat_words=F.col("n_repeat_words"),
        class_shares=F.expr("transform(classes, n -> try_divide(n, n_chars))"),
        word_shares=F.expr("transform(common, n -> try_divide(n, size(words)))"),
        profile=F.when(F.col("lang").isin(*rules.common_words), F.col("lang")),
    )


def language_profiles(measured: DataFrame, rules: ProfileRules = ProfileRules()) -> DataFrame:
    """One row per language with a word list: the mean histograms of its documents.

    All documents long enough to be judged count alike, whatever their length.
    """
    sizes = {"class_shares": len(CHARACTER_CLASSES) + 1,
             "word_shares": max(map(len, rules.common_words.values())) + 1}
    means = [F.array_compact(F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(n)])).alias(f"lang_{name}")
             for name, n in sizes.items()]
    judged = measured.where(F.col("profile").isNotNull() & (F.col("n_words") >= rules.profile_min_words))
    return judged.groupBy(F.col("profile").alias("lang_profile")).agg(*means)


def _distance(mine: str, reference: str) -> Column:
    """Jensen-Shannon distance of two histograms, in base 2."""
    return F.expr(f"""
        sqrt(greatest(0D, aggregate(zip_with({mine}, {reference}, (p, q) ->
            if(p > 0, p * log2(2 * p / (p + q)), 0D) + if(q > 0, q * log2(2 * q / (p + q)), 0D)),
            0D, (sum, part) -> sum + part) / 2))""")


def judge_quality(measured: DataFrame, rules: ProfileRules = ProfileRules()) -> DataFrame:
    """All measured rows with ``base_failed``, both distances and the verdict ``kept``.

    ``class_distance`` and ``word_distance`` are null where the profile rule does not
    judge; such rows are kept if they pass the base rule. Repeated rows get equal
    verdicts; an empty table gives an empty result. The working columns
    ``class_shares``, ``word_shares`` and ``profile`` are left out.
    """
    n_words = F.col("n_words")
    judged = n_words >= rules.profile_min_words
    # A sample of n words from the reference itself is about this far from it.
    by_chance = F.sqrt((F.size("word_shares") - 1) / (8 * math.log(2) * n_words))
    alike = (F.coalesce(F.col("class_distance") <= rules.class_distance, F.lit(True))
             & F.coalesce(F.col("word_distance") <= rules.word_distance + by_chance, F.lit(True)))
    profiles = language_profiles(measured, rules)
    return (
        # There are at most as many profiles as word lists, so they always fit a broadcast.
        measured.join(F.broadcast(profiles), F.col("profile") == F.col("lang_profile"), "left")
        .withColumns({
            "base_failed": (n_words < rules.base_min_words)
            | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words),
            "class_distance": F.when(judged, _distance("class_shares", "lang_class_shares")),
            "word_distance": F.when(judged, _distance("word_shares", "lang_word_shares")),
        })
        .withColumn("kept", ~F.col("base_failed") & alike)
        .drop("class_shares", "word_shares", "profile", "lang_profile", "lang_class_shares", "lang_word_shares")
    )

"""Personal data and the words that give it away.

Identifiers with a fixed form (mail and network addresses, card and phone numbers) are found
by pattern. A word can reveal an identifier too, such as the owner's name beside a mail address.
How strongly it does is estimated from the corpus: the pointwise mutual information between the
word and the identifier, as a share of all information in the identifier. At 1 the word occurs
with that identifier only and discloses it fully. Words above the first threshold are
generalised to their kind when a text is cleaned, words above the second one removed.

Only words near an identifier are candidates, but a word that discloses an identifier is masked
wherever it stands in a text with that identifier. Most identifiers occur once or twice, so the
estimate is smoothed: it starts from how often the word stands near identifiers of that kind, and
moves to the word's own record with that identifier as evidence grows. Evidence is counted by
distinct surroundings, so copies of a page do not make its words look more revealing.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import Scratch
from tickerlake.llm.text import packed, row_key, unpacked

# The parts of each pattern that can repeat without end start at a place of their own, so a long
# run of letters or digits is read once and not from each of its characters.
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
OWNER_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
WORD = re.compile(r"[^\W\d_]{3,}")

FOUND = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"
NEAR = "array<struct<kind:string,value:string,term:string,around:bigint>>"
PLACES = "array<struct<term:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class DisclosureRules:
    """``reach``: words on either side of an identifier that may reveal it; what is
    known of the identifier's kind counts as much as ``prior`` surroundings; both thresholds
    are shares of the identifier's information."""

    reach: int = 5
    prior: float = 1.0
    generalise: float = 0.6
    remove: float = 0.9


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of all identifiers by kind, then place, in code points."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in OWNER_CHARACTERS:
            start -= 1
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            found.append(("email", start, host.end()))
            last = host.end()
        at = text.find("@", max(at + 1, last))
    for m in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return [(kind, start, end, text[start:end]) for kind, start, end in found]


def words_near(text: str, start: int, end: int, reach: int) -> list[re.Match]:
    """Up to ``reach`` words on either side; only stretches long enough for them are read."""
    begin = max(0, start - 40 * reach)
    before = [m for m in WORD.finditer(text, begin, start) if m.start() > begin or begin == 0]
    after = list(WORD.finditer(text, end, min(len(text), end + 40 * reach)))
    return before[-reach:] + after[:reach]


def _other_words(text: str, found: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int]]:
    """All words of a text outside its identifiers, with their places."""
    parts, at = [], 0
    for _, start, end, _ in sorted(found, key=lambda f: f[1]):
        parts += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    return [(m[0].lower(), *m.span()) for m in WORD.finditer("".join([*parts, text[at:]]))] if found else []


def _scan(reach: int):
    """Identifiers, the words near them, and every word of the texts that have any."""
    @F.pandas_udf(f"found {FOUND}, near {NEAR}, words {PLACES}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        def one(text: str) -> tuple[list, list, list]:
            found, near = identifiers(text), []
            for kind, start, end, value in found:
                words = [m for m in words_near(text, start, end, reach)
                         if not any(a < m.end() and m.start() < b for _, a, b, _ in found)]
                around = zlib.crc32(" ".join(m[0] for m in words).encode())
                near += [(kind, value, m[0].lower(), around) for m in words]
            return found, near, _other_words(text, found)

        return pd.DataFrame([one(text) for text in texts], columns=["found", "near", "words"])

    return scan


def _disclosing(docs: DataFrame, scanned: DataFrame, rules: DisclosureRules, scratch: Scratch) -> DataFrame:
    """``(value, term, disclosed)``: words that give an identifier away, and how far."""
    near = scanned.select("row", F.inline("near"))
    joint = scratch.store("candidates", near.groupBy("kind", "value", "term").agg(
        F.count_distinct("row").alias("together"), F.count_distinct("around").alias("evidence")))
    near_kind = near.groupBy("kind", "term").agg(F.count_distinct("row").alias("near_kind"))
    with_kind = scanned.select(F.explode(F.array_distinct(F.col("found.kind"))).alias("kind")).groupBy("kind").agg(
        F.count("*").alias("with_kind"))
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"))
    # Counted before the join, so that a task sends each of its words once.
    with_term = words.groupBy("term").agg(F.count("*").alias("with_term")).join(joint.select("term").distinct(), "term", "left_semi")
    with_value = scanned.select(F.explode(F.array_distinct(F.col("found.value"))).alias("value")).groupBy("value").agg(
        F.count("*").alias("with_value"))
    rows = docs.agg(F.count("*").alias("rows"))
    information = F.log(F.col("rows") / F.col("with_value"))
    # Chance that a text with the word holds the identifier: by its kind, and by the two themselves.
    by_kind = F.col("near_kind") / F.greatest("with_term", "near_kind") * F.col("with_value") / F.col("with_kind")
    by_value = F.col("together") / F.greatest("with_term", "together")
    chance = (F.col("evidence") * by_value + rules.prior * by_kind) / (F.col("evidence") + rules.prior)
    shared = F.log(chance * F.col("rows") / F.col("with_value"))
    counted = joint.join(with_term, "term").join(near_kind, ["kind", "term"]).join(with_value, "value").join(F.broadcast(with_kind), "kind")
    return counted.join(F.broadcast(rows)).select(
        "value", "term", F.when(information > 0, shared / information).alias("disclosed")
    ).where(F.col("disclosed") >= rules.generalise)


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """``(key, row, spans)`` for every row.

    ``row`` is a hash of key and text that tells rows apart. ``spans`` holds kind, start and
    end (code points, end exclusive) and the ``mask`` that hides the span, first identifiers by
    kind and place, then revealing words (kind ``term``). Null and empty texts have none.
    Repeated rows have equal spans; an empty table gives an empty result.
    """
    named = docs.select(F.col(f"`{key}`").alias("key"), row_key(key, text).alias("row"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    scratch = Scratch(docs.sparkSession, "personal_data")
    scanned = scratch.store("scanned", named.select("key", "row", _scan(rules.reach)("text").alias("scan")).select("key", "row", "scan.*"))
    disclosing = scratch.store("disclosing", _disclosing(named, scanned, rules, scratch))
    held = scanned.select(F.col("row"), F.explode("found.value").alias("value")).distinct()
    terms = scanned.select("row", F.inline("words")).join(disclosing, "term").join(held, ["row", "value"])
    mask = F.when(F.max("disclosed") >= rules.remove, "").otherwise("[term]")
    added = terms.groupBy("row", "start", "end").agg(mask.alias("mask")).groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct(F.lit("term").alias("kind"), "start", "end", "mask"))).alias("terms"))
    base = F.transform("found", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.concat(F.lit("["), s["kind"], F.lit("]")).alias("mask")))
    spans = F.when(F.col("terms").isNull(), base).otherwise(F.concat(base, "terms"))
    return scratch.finish(scanned.join(added, "row", "left").select(F.col("key").alias(key), "row", spans.alias("spans")))


def masked(text: str, spans: list) -> str:
    """The text with every span replaced by its mask; of overlapping spans the first counts."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at : span["start"]], span["mask"]]
            at = span["end"]
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """All rows and columns, with personal data in ``text`` replaced by masks."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else masked(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = personal_spans(docs, key, text, rules).where(F.size("spans") > 0).select("row", "spans").dropDuplicates(["row"])
    rows = packed(docs, row_key(key, text).alias("row_id"), F.col(f"`{text}`").alias("body"))
    joined = rows.join(found.select(F.col("row").alias("found_row"), "spans"), F.col("row_id") == F.col("found_row"), "left")
    return unpacked(joined, docs.columns, **{text: clean("body", "spans")}).select(*[F.col(f"`{c}`") for c in docs.columns])

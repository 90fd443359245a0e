"""Corpus jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding ``<table>.parquet``, runs
one operator over the whole table and returns a narrow result keyed by the table's id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.disclosure import personal_spans
from tickerlake.llm.exact_duplicates import exact_duplicates
from tickerlake.llm.language_profile import judge_quality, measure_texts
from tickerlake.llm.license_scan import scan_licenses
from tickerlake.llm.masked_model import code_texts, learn_vocabulary, score_documents, train_model
from tickerlake.llm.merkle_manifest import build_manifest, fold, row_digest, siblings
from tickerlake.llm.mixture_shards import mixture_shards
from tickerlake.llm.near_duplicates import DuplicateRules, near_duplicates
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.page_text import extract_pages
from tickerlake.llm.phrase_index import count_words, find_passages, summarise_passages
from tickerlake.llm.source_divergence import audit_sources
from tickerlake.llm.text import lower_ascii, row_key
from tickerlake.sources.files import read_table


def word_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_by_language_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge_quality(measure_texts(docs).drop("text", "lang").checkpoint())


def shards_by_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards that hold the same mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return mixture_shards(docs, "source").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = summarise_passages(find_passages(docs, read_table(spark, tables_dir, "benchmark")))
    counted = docs.select("doc_id", count_words(F.col("text")).alias("n_words"), row_key("doc_id", "text").alias("doc"))
    items = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0))
    return counted.join(found, "doc", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce(F.col("n_near_items"), F.lit(0)).alias("n_near_items"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document, with the matched share of the notice and its span."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similarity group of every document, by shingles of two words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), rules=DuplicateRules(shingle=2))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data and of words that reveal it, in every document."""
    found = personal_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    places = "concat_ws(':', s.kind, s.start, s.end)"
    return found.select(
        "doc_id",
        *[F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS LONG)").alias(f"n_{kind}")
          for kind in ("email", "ip", "card", "phone")],
        F.expr(f"sha2(array_join(transform(filter(spans, s -> s.kind <> 'term'), s -> {places}), ','), 256)").alias("base_sha256"),
        F.expr(f"array_join(transform(spans, s -> {places}), ',')").alias("spans"),
    )


def masked_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pseudo-likelihood under a masked model of the whole corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = code_texts(docs, learn_vocabulary(docs))
    return score_documents(coded, train_model(coded))


def verified_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against copies of which some were altered.

    A third of the copies have their text lower-cased, as a faulty job might do; their witnesses must
    not lead to the root unless the text had no capitals.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    copy = row_digest([lower_ascii(F.col(c)) if c == "text" else F.col(c) for c in columns])
    manifest = build_manifest(docs, columns, current=F.when(altered, copy))
    folded = fold(F.coalesce("current", "leaf"), F.col("witness"))
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("witness")), 256).alias("proof_sha256"),
                           folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set them apart."""
    return audit_sources(read_table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all whose texts are equal apart from white space."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))

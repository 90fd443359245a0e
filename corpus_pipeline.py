"""Prepares documents for training: from raw texts to packed token sequences.

``run(spark, tables_dir)`` applies the stages in order to ``documents``. Each stage works on what
its predecessor kept, which is written as Parquet and read again, so a lost executor never
costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.disclosure import sanitise
from tickerlake.llm.jobs import word_tokenizer
from tickerlake.llm.language_profile import judge_quality, measure_texts
from tickerlake.llm.near_duplicates import near_duplicates
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.phrase_index import find_passages
from tickerlake.llm.tables import broadcast_if_small, stored
from tickerlake.llm.text import row_key
from tickerlake.sources.files import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that are too short, repeat themselves or don't look like their language."""
    row = F.xxhash64("doc_id", "text", "lang")
    measured = stored(measure_texts(docs.select(row.alias("row"), "text", "lang")).drop("text", "lang"), "text_measures")
    rejected = stored(judge_quality(measured).where("NOT kept").select("row").distinct(), "rejected_documents")
    return docs.join(broadcast_if_small(rejected), row == rejected["row"], "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group that shares most of its five-word shingles."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat passages of the benchmark."""
    found = find_passages(docs, read_table(spark, tables_dir, "benchmark")).where("kind = 'exact'")
    leaks = found.select("doc").distinct()
    return docs.join(leaks, row_key("doc_id", "text") == leaks["doc"], "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data, and words that disclose it, by masks."""
    return sanitise(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of near-equal length from all that is left."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs

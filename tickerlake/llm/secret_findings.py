"""Secrets in documents, with false positives removed by a random forest.

A finding is any long run of key-like characters that has both letters and digits, and whatever is
assigned to a secret word, as in ``password = "..."``, at any length. Most are harmless:
checksums, identifiers, settings, examples. A random forest trained on labelled findings
decides by the finding's length, how often its characters change their class, how much of it
is dictionary words, the path it was found under, and the words beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.text import packed, split_words, unpacked

SHORTEST = 16
KEY = rf"[A-Za-z0-9+/_\-]{{{SHORTEST},}}"
# Words that harmless identifiers are often made of.
DICTIONARY = ("access", "account", "build", "class", "client", "commit", "config", "data", "demo", "dummy", "example",
              "file", "image", "index", "item", "main", "name", "page", "sample", "section", "server", "test", "user", "version")
SECRET_WORDS = ("api", "auth", "bearer", "credential", "key", "passwd", "password", "private", "pwd", "secret", "token")
HARMLESS_WORDS = ("blob", "build", "checksum", "commit", "digest", "etag", "guid", "hash", "id", "md5", "revision", "sha1", "sha256", "uuid")
HARMLESS_PATHS = ("demo", "doc", "example", "fixture", "mock", "sample", "spec", "test", "vendor")
# A secret word, perhaps as part of a longer name, an assignment, and the start of the value.
ASSIGNED = rf"""(?i)(?:{'|'.join(SECRET_WORDS)})[A-Za-z0-9_\-]*["'\])]*\s*[:=][:=>]*\s*["'`]*([^\s"'`:=>]\S*)"""
FEATURES = ("length", "digits", "capitals", "changes", "dictionary", "harmless_path", "secret_beside", "harmless_beside")


def find_keys(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per finding: the input's columns but the text, with ``finding``, ``beside`` (the
    words around it, lower case) and ``word_at``, the place of its word.

    Null and empty texts have none. Input columns named like an added one are replaced.
    """
    body = F.col(f"`{text}`")
    rows = packed(docs, split_words(body).alias("words"), F.coalesce(body.rlike(ASSIGNED), F.lit(False)).alias("assigns"))

    def up_to(at: Column) -> Column:
        """The word and the two before it: an assigned value ends them."""
        return F.concat_ws(" ", *[F.get("words", at + i) for i in (-2, -1, 0)])

    value = F.regexp_extract(up_to(F.col("word_at")), f"{ASSIGNED}$", 1)
    some = F.filter(F.transform("words", lambda w, i: F.when(
        (F.length(w) >= SHORTEST) | F.col("assigns") & up_to(i).rlike(f"{ASSIGNED}$"), i)), lambda i: i.isNotNull())
    found = rows.withColumn("word_at", F.explode(some)).withColumn("word", F.get("words", F.col("word_at"))).withColumn(
        "ending", F.when(F.col("assigns"), value).otherwise("")).withColumn(
        "value", F.regexp_replace("ending", r"""["'`,;.)\]}>]+$""", ""))
    before = F.left(F.col("word"), F.length("word") - F.length("ending"))
    beside = F.lower(F.concat_ws(" ", *[F.get("words", F.col("word_at") + i) for i in (-2, -1)],
                                 F.regexp_replace(before, KEY, " "), F.get("words", F.col("word_at") + 1)))
    runs = F.filter(F.regexp_extract_all("word", F.lit(KEY), F.lit(0)), lambda run: (
        run.rlike("[0-9]") & run.rlike("[A-Za-z]") & ~F.contains(F.col("value"), run)))
    findings = F.concat(runs, F.filter(F.array("value"), lambda v: v != ""))
    keys = found.select("row", "word_at", beside.alias("beside"), F.explode(findings).alias("finding"))
    columns = [c for c in docs.columns if c != text]
    return unpacked(keys, columns, word_at=F.col("word_at").cast("long"), finding=F.col("finding"), beside=F.col("beside"))


def _has(value: Column, words: tuple[str, ...]) -> Column:
    return F.coalesce(F.lower(value).rlike(rf"(?<![a-z])({'|'.join(words)})"), F.lit(False)).cast("double")


def _share(value: Column, pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def describe(findings: DataFrame, path: str) -> DataFrame:
    """Adds the forest's features; ``path`` may be null."""
    finding = F.col("finding")
    changes = F.regexp_count(finding, F.lit("(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]"))
    return findings.withColumns({
        "length": F.length(finding).cast("double"),
        "digits": _share(finding, "[0-9]"),
        "capitals": _share(finding, "[A-Z]"),
        "changes": changes / F.length(finding),
        "dictionary": _share(F.lower(finding), "|".join(DICTIONARY)),
        "harmless_path": _has(F.col(f"`{path}`"), HARMLESS_PATHS),
        "secret_beside": _has(F.col("beside"), SECRET_WORDS),
        "harmless_beside": _has(F.col("beside"), HARMLESS_WORDS),
    })


def train_forest(labelled: DataFrame, path: str = "path", label: str = "is_secret", trees: int = 30) -> PipelineModel:
    """A forest for ``labelled`` findings: ``finding``, ``beside``, the path and a boolean label."""
    known = describe(labelled, path).withColumn("label", F.col(f"`{label}`").cast("double")).where("label IS NOT NULL AND finding <> ''")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=5, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(known)


def confirmed_secrets(docs: DataFrame, forest: PipelineModel, text: str = "text", path: str = "source") -> DataFrame:
    """All findings of ``find_keys`` with the forest's verdict ``is_secret``.

    An input column of that name is replaced; all others are kept, whatever they are called.
    An empty table gives an empty result.
    """
    found = find_keys(docs, text).drop("is_secret")
    judged = forest.transform(describe(found.select(
        F.struct("*").alias("found"), "finding", "beside", F.col(f"`{path}`").alias("path")), "path"))
    return judged.select("found.*", (F.col("prediction") == 1).alias("is_secret"))

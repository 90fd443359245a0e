"""Exact duplicates, the Merkle manifest and the divergence audit against plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import jobs
from tickerlake.llm.exact_duplicates import exact_duplicates
from tickerlake.llm.merkle_manifest import build_manifest, fold, siblings
from tickerlake.llm.source_divergence import AuditRules, audit_sources, count_terms, radix_order

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, run string"
HOT = "The same page, copied often. ÁRVORE"


def _rows() -> list[tuple]:
    """Invented documents: a third are copies of one text, some with other white space; odd rows follow."""
    words = ["alpha", "Beta", "gamma-ray", "élan", "naïve", "Zz", "supercalifragilistic", "eightlet", "sixteenletterwor", "x"]
    rows = []
    for i in range(600):
        text = HOT + " " * (i % 4) if i % 3 == 0 else " ".join(words[(i * k) % 10] for k in range(1, 2 + i % 30))
        rows.append((i * 7 % 1000, f"s{i % 5}", ["en", "de", "en", "xx"][i % 4], len(text), text, "d", None))
    rows += [(2000, None, None, None, None, None, None), (2001, "", "", 0, "", None, None), (2002, "s1", None, 3, " \n\t", None, None),
             (2003, "s1", "en", 4, "A b", "d", "r"), (2003, "s1", "en", 4, "A b", "d", "r"),
             (2004, "solo", "fr", 60_000, "verylong" * 7500, None, None)]
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A table folder; several files, so that rows are read in several partitions."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(_rows(), SCHEMA).repartition(7).write.parquet(f"{path}/documents.parquet")
    return path


def test_exact_duplicates_equal_brute_force(spark, folder):
    groups = defaultdict(list)
    for key, *_, text, _, _ in _rows():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key))
    expected = Counter()
    for bare, found in groups.items():
        digest = hashlib.sha256(bare.encode()).hexdigest()
        for place, (_, key) in enumerate(sorted(found)):
            expected[key, min(found)[1], len(found), place == 0, digest] += 1
    for got in (jobs.exact_duplicate_documents(spark, folder),
                exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), fan_in=2)):
        assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert Counter(map(tuple, got.collect())) == expected


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple, text) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:2], row[2], row[3], text)]
    return _h(*values)


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root and each leaf's (place, run) on every level."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            paths[leaf].append((at % 8, nodes[at // 8 * 8 : at // 8 * 8 + 8]))
        above = [at // 8 for at in above]
        nodes = [_h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def _expected_manifest() -> Counter:
    trees = defaultdict(list)
    for row in _rows():
        trees[row[2]].append((row[0], _leaf(row, row[4]), row))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    made = {name: _tree([leaf for _, leaf, _ in sorted(trees[name], key=lambda t: t[:2])]) for name in names}
    root, over = _tree([made[name][0] for name in names])
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter()
    for name, upper in zip(names, over):
        subroot, paths = made[name]
        for (key, leaf, row), path in zip(sorted(trees[name], key=lambda t: t[:2]), paths):
            altered = zlib.crc32(str(key).encode()) % 3 == 0 and row[4] is not None
            node = _leaf(row, row[4].translate(lower)) if altered else leaf
            proof = ""
            for place, run in path + upper:
                proof += "".join(run[:place] + run[place + 1 :])
                node = _h(*run[:place], node, *run[place + 1 :])
            expected[key, leaf, subroot, root, _h(proof), node, node == root] += 1
    return expected


def test_manifest_equals_brute_force(spark, folder):
    got = jobs.verified_manifest(spark, folder)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    expected = _expected_manifest()
    assert Counter(map(tuple, got.collect())) == expected
    small = build_manifest(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id", "source", "lang", "n_chars", "text"], block_levels=1)
    small = small.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("witness")), 256), fold("leaf", "witness"))
    assert Counter(map(tuple, small.collect())) == Counter((*row[:5], row[3]) for row in expected.elements())


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, lang string")
    row = build_manifest(docs, ["doc_id", "lang"]).first()
    assert (row["leaf"], row["witness"]) == (row["root"], []) and row["leaf"] == row["subroot"]
    assert build_manifest(docs.limit(0), ["doc_id"]).count() == 0
    both = build_manifest(docs.union(docs), ["doc_id"]).withColumn("folded", fold("leaf", "witness")).withColumn("rest", siblings("witness"))
    assert [(r["folded"] == r["root"], r["rest"] == r["leaf"]) for r in both.collect()] == [(True, True)] * 2


def test_manifest_whose_last_short_run_fills_the_run_above(spark):
    docs = spark.range(127).withColumnRenamed("id", "doc_id").withColumn("lang", F.lit("en"))
    root, paths = _tree([_h(f"{len(str(i))}:{i}") for i in range(127)])
    expected = {i: (root, _h(*[digest for place, run in path for digest in run[:place] + run[place + 1 :]])) for i, path in enumerate(paths)}
    for levels in (1, 4):
        got = build_manifest(docs, ["doc_id"], block_levels=levels).withColumn("proof", F.sha2(siblings(F.col("witness")), 256))
        assert {r["doc_id"]: (r["root"], r["proof"]) for r in got.collect()} == expected


def _expected_audit(rows: list[tuple], rules: AuditRules) -> Counter:
    counts, seen, groups = Counter(), Counter(), defaultdict(set)
    for _, source, lang, _, text, *_ in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts.update((lang, source, t) for t in found)
        seen.update((lang, t) for t in set(found))
    result = Counter()
    for lang, sources in groups.items():
        terms = sorted(t for (l, t), n in seen.items() if l == lang and n >= rules.min_texts)

        def shares(of) -> list[int]:
            n = [sum(counts[lang, s, t] for s in of) for t in terms]
            return [1 + 10**9 * (c + 5) // (sum(n) + 5 * len(terms)) for c in n]

        whole, own = shares(sources), {s: shares([s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(p - q) for p, q in zip(own[s], own[o])), o.encode(), o) for o in sources - {s}]
            words = [(q - p, t.encode(), t) for p, q, t in zip(own[s], whole, terms) if p > q and counts[lang, s, t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[: rules.top])):
                result.update((lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found))
    return result


def test_divergence_equals_brute_force(spark, folder):
    got = jobs.source_divergence(spark, folder)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, got.collect())) == _expected_audit(_rows(), AuditRules())
    few = AuditRules(min_texts=2, top=3)
    assert Counter(map(tuple, audit_sources(spark.read.parquet(f"{folder}/documents.parquet"), rules=few).collect())) == _expected_audit(_rows(), few)


def test_terms_at_the_edges_of_texts_and_buckets():
    found = {}
    texts = [b"", b"ab", b"AB12345678", b"abcdefgh", b"Abcdefghi abcdefghijklmnop", b"abcdefghijklmnopq", b"", b"abcdefghijklmnopq"]
    ends = np.cumsum([len(t) for t in texts])
    for terms, groups, counts, n_texts in count_terms(np.frombuffer(b"".join(texts), dtype=np.uint8), ends, np.array([0, 0, 0, 1, 1, 1, 1, 1], dtype=np.uint32)):
        found.update({(t, int(g)): (int(n), int(d)) for t, g, n, d in zip(terms, groups, counts, n_texts)})
    assert found == {(b"ab", 0): (2, 2), (b"abcdefgh", 1): (1, 1), (b"abcdefghi", 1): (1, 1), (b"abcdefghijklmnop", 1): (1, 1),
                     (b"abcdefghijklmnopq", 1): (2, 2)}
    assert list(count_terms(np.zeros(0, dtype=np.uint8), np.array([0]), np.array([0], dtype=np.uint32))) == []


def test_radix_order_is_stable():
    random = np.random.default_rng(1)
    one, two = random.integers(0, 5, 1000, dtype=np.uint64) << np.uint64(50), random.integers(0, 3, 1000, dtype=np.uint32)
    assert radix_order([one, two]).tolist() == sorted(range(1000), key=lambda i: (one[i], two[i]))


def test_empty_tables_give_empty_results(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert exact_duplicates(docs).count() == 0 and audit_sources(docs).count() == 0

"""Document operators on small made-up rows, compared with plain Python."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tickerlake.llm.disclosure import identifiers, masked, personal_spans, sanitise
from tickerlake.llm.language_profile import judge_quality, measure_texts
from tickerlake.llm.license_scan import LICENSE_TEMPLATES, ScanRules, TemplateIndex, find_notices, scan_licenses
from tickerlake.llm.masked_model import (
    ModelRules, Network, _sums, code_texts, learn_vocabulary, score_documents, targets, train_model, tree_paths)
from tickerlake.llm.mixture_shards import mixture_shards
from tickerlake.llm.near_duplicates import DuplicateRules, _sets_of, near_duplicates
from tickerlake.llm.packing import WordTokenizer, difference, pack_documents
from tickerlake.llm.page_text import main_text
from tickerlake.llm.phrase_index import find_passages, summarise_passages
from tickerlake.llm.text import row_key

# Invented text; the column named shard clashes with an output on purpose.
SCHEMA = "doc_id long, text string, lang string, source string, shard string"
LONG = " ".join(f"word{i} the of and" for i in range(60))
ODD = [
    (1, LONG, "en", "a", "x"), (2, LONG, "en", "a", "x"), (2, LONG, "en", "a", "x"), (3, LONG + " end", None, None, None),
    (4, None, "en", "a", None), (5, "", "de", "b", None), (6, " \n\t ", "xx", "b", None), (7, "one", "fr", "a", None),
    (8, "spam spam spam " * 40, "en", "a", None), (9, "x" * 30_000 + " " + "7" * 3_000, "es", "b", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_quality_measures_and_verdict(docs):
    rows = judge_quality(measure_texts(docs)).collect()
    assert len(rows) == len(ODD)
    by_id = {row["doc_id"]: row for row in rows}
    assert by_id[4]["n_words"] == by_id[5]["n_words"] == by_id[6]["n_words"] == 0
    assert (by_id[8]["n_words"], by_id[8]["n_repeat_words"], by_id[8]["base_failed"]) == (120, 120, True)
    assert by_id[1]["word_chars"] == len(LONG.replace(" ", ""))
    assert by_id[7]["base_failed"] and by_id[1]["shard"] == "x"


def test_quality_of_an_empty_table(docs):
    assert judge_quality(measure_texts(docs.limit(0))).count() == 0


def test_shards_are_gapless_and_hold_the_mixture(spark):
    rows = [(i, "t", "en", "hot" if i % 3 else None, "x") for i in range(1000)]
    placed = mixture_shards(spark.createDataFrame(rows, SCHEMA), "source").collect()
    slots, mixture = defaultdict(list), Counter()
    for row in placed:
        slots[row["shard"]].append(row["slot"])
        mixture[row["shard"], row["source"]] += 1
    assert all(sorted(found) == list(range(125)) for found in slots.values()) and len(slots) == 8
    hot = [mixture[shard, "hot"] for shard in range(8)]
    assert max(hot) - min(hot) <= 2


def test_near_duplicates_equal_brute_force(spark):
    base = [f"w{i * 7 % 101}x{i}" for i in range(120)]
    rows = [(n * 100 + k, " ".join(f"{n}{w}" if i % 40 != k else f"new{k}" for i, w in enumerate(base)), "en", "a", None)
            for n in range(4) for k in range(12)] + [(1000, None, "", "", ""), (1001, " ", "", "", ""), (1002, "a b", "", "", ""), (1003, "A b", "", "", "")]
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())
    group = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), rules=DuplicateRules(shingle=2)).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == {
        key: (len(sets[key]), group[key]) for key in sets}


def test_exhaustive_step_finds_every_link(spark):
    random = Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(random.choice("xyz") * 3 if random.random() < share else w for w in base)
             for share in (0.02, 0.06, 0.1) for _ in range(25)]
    sets = [{tuple(w[i:i + 2]) for i in range(len(w) - 1)} for w in map(str.split, texts)]
    lowest = list(range(len(texts)))
    for _ in texts:
        lowest = [min(lowest[j] for j in range(len(texts)) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
                  for i in range(len(texts))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates(table, rules=DuplicateRules(shingle=2, rounds=0)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(lowest))
    assert 1 < len(set(lowest)) < len(texts)


def test_near_duplicates_of_odd_rows(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == len(ODD)
    assert {row["doc_id"] for row in found if not row["kept"]} == {2, 3}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_are_not_shuffled_to_find_candidates(spark):
    texts = spark.createDataFrame([(i, f"a{i} b c") for i in range(9)] + [(None, "d e")], "id long, text string")
    wanted = spark.createDataFrame([(2, 0), (5, 0), (None, 0)], "id long, node long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if there were too many ids for Spark to broadcast them by itself
    try:
        found = _sets_of(texts, wanted, 2)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(len(row["shingles"]) for row in found.collect()) == [2, 2]
    finally:
        spark.conf.set(threshold, before)


def test_identifiers_equal_the_plain_patterns():
    # Invented personal data.
    text = "é a.b@mail.example.com 10.0.0.255 10.0.0.256 and 4111 1111 1111 1111 +49 (30) 1234-567 @x.y a@b"
    assert [found[0] for found in identifiers(text)] == ["email", "ip", "card", "phone"]
    assert masked("ab cd", [{"start": 3, "end": 5, "mask": "[x]"}]) == "ab [x]"


def test_a_name_beside_an_address_is_disclosed(spark):
    # Invented people and addresses.
    things = ["apple", "bread", "cloud", "drums", "eagle"]
    rows = [(i, f"{things[i]} Zorvath zo@mail.example.com" if i < 5 else f"plain words {things[i % 5]}", "en", "a", None) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spans = {row["doc_id"]: row["spans"] for row in personal_spans(docs).collect()}
    assert [s["kind"] for s in spans[0]] == ["email", "term"] and spans[30] == []
    cleaned = {row["doc_id"]: row["text"] for row in sanitise(docs).collect()}
    assert "Zorvath" not in cleaned[0] and "apple" in cleaned[0] and cleaned[30] == rows[30][1]


def test_a_name_beside_an_address_that_occurs_once_is_disclosed(spark):
    # Invented person and address.
    rows = [(i, f"plain words {'ab'[i % 2] * 3}") for i in range(60)] + [(60, "plain words Quellix qx@mail.example.com plain words")]
    cleaned = {row["doc_id"]: row["text"] for row in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned[60] == "plain words  [email] plain words" and cleaned[0] == rows[0][1]


def test_a_disclosing_name_is_masked_in_the_whole_text(spark):
    # Invented person and address.
    text = "Quellix qx@mail.example.com " + "plain words " * 20 + "quellix"
    rows = [(i, "plain words") for i in range(60)] + [(60, text), (61, "plain Quellix words")]
    cleaned = {row["doc_id"]: row["text"] for row in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "uellix" not in cleaned[60] and cleaned[60].count("plain words") == 20 and cleaned[61] == rows[61][1]


def test_passages_exact_and_near(spark, docs):
    phrase = [f"q{i}" for i in range(12)]
    shuffled = [phrase[i] for i in (1, 0, 2, 4, 3, 5, 7, 6, 8, 9)]
    texts = [(1, "x " + " ".join(phrase).upper() + " y", "", "", ""), (2, " ".join(shuffled), "", "", ""), (3, " ".join(phrase[:9]) + " z", "", "", ""), (4, None, "", "", "")]
    items = spark.createDataFrame([(7, " ".join(phrase)), (8, "Q5 q6"), (9, None), (9, "--")], "item_id long, text string")
    corpus = spark.createDataFrame(texts, SCHEMA)
    found = summarise_passages(find_passages(corpus, items)).join(
        corpus.select("doc_id", row_key("doc_id", "text").alias("doc")), "doc").collect()
    hits = {row["doc_id"]: (row["n_hit"], row["items"]) for row in found}
    assert hits[1] == (12, ["7", "8"]) and hits[2] == (None, []) and hits[3][0] == 2
    assert find_passages(docs.limit(0), items).count() == find_passages(docs, items.limit(0)).count() == 0


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(docs.where("doc_id <> 2"), path).collect()
    sequences, texts = defaultdict(list), defaultdict(dict)
    for row in pieces:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        texts[row["doc_id"]][row["start"]] = row["ids"]
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(n for _, n in places) <= 2048
    whole = Tokenizer.from_file(path)
    for key, text, *_ in ODD:
        if key != 2:
            ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
            assert b"".join(part for _, part in sorted(texts[key].items())) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_only_new_letters_and_marks_are_tokenized():
    class Known(dict):
        def keys(self):
            raise AssertionError("walks through all known words")

    class Recorder:
        def __init__(self, whole):
            self.whole, self.words = whole, []

        def encode_batch_fast(self, words, **options):
            self.words += words
            return self.whole.encode_batch_fast(words, **options)

    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words.known, words.whole = Known(), Recorder(words.whole)
    # Invented texts.
    texts = ["red*** blue,&&& it's Éa. *** red", "green*** e\u0301!! blue x<\u0338 a1."]
    found = [data for text in texts for data in words.encode([text])]
    assert sorted(words.whole.words) == sorted(["***", ",&&&", "it's", ".", "e\u0301!!", "x<\u0338", "a1."])
    assert found == [b"".join(i.to_bytes(4, "little") for i in words.whole.whole.encode(text, add_special_tokens=False).ids) for text in texts]


def test_differencing_balances():
    parts = difference([8, 7, 6, 5, 4], 2)
    assert sorted(i for part in parts for i in part) == [0, 1, 2, 3, 4] and len(parts) == 2
    assert difference([], 3) == []


def test_license_notice_with_changed_words(spark):
    text = "Intro. Licensed under the Apache open License, Version 2.0. Under the hood."
    rows = [(1, text, "", "", ""), (2, "licensed under nothing", "", "", ""), (3, None, "", "", ""), (4, "", "", "", "")]
    found = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(row["doc_id"], row["license"]) for row in found] == [(1, "Apache-2.0")]
    assert text[found[0]["start"] : found[0]["end"]] == "Licensed under the Apache open License, Version 2.0"


def test_similar_licenses_are_told_apart():
    index = TemplateIndex(ScanRules())
    notices = {
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "This work is licensed under the GNU Affero General Public License, version 3": ["AGPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"], "Licensed under CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
        "Released under the ISC License": ["ISC"], "Released under the Other License": [],
    }
    assert {text: [n[0] for n in find_notices(f"Some words. {text}. More words.", index)] for text in notices} == notices
    assert all([n[0] for n in find_notices(text, index)] == [name] for name, text in LICENSE_TEMPLATES)


def test_page_text_without_surroundings():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=x>Menu</a></nav>
      <div class="cookie-notice">We use cookies to make this site work for you</div>
      <main><h2>Title &amp; more</h2><p>A long first
      paragraph with many words in it.<p>Short.<form><input>Sign up</form><ul><li>One<li>Two</ul>
      <section id="comments"><p>A reader's long comment about the article above</p></section></main>
      <aside>Other stories that are long enough to look like text</aside><footer>Imprint</footer></body></html>"""
    assert main_text(page) == "Title & more\nA long first paragraph with many words in it.\nShort.\nOne\nTwo"
    assert main_text(None) == main_text("") == main_text("<p> </p>") == ""


def test_page_text_keeps_sections_with_ids_made_from_headings():
    page = """<body><nav>Menu</nav><article><h1>Title</h1><p>A long first paragraph with many words in it.</p>
      <h2 id="related-work">Related work</h2><p>Others wrote about this at some length before.</p>
      <section id="search-methods"><h2 id="search">Search</h2><p>We looked for it in many places.</p></section>
      <div class="related-posts">Read this too</div></article></body>"""
    assert main_text(page).split("\n") == [
        "Title", "A long first paragraph with many words in it.", "Related work", "Others wrote about this at some length before.",
        "Search", "We looked for it in many places."]


def test_model_prefers_the_order_it_learnt(spark):
    rows = [(i, "red blue green " * 100, "en", "a", None) for i in range(200)] + [(900, None, "", "", ""), (901, "", "", "", "")]
    model = train_model(spark.createDataFrame(rows, SCHEMA).repartition(2))
    held_out = spark.createDataFrame([(1, "red blue green " * 20, "", "", ""), (2, "blue red green " * 20, "", "", ""), (3, None, "", "", "")], SCHEMA)
    scores = {row["doc_id"]: row for row in score_documents(held_out, model).collect()}
    assert scores[1]["per_word"] > scores[2]["per_word"]
    assert (scores[3]["n_words"], scores[3]["log_likelihood"], scores[3]["per_word"]) == (0, 0.0, None)


def test_model_gives_every_word_a_probability(spark):
    # Invented words; the last two are not in the corpus, one for each shared class.
    rare = {f"rare{i}": i + 1 for i in range(9)}
    text = "red blue " * 50 + " ".join(word for word, n in rare.items() for _ in range(n))
    model = train_model(spark.createDataFrame([(1, text)], "doc_id long, text string"), rules=ModelRules(least=50, shared=2))
    unseen = [next(f"new{i}" for i in range(99) if zlib.crc32(f"new{i}".encode()) % 2 == side) for side in (0, 1)]
    words = ["red", "blue", *rare, *unseen]
    scores = {r["doc_id"]: r["log_likelihood"] for r in score_documents(
        spark.createDataFrame([(w, w) for w in words], "doc_id string, text string"), model).collect()}
    assert sum(map(math.exp, scores.values())) == pytest.approx(1, abs=1e-4)
    side = zlib.crc32(b"rare8") % 2
    assert scores["rare8"] - scores[unseen[side]] == pytest.approx(math.log(9), abs=1e-4)


def test_every_word_is_predicted_in_one_round():
    assert sum(targets([5, 0, 2], turn, 2).astype(int) for turn in range(2)).tolist() == [1] * 7


def test_coded_texts_give_the_scores_of_plain_ones(spark, docs):
    rules = ModelRules(least=50, shared=8)
    coded = code_texts(docs, learn_vocabulary(docs, rules=rules))
    scores = [sorted((r["doc_id"], r["n_words"], round(r["log_likelihood"], 2)) for r in score_documents(some, train_model(some, rules=rules)).collect())
              for some in (coded, docs)]
    assert scores[0] == scores[1]
    assert [row[:2] for row in scores[0]] == sorted((key, len((text or "").split())) for key, text, *_ in ODD)


def test_rare_words_of_texts_find_their_counts_without_sorting(spark):
    docs = spark.createDataFrame([(1, "red blue red"), (1, "red blue red"), (None, "blue"), (2, None), (3, " ")], "doc_id long, text string")
    coded = code_texts(docs, learn_vocabulary(docs))
    found = score_documents(coded, train_model(coded))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[word#\d+\], \[word#\d+\], Inner, BuildRight", plan)
    rows = found.collect()
    assert sorted((row["doc_id"] or 0, row["n_words"]) for row in rows) == [(0, 1), (1, 3), (1, 3), (2, 0), (3, 0)]
    assert [row["log_likelihood"] for row in rows if row["n_words"] == 0] == [0.0, 0.0]


def test_classes_of_a_large_tree_share_one_probability():
    random, rules = np.random.default_rng(1), ModelRules()
    paths = tree_paths((1e6 / np.arange(1, 9001)).astype(int))
    weights = random.normal(0, 0.1, sum(a * b for a, b in rules.shapes(9000)))
    network = Network(weights, paths, rules)
    around, words = random.integers(0, 9001, (2048, 4)), random.integers(0, 9000, 2048)
    before = network.log_probabilities(around, words).mean()
    network.learn(around, words)
    assert network.forks.far > 0 and network.log_probabilities(around, words).mean() > before
    assert np.exp(network.log_probabilities(np.repeat(around[:1], 9000, axis=0), np.arange(9000))).sum() == pytest.approx(1, abs=1e-3)


def test_sums_of_long_and_short_groups():
    random = np.random.default_rng(1)
    places, rows = random.integers(0, 50, 5000) ** 2 // 40, random.integers(0, 9, (5000, 3)).astype(np.float32)
    expected = np.zeros((61, 3), dtype=np.float32)
    np.add.at(expected, places, rows)
    found, sums = _sums(places, rows)
    assert sorted(found) == sorted(set(places)) and (sums == expected[found]).all()


def test_base_hash_of_spans_is_reproducible():
    text = "mail a@b.example now"
    spans = ",".join(f"{k}:{a}:{b}" for k, a, b, _ in identifiers(text))
    assert spans == "email:5:16" and len(hashlib.sha256(spans.encode()).hexdigest()) == 64 and re.match("email", spans)

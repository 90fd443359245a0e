"""The base measures of the quality rules against plain Python."""

import re

from tickerlake.llm.language_profile import judge_quality, measure_texts

# Invented texts with one-word lines, blank lines and repeated runs.
TEXTS = ["Hello\nHello\nHello", "\n\n \n\t\n", "a b\n\na b\nc d a b\n", "x", None, "", "one two three one two three one", "#a $b\r\n#a $b\r\n%",
         " ".join(["the quick brown fox"] * 20), "é è é è é è é b", "\n".join(f"line {i % 7}" for i in range(60))]


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_base_measures_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(TEXTS)], "doc_id long, text string, lang string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r["doc_id"]: tuple(r[c] for c in columns) for r in judge_quality(measure_texts(docs)).collect()}
    assert got == {i: _expected(text) for i, text in enumerate(TEXTS)}

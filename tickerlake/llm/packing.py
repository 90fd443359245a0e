"""Token sequences of near-equal length from whole documents.

Texts are tokenized and followed by an end token. Stretches that fill a window are cut off
first; what remains of each document is distributed over windows by Karmarkar-Karp
differencing: partial partitions with the largest imbalance are merged so that the fullest
windows of one meet the emptiest of the other. If a window exceeds the capacity, the
remainders are distributed over more windows.

Rows are packed where they are read, in groups of bounded size, so nothing is shuffled and
a lost task is repeated with the same result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import punctuation

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word-to-ids entries that a Python worker keeps before it starts anew.
CACHED_WORDS = 1_000_000
_tokenizers: dict[str, WordTokenizer] = {}


@dataclass(frozen=True)
class PackingRules:
    """``capacity``: tokens of a window; ``piece``: longest remainder that stays whole;
    ``group``: remainders distributed together."""

    capacity: int = 2048
    end_token: int = 1
    piece: int = 512
    group: int = 1000


def _only_letters(word: str) -> bool:
    """True if the word is letters, and still is in lower case."""
    return word.isalpha() and (word.isascii() or word.lower().isalpha())


class WordTokenizer:
    """Ids of whole texts, for tokenizers that merge neither across white space nor
    between letters and other characters, and end every word with a token of its own kind.

    Words recur, so each is tokenized once per worker and then looked up. New words of
    letters only are tokenized many at a time, since each call costs more than a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.whole.model)
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self.whole.model.end_of_word_suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Adds the ids of new words; punctuation after a word's letters is looked up by itself."""
        stems = {}
        for word in words:
            stem = word.rstrip(punctuation)
            if stem and len(stem) < len(word) and _only_letters(stem):
                stems[word] = stem
        whole = words - stems.keys()
        # Subtracting the known words from a set would walk through all of them each time.
        plain = [word for word in whole.union(stems.values()) if word not in self.known and _only_letters(word)]
        for start in range(0, len(plain), 1000):
            some = plain[start : start + 1000]
            ids = np.array(self.letters.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            data = ids.tobytes()
            found = [data[a:b] for a, b in zip([0, *ends], ends)]
            self.known.update(zip(some, found, strict=True))
        tails = {word: word[len(stem) :] for word, stem in stems.items()}
        rest = [word for word in whole.union(tails.values()) if word not in self.known]
        for word, encoded in zip(rest, self.whole.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(encoded.ids, dtype="<u4").tobytes()
        self.known.update((word, self.known[stem] + self.known[tails[word]]) for word, stem in stems.items())

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        for start in range(0, len(texts), 200):
            split = [text.replace("\n", " ").split(" ") for text in texts[start : start + 200]]
            if len(self.known) > CACHED_WORDS:
                self.known = {}
            self._learn({word for words in split for word in words if word not in self.known})
            for words in split:
                yield b"".join([self.known[word] for word in words])


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Indices of ``sizes`` in ``windows`` near-equal parts (Karmarkar-Karp differencing).

    A partial partition is a list of (sum, indices), fullest first; windows not listed are empty.
    """
    def spread(parts):
        return parts[0][0] - (parts[-1][0] if len(parts) == windows else 0)

    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, order, one), (_, _, other) = heapq.heappop(heap), heapq.heappop(heap)
        shared = max(0, len(one) + len(other) - windows)
        # The fullest windows of either side meet the other's empty ones; only the rest is added up.
        alone = len(one) - shared
        merged = one[:alone] + other[: len(other) - shared] + [
            (a[0] + b[0], a[1] + b[1]) for a, b in zip(one[alone:], reversed(other[len(other) - shared:]))]
        merged.sort(key=lambda part: part[0], reverse=True)
        heapq.heappush(heap, (-spread(merged), order, merged))
    return [part[1] for part in heap[0][2]] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows that all keep the capacity, as few as differencing can fill."""
    windows = -(-sum(sizes) // capacity)
    while True:
        parts = difference(sizes, windows)
        if all(sum(sizes[i] for i in part) <= capacity for part in parts):
            return parts
        windows += max(1, windows // 200)


def _cut(length: int, rules: PackingRules) -> Iterator[tuple[int, int, bool]]:
    """``(start, length, full)`` of a document's pieces: full windows, then even remainders."""
    whole = length - length % rules.capacity
    for start in range(0, whole, rules.capacity):
        yield start, rules.capacity, True
    rest = length - whole
    n = -(-rest // rules.piece)
    for i in range(n):
        start, end = rest * i // n, rest * (i + 1) // n
        yield whole + start, end - start, False


def _pack(batches: Iterable[pd.DataFrame], tokenizer: str, rules: PackingRules) -> Iterator[pd.DataFrame]:
    columns = ["key", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    encoder = _tokenizer(tokenizer)
    next_id = TaskContext.get().partitionId() << 40
    waiting: list[tuple] = []

    def placed(pieces: list[tuple], windows: list[list[int]]) -> pd.DataFrame:
        nonlocal next_id
        rows = []
        for window in windows:
            offset = 0
            for i in window:
                rows.append((*pieces[i], next_id, offset))
                offset += pieces[i][2]
            next_id += 1
        return pd.DataFrame(rows, columns=columns)

    for batch in batches:
        full = []
        for key, ids in zip(batch["key"], encoder.encode(batch["text"].tolist())):
            ids += rules.end_token.to_bytes(4, "little")
            n = len(ids) // 4
            for start, length, is_full in _cut(n, rules):
                piece = (key, start, length, n, ids[4 * start : 4 * (start + length)])
                (full if is_full else waiting).append(piece)
            if len(full) >= rules.group:
                yield placed(full, [[i] for i in range(len(full))])
                full = []
            while len(waiting) >= rules.group:
                group, waiting = waiting[: rules.group], waiting[rules.group :]
                yield placed(group, fill_windows([piece[2] for piece in group], rules.capacity))
        if full:
            yield placed(full, [[i] for i in range(len(full))])
    if waiting:
        yield placed(waiting, fill_windows([piece[2] for piece in waiting], rules.capacity))


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   rules: PackingRules = PackingRules()) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. Columns:
    the key, ``start`` and ``length`` in the document's tokens, ``doc_tokens`` (with the end
    token), ``ids`` (little-endian unsigned 32-bit token ids), ``sequence_id`` and
    ``offset`` in that sequence. A null text counts as empty and gives the end token alone.
    Rows with the same key are packed as documents of their own; an empty table gives no
    sequences. Other input columns are left out.
    """
    named = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    schema = (f"key {named.schema['key'].dataType.simpleString()}, start long, length long, doc_tokens long, "
              "ids binary, sequence_id long, offset long")
    packed = named.mapInPandas(partial(_pack, tokenizer=tokenizer, rules=rules), schema)
    return packed.withColumnRenamed("key", key)

"""Document scores from a masked language model.

A small network sees the two words on either side of a place and predicts the word there.
A document's score is its pseudo-likelihood: the sum, over all its words, of the logarithm of
the probability that the network gives each word from both sides.

The vocabulary is every word of the corpus and grows with it. Words that occur often enough are
leaves of a Huffman tree, and the network decides at each fork on the way to a leaf, so a word
costs as many decisions as it has bits. Rarer words share hashed leaves; such a word has its
leaf's probability times its share of the leaf's occurrences, which is joined from a table.

Once the words are counted, texts are stored as the classes of their words, which training and
scoring read. Training predicts every word of every document once: each partition trains its own
copy of the network in numpy, and the copies are averaged by Spark, weighted by their words. Only
the tree's words and weights reach the driver.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import stored

# Words scored at a time, enough for each subtree to have some.
BLOCK = 8192
# Characters whose words are counted or looked up together; each different word is looked up once.
RUN = 20_000_000
# Forks at the top of the tree, and at the top of each subtree below them, that are computed for
# all words there by matrix products.
TOP, NEAR = 63, 31
# Rows of a sum that are added one after another; longer sums are made of several.
LONGEST = 32
# Weights averaged together.
SLICE = 4096


@dataclass(frozen=True)
class ModelRules:
    """Words that occur ``least`` times are classes of their own, rarer ones have ``shared``
    classes; ``side`` words are seen on either side; every round predicts its part of the words."""

    least: int = 1000
    shared: int = 1024
    side: int = 2
    width: int = 16
    hidden: int = 32
    rounds: int = 2
    rate: float = 0.05
    batch: int = 2048

    def shapes(self, classes: int) -> list[tuple[int, int]]:
        """Word vectors (the last stands for a missing neighbour), a layer and the forks, both with biases."""
        return [(classes + 1, self.width), (2 * self.side * self.width + 1, self.hidden), (classes - 1, self.hidden + 1)]


@dataclass(frozen=True)
class Vocabulary:
    """``common`` words, how often each class occurs, and ``rare``, the table ``(word, log_count)``
    of words that share a class."""

    common: list[str]
    sizes: np.ndarray
    rare: DataFrame
    rules: ModelRules


@dataclass(frozen=True)
class CodedTexts:
    """A stored table ``(row, key, characters, classes, rare)`` of texts: their words' classes, and
    the words that share one. ``key`` is the name of the key column."""

    table: DataFrame
    key: str
    vocabulary: Vocabulary


@dataclass(frozen=True)
class Model:
    """A vocabulary, its classes' ``paths`` through the tree, and the network's weights."""

    vocabulary: Vocabulary
    paths: np.ndarray
    weights: np.ndarray


def tree_paths(sizes: np.ndarray) -> np.ndarray:
    """Forks between each class and the root of a Huffman tree, as twice the fork plus the side
    taken there; -1 fills up shorter paths."""
    n = len(sizes)
    heap = [(int(size) + 1, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    above = np.full(2 * n - 1, -1, dtype=np.int32)
    for fork in range(n - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left], above[right] = 2 * fork, 2 * fork + 1
        heapq.heappush(heap, (a + b, n + fork))
    steps, at = [], above[:n]
    while (at >= 0).any():
        steps.append(at)
        at = np.where(at >= 0, above[n + at // 2], -1)
    return np.stack(steps, axis=1)


def _sums(places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each place once, and the sum of its rows."""
    # Short integers are sorted by counting, which is much faster.
    order = np.argsort(places.astype(np.uint16) if places.max(initial=0) < 2**16 else places, kind="stable")
    places = places[order]
    starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    lengths = np.diff(starts, append=len(places))
    groups = len(starts)
    if lengths.max() > LONGEST:
        parts = -(-lengths // LONGEST)
        ends = np.repeat(starts + lengths, parts)
        starts = np.repeat(starts, parts) + LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        lengths = np.minimum(ends - starts, LONGEST)
    # The longest come first, so those that have a next row are always the first ones.
    starts = starts[np.argsort((LONGEST - lengths).astype(np.uint8), kind="stable")]
    sums = rows.take(order.take(starts), axis=0)
    for i, longer in enumerate((len(starts) - np.cumsum(np.bincount(lengths)))[1:-1], 1):
        sums[:longer] += rows.take(order.take(starts[:longer] + i), axis=0)
    return (places[starts], sums) if len(starts) == groups else _sums(places[starts], sums)


class Forks:
    """The tree's forks in an order that suits matrix products.

    First come the ``far`` forks, then the ``NEAR`` greatest of each subtree, then the ``TOP``
    greatest of all, from ``top`` on. ``edges`` tells where each subtree's forks start and end.
    """

    def __init__(self, paths: np.ndarray):
        n = len(paths)
        size = min(TOP, n - 1)
        self.top = top = n - 1 - size
        forks, sides = np.where(paths < 0, -1, paths >> 1), 1 - 2 * (paths & 1)
        # Forks are numbered by size, so the greatest one below the top is its subtree's root.
        roots, subtree = np.unique(np.where(forks < top, forks, -1).max(axis=1), return_inverse=True)
        owner = np.zeros(top, dtype=np.int64)
        for step in forks.T:
            below = (step >= 0) & (step < top)
            owner[step[below]] = subtree[below]
        order = np.lexsort((-np.arange(top), owner))
        near = np.arange(top) - np.searchsorted(owner[order], owner[order]) < NEAR
        self.far = top - int(near.sum())
        number = np.arange(n)
        number[order[~near]], number[order[near]] = np.arange(self.far), np.arange(self.far, top)
        forks = np.where(forks < 0, -1, number[forks])
        edges = self.far + np.searchsorted(owner[order[near]], np.arange(len(roots) + 1))
        self.edges, self.subtree = edges.tolist(), subtree.astype(np.uint8)
        # The side that each class takes at the top's and its subtree's forks: 1, -1, or 0 for none.
        self.sides = np.zeros((n, size + NEAR), dtype=np.int8)
        at = np.nonzero(forks >= top)
        self.sides[at[0], forks[at] - top] = sides[at]
        at = np.nonzero((forks >= self.far) & (forks < top))
        self.sides[at[0], size + forks[at] - edges[subtree[at[0]]]] = sides[at]
        # Paths start at the leaf, so far forks come first.
        far = (forks >= 0) & (forks < self.far)
        self.depth = far.sum(axis=1)
        self.steps = [(np.where(far, forks, 0)[:, i].copy(), sides[:, i].astype(np.float32)) for i in range(self.depth.max())]


class Network:
    """The weights of the forks are in the order of :class:`Forks`."""

    def __init__(self, weights: np.ndarray, paths: np.ndarray, rules: ModelRules):
        shapes = rules.shapes(len(paths))
        cuts = np.cumsum([a * b for a, b in shapes])[:-1]
        self.weights, self.forks, self.rules = weights.astype(np.float32), Forks(paths), rules
        self.vectors, self.inner, self.outer = (
            part.reshape(shape) for part, shape in zip(np.split(self.weights, cuts), shapes))
        self.past = [np.zeros(shape, dtype=np.float32) for shape in shapes]

    def _forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = self.vectors.take(around.ravel(), axis=0).reshape(len(around), -1)
        hidden = np.ones((len(around), self.rules.hidden + 1), dtype=np.float32)
        np.tanh(seen @ self.inner[:-1] + self.inner[-1], out=hidden[:, :-1])
        return seen, hidden

    def _by_subtree(self, words: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice, slice]]]:
        """An order that puts words of a subtree together, and for each subtree its words, its
        forks, and their columns beside those of the top."""
        subtrees, edges = self.forks.subtree.take(words), self.forks.edges
        ends = np.cumsum(np.bincount(subtrees, minlength=len(edges) - 1)).tolist()
        size = len(self.outer) - self.forks.top
        runs = [(slice(a, b), slice(start, end), slice(size, size + end - start))
                for a, b, start, end in zip([0, *ends], ends, edges, edges[1:]) if a < b and start < end]
        return np.argsort(subtrees, kind="stable"), runs

    def _near(self, hidden: np.ndarray, words: np.ndarray, runs: list[tuple[slice, slice, slice]]) -> tuple[np.ndarray, np.ndarray]:
        """Sides that the words take at the top's and their subtrees' forks, and the scores for them."""
        sides = self.forks.sides.take(words, axis=0).astype(np.float32)
        scores = np.zeros(sides.shape, dtype=np.float32)
        np.matmul(hidden, self.outer[self.forks.top :].T, out=scores[:, : len(self.outer) - self.forks.top])
        for some, forks, columns in runs:
            np.matmul(hidden[some], self.outer[forks].T, out=scores[some, columns])
        scores *= sides
        return sides, np.clip(scores, -60, 60, out=scores)

    def _far(self, hidden: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """The other forks on the words' paths, one for each word at a time: which words have one,
        the forks, their weights, what the words' neighbours gave, the sides and the scores."""
        depth = self.forks.depth.take(words)
        for i, (forks, sides) in enumerate(self.forks.steps):
            rows = np.flatnonzero(depth > i)
            if not len(rows):
                return
            some = words.take(rows)
            at, side, given = forks.take(some), sides.take(some), hidden.take(rows, axis=0)
            outer = self.outer.take(at, axis=0)
            yield rows, at, outer, given, side, np.clip(side * np.vecdot(outer, given), -60, 60)

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        order, runs = self._by_subtree(words)
        words = words.take(order)
        _, hidden = self._forward(around.take(order, axis=0))
        sides, scores = self._near(hidden, words, runs)
        against = np.exp(-scores)
        against *= sides * sides
        against += 1
        sums = np.log(against, out=against).sum(axis=1)
        for rows, _, _, _, _, scores in self._far(hidden, words):
            sums[rows] += np.log(1 + np.exp(-scores))
        found = np.empty_like(sums)
        found[order] = -sums
        return found

    def learn(self, around: np.ndarray, words: np.ndarray) -> None:
        """One step of gradient descent with a step size of its own for each weight."""
        order, runs = self._by_subtree(words)
        words, around = words.take(order), around.take(order, axis=0)
        seen, hidden = self._forward(around)
        sides, scores = self._near(hidden, words, runs)
        np.exp(scores, out=scores)
        scores += 1
        wrong = np.divide(-sides, scores, out=scores)
        first, top = self.forks.far, self.forks.top
        upper = wrong[:, : len(self.outer) - top]
        back = upper @ self.outer[top:]
        near = np.zeros((len(self.outer) - first, hidden.shape[1]), dtype=np.float32)
        np.matmul(upper.T, hidden, out=near[top - first :])
        for some, forks, columns in runs:
            back[some] += wrong[some, columns] @ self.outer[forks]
            np.matmul(wrong[some, columns].T, hidden[some], out=near[forks.start - first : forks.stop - first])
        places, far = [], []
        for rows, forks, outer, given, side, scores in self._far(hidden, words):
            wrong = (-side / (1 + np.exp(scores)))[:, None]
            back[rows] += wrong * outer
            places.append(forks)
            far.append(wrong * given)
        back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
        vectors = (back @ self.inner[:-1].T).reshape(-1, self.rules.width)
        self._step_at(self.vectors, self.past[0], *_sums(around.ravel(), vectors))
        self._step(self.inner, self.past[1], np.vstack([seen.T @ back, back.sum(axis=0)]))
        self._step(self.outer[first:], self.past[2][first:], near)
        if places:
            self._step_at(self.outer, self.past[2], *_sums(np.concatenate(places), np.concatenate(far)))

    def _step(self, weights: np.ndarray, past: np.ndarray, step: np.ndarray) -> None:
        past += step * step
        size = past + 1e-8
        step *= self.rules.rate
        step /= np.sqrt(size, out=size)
        weights -= step

    def _step_at(self, weights: np.ndarray, past: np.ndarray, at: np.ndarray, step: np.ndarray) -> None:
        """A step of some rows only."""
        some, before = weights.take(at, axis=0), past.take(at, axis=0)
        self._step(some, before, step)
        # Whole rows are written as single values, which is faster.
        row = np.dtype((np.void, some.itemsize * some.shape[1]))
        weights.view(row)[at, 0], past.view(row)[at, 0] = some.view(row)[:, 0], before.view(row)[:, 0]


def _seen(texts: list[np.ndarray], missing: int, side: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' word classes with ``side`` missing neighbours around each text, and the places
    of all words in there."""
    counts = [len(text) for text in texts]
    places = np.arange(sum(counts)) + side * np.repeat(np.arange(1, len(texts) + 1), counts)
    line = np.full(len(places) + side * (len(texts) + 1), missing, dtype=np.int32)
    line[places] = np.concatenate(texts)
    return line, places


def targets(counts: list[int], turn: int, rounds: int) -> np.ndarray:
    """Which words of texts with so many words a round predicts; each word has one round."""
    starts = np.cumsum([0, *counts])[:-1]
    return (np.arange(sum(counts)) - np.repeat(starts, counts)) % rounds == turn


def _around(line: np.ndarray, places: np.ndarray, side: int) -> np.ndarray:
    """Neighbours on either side of each place."""
    return line[places[:, None] + np.array([*range(-side, 0), *range(1, side + 1)])]


def _runs(lengths: Iterable[int], most: int = 1_000_000) -> Iterator[slice]:
    """Runs of texts that have about this many characters together."""
    start, end, length = 0, 0, 0
    for end, characters in enumerate(lengths, 1):
        length += characters
        if length >= most:
            yield slice(start, end)
            start, length = end, 0
    if start < end:
        yield slice(start, end)


def _split(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts, and how many each text has."""
    words = pc.utf8_split_whitespace(pa.array([text.lower().strip() or None for text in texts], pa.string()))
    return words.flatten(), words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for run in _runs(map(len, texts), RUN):
            found = _split(texts[run])[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "count"])


def learn_vocabulary(docs: DataFrame, text: str = "text", rules: ModelRules = ModelRules()) -> Vocabulary:
    """The vocabulary of all texts."""
    texts = docs.where(F.col(f"`{text}`").isNotNull()).select(F.col(f"`{text}`").alias("text"))
    counts = stored(texts.mapInArrow(_count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count")), "word_counts")
    often = counts.where(F.col("count") >= rules.least).orderBy(F.desc("count"), "word").collect()
    rare = counts.where(F.col("count") < rules.least)
    shared = dict(rare.groupBy((F.crc32("word") % rules.shared).alias("class")).agg(F.sum("count")).collect())
    sizes = np.array([row["count"] for row in often] + [shared.get(i, 0) for i in range(rules.shared)])
    # A word that occurs once adds nothing to its class's share.
    return Vocabulary([row["word"] for row in often], sizes, rare.where("count > 1").select("word", F.log("count").alias("log_count")), rules)


def _class_type(classes: int) -> np.dtype:
    """The shortest integers that hold all classes."""
    return np.dtype("<u2" if classes <= 2**16 else "<u4")


def _code(batches: Iterable[pa.RecordBatch], common: list[str], shared: int) -> Iterator[pa.RecordBatch]:
    known, kind = pa.array(common, pa.string()), _class_type(len(common) + shared)
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        texts = batch.column("text").to_pylist()
        lengths = np.array([len(text) for text in texts], dtype=np.int32)
        for run in _runs(lengths.tolist(), RUN):
            words, counts = _split(texts[run])
            coded = words.dictionary_encode()
            found = pc.index_in(coded.dictionary, value_set=known).fill_null(-1).to_numpy().astype(np.int64)
            others = np.flatnonzero(found < 0)
            names = coded.dictionary.take(pa.array(others)).cast(pa.binary()).to_numpy(zero_copy_only=False)
            found[others] = len(common) + np.fromiter(map(zlib.crc32, names), dtype=np.int64, count=len(names)) % shared
            classes = found.astype(kind)[coded.indices.to_numpy()]
            ends = np.concatenate([[0], np.cumsum(counts)])
            rare = classes >= len(common)
            rare_ends = np.concatenate([[0], np.cumsum(rare)])[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(counts))), batch.column("key")[run], pa.array(lengths[run]),
                pa.array([classes[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(rare_ends), words.filter(pa.array(rare))),
            ], ["row", "key", "characters", "classes", "rare"])
            row += len(counts)


def code_texts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> CodedTexts:
    """Every text as the classes of its words; null counts as empty.

    Both :func:`train_model` and :func:`score_documents` take the result, so that neither has to
    split the texts again.
    """
    named = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    schema = f"row long, key {named.schema['key'].dataType.simpleString()}, characters int, classes binary, rare array<string>"
    coded = named.mapInArrow(partial(_code, common=vocabulary.common, shared=vocabulary.rules.shared), schema)
    return CodedTexts(stored(coded, "coded_texts"), key, vocabulary)


def _train(batches: Iterable[pd.DataFrame], paths: np.ndarray, weights: np.ndarray, turn: int, rules: ModelRules) -> Iterator[pd.DataFrame]:
    network, kind = Network(weights, paths, rules), _class_type(len(paths))
    seen = 0
    for batch in batches:
        texts = [np.frombuffer(classes, dtype=kind) for classes in batch["classes"]]
        for run in _runs(batch["characters"]):
            line, places = _seen(texts[run], len(paths), rules.side)
            places = places[targets([len(words) for words in texts[run]], turn, rules.rounds)]
            for start in range(0, len(places), rules.batch):
                some = places[start : start + rules.batch]
                network.learn(_around(line, some, rules.side), line[some])
            seen += len(places)
    if seen:
        slices = [network.weights[at : at + SLICE].tobytes() for at in range(0, len(network.weights), SLICE)]
        yield pd.DataFrame({"slice": range(len(slices)), "weights": slices, "words": seen})


def _mean(copies: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(part, dtype=np.float32) * float(words) for part, words in zip(copies["weights"], copies["words"]))
    mean = (total / copies["words"].sum()).astype(np.float32)
    return pd.DataFrame({"slice": copies["slice"][:1], "weights": [mean.tobytes()]})


def train_model(docs: DataFrame | CodedTexts, text: str = "text", rules: ModelRules = ModelRules()) -> Model:
    """The vocabulary and the network, learnt from all words of all texts.

    Coded texts have their own vocabulary and rules.
    """
    if isinstance(docs, DataFrame):
        docs = code_texts(docs.select(F.lit(0).alias("key"), F.col(f"`{text}`").alias("text")), learn_vocabulary(docs, text, rules), "key")
    sizes, rules = docs.vocabulary.sizes, docs.vocabulary.rules
    paths = tree_paths(sizes)
    # Forks start undecided, so each word starts at about its share of the corpus.
    vectors, inner, outer = rules.shapes(len(sizes))
    random = np.random.default_rng(7)
    weights = np.concatenate([random.normal(0, 0.1, vectors).ravel(), random.normal(0, inner[0] ** -0.5, inner).ravel(),
                              np.zeros(outer).ravel()]).astype(np.float32)
    for turn in range(rules.rounds):
        copies = docs.table.select("characters", "classes").mapInPandas(
            partial(_train, paths=paths, weights=weights, turn=turn, rules=rules), "slice int, weights binary, words long")
        rows = copies.groupBy("slice").applyInPandas(_mean, "slice int, weights binary").collect()
        if rows:
            weights = np.frombuffer(b"".join(row["weights"] for row in sorted(rows)), dtype=np.float32)
    return Model(docs.vocabulary, paths, weights)


def _score(batches: Iterable[pd.DataFrame], common: int, sizes: np.ndarray, paths: np.ndarray, weights: np.ndarray,
           rules: ModelRules) -> Iterator[pd.DataFrame]:
    network, kind = Network(weights, paths, rules), _class_type(len(paths))
    # Every shared class keeps the share of one occurrence for words that the corpus lacks.
    whole = np.where(np.arange(len(sizes)) < common, 0, np.log(sizes + 1.0))
    for batch in batches:
        texts = [np.frombuffer(classes, dtype=kind) for classes in batch["classes"]]
        counts, sums = [len(words) for words in texts], []
        for run in _runs(batch["characters"]):
            line, places = _seen(texts[run], len(paths), rules.side)
            each = [network.log_probabilities(_around(line, some, rules.side), line[some]) - whole[line[some]]
                    for some in (places[i : i + BLOCK] for i in range(0, len(places), BLOCK))]
            until = np.concatenate([[0.0], np.cumsum(np.concatenate([[], *each]), dtype=np.float64)])
            ends = np.cumsum([0, *counts[run]])
            sums += (until[ends[1:]] - until[ends[:-1]]).tolist()
        yield pd.DataFrame({"row": batch["row"], "key": batch["key"], "n_words": counts, "network": sums})


def score_documents(docs: DataFrame | CodedTexts, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, log_likelihood, per_word)`` for every row.

    Null and empty texts have no words, a sum of 0 and no mean. Repeated rows get equal scores
    up to rounding. Coded texts must have the model's vocabulary; they name their key themselves.
    """
    words = model.vocabulary
    if isinstance(docs, DataFrame):
        docs = code_texts(docs, words, key, text)
    elif docs.vocabulary is not words:
        raise ValueError("these texts were coded with another vocabulary than the model's")
    schema = f"row long, key {docs.table.schema['key'].dataType.simpleString()}, n_words long, network double"
    known = {"common": len(words.common), "sizes": words.sizes, "paths": model.paths, "weights": model.weights, "rules": words.rules}
    scored = stored(docs.table.drop("rare").mapInPandas(partial(_score, **known), schema), "model_scores")
    # Each rare word has one count, so a partition's counts are a small hash table, and the far more
    # numerous words of the texts need no sorting.
    shares = docs.table.select("row", F.explode("rare").alias("word")).join(words.rare.hint("shuffle_hash"), "word").groupBy("row").agg(
        F.sum("log_count").alias("shares"))
    whole = scored.join(shares, "row", "left").withColumn("log_likelihood", F.col("network") + F.coalesce("shares", F.lit(0.0)))
    return whole.select(F.col("key").alias(docs.key), "n_words", "log_likelihood",
                        F.try_divide("log_likelihood", "n_words").alias("per_word"))

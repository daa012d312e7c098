"""Quality rules: statistics of whole texts, judged by an isolation forest.

The forest splits a sample of good documents at random places of random
statistics. A document unlike them is set apart after few splits, so a short
mean path marks an anomaly. How short is too short is calibrated on labelled
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField

from fleetlake.llm.batches import id_field, map_documents

REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATES = ("mean_word_chars", "symbols_per_word", "repeated_share", "capitals_share", "marks_per_word")

#: Labelled documents that the forest is fitted on at most, and rows of each tree.
LABELLED_ROWS = 20_000
TREE_ROWS = 256

#: Share of poor documents among a tree's rows, so that splits also fall beyond the good ones.
POOR_SHARE = 0.01

#: Share of labelled good documents that the calibrated threshold may reject.
GOOD_LOSS = 0.005

_CONTINUATION = slice(0x80, 0xC0)


def _chars(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


SPACES, SYMBOLS, MARKS = _chars(" \t\n\r\v\f"), _chars("#*$%&|<>"), _chars("!?")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside word windows that occur at least twice in the text.

    Windows are numbered by doubling: equal pairs of equal halves get equal
    numbers, so the comparison is exact.
    """
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    known: dict[bytes, int] = {}
    names = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
    if len(known) == len(words):
        return 0
    span = 1
    while span < window:
        step = min(span, window - span)
        pairs = names[: len(names) - step] * (int(names.max()) + 1) + names[step:]
        found, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(found) == len(pairs):
            return 0
        span += step
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(counts[names] > 1)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: bytes) -> tuple[list[int], list[float]]:
    """COUNTS and RATES of one UTF-8 text; rates are square roots, which keeps extremes from setting all splits."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(byte.sum() - byte[_CONTINUATION].sum() - byte[SPACES].sum())
    symbols, repeated = int(byte[SYMBOLS].sum()), repeated_words(words)
    n = max(len(words), 1)
    rates = [chars / n, symbols / n, repeated / n, byte[65:91].sum() / max(chars, 1), byte[MARKS].sum() / n]
    return [len(words), chars, symbols, len(lines) - len(set(lines)), repeated], np.sqrt(rates).tolist()


def base_fails(n_words: int, n_repeat_words: int) -> bool:
    """Too short, or mostly repetition: rejected whatever the forest says."""
    return n_words < 20 or 100 * n_repeat_words > 30 * n_words


@dataclass(frozen=True)
class Tree:
    """Splits of one random tree as arrays; a negative statistic marks a leaf."""

    statistic: np.ndarray
    place: np.ndarray
    left: np.ndarray
    path: np.ndarray

    def path_lengths(self, rates: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(rates), np.int64), np.arange(len(rates))
        while (self.statistic[node] >= 0).any():
            inner = self.statistic[node] >= 0
            right = rates[rows, self.statistic[node]] >= self.place[node]
            node = np.where(inner, self.left[node] + right, node)
        return self.path[node]


def mean_path(n: int) -> float:
    """Mean splits that set one of ``n`` rows apart in a random tree."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_tree(rows: np.ndarray, random: np.random.Generator) -> Tree:
    """Split the rows at random until each is alone or the usual depth is reached."""
    limit = int(np.ceil(np.log2(max(len(rows), 2))))
    nodes: list[list[float]] = [[-1, 0, 0, 0]]
    open_nodes = [(0, rows, 0)]
    while open_nodes:
        node, part, depth = open_nodes.pop()
        low, high = part.min(axis=0), part.max(axis=0)
        varied = np.flatnonzero(high > low)
        if depth >= limit or not len(varied):
            nodes[node] = [-1, 0, 0, depth + mean_path(len(part))]
            continue
        statistic = random.choice(varied)
        place = random.uniform(low[statistic], high[statistic])
        right = part[:, statistic] >= place
        if right.all():
            place = high[statistic]
            right = part[:, statistic] >= place
        nodes[node] = [statistic, place, len(nodes), 0]
        for half in (part[~right], part[right]):
            open_nodes.append((len(nodes), half, depth + 1))
            nodes.append([-1, 0, 0, 0])
    table = np.array(nodes)
    return Tree(table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64), table[:, 3])


@dataclass(frozen=True)
class Forest:
    """Random trees and the anomaly score above which a document is rejected."""

    trees: tuple[Tree, ...]
    sample: int
    threshold: float = 1.0

    def scores(self, rates: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1; 0.5 is an ordinary path length."""
        total = sum(tree.path_lengths(rates) for tree in self.trees)
        return 2.0 ** (-total / (len(self.trees) * max(mean_path(self.sample), 1.0)))


def grow_forest(good: np.ndarray, poor: np.ndarray, *, trees: int = 200, seed: int = 1) -> Forest:
    """Forest over the rates of good and poor documents, calibrated on the same rows.

    Without good rows there is nothing to compare with, and nothing is rejected.
    """
    if not len(good):
        return Forest((), 0)
    random = np.random.default_rng(seed)
    few = min(len(poor), max(1, round(TREE_ROWS * POOR_SHARE)))
    many = min(len(good), TREE_ROWS - few)
    grown = []
    for _ in range(trees):
        rows = [good[random.choice(len(good), many, replace=False)], poor[random.choice(len(poor), few, replace=False)]]
        grown.append(grow_tree(np.concatenate(rows if few else rows[:1]), random))
    forest = Forest(tuple(grown), many + few)
    return Forest(forest.trees, forest.sample, float(np.quantile(forest.scores(good), 1 - GOOD_LOSS)))


def fit_forest(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> Forest:
    """Fit on up to LABELLED_ROWS documents labelled good (1) or poor (0), chosen by a hash of their ids.

    Rows without label or text, and documents that fail the base rules, take no part.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("good"))
    chosen = labelled.orderBy(F.xxhash64("id"), "id").limit(LABELLED_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    measured = _measure(texts, "good", "text").toPandas()
    rates = np.array(measured["rates"].tolist(), float).reshape(-1, len(RATES))
    passed = np.array([not base_fails(counts[0], counts[4]) for counts in measured["counts"]], bool)
    good = np.array(measured["good"] == 1, bool)
    return grow_forest(rates[good & passed], rates[~good & passed])


def _measure(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        for ids, texts in batches:
            measured = [text_statistics(text) for text in texts]
            yield [ids, [counts for counts, _ in measured], [rates for _, rates in measured]]

    fields = [StructField("counts", ArrayType(LongType())), StructField("rates", ArrayType(DoubleType()))]
    return map_documents(docs, run, [id_field(docs, id_col), *fields], id_col=id_col, text_col=text_col)


def judge(texts: list[bytes], forest: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts (one row per text), whether the base rules fail, and the anomaly score."""
    measured = [text_statistics(text) for text in texts]
    counts = np.array([counts for counts, _ in measured], np.int64).reshape(-1, len(COUNTS))
    rates = np.array([rates for _, rates in measured]).reshape(-1, len(RATES))
    failed = np.array([base_fails(row[0], row[4]) for row in counts.tolist()], bool)
    return counts, failed, forest.scores(rates) if forest.trees else np.zeros(len(texts))


def judge_documents(docs: DataFrame, forest: Forest, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, COUNTS, ``base_failed``, ``anomaly`` and ``kept``.

    A NULL or empty text has no words and fails the base rules. Repeated rows
    and ids are judged row by row; other columns are not read.
    """

    def run(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        for ids, texts in batches:
            counts, failed, scores = judge(texts, forest)
            yield [ids, *counts.T, failed, scores, ~failed & (scores <= forest.threshold)]

    fields = [id_field(docs, id_col), *(StructField(name, LongType()) for name in COUNTS)]
    fields += [StructField("base_failed", BooleanType()), StructField("anomaly", DoubleType())]
    fields += [StructField("kept", BooleanType())]
    return map_documents(docs, run, fields, id_col=id_col, text_col=text_col)


def good_documents(docs: DataFrame, forest: Forest, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is kept."""

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        _, failed, scores = judge(texts.tolist(), forest)
        return pd.Series(~failed & (scores <= forest.threshold))

    return docs.where(kept(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))

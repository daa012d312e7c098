"""Grouping the spelling variants of words: one letter more, less or different.

A word's letters form a multiset, seen as a binary vector with one place for
each letter and repetition. One edit changes at most two places. PartEnum
finds all pairs within that distance exactly: the alphabet is cut into PARTS
parts, at most two of which can differ, so two neighbours agree in all the
others, whichever those are. Every choice of parts is enumerated as a signature.
One edit also leaves the first or the last half of a word as it was; the
unchanged half joins the signature, which keeps apart words that are mere
rearrangements of the same syllables. Signatures are equi-joined and the pairs
verified by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from fleetlake.llm.batches import checkpointed, map_documents

#: Shorter words have too many neighbours by chance.
MIN_LETTERS = 7

#: Rarer words are left out.
MIN_COUNT = 2

#: A neighbour is the usual form of a word if it is this many times as frequent.
FORM_RATIO = 10

#: Parts of the alphabet, and what one edit can change of them.
PARTS = 4
CHANGED = 2

#: Different words that a task counts before it passes them on. Spark adds the counts up, so this only bounds a task's memory.
COUNTED_WORDS = 100_000

#: Letters are Latin ones up to U+00FF (with the two signs among them), so tables over one byte do.
_random = np.random.default_rng(20)
_LETTER, _PLACE = _random.integers(1, 1 << 63, (2, 256), np.uint64)
_SALT = _random.integers(1, 1 << 63, 64, np.uint64)
#: Consecutive letters of "etaoin..." go to different parts, so that each part holds about as much text.
_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
_PART = np.arange(256) % PARTS
_PART[[ord(letter) for letter in _BY_FREQUENCY]] = np.arange(len(_BY_FREQUENCY)) % PARTS


def word_counts(docs: DataFrame, *, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """How often each word of at least ``min_letters`` letters occurs in all texts, as (word, n); only A to Z are lower-cased."""
    words = re.compile(rf"[a-zÀ-ÿ]{{{min_letters},}}").findall

    def run(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        counts = Counter()
        for _, texts in batches:
            for text in texts:
                counts.update(words(text.lower().decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield [list(counts.keys()), list(counts.values())]
                    counts.clear()
        yield [list(counts.keys()), list(counts.values())]

    fields = [StructField("word", StringType()), StructField("n", LongType())]
    texts = docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text"))
    return map_documents(texts, run, fields, id_col="id", text_col="text").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(letters: np.ndarray, shared: int) -> np.ndarray:
    """Signatures of words of one length (one row of letter codes each), by the length of the shorter word of a pair.

    The unchanged half has ``shared // 2`` letters. The rest's letters are
    summed as random numbers, part by part: equal multisets have equal sums.
    """
    half = shared // 2
    places = np.arange(half, dtype=np.uint64) * _SALT[11] | np.uint64(1)
    out = []
    for side, (same, rest) in enumerate(((letters[:, :half], letters[:, half:]), (letters[:, -half:], letters[:, :-half]))):
        fixed = (_PLACE[same] * places).sum(1, dtype=np.uint64)
        codes, part = _LETTER[rest], _PART[rest]
        sums = [np.where(part == p, codes, np.uint64(0)).sum(1, dtype=np.uint64) for p in range(PARTS)]
        for choice, parts in enumerate(combinations(range(PARTS), PARTS - CHANGED)):
            agreed = sum((sums[p] * _SALT[p] for p in parts), np.zeros(len(letters), np.uint64))
            out.append((fixed * _SALT[8 + side] + agreed) * _SALT[16 + choice] + _SALT[10] * np.uint64(shared))
    return np.column_stack(out).view(np.int64)


def _signed(words: DataFrame, *, shorter: bool) -> DataFrame:
    """(signature, word, n) rows for pairs of equal length and, if ``shorter``, for pairs with a shorter word too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pa.compute.utf8_length(batch.column(0))
            for size in length.unique().to_pylist():
                rows = batch.filter(pa.compute.equal(length, size))
                text = "".join(rows.column(0).to_pylist()).encode("latin-1")
                letters = np.frombuffer(text, np.uint8).reshape(-1, size)
                for shared in (size, size - 1) if shorter else (size,):
                    for column in signatures(letters, shared).T:
                        yield pa.RecordBatch.from_arrays([pa.array(column), *rows.columns], ["signature", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "signature long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter tells apart, in both directions.

    ``words`` has distinct words and their counts, as (word, n). Rows are
    (word, near, near_n).
    """
    one = _signed(words, shorter=False).select("signature", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = _signed(words, shorter=True).select("signature", F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    near = one.join(other, (one["signature"] == other["signature"]) & once & (F.levenshtein("a", "b", 1) == 1))
    pairs = near.select("a", "a_n", "b", "b_n").distinct()
    ends = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(ends))


def spelling_variants(
    docs: DataFrame, *, text_col: str = "text", min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO
) -> DataFrame:
    """Every word with its usual form, as (word, form, root, n, n_near, form_n).

    ``n_near`` counts a word's neighbours. ``form`` is the most frequent of
    them (of equal ones the first in code-point order) if it is at least
    ``form_ratio`` times as frequent as the word, else NULL. ``root`` is where
    following forms ends, the word itself if it has none.

    NULL and empty texts have no words; an empty table gives no rows. Repeated
    rows count repeatedly; columns other than the text are not read.
    """
    words = checkpointed(word_counts(docs, text_col=text_col).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.minus_n") >= form_ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n"),
    )
    forms = checkpointed(forms)
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    found = forms.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Where each chain of steps (word, root) ends. Forms grow more frequent, so chains are short and have no circles.

    Every round doubles the length of the steps.
    """
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = checkpointed(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if steps.where("next IS NOT NULL").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")

"""Scoring texts with a context-tree-weighted byte model.

A text is the sequence of its lower-case words, each spelled byte by byte and
closed by a space, then an end mark. A byte is eight binary decisions. For each
decision the model has a tree of contexts: the preceding 0, 1, ... DEPTH bytes.
Every context holds a Krichevsky-Trofimov estimate from the counts
of zeros and ones seen there, and context-tree weighting mixes the estimates of
all depths by how well each explains the training text.

Contexts are the bytes that really precede, across words, back to the start of
the text. Texts repeat them so often that training needs only the table of
distinct (context, byte) pairs with their counts. Scoring looks the most frequent
pairs up where a document is read and joins the others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from dataclasses import fields as dataclass_fields
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField

from fleetlake.llm.batches import checkpointed, id_field, map_documents

#: Bytes of context, and the end mark, which never occurs in a word.
DEPTH = 6
END = b"\n"

#: Bytes of context that the shared top of the tree has.
SHARED = 2

#: Distinct words and (context, byte) pairs counted in a task before its counts are passed on.
COUNTED_WORDS = 200_000
COUNTED_PAIRS = 4_000_000

#: Pairs that wait in a task to be sorted and counted together.
WAITING_PAIRS = 1_500_000

#: The most frequent words and pairs, scored where a document is read; all others are joined.
FREQUENT_WORDS = 400_000
FREQUENT_PAIRS = 3_000_000

#: Bytes of a text whose contexts are held at a time.
BLOCK = 1 << 20

#: Rows that a task passes on at a time.
ROWS_PER_BATCH = 100_000


def words_of(text: bytes) -> list[bytes]:
    """The lower-case words of a text with its end mark."""
    return [*text.lower().split(), END]


def spellings(words: list[bytes], depth: int) -> Iterator[np.ndarray]:
    """All (context, byte) pairs of spelling the words one after another, as integers, block by block.

    The byte is the lowest octet, the context byte before it the next, and so
    on. Before the first word there are spaces.
    """
    text = b" " * 7 + b" ".join(words)
    for start in range(0, len(text) - 7, BLOCK):
        size = min(BLOCK, len(text) - 7 - start)
        # Overlapping windows of eight bytes, each read as one number.
        yield np.ndarray((size,), ">i8", text, start, (1,)).astype(np.int64) & ((1 << 8 * (depth + 1)) - 1)


def word_counts(docs: DataFrame, held_out: Column, *, text_col: str = "text") -> DataFrame:
    """Every distinct word as (word, n): how often the documents that are not held out have it.

    Words seen only in held-out documents are there with zero.
    """

    def count(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        trained, other = Counter(), set()
        for flags, texts in batches:
            for left_out, text in zip(flags, texts, strict=True):
                (other if left_out else trained).update(words_of(text))
                if len(trained) + len(other) > COUNTED_WORDS:
                    yield from _counts(trained, other)
                    trained, other = Counter(), set()
        yield from _counts(trained, other)

    fields = [StructField("word", BinaryType()), StructField("n", LongType())]
    counts = map_documents(_marked(docs, held_out, text_col), count, fields, id_col="held_out", text_col="text")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _marked(docs: DataFrame, held_out: Column, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))


def _counts(trained: Counter, other: set[bytes]) -> Iterator[list]:
    unseen = list(other - trained.keys())
    yield [[*trained, *unseen], [*trained.values(), *repeat(0, len(unseen))]]


def pair_counts(docs: DataFrame, held_out: Column, *, depth: int = DEPTH, text_col: str = "text") -> DataFrame:
    """Every distinct (context, byte) pair as (code, n), counted like the words."""

    def count(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        codes, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, size = {True: [], False: []}, 0
        for flags, texts in batches:
            for left_out, text in zip(flags, texts, strict=True):
                for block in spellings(words_of(text), depth):
                    waiting[left_out].append(block)
                    size += len(block)
                    if size > WAITING_PAIRS:
                        codes, n = _added(codes, n, waiting)
                        waiting, size = {True: [], False: []}, 0
                        if len(codes) > COUNTED_PAIRS:
                            yield [codes, n]
                            codes, n = codes[:0], n[:0]
        yield list(_added(codes, n, waiting))

    fields = [StructField("code", LongType()), StructField("n", LongType())]
    counts = map_documents(_marked(docs, held_out, text_col), count, fields, id_col="held_out", text_col="text")
    return counts.groupBy("code").agg(F.sum("n").alias("n"))


def _added(codes: np.ndarray, n: np.ndarray, waiting: dict[bool, list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The counts with those of the waiting blocks; held-out ones count zero."""
    all_codes, all_n = [codes], [n]
    for left_out, blocks in waiting.items():
        if blocks:
            found, times = np.unique(np.concatenate(blocks), return_counts=True)
            blocks.clear()
            all_codes.append(found)
            all_n.append(times * (not left_out))
    codes, n = np.concatenate(all_codes), np.concatenate(all_n)
    if not len(codes):
        return codes, n
    # All parts are sorted, and a stable sort merges them in one pass.
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.add.reduceat(n[order], first)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma by Stirling's series, seven steps up, where it is exact to ten digits."""
    far = x + 7
    series = 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5)
    steps = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5) * (x + 6))
    return (far - 0.5) * np.log(far) - far + 0.5 * math.log(2 * math.pi) + series - steps


@dataclass
class Level:
    """The decisions of all contexts of one length: key = context << 8 | node of the byte's binary tree."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    #: ln of the weighted probability, and the weight of this length against longer contexts.
    weighted: np.ndarray
    stay: np.ndarray
    #: For each decision its place in the next shorter level.
    above: np.ndarray | None = None

    def one(self) -> np.ndarray:
        return (self.ones + 0.5) / (self.zeros + self.ones + 1.0)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1.0)


def deepest_level(codes: np.ndarray, n: np.ndarray) -> tuple[Level, np.ndarray, np.ndarray]:
    """The longest contexts; for each (context, byte) the places of its eight decisions, and the ways taken."""
    byte, bits = codes & 255, np.arange(8)[:, None]
    nodes, taken = (1 << bits) | (byte >> (8 - bits)), ((byte >> (7 - bits)) & 1).astype(bool)
    keys, place = np.unique((codes & ~255) | nodes, return_inverse=True)
    place = place.reshape(nodes.shape)
    zeros = np.bincount(place.ravel(), (n * (1 - taken)).ravel(), len(keys))
    ones = np.bincount(place.ravel(), (n * taken).ravel(), len(keys))
    return Level(keys, zeros, ones, log_estimate(zeros, ones), np.ones(len(keys))), place, taken


def climb(level: Level, depth: int, stop: int) -> list[Level]:
    """The level of ``depth`` bytes of context and all shorter ones down to ``stop`` bytes."""
    levels = [level]
    for length in range(depth - 1, stop - 1, -1):
        keys, above = np.unique(level.keys & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
        level.above = above
        zeros, ones, below = (np.bincount(above, x, len(keys)) for x in (level.zeros, level.ones, level.weighted))
        own = log_estimate(zeros, ones)
        weighted = np.logaddexp(own, below) - math.log(2)
        level = Level(keys, zeros, ones, weighted, np.exp(own - math.log(2) - weighted))
        levels.append(level)
    return levels


def descend(levels: list[Level], one: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry the mixture of the last, shortest level to the first: probability of a one so far, and weight left."""
    for level in reversed(levels[:-1]):
        one, left = one[level.above], left[level.above]
        one, left = one + left * level.stay * level.one(), left * (1 - level.stay)
    return one, left


def spelling_costs(pairs: DataFrame, *, depth: int = DEPTH) -> DataFrame:
    """(code, n, cost): the counted (context, byte) pairs with their log10 probability under the weighted tree.

    The tree is cut at contexts of SHARED bytes. Each subtree below lies in
    one task, which weighs it from its leaves up. The part above has at most
    256 ** SHARED contexts however large the corpus is; it is weighed by
    itself and travels back to the tasks, which complete the mixture.
    """
    subtree = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    dealt = pairs.repartition(subtree)

    def weigh(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, list[Level], np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(batches, schema=pa.schema([("code", pa.int64()), ("n", pa.int64())]))
        level, place, taken = deepest_level(table["code"].to_numpy(), table["n"].to_numpy())
        return table, climb(level, depth, SHARED), place, taken

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = weigh(batches)[1][-1]
        yield pa.RecordBatch.from_pydict({f.name: getattr(top, f.name) for f in dataclass_fields(Level)[:5]})

    top = dealt.mapInArrow(tops, "keys long, zeros double, ones double, weighted double, stay double").toArrow()
    top = top.sort_by("keys")
    levels = climb(Level(*(column.to_numpy() for column in top.columns)), SHARED, 0)
    one, left = descend(levels, levels[-1].stay * levels[-1].one(), 1 - levels[-1].stay)
    keys = levels[0].keys

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, levels, place, taken = weigh(batches)
        if len(table):
            known = np.searchsorted(keys, levels[-1].keys)
            ones, _ = descend(levels, one[known], left[known])
            cost = np.log10(np.where(taken == 1, ones[place], 1 - ones[place])).sum(axis=0)
            yield from table.append_column("cost", pa.array(cost)).combine_chunks().to_batches()

    return dealt.mapInArrow(price, "code long, n long, cost double")


def _frequent(counted: DataFrame, limit: int) -> DataFrame:
    """The rows with the largest ``n``, ``limit`` at most: whole classes of similar counts."""
    count_class = F.floor(F.log("n") * 16)
    left, lowest = limit, None
    for found, size in counted.where("n > 0").groupBy(count_class.alias("c")).count().orderBy(F.desc("c")).collect():
        left -= size
        if left < 0:
            break
        lowest = found
    return counted.where("n > 0").where(count_class >= lowest if lowest is not None else F.lit(False))


def _sorted_pairs(texts: list[list[bytes]], depth: int) -> Iterator[np.ndarray]:
    """The (context, byte) pairs of up to 256 texts, sorted, with the text's number as the lowest octet; about BLOCK at a time."""
    waiting, size = [], 0
    for number, words in enumerate(texts):
        for block in spellings(words, depth):
            waiting.append(block.view(np.uint64) << np.uint64(8) | np.uint64(number))
            size += len(block)
            if size >= BLOCK:
                yield np.sort(np.concatenate(waiting))
                waiting, size = [], 0
    if waiting:
        yield np.sort(np.concatenate(waiting))


def known_costs(
    texts: list[list[bytes]], depth: int, codes: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, list[tuple[int, bytes, int]]]:
    """What the pairs in ``codes`` (ascending) cost in each of up to 256 texts, and all others as (text's number, key, times).

    Texts have most pairs in common, so each is looked up once for all of them.
    """
    total, others = np.zeros(len(texts)), []
    for marked in _sorted_pairs(texts, depth):
        pairs = (marked >> np.uint64(8)).view(np.int64)
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        times = np.diff(first, append=len(pairs))
        place = np.searchsorted(codes, pairs[first])
        place[place == len(codes)] = -1
        known = codes[place] == pairs[first] if len(codes) else np.zeros(len(first), bool)
        cost = np.zeros(len(first))
        cost[known] = costs[place[known]]
        total += np.bincount((marked & np.uint64(255)).view(np.int64), np.repeat(cost, times), len(texts))
        rare, times = np.unique(marked[np.repeat(~known, times)], return_counts=True)
        others += zip((rare & np.uint64(255)).tolist(), _pair_keys(rare >> np.uint64(8)), times.tolist(), strict=True)
    return total, others


def _pair_keys(codes: np.ndarray) -> list[bytes]:
    """Pairs as keys beside the words: a space, which no word starts with, and the code's eight bytes."""
    raw = codes.astype(">i8").tobytes()
    return [b" " + raw[at : at + 8] for at in range(0, len(raw), 8)]


def score_documents(
    docs: DataFrame, held_out: Column, *, depth: int = DEPTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every document by a model of those for which ``held_out`` is not true.

    Per id: ``n_tokens`` (words and the end mark), ``n_known`` (tokens that
    the training documents have), ``train_tokens``, ``base_score`` (smoothed
    word frequencies), ``score`` (the context tree), both log10
    probabilities, and ``bits_per_byte``, the tree's code length.

    The most frequent words and (context, byte) pairs are scored where a
    document is read, the rest by a join with the tables of all of them. A NULL
    or empty text is its end mark alone. Rows with the same id, or with none,
    are scored as one document. Without training documents every token is
    unknown.
    """
    counted = checkpointed(word_counts(docs, held_out, text_col=text_col))
    total, known = counted.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    base = F.log10((F.col("n") + 0.5) / ((total or 0) + 0.5 * (known + 1)))
    counted = counted.withColumn("base", base)
    costs = checkpointed(spelling_costs(checkpointed(pair_counts(docs, held_out, depth=depth, text_col=text_col)), depth=depth))
    words = _frequent(counted, FREQUENT_WORDS).select("word", "base").toArrow()
    pairs = _frequent(costs, FREQUENT_PAIRS).select("code", "cost").toArrow()
    order = np.argsort(pairs["code"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(
        (
            {word: place for place, word in enumerate(words["word"].to_pylist())},
            np.append(words["base"].to_numpy(), 0.0),
            pairs["code"].to_numpy()[order],
            pairs["cost"].to_numpy()[order],
        )
    )

    def score(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        frequent, base, codes, costs = shared.value
        for ids, texts in batches:
            for start in range(0, len(texts), 256):
                some = [words_of(text) for text in texts[start : start + 256]]
                spelled, others = known_costs(some, depth, codes, costs)
                rows = [(ids[start + number], key, times, 0, 0, 0, 0.0, 0.0) for number, key, times in others]
                for doc, words, cost in zip(ids[start : start + 256], some, spelled.tolist(), strict=True):
                    place = np.fromiter(map(frequent.get, words, repeat(-1)), np.int64, len(words))
                    size = sum(map(len, words)) + len(words) - 1
                    sums = (len(words), int((place >= 0).sum()), size, float(base[place].sum()), cost)
                    # The document's own sums travel with one of its words, which they do not count again.
                    rows.append((doc, words[0], 0, *sums))
                    rows += [(doc, words[at], 1, 0, 0, 0, 0.0, 0.0) for at in np.flatnonzero(place < 0).tolist()]
                for at in range(0, len(rows), ROWS_PER_BATCH):
                    yield list(zip(*rows[at : at + ROWS_PER_BATCH], strict=True))

    fields = [id_field(docs, id_col), StructField("key", BinaryType())]
    fields += [StructField(c, LongType()) for c in ("times", "tokens", "frequent", "size")]
    fields += [StructField(c, DoubleType()) for c in ("frequent_base", "frequent_score")]
    pair_key = F.concat(F.lit(b" "), F.unhex(F.lpad(F.hex("code"), 16, "0")))
    scored = counted.select(F.col("word").alias("key"), (F.col("n") > 0).cast("long").alias("known"), "base", F.lit(0.0).alias("score"))
    scored = scored.union(costs.select(pair_key, F.lit(0).cast("long"), F.lit(0.0), "cost"))
    parts = map_documents(docs, score, fields, id_col=id_col, text_col=text_col).join(scored, "key")
    sums = parts.groupBy(id_col).agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("frequent") + F.col("times") * F.col("known")).alias("n_known"),
        F.lit(total or 0).cast("long").alias("train_tokens"),
        F.sum(F.col("frequent_base") + F.col("times") * F.col("base")).alias("base_score"),
        F.sum(F.col("frequent_score") + F.col("times") * F.col("score")).alias("score"),
        F.sum("size").alias("n_bytes"),
    )
    return sums.withColumn("bits_per_byte", -F.col("score") / math.log10(2) / F.col("n_bytes")).drop("n_bytes")

"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Texts are compared as sequences of lower-case words. The patterns are all
windows of ten consecutive words of the benchmark items; an item with fewer
words is one pattern. Patterns of one length share a search table:

* the *shift table* says, for the last two words of the current position,
  how many words can be skipped because no pattern has that pair nearer to
  its end; a pair in no pattern skips almost a whole window;
* where the shift is zero, the *bucket* of patterns ending in that pair is
  selected, and direct comparison confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fleetlake.llm.batches import checkpointed, id_and_text

WINDOW = 10

#: Words of benchmark text that one search holds in each worker; larger benchmarks are searched in several passes.
WORDS_PER_PASS = 1_000_000

#: ASCII letters become lower case and other ASCII characters than digits a space; bytes beyond ASCII stay.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The lower-case words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class PatternTable:
    """Shift table and buckets of all patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple, list[str | None]]):
        self.length = length
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list[str | None]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.skip), length - end)
            self.buckets[pattern[length - self.block :]][pattern] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """First word of each occurrence and the items that have the pattern."""
        shift, skip, block, length = self.shift.get, self.skip, self.block, self.length
        end, n = length, len(words)
        while end <= n:
            last = tuple(words[end - block : end])
            step = shift(last, skip)
            if step:
                end += step
                continue
            found = self.buckets[last].get(tuple(words[end - length : end]))
            if found:
                yield end - length, found
            end += 1


def pattern_tables(items: list[tuple[str | None, bytes]], window: int = WINDOW) -> list[PatternTable]:
    """Search tables for (item id, text) pairs, one per pattern length."""
    by_length: dict[int, dict[tuple, list[str | None]]] = defaultdict(dict)
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            known = by_length[length].setdefault(tuple(words[start : start + length]), [])
            if item not in known[-1:]:
                known.append(item)
    return [PatternTable(length, patterns) for length, patterns in sorted(by_length.items())]


class _Benchmark:
    """The benchmark in parts of about WORDS_PER_PASS words at most, collected one at a time."""

    def __init__(self, benchmark: DataFrame, item_col: str, text_col: str):
        items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
        self.items = items.where(F.col("text").isNotNull())
        size = self.items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.parts = 1 + size // (6 * WORDS_PER_PASS)

    def part(self, number: int) -> list[tuple[str | None, bytes]]:
        mine = F.pmod(F.xxhash64("item", "text"), F.lit(self.parts)) == number
        return [tuple(row) for row in self.items.where(mine).collect()]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """The benchmark passages in each document, one row per document.

    Returns the id, ``n_words``, ``spans`` (first word and word after the
    last of each hit stretch, flattened, in order), ``n_hit`` (words in them)
    and ``items`` (ids of the items found, as text, sorted).

    Documents are searched where they are read, without a shuffle. The
    patterns travel to the workers; a benchmark of more than
    ``WORDS_PER_PASS`` words is cut into parts of that size. Each part's hits
    are stored, by the digest of the text, before the next part is collected,
    so memory stays bounded and no pattern is left out.

    A NULL or empty text has no words. Items without words match nothing,
    those without an id count as hits but are not named, and an empty
    benchmark hits nothing. Repeated items and documents are treated as they
    stand; other columns are not read.
    """
    items = _Benchmark(benchmark, item_col, item_text_col)
    texts = id_and_text(docs, id_col, text_col, binary=True)
    # A benchmark in one part needs no digests.
    texts = texts.select("id", "text", (F.sha2("text", 256) if items.parts > 1 else F.lit(None).cast("string")).alias("digest"))
    stored = _stored_hits(texts, items, window)
    found = _searched(texts, items.part(items.parts - 1), window)
    if stored is not None:
        found = found.join(stored, "digest", "left")
        spans = _merged(F.concat("spans", F.coalesce("more_spans", F.array().cast("array<long>"))))
        names = F.array_sort(F.array_union("items", F.coalesce("more_items", F.array().cast("array<string>"))))
        found = found.select("id", "n_words", spans.alias("spans"), names.alias("items"))
    bounds = F.transform("spans", lambda bound, i: F.when(i % 2 == 0, -bound).otherwise(bound))
    n_hit = F.aggregate(bounds, F.lit(0).cast("long"), lambda total, bound: total + bound)
    return found.select(F.col("id").alias(id_col), "n_words", "spans", n_hit.alias("n_hit"), "items")


def _searched(texts: DataFrame, part: list[tuple[str | None, bytes]], window: int) -> DataFrame:
    """(id, digest, n_words, spans, items) of every text for one part of the benchmark."""
    fields = [StructField("id", texts.schema["id"].dataType), StructField("digest", StringType()), StructField("n_words", LongType())]
    schema = StructType([*fields, StructField("spans", ArrayType(LongType())), StructField("items", ArrayType(StringType()))])
    return texts.mapInArrow(_search(part, window, schema), schema)


def _stored_hits(texts: DataFrame, items: _Benchmark, window: int) -> DataFrame | None:
    """(digest, more_spans, more_items) of the texts with hits in all parts but the last; None if there is one part only."""
    hits = None
    for number in range(items.parts - 1):
        found = _searched(texts, items.part(number), window).where(F.size("spans") > 0)
        # Copies of a text have the same hits.
        once = found.groupBy("digest").agg(F.any_value("spans").alias("spans"), F.any_value("items").alias("items"))
        part = checkpointed(once)
        hits = part if hits is None else hits.union(part)
    if hits is None:
        return None
    gathered = hits.groupBy("digest").agg(F.collect_list("spans").alias("spans"), F.collect_list("items").alias("items"))
    return gathered.select("digest", F.flatten("spans").alias("more_spans"), F.flatten("items").alias("more_items"))


@F.pandas_udf(ArrayType(LongType()))
def _merged(spans: pd.Series) -> pd.Series:
    return spans.map(lambda bounds: merged(list(zip(bounds[::2], bounds[1::2], strict=True))))


def without_passages(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text repeats no benchmark passage."""
    items = _Benchmark(benchmark, item_col, item_text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.lit(None).cast("long").alias("id"), text.cast("binary").alias("text"), F.sha2(text, 256).alias("digest"))
    stored = _stored_hits(texts, items, WINDOW)
    if stored is not None:
        whole = docs.select(F.struct("*").alias("row"), F.sha2(text, 256).alias("digest"))
        docs = whole.join(stored, "digest", "left_anti").select("row.*")
    return docs.where(_clean(items.part(items.parts - 1))(text.cast("binary")))


def _clean(part: list[tuple[str | None, bytes]]):
    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = pattern_tables(part)
        for texts in batches:
            words = map(words_of, texts)
            yield pd.Series([not any(next(t.occurrences(w), None) for t in tables) for w in words], dtype=bool)

    return clean


def _search(part: list[tuple[str | None, bytes]], window: int, schema: StructType):
    """Function for mapInArrow that finds the occurrences of one part's patterns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pattern_tables(part, window)
        arrow = to_arrow_schema(schema)
        for batch in batches:
            ids, texts, digests = batch.columns
            counts, spans, items = [], [], []
            for text in texts.to_pylist():
                words = words_of(text)
                found = [(at, at + t.length, names) for t in tables for at, names in t.occurrences(words)]
                counts.append(len(words))
                spans.append(merged([(first, after) for first, after, _ in found]))
                items.append(sorted({name for *_, names in found for name in names if name is not None}))
            arrays = [pa.array(c, f.type) for c, f in zip((counts, spans, items), list(arrow)[2:], strict=True)]
            yield pa.RecordBatch.from_arrays([ids, digests, *arrays], schema=arrow)

    return run


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping and touching spans joined, as a flat list of bounds."""
    bounds: list[int] = []
    for first, after in sorted(spans):
        if bounds and first <= bounds[-1]:
            bounds[-1] = max(bounds[-1], after)
        else:
            bounds += (first, after)
    return bounds

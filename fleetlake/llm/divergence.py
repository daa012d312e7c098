"""How far the wording of a source departs from the other sources of its language.

Terms are counted in numpy, a block of texts at a time. A term of up to eight
bytes is one unsigned 64-bit integer and one of up to sixteen is two, so short
terms are radix-sorted by 16-bit digits and counted as runs of equal integers.
Longer terms are sorted as bytes, in one bucket per length. The counts of the
blocks are added up by Spark.

All arithmetic is exact: shares are whole billionths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.batches import checkpointed

#: A term counts if at least this many documents of the language have it.
MIN_DOCS = 10

#: The most over-represented terms that are listed for each source.
TOP_TERMS = 10

#: Text that is counted at once, in bytes, and shares that are compared at once.
BLOCK_BYTES = 16 << 20
BLOCK_SHARES = 1 << 20

#: Shares are whole parts of this.
UNIT = 1_000_000_000

_byte = np.arange(256, dtype=np.uint8)
_LETTER = (_byte >= 0x80) | ((_byte >= 0x41) & (_byte <= 0x5A)) | ((_byte >= 0x61) & (_byte <= 0x7A))
_SMALL = np.where((_byte >= 0x41) & (_byte <= 0x5A), _byte + 32, _byte).astype(np.uint8)
#: The first n bytes of a 64-bit word, n from 0 to 8.
_FIRST = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], np.uint64)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of the rows by their 64-bit words, the first word being the most significant."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(terms: list[np.ndarray], doc: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, length and number of documents of each run of one term in one group; rows are sorted by term."""
    new = np.ones(len(doc), bool)
    new[1:] = group[1:] != group[:-1]
    for term in terms:
        new[1:] |= term[1:] != term[:-1]
    first = np.flatnonzero(new)
    new[1:] |= doc[1:] != doc[:-1]
    return first, np.diff(first, append=len(doc)), np.add.reduceat(new, first, dtype=np.int64)


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms, their groups, occurrences and documents, in parts by length; ``groups`` has one ascending number per text.

    A term is a run of letters, where every character beyond ASCII is a letter.
    """
    text = _SMALL[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n" + bytes(16), np.uint8)]
    edges = np.flatnonzero(np.diff(_LETTER[text]))
    start, length = edges[::2] + 1, edges[1::2] - edges[::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    doc = np.searchsorted(ends, start - 1, "right")
    group = groups[doc]
    eight = np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))
    for low, high in ((0, 8), (8, 16)):
        rows = np.flatnonzero((length > low) & (length <= high))
        if not len(rows):
            continue
        words = [
            eight[start[rows] + at].astype(np.uint64) & _FIRST[np.minimum(length[rows] - at, 8)] for at in range(0, high, 8)
        ]
        order = radix_order(words)
        words = [word[order] for word in words]
        first, count, docs = _runs(words, doc[rows[order]], group[rows[order]])
        terms = np.column_stack([word[first] for word in words]).astype(">u8").view(f"S{high}").ravel()
        yield terms, group[rows[order]][first], count, docs
    for size in np.unique(length[length > 16]).tolist():
        rows = np.flatnonzero(length == size)
        terms = np.array([text[at : at + size].tobytes() for at in start[rows].tolist()], f"S{size}")
        order = np.argsort(terms, kind="stable")
        first, count, docs = _runs([terms[order]], doc[rows[order]], group[rows[order]])
        yield terms[order][first], group[rows[order]][first], count, docs


def term_counts(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Occurrences (``count``) and documents (``docs``) of every term per ``lang`` and ``source``; NULLs are empty."""

    def block(rows: list[tuple[str, str, bytes]]) -> Iterator[pa.RecordBatch]:
        rows.sort(key=lambda row: row[:2])
        names = sorted({row[:2] for row in rows})
        number = {name: i for i, name in enumerate(names)}
        langs, sources = (pa.array(column, pa.string()) for column in zip(*names, strict=True))
        for terms, group, count, found in count_terms([r[2] for r in rows], np.array([number[r[:2]] for r in rows])):
            columns = [langs.take(pa.array(group)), sources.take(pa.array(group))]
            columns += [pa.array(terms, pa.binary()).cast(pa.string()), pa.array(count), pa.array(found)]
            table = pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])
            yield from (table.slice(at, 100_000) for at in range(0, len(table), 100_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows.append(row)
                size += len(row[2])
                if size >= BLOCK_BYTES:
                    yield from block(rows)
                    rows, size = [], 0
        if rows:
            yield from block(rows)

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)]
    texts = docs.select(filled[0].alias("lang"), filled[1].alias("source"), filled[2].cast("binary").alias("text"))
    counted = texts.mapInArrow(run, "lang string, source string, term string, count long, docs long")
    return counted.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


@dataclass(frozen=True)
class Language:
    """The sources of a language with all their kept terms' occurrences, and how many terms are kept."""

    sources: list[str]
    totals: list[int]
    terms: int

    def shares(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed shares of the terms (rows) in each source and, in the last column, in the whole language."""
        counts = np.column_stack([counts, counts.sum(1)])
        if counts.max(initial=0) > (1 << 62) // UNIT:  # beyond 64 bits, with Python's own integers
            counts = counts.astype(object)
        totals = np.array([*self.totals, sum(self.totals)], counts.dtype) + 2 * self.terms
        return (1 + (counts + 2) * UNIT // totals).astype(np.int64)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Whole part of (p - q)² / (p + q)."""
    return (p - q) ** 2 // (p + q)


def _compare(languages: dict[str, Language], top: int):
    """Compares the terms of each batch: sums for all pairs of sources, and the batch's best terms of each source."""

    def rows_of(lang: str, terms: list[str], found: list[list[dict]]) -> Iterator[tuple]:
        known = languages[lang]
        column = {source: i for i, source in enumerate(known.sources)}
        counts = np.zeros((len(terms), len(column)), np.int64)
        for row, entries in enumerate(found):
            for entry in entries:
                counts[row, column[entry["source"]]] = entry["count"]
        shares = known.shares(counts)
        own, whole = shares[:, :-1], shares[:, -1]
        for i, source in enumerate(known.sources):
            sums = divergence(own[:, i : i + 1], own).sum(0)
            yield from ((lang, source, "pair", item, int(sums[j])) for j, item in enumerate(known.sources) if i != j)
            more = np.flatnonzero((counts[:, i] > 0) & (own[:, i] > whole))
            values = divergence(own[more, i], whole[more]).tolist()
            best = sorted((-value, terms[row].encode(), terms[row]) for value, row in zip(values, more.tolist(), strict=True))
            yield from ((lang, source, "term", term, -value) for value, _, term in best[:top])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                rows = batch.filter(pa.compute.equal(batch.column(0), lang))
                size = max(1, BLOCK_SHARES // len(languages[lang].sources))
                for at in range(0, len(rows), size):
                    part = rows.slice(at, size)
                    out = list(rows_of(lang, part.column(1).to_pylist(), part.column(2).to_pylist()))
                    names = ["lang", "source", "part", "item", "value"]
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out, strict=True)), strict=True))) if out else _NOTHING

    return run


_NOTHING = pa.RecordBatch.from_pydict(
    {"lang": [], "source": [], "part": [], "item": [], "value": []},
    pa.schema([(name, pa.string()) for name in ("lang", "source", "part", "item")] + [("value", pa.int64())]),
)


def source_divergence(
    docs: DataFrame,
    *,
    min_docs: int = MIN_DOCS,
    top: int = TOP_TERMS,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Compare the term shares of each source with the other sources and the whole of its language.

    Rows are (lang, source, part, item, value, rank). In part ``pair``,
    ``item`` is another source and ``value`` their divergence over all kept
    terms. In part ``term``, ``item`` is one of the source's most
    over-represented terms. Ranks start with the greatest value; equal ones go
    by ``item``. A source that is alone in its language has no pairs.

    NULL texts, languages and sources count as empty; an empty table gives no
    rows. Repeated rows are documents of their own. The sources and their
    totals are held in memory, since the result lists every pair of them.
    """
    counts = term_counts(docs, text_col=text_col, lang_col=lang_col, source_col=source_col)
    entry = F.collect_list(F.struct("source", "count")).alias("found")
    kept = counts.groupBy("lang", "term").agg(entry, F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    kept = checkpointed(kept.select("lang", "term", "found"))
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))]
    sources = docs.select(*filled).distinct()
    totals = kept.select("lang", F.explode("found").alias("found")).groupBy("lang", "found.source").agg(F.sum("found.count").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = checkpointed(
        sources.join(totals, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0, ["total", "terms"])
    )
    languages: dict[str, Language] = {}
    for row in groups.orderBy("lang", "source").collect():
        known = languages.setdefault(row["lang"], Language([], [], row["terms"]))
        known.sources.append(row["source"])
        known.totals.append(row["total"])
    schema = "lang string, source string, part string, item string, value long"
    compared = kept.mapInArrow(_compare(languages, top), schema)
    others = groups.select("lang", F.col("source").alias("item"))
    none = groups.join(others, "lang").where("source <> item")
    none = none.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    values = compared.union(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))

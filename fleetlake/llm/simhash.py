"""SimHash near-duplicates by the generalised pigeonhole principle.

Two 64-bit fingerprints that differ in at most ``t`` bits, with the bits dealt
into ``m`` parts, differ in at most ``t_i`` bits of some part ``i`` whenever
the allowances ``t_i`` (-1: never look) sum to ``t - m + 1``. Parts need not be
equal, and neither need their allowances:

1. bit frequencies and co-occurrences over all fingerprints show which bits
   vary together; correlated bits share a part, so that parts stay independent
   and each splits the table finely;
2. dynamic programming gives each part its allowance, by the number of
   candidate pairs expected of every choice;
3. fingerprints meet when a part agrees after removing as many of its bits as
   it is allowed to differ in, and a full comparison verifies them.

Within a meeting group only the links of a spanning forest are kept: as many
as it has members at most, though thousands of near copies may all be close.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from fleetlake.llm.batches import checkpointed, id_field, map_documents
from fleetlake.llm.components import connected_components

BITS = 64

#: Fingerprints compared with each other at once; larger groups are compared block by block.
BLOCK = 2048


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text's lower-cased word shingles, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends + 1).tolist()][: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last, strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65536):
        octets = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and its ``fingerprint`` (long)."""

    def run(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        for ids, texts in batches:
            yield [ids, [fingerprint(text, shingle) for text in texts]]

    fields = [id_field(docs, id_col), StructField("fingerprint", LongType())]
    return map_documents(docs, run, fields, id_col=id_col, text_col=text_col)


@dataclass(frozen=True)
class Part:
    """Some of the fingerprint's bits, and how many of them may differ."""

    bits: tuple[int, ...]
    allowance: int

    def masks(self) -> list[int]:
        """Bit masks of the part without each choice of ``allowance`` bits."""
        whole = sum(1 << b for b in self.bits)
        if self.allowance < 0:
            return []
        return [whole - sum(1 << b for b in gone) for gone in combinations(self.bits, self.allowance)]


def bit_statistics(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each pair of bits is set together, over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            octets = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(BITS * BITS + 1), "n": np.append(total.ravel(), rows).astype(np.int64)}
        )

    cells = codes.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        counts[cell] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def correlated_parts(rows: int, together: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits into equal parts, each grown by the bits most correlated with those it has."""
    rate = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-9))
    correlation = np.abs(together / max(rows, 1) - np.outer(rate, rate)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    free, dealt = set(range(BITS)), []
    for number in range(parts):
        size = len(free) // (parts - number)
        order = sorted(free)
        part = [max(order, key=lambda b: correlation[b, order].sum())]
        while len(part) < size:
            rest = sorted(free - set(part))
            part.append(max(rest, key=lambda b: correlation[b, part].sum()))
        free -= set(part)
        dealt.append(tuple(sorted(part)))
    return dealt


def expected_candidates(rows: int, together: np.ndarray, bits: tuple[int, ...], allowance: int) -> float:
    """Pairs expected to differ in at most ``allowance`` of the bits, plus the keys that finding them takes."""
    if allowance < 0:
        return 0.0
    rate = np.diag(together)[list(bits)] / max(rows, 1)
    distances = np.zeros(allowance + 1)
    distances[0] = 1.0
    for differs in 2 * rate * (1 - rate):
        distances[1:] = distances[1:] * (1 - differs) + distances[:-1] * differs
        distances[0] *= 1 - differs
    # A key is shuffled, which costs as much as comparing some hundred pairs.
    return rows * (rows - 1) / 2 * distances.sum() + 100.0 * rows * math.comb(len(bits), allowance)


def plan_parts(rows: int, together: np.ndarray, max_distance: int) -> list[Part]:
    """The cheapest parts and allowances that miss no pair within ``max_distance`` bits."""
    best, chosen = math.inf, []
    for parts in range(max(1, max_distance - 1), max_distance + 2):
        dealt = correlated_parts(rows, together, parts)
        # plans[s]: cheapest way for the parts so far to have allowances + 1 that sum to s.
        plans: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in dealt:
            grown: dict[int, tuple[float, list[Part]]] = {}
            for spent, (cost, plan) in plans.items():
                for allowance in range(-1, min(2, max_distance - spent) + 1):
                    total = cost + expected_candidates(rows, together, bits, allowance)
                    if total < grown.get(spent + allowance + 1, (math.inf,))[0]:
                        grown[spent + allowance + 1] = (total, [*plan, Part(bits, allowance)])
            plans = grown
        cost, plan = plans.get(max_distance + 1, (math.inf, []))
        if cost < best:
            best, chosen = cost, plan
    return [part for part in chosen if part.allowance >= 0]


def forest(codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected among ``codes``, fewer than there are codes."""
    left = np.arange(1, len(codes))
    reached, froms, tos = [0], [], []
    while len(left):
        at = reached.pop() if reached else None
        if at is None:
            at, left = left[0], left[1:]
        near = np.bitwise_count((codes[left] ^ codes[at]).view(np.uint64)) <= max_distance
        new = left[near]
        if len(new):
            reached += new.tolist()
            froms.append(np.full(len(new), at))
            tos.append(new)
            left = left[~near]
    if not froms:
        return codes[:0], codes[:0]
    return codes[np.concatenate(froms)], codes[np.concatenate(tos)]


def close_links(codes: DataFrame, parts: list[Part], max_distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect every pair within ``max_distance`` bits.

    A group that shares a key is compared in one place if it has up to BLOCK
    members. A larger one is dealt into blocks by a hash, and every pair of
    blocks is compared by itself, so that no task holds more than two blocks.
    """
    masks = [mask for part in parts for mask in part.masks()]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    keys = F.posexplode(F.transform(F.array(*map(F.lit, signed)), lambda mask: mask.bitwiseAND(F.col("code"))))
    keyed = codes.select("code", keys.alias("mask", "part"))
    crowded = keyed.groupBy("mask", "part").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    dealt = keyed.join(crowded, ["mask", "part"], "left").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = ["mask", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    by = ["mask", "part", "low", "high"]
    placed = dealt.select("code", *groups).repartition(*by).sortWithinPartitions(*by)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for batch in batches:
            table = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
            key = table[by].to_numpy()
            starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
            carried = table.iloc[starts[-1] :]
            yield _links(table["code"].to_numpy(), starts, max_distance)
        if carried is not None:
            yield _links(carried["code"].to_numpy(), np.array([0, len(carried)]), max_distance)

    return placed.mapInPandas(link, "a long, b long").distinct()


def _links(codes: np.ndarray, starts: np.ndarray, max_distance: int) -> pd.DataFrame:
    """Links within the groups that begin at ``starts``, without the last."""
    sizes = np.diff(starts)
    found = []
    for start, size in zip(starts[:-1][sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
        found.append(forest(codes[start : start + size], max_distance))
    a, b = (np.concatenate(c) if found else codes[:0] for c in (zip(*found, strict=True) if found else ((), ())))
    return pd.DataFrame({"a": a, "b": b})


def near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; the component id is the smallest id reachable over links, a
    document's own if it has none. Equal fingerprints are one node however
    many documents have them.

    Words are separated by ASCII white space. A text of fewer words than a
    shingle is one shingle; a NULL or empty one has fingerprint zero and is
    linked like any other. Rows with a NULL id are linked and get the smallest
    id of their component, NULL if it has none. No rows give no rows; other
    columns are not read.
    """
    marked = checkpointed(fingerprints(docs, shingle=shingle, id_col=id_col, text_col=text_col))
    codes = checkpointed(marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min(id_col).alias("first_id")))
    parts = plan_parts(*bit_statistics(codes.select("code")), max_distance)
    nodes = connected_components(close_links(codes.select("code"), parts, max_distance))
    grouped = codes.join(nodes, codes["code"] == nodes["node"], "left")
    grouped = grouped.select("code", "first_id", F.coalesce("component", "code").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select(F.col("code").alias("fingerprint"), "component_id")
    return marked.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")

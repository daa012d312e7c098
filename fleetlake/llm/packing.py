"""Packing documents into training sequences by multiway differencing.

A document's ids are cut into full windows, which need no partner, and one
shorter rest. Rests are packed in groups of some hundred windows: largest
differencing (Karmarkar and Karp) keeps a heap of partial partitions and
merges the two with the greatest imbalance so that the fullest window of one
meets the emptiest of the other. The result is near-equal windows; when one
exceeds the capacity, the group is packed again with more windows. Very short
rests are joined first, so that a group has a bounded number of items however
short its texts are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField

from fleetlake.llm.batches import id_field, map_documents
from fleetlake.llm.tokens import encoder

#: Windows that one group of rests fills.
GROUP_WINDOWS = 128

#: Rests under this share of the capacity are joined until they reach it.
ITEM_SHARE = 1 / 16


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item after largest differencing over ``windows`` windows."""
    n = len(sizes)
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-int(size), item, sums, np.arange(item * windows, (item + 1) * windows)))
    heapq.heapify(heap)
    merges = []
    for step in range(n, 2 * n - 1):
        _, _, sums, slots = heapq.heappop(heap)
        _, _, other_sums, other_slots = heapq.heappop(heap)
        sums = sums + other_sums[::-1]
        order = np.argsort(-sums, kind="stable")
        merged = np.arange(step * windows, (step + 1) * windows)
        merges.append((merged, slots[order], other_slots[::-1][order]))
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), step, sums, merged))
    window = np.empty((2 * n - 1) * windows, np.int64)
    window[heap[0][3]] = np.arange(windows)
    for merged, left, right in reversed(merges):
        window[left] = window[right] = window[merged]
    return window[np.arange(n) * windows]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, none holding more than ``capacity``.

    Starts from the fewest windows that could hold everything and adds
    windows for as long as one of them is too full.
    """
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += max(1, windows // 100)


def join_short(sizes: list[int], least: float) -> np.ndarray:
    """The item of each rest: one of its own, or one shared by short rests that together reach ``least``."""
    items, number, shared, filled = [], 0, -1, 0
    for size in sizes:
        if size < least and shared >= 0:
            items.append(shared)
        else:
            items.append(number)
            number += 1
        if size < least:
            shared, filled = items[-1], filled + size
            if filled >= least:
                shared, filled = -1, 0
    return np.array(items)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    capacity: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents' ids, each followed by ``end_id``, into sequences of at most ``capacity`` ids.

    One row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the
    sequence and ``token_ids`` (little-endian unsigned 32-bit integers). Every
    scan task packs its own documents, so nothing is shuffled and a repeated
    task replaces exactly its own sequences.

    A NULL or empty text has only the end id. Rows with the same or no id are
    packed as documents of their own. An empty table gives no rows; columns
    other than id and text are not read.
    """
    fields = [id_field(docs, id_col)]
    fields += [StructField(c, LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    fields += [StructField("token_ids", BinaryType())]

    def run(batches: Iterator[tuple[list, list]]) -> Iterator[list]:
        ids = encoder(tokenizer_json)
        sequence = TaskContext.get().partitionId() << 33
        full, rests, pending = [], [], 0

        def packed(rests: list) -> Iterator[tuple]:
            nonlocal sequence
            sizes = [piece[2] for piece in rests]
            items = join_short(sizes, capacity * ITEM_SHARE)
            window = fill_windows(np.bincount(items, sizes).astype(np.int64), capacity)[items]
            offsets = [0] * (int(window.max()) + 1)
            for (doc, start, length, total, data), w in zip(rests, window.tolist(), strict=True):
                yield doc, start, length, total, sequence + w, offsets[w], data
                offsets[w] += length
            sequence += len(offsets)

        for docs_ids, texts in batches:
            for doc, text in zip(docs_ids, texts, strict=True):
                tokens = np.append(np.frombuffer(ids.encode(text), ids.kind), end_id).astype("<u4")
                total = len(tokens)
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    full.append((doc, start, capacity, total, sequence, 0, tokens[start : start + capacity].tobytes()))
                    sequence += 1
                if whole < total:
                    rests.append((doc, whole, total - whole, total, tokens[whole:].tobytes()))
                    pending += total - whole
                if pending >= GROUP_WINDOWS * capacity:
                    full += packed(rests)
                    rests, pending = [], 0
                if len(full) >= 2000:
                    yield list(zip(*full, strict=True))
                    full = []
        if rests:
            full += packed(rests)
        if full:
            yield list(zip(*full, strict=True))

    return map_documents(docs, run, fields, id_col=id_col, text_col=text_col, binary=False)

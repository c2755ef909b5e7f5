"""Packing tokenised documents into sequences of a fixed length.

Documents are dealt at random into groups.  In a group every document gives
its full-length stretches a sequence each, and the rests are packed by
first-fit decreasing: from the longest down, each goes to the first sequence
with room, found through a tournament tree over the free room of all open
sequences.  The gaps that remain are closed by cutting up the emptiest
sequences, and the one that is left over is cut into lengths that are powers
of two, which need no padding.

A group closes once it holds ``group_tokens`` ids, so a task's memory is
bounded however many documents it gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coedit.llm.encoding import encode_texts

# (document, start in the document, length)
Piece = tuple[int, int, int]


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, each size going to the first bin with room for it.

    A tournament tree holds the free room of the bins in its leaves and the
    larger of two children above them, so a walk from the root finds the
    first fitting bin in a logarithmic number of steps.
    """
    leaves = 1
    while leaves < max(len(sizes), 1):
        leaves *= 2
    room = [capacity] * (2 * leaves)
    placed = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        placed.append(node - leaves)
        room[node] -= size
        while node > 1:
            node //= 2
            left, right = room[2 * node], room[2 * node + 1]
            room[node] = left if left > right else right
    return placed


def _close_gaps(bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Fills every bin but the last by moving pieces, cut as needed, from the emptiest."""
    filled = [sum(p[2] for p in pieces) for pieces in bins]
    order = sorted(range(len(bins)), key=lambda b: -filled[b])
    bins, filled = [bins[b] for b in order], [filled[b] for b in order]
    to, source = 0, len(bins) - 1
    while to < source:
        gap = capacity - filled[to]
        if gap == 0:
            to += 1
            continue
        doc, start, length = bins[source].pop()
        moved = min(gap, length)
        bins[to].append((doc, start + length - moved, moved))
        if moved < length:
            bins[source].append((doc, start, length - moved))
        filled[to] += moved
        filled[source] -= moved
        if filled[source] == 0:
            source -= 1
    return bins[:source + 1]


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cuts one bin into bins whose lengths are powers of two, longest first."""
    left = sum(p[2] for p in pieces)
    pieces = pieces[::-1]
    while left:
        want = 1 << (left.bit_length() - 1)
        left -= want
        out = []
        while want:
            doc, start, length = pieces.pop()
            taken = min(want, length)
            out.append((doc, start, taken))
            if taken < length:
                pieces.append((doc, start + taken, length - taken))
            want -= taken
        yield out


def pack_group(sizes: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences that hold documents of these ``sizes``, each id exactly once."""
    sequences = [[(doc, start, capacity)] for doc, size in enumerate(sizes)
                 for start in range(0, size - capacity + 1, capacity)]
    rests = sorted(((size % capacity, doc) for doc, size in enumerate(sizes) if size % capacity),
                   key=lambda rest: (-rest[0], rest[1]))
    bins: list[list[Piece]] = []
    for (length, doc), at in zip(rests, first_fit([r[0] for r in rests], capacity)):
        if at == len(bins):
            bins.append([])
        bins[at].append((doc, sizes[doc] - length, length))
    bins = _close_gaps(bins, capacity)
    if bins and sum(p[2] for p in bins[-1]) < capacity:
        bins[-1:] = _powers_of_two(bins[-1])
    return sequences + bins


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text",
                   key: str = "doc_id", capacity: int = 2048, seed: int = 5,
                   group_tokens: int = 4_000_000, place: Column | None = None) -> DataFrame:
    """One row per piece: ``(key, start, length, doc_tokens, sequence_id, offset, ids)``.

    A document is the ids of its ``text`` by the tokenizer file, then
    ``end_id``; a null text is empty and so gives ``end_id`` alone.  ``start``
    counts the document's ids before the piece, ``offset`` those of its
    sequence, and ``ids`` holds the piece as little-endian unsigned 32-bit
    integers.  ``sequence_id`` is unique in the result.  Rows that repeat a
    key are documents of their own.  An empty input gives an empty result.

    Equal rows go to the same group, and so often to the same sequence, unless
    ``place`` tells them apart.  It must be the same when a lost task runs
    again: a column, or the number of a row in a written table.
    """
    kind = docs.schema[key].dataType

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 33
        keys, ids, held = [], [], 0

        def closed() -> pd.DataFrame:
            nonlocal sequence
            rows = []
            for pieces in pack_group([len(x) for x in ids], capacity):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((keys[doc], start, length, len(ids[doc]), sequence, offset,
                                 ids[doc][start:start + length].astype("<u4").tobytes()))
                    offset += length
                sequence += 1
            out = pd.DataFrame(rows, columns=names)
            out["key"] = out["key"].astype(object)
            return out

        for batch in batches:
            for name, found in zip(batch["key"].astype(object).where(batch["key"].notna(), None),
                                   encode_texts(tokenizer, batch["text"], end_id)):
                keys.append(name)
                ids.append(found)
                held += len(found)
                if held >= group_tokens:
                    yield closed()
                    keys, ids, held = [], [], 0
        if ids:
            yield closed()

    names = ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    schema = T.StructType([T.StructField("key", kind),
                           *[T.StructField(n, T.LongType()) for n in names[1:-1]],
                           T.StructField("ids", T.BinaryType())])
    order = F.xxhash64(F.lit(seed), "key", "text", "place")
    dealt = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                        (F.lit(None) if place is None else place).cast("string").alias("place"))
    return (dealt.withColumn("deal", order).drop("place").repartition("deal").sortWithinPartitions("deal")
            .mapInPandas(pack, schema).withColumnRenamed("key", key))

"""Passages that several documents share, by content-defined chunking.

A gear hash rolls over the last 32 bytes of a text, and a chunk starts where
the hash is the lowest of its neighbourhood.  Where that is depends on the text
alone: an insertion moves the chunks after it but does not change them.  The
first ``GRAM`` bytes of a chunk are its mark.  Neighbourhoods are so small that
every passage of ``MIN_BYTES`` that two documents share has a mark in both.

Marks that several documents have are only anchors.  From each the match
grows byte by byte to both sides, against the document that has the mark
first and the one whose text goes on most alike.  Matches that touch form a
passage, and short ones are left alone as chance or common phrases.  The bytes that a document gives up are always in
one with a smaller key, so removing passages loses no text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coedit.llm.common import text_bytes
from coedit.llm.exact_dedup import bit_is_set, slot_bitmaps
from coedit.sources.tables import cut_lineage

WINDOW = 32
GRAM = 64
MIN_BYTES = 120
# Any so many neighbouring grams have a mark among them, and a passage has as many grams.
SPREAD = MIN_BYTES - GRAM + 1
MAX_FILTER_BITS = 1 << 28
# One random number per byte value; the padding between texts adds nothing.
GEAR = np.random.default_rng(11).integers(1, 1 << 32, 256, dtype=np.uint32)
GEAR[0] = 0


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: the sum of ``GEAR[b] << age`` over the last 32 bytes."""
    total = GEAR[data]
    for age in (1, 2, 4, 8, 16):
        # Sums over ``age`` bytes join to sums over twice as many.
        older = total[:-age] << np.uint32(age)
        total = total.copy()
        total[age:] += older
    return total


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def mark_places(texts: list[bytes]) -> list[np.ndarray]:
    """Where the marks of each text start."""
    pad = bytes(GRAM)
    padded = np.frombuffer(pad + b"".join(t + pad for t in texts), np.uint8)
    starts = GRAM + np.cumsum([0, *[len(t) + GRAM for t in texts]])
    hashes = gear_hashes(padded)[GRAM - 1:] | np.uint32(1)
    # Grams that reach into the padding are no marks and keep their neighbourhood from having one.
    edges = np.zeros(len(hashes) + 1, np.int8)
    for text, start in zip(texts, starts):
        if len(text) >= GRAM:
            edges[start] += 1
            edges[start + len(text) - GRAM + 1] -= 1
    hashes[np.cumsum(edges[:-1], dtype=np.int8) == 0] = 0
    lowest = np.pad(_slide(np.minimum, hashes, SPREAD), SPREAD - 1)
    marks = np.flatnonzero((_slide(np.maximum, lowest, SPREAD) == hashes) & (hashes > 0))
    bounds = np.searchsorted(marks, starts)
    return [marks[a:b] - start for a, b, start in zip(bounds, bounds[1:], starts)]


def text_marks(docs: DataFrame, text: str, key: str, around: bool = True) -> DataFrame:
    """``(row, doc, at, digest, before, after)`` of every mark, ``at`` in bytes of UTF-8.

    ``before`` (backwards) and ``after`` are the bytes that a match can grow
    by until it must meet another mark; without ``around`` they are null.
    """
    reach = SPREAD - 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for first in range(0, len(batch), 256):
                texts = text_bytes(batch["text"][first:first + 256])
                places = mark_places(texts)
                sizes = [len(p) for p in places]
                each = [(t, a) for t, p in zip(texts, places) for a in p.tolist()]
                yield pd.DataFrame({
                    "row": np.repeat(batch["row"].to_numpy()[first:first + 256], sizes),
                    "doc": np.repeat(batch["doc"].to_numpy()[first:first + 256], sizes),
                    "at": np.concatenate(places).astype(np.int32),
                    "digest": np.array([digest(t[a:a + GRAM]) for t, a in each],
                                       np.uint64).view(np.int64),
                    "before": [t[max(a - reach, 0):a][::-1] for t, a in each] if around else None,
                    "after": [t[a + GRAM:a + GRAM + reach] for t, a in each] if around else None})

    return docs.where(F.col(key).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("doc"),
        F.col(text).cast("string").alias("text")
    ).mapInPandas(cut, "row long, doc long, at int, digest long, before binary, after binary")


def _repeated_marks(docs: DataFrame, text: str, key: str) -> DataFrame:
    """The marks that several documents have, and few others.

    The texts are cut twice, since that takes less than to store every mark
    with the bytes around it.
    """
    repeated = cut_lineage(text_marks(docs, text, key, False).groupBy("digest").agg(F.min("doc").alias("a"), F.max("doc").alias("b"))
                           .where("a <> b").select("digest"), "repeated-marks")
    bits, wanted = 1 << 15, min(16 * repeated.count(), MAX_FILTER_BITS)
    while bits < wanted:
        bits *= 2
    slot = F.pmod(F.col("digest"), F.lit(bits)) + 1
    bitmaps = cut_lineage(slot_bitmaps(repeated.select(slot.alias("slot")), "slot"), "mark-filter")
    return (text_marks(docs, text, key)
            .join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot) == F.col("bucket"))
            .where(bit_is_set(F.col("bitmap"), slot)).drop("bucket", "bitmap"))


class _Sides:
    """The bytes on one side of some marks, for comparison."""

    def __init__(self, values: pd.Series):
        self.bytes = np.array(values.tolist(), f"S{SPREAD}").view(np.uint8).reshape(-1, SPREAD)
        self.sizes = values.str.len().to_numpy()

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """With how many equal bytes the values of two marks start."""
        # The last column is padding; it counts as different, so that every row has an end.
        differ = self.bytes[i] != self.bytes[j]
        differ[:, -1] = True
        return np.minimum(differ.argmax(axis=1), np.minimum(self.sizes[i], self.sizes[j]))


def compare_marks(marks: pd.DataFrame) -> pd.DataFrame:
    """What marks have in common with others of the same digest, as rows of :func:`_matches`.

    They come in order of digest and the bytes after them, so the one that has
    most in common with a mark is next to it.  Each is compared with the one
    before and with the first document's.
    """
    doc, digest, at = (marks[c].to_numpy() for c in ("doc", "digest", "at"))
    group = np.concatenate([[0], np.cumsum(digest[1:] != digest[:-1])])
    by_doc = np.lexsort((doc, group))
    heads = by_doc[np.searchsorted(group, np.arange(group[-1] + 1))][group]
    every = np.arange(len(doc))
    left, right = np.concatenate([every[:-1], heads]), np.concatenate([every[1:], every])
    apart = (group[left] == group[right]) & (doc[left] != doc[right])
    left, right = left[apart], right[apart]
    first, later = np.where(doc[left] < doc[right], (left, right), (right, left))
    before, after = (_Sides(marks[c]).common(first, later) for c in ("before", "after"))

    # The later document's match is the longest, and lies in an earlier one as a whole.
    order = np.lexsort((doc[first], -before - after, later))
    order = order[np.append(True, later[order][1:] != later[order][:-1])] if len(order) else order
    found = np.full((2, len(doc)), -1)
    found[:, later[order]] = before[order], after[order]
    # An earlier one keeps what any other has in common with it.
    most = np.full((2, len(doc)), -1)
    np.maximum.at(most[0], first, before)
    np.maximum.at(most[1], first, after)
    own = np.flatnonzero((most > found).any(axis=0))
    rows = np.concatenate([later[order], own])
    return pd.DataFrame({
        "row": marks["row"].to_numpy()[rows], "doc": doc[rows],
        "start": at[rows] - np.concatenate([before[order], most[0][own]]),
        "end": at[rows] + GRAM + np.concatenate([after[order], most[1][own]]),
        "first": np.concatenate([doc[first[order]], doc[own]])})


def _matches(marks: DataFrame) -> DataFrame:
    """``(row, doc, start, end, first)``: what each mark and the bytes around it have in common with
    document ``first``, or, if that is ``doc``, with later ones."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            batch = pd.concat([held, batch], ignore_index=True)
            yield compare_marks(batch)
            # The group may go on, so its first document's mark and its last one meet what follows.
            last = batch[batch["digest"] == batch["digest"].iloc[-1]]
            held = last.loc[sorted({last["doc"].idxmin(), last.index[-1]})]

    return (marks.repartition("digest").sortWithinPartitions("digest", "after", "doc")
            .mapInPandas(compare, "row long, doc long, start int, end int, first long"))


def join_matches(doc: int, start: np.ndarray, end: np.ndarray, first: np.ndarray,
                 min_bytes: int) -> list[tuple[int, int, int, bool]]:
    """``(start, end, keep_id, removed)`` of the passages that the matches of one text form."""
    low = int(start.min())
    # 1 where only this document comes first, 2 where another does.
    kind = np.zeros(int(end.max()) - low + 2, np.int8)
    order = np.argsort(first != doc, kind="stable")
    for a, b, f in zip((start[order] - low).tolist(), (end[order] - low).tolist(),
                       first[order].tolist()):
        kind[a + 1:b + 1] = 1 if f == doc else 2
    turns = np.flatnonzero(np.diff(kind))
    ends = np.flatnonzero(np.diff(kind > 0)).reshape(-1, 2)
    out = []
    for a, b in ends[ends[:, 1] - ends[:, 0] >= min_bytes].tolist():
        cuts = turns[(turns >= a) & (turns <= b)].tolist()
        for c, d in zip(cuts, cuts[1:]):
            other = kind[c + 1] == 2
            inside = (start - low < d) & (end - low > c) & (first != doc)
            votes = Counter(first[inside].tolist()) if other else {doc: 1}
            keep = min(votes, key=lambda k: (-votes[k], k))
            out.append((c + low, d + low, keep, bool(other and d - c >= min_bytes)))
    return out


def shared_passages(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(key, start, end, keep_id, removed)``: each occurrence of a shared passage.

    ``start`` and ``end`` count bytes of UTF-8.  A passage is ``removed`` where
    other documents had it first, and ``keep_id`` is the one that had most of
    its marks.  If only some of a passage was elsewhere before, that part has a
    row of its own, and stays if it is shorter than ``min_bytes``, which is
    ``MIN_BYTES`` or more.  Texts that share nothing of ``min_bytes`` or more
    have no row, nor have repetitions under one key.  Repeated rows give
    repeated results, and rows without a key take no part.
    """
    if min_bytes < MIN_BYTES:
        raise ValueError(f"min_bytes must be {MIN_BYTES} or more")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *p) for doc, *match in batch.itertuples(index=False)
                    for p in join_matches(doc, *match, min_bytes)]
            yield pd.DataFrame(rows, columns=[key, "start", "end", "keep_id", "removed"])

    matches = _matches(_repeated_marks(docs, text, key))
    return (matches.groupBy("row", "doc").agg(F.collect_list(F.struct("start", "end", "first")).alias("m"))
            .select("doc", "m.start", "m.end", "m.first")
            .mapInPandas(join, f"`{key}` long, start int, end int, keep_id long, removed boolean"))

"""Near-duplicate detection with SimHash fingerprints.

A document's fingerprint has a bit for each bit of its shingles' hashes, set
where more than half of them have it set.  Similar documents differ in few
bits.  Two fingerprints within ``radius`` bits agree on at least one of
``radius + 1`` bands, so only fingerprints that share a band are compared:

* Equal fingerprints are one vertex, however many documents have them.
* A band's value is cut to as many bits as leave a few hundred fingerprints a
  bucket.  A larger bucket is split, and its parts meet pairwise.
* In a bucket the fingerprints are stored as bit planes, 64 of them to a
  machine word.  The planes are compared one after another, and carry-save
  counters add up the differing bits of 64 pairs at a time.  Words in which
  every pair exceeds the radius are abandoned on the way.
* A bucket reports one link per member of each group it finds, not all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coedit.llm.common import free_names, text_bytes, whole_row
from coedit.llm.components import connected_components
from coedit.sources.tables import cut_lineage

BUCKET_ROWS = 256
MAX_BUCKET_ROWS = 2048
HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE_PLACES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit fingerprint of a UTF-8 text, A-Z read as a-z; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = max(len(words) - shingle_words + 1, 1)
    stops = (ends - 1)[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:last].tolist(), stops.tolist())], "<u8")
    # Bytes are counted by place and value; the bits of each value then add up to bit counts.
    places = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    majority = (2 * counts > len(hashes)).ravel()
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str, name: str, shingle_words: int = 3) -> DataFrame:
    """Adds the fingerprint of ``text`` as the signed long of the same 64 bits."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in text_bytes(texts)],
                                  np.uint64).view(np.int64))

    return docs.withColumn(name, prints(F.col(text).cast("string")))


def near_bits(values: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix of the pairs within ``radius`` bits: row i, bit j for values i and j."""
    n, words = len(values), -(-len(values) // 64)
    padded = np.zeros(words * 64, "<u8")
    padded[:n] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    flips = np.where(bits[:n].T, ~np.uint64(0), np.uint64(0))
    row, word = np.divmod(np.arange(n * words), words)
    # The counters start so far up that they overflow just when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    head_start = (1 << width) - 1 - radius
    counters = [np.full(n * words, ~np.uint64(0) if head_start >> i & 1 else np.uint64(0))
                for i in range(width)]
    over = np.zeros(n * words, np.uint64)
    for plane in range(64):
        carry = planes[plane][word] ^ flips[plane][row]
        for counter in counters:
            overflow = counter & carry
            counter ^= carry
            carry = overflow
        over |= carry
        if plane % 8 == 7:
            live = over != ~np.uint64(0)
            if not live.all():
                row, word, over = row[live], word[live], over[live]
                counters = [c[live] for c in counters]
    near = np.zeros((n, words), np.uint64)
    near[row, word] = ~over
    if n % 64:
        near[:, -1] &= np.uint64((1 << n % 64) - 1)
    return near


def star_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """``(member, least member)`` of every group that links within ``radius`` connect."""
    near = near_bits(values, radius)
    out, seen = [], np.zeros(near.shape[1], np.uint64)
    for start in np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1):
        if int(seen[start // 64]) >> int(start % 64) & 1:
            continue
        frontier, members = np.array([start]), []
        seen[start // 64] |= np.uint64(1 << int(start % 64))
        while len(frontier):
            members.extend(values[frontier].tolist())
            reached = np.bitwise_or.reduce(near[frontier], axis=0) & ~seen
            seen |= reached
            frontier = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little"))
        least = min(members)
        out.extend((m, least) for m in members if m != least)
    return out


def _band_keys(rows: int, radius: int) -> list[list[tuple[int, int]]]:
    """Per comparison table, the bit ranges ``(first, width)`` that form its key.

    With more bands than ``radius + 1``, near fingerprints agree on several of
    them at once, which gives longer keys for larger inputs.
    """
    wanted = max(rows // BUCKET_ROWS, 1).bit_length() - 1
    if not wanted:
        return [[]]
    shared = 1
    while 64 * shared // (radius + shared) < wanted and shared < 4:
        shared += 1
    bands = radius + shared
    edges = [64 * i // bands for i in range(bands + 1)]
    tables = []
    for chosen in combinations(range(bands), shared):
        left, ranges = wanted, []
        for band in chosen:
            width = min(edges[band + 1] - edges[band], left)
            if width:
                ranges.append((edges[band], width))
            left -= width
        if ranges not in tables:
            tables.append(ranges)
    return tables


def link_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one distinct fingerprint per row in column ``fingerprint``.
    """
    value = F.col("fingerprint")
    keys = []
    for table, ranges in enumerate(_band_keys(prints.count(), radius)):
        key = F.lit(0).cast("long")
        for first, width in ranges:
            part = F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))
            key = F.shiftleft(key, width).bitwiseOR(part)
        keys.append(F.struct(F.lit(table).alias("table"), key.alias("key")))
    spread = prints.select(value, F.explode(F.array(*keys)).alias("k")).select(
        "fingerprint", "k.*")
    large = cut_lineage(spread.groupBy("table", "key").count()
                        .where(F.col("count") > MAX_BUCKET_ROWS)
                        .select("table", "key", F.ceil(F.col("count") / MAX_BUCKET_ROWS)
                                .cast("int").alias("parts")), "large-buckets")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("parts") - 1), F.array(part)))
    placed = (spread.join(large, ["table", "key"], "left")
              .withColumn("part", F.coalesce(part, F.lit(0)))
              .withColumn("other", F.explode(other))
              .select("fingerprint", "table", "key", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        links = np.array(star_links(values, radius), np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    return placed.groupBy("table", "key", "low", "high").applyInPandas(link, "a long, b long")


def mark_components(docs: DataFrame, key: str = "doc_id", radius: int = 3) -> DataFrame:
    """Adds ``component_id`` and ``kept`` to rows that have a ``fingerprint``.

    Documents are connected when a chain of fingerprints, each within
    ``radius`` bits of the next, leads from one to the other.
    ``component_id`` is the smallest ``key`` of the component, null keys after
    all others, and ``kept`` marks one row of it, that of this key.  Columns
    of the two names are replaced; an empty input stays empty.  ``docs`` is
    written once, in the columns given.
    """
    docs = docs.drop("component_id", "kept")
    row, = free_names(docs, "row")
    tagged = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()), "fingerprints")
    first = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
                     F.col(row).alias("row"))
    prints = cut_lineage(tagged.groupBy("fingerprint").agg(F.min(first).alias("best")), "prints")
    roots = cut_lineage(connected_components(
        link_fingerprints(prints.select("fingerprint"), radius)), "roots")
    rooted = cut_lineage(
        prints.join(roots, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "best"), "rooted")
    least = cut_lineage(rooted.groupBy("root").agg(F.min("best").alias("least")), "components")
    found, best = free_names(tagged, "print", "least")
    members = cut_lineage(rooted.join(least, "root").select(
        F.col("fingerprint").alias(found), F.col("least").alias(best)), "members")
    return (tagged.join(members, F.col("fingerprint") == F.col(found))
            .withColumn("component_id", F.col(f"{best}.key"))
            .withColumn("kept", F.col(row) == F.col(f"{best}.row"))
            .drop(found, best, row))


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id",
                     radius: int = 3, shingle_words: int = 3) -> DataFrame:
    """One document of every near-copy component, in the columns of ``docs``.

    Texts that are null or hold no word have fingerprint 0 and link like any
    other.
    """
    whole = docs.select(whole_row(docs).alias("document"), F.col(key).alias("key"),
                        F.col(text).alias("text"))
    prints = with_fingerprints(whole, "text", "fingerprint", shingle_words).drop("text")
    return mark_components(prints, "key", radius).where("kept").select("document.*")

"""Exact deduplication with a two-pass Bloom filter.

Most texts of a corpus occur once, and such rows need not be shuffled whole to
learn that.  The first pass shuffles two slot numbers a row, counts how often
each slot of a Bloom filter is hit and keeps the slots hit more than once as bitmaps.  The second pass tests
every row against the bitmaps: a row with a slot hit only once is certainly
unique and passes straight through; only the others are grouped by digest,
which also clears the filter's false alarms.  All of it is DataFrame and SQL
expressions.

The filter takes ``bits_per_row`` bits a row up to ``max_filter_bits`` and is
broadcast, so the broadcast never exceeds ``max_filter_bits / 8`` bytes.  Past
that size more unique rows take the grouping path; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coedit.llm.common import SPACE_CHARS, free_names, whole_row
from coedit.sources.tables import cut_lineage


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with every run of white space read as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE_CHARS}]+", " "), 256)


def slot_bitmaps(slots: DataFrame, slot: str) -> DataFrame:
    """The set of slots as ``(bucket, bitmap)`` rows of 4 KB, 32,768 slots each."""
    return (slots.groupBy(F.bitmap_bucket_number(F.col(slot)).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(slot))).alias("bitmap")))


def bit_is_set(bitmap: Column, slot: Column) -> Column:
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.pow(F.lit(2), position % 8).cast("int")
    return F.coalesce(byte.cast("int").bitwiseAND(bit) != 0, F.lit(False))


def mark_repeats(rows: DataFrame, digest: str = "text_sha256", key: str = "doc_id",
                 bits_per_row: int = 16, max_filter_bits: int = 1 << 28) -> DataFrame:
    """Adds ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows with equal ``digest`` form a group.  The row with the smallest
    ``key`` stays (``kept``), null keys after all others; of rows that repeat
    the key too, exactly one stays.  ``keep_id`` is the key of the row that
    stays.  No row is dropped, columns of these three names are replaced, and
    an empty input gives an empty result.  ``rows`` is written once, since
    the row numbers that settle ties must not change between the passes.
    """
    rows = rows.drop("keep_id", "group_size", "kept")
    row, first, second, size, best, group = free_names(
        rows, "row", "slot_a", "slot_b", "size", "best", "group")
    tagged = cut_lineage(rows.withColumn(row, F.monotonically_increasing_id()), "digests")
    bits = 1 << 15
    while bits < min(bits_per_row * tagged.count(), max_filter_bits):
        bits *= 2
    slots = [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) + 1 for i in range(2)]
    tagged = tagged.withColumns({first: slots[0], second: slots[1]})

    hit_twice = (tagged.select(F.explode(F.array(first, second)).alias("slot"))
                 .groupBy("slot").count().where("count > 1"))
    filter_rows = cut_lineage(slot_bitmaps(hit_twice, "slot"), "bloom")
    possible = F.lit(True)
    probed = tagged
    for slot in (first, second):
        bucket, bitmap = free_names(probed, "bucket", "bitmap")
        side = filter_rows.select(F.col("bucket").alias(bucket), F.col("bitmap").alias(bitmap))
        probed = probed.join(F.broadcast(side),
                             F.bitmap_bucket_number(F.col(slot)) == F.col(bucket), "left")
        possible = possible & bit_is_set(F.col(bitmap), F.col(slot))
    columns = [F.col(f"`{c}`") for c in rows.columns]

    alone = probed.where(~possible).select(
        *columns, F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    suspects = probed.where(possible).select(*columns, row)
    # One small row per group, written so that the join below can split a hot digest.
    groups = cut_lineage(
        suspects.groupBy(F.col(digest).alias(group))
        .agg(F.count(F.lit(1)).alias(size),
             F.min(F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
                            F.col(row).alias("row"))).alias(best)), "digest-groups")
    grouped = suspects.join(groups, F.col(digest) == F.col(group)).select(
        *columns, F.col(f"{best}.key").alias("keep_id"), F.col(size).alias("group_size"),
        (F.col(row) == F.col(f"{best}.row")).alias("kept"))
    return alone.unionByName(grouped)


def drop_repeated_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without later copies of a text, in the columns of ``docs``."""
    wrapped = docs.select(whole_row(docs).alias("document"), F.col(key).alias("key"),
                          text_digest(F.col(text)).alias("digest"))
    return mark_repeats(wrapped, "digest", "key").where("kept").select("document.*")

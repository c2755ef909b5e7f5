"""Token ids on disk, one compressed frame per document.

Frames are compressed one by one, so a short document can be read without its
neighbours.  What short frames lose that way, a shared zstandard dictionary
gives back: it is trained on the serialised ids of a bounded sample of
documents and stored beside the data.

A store is a folder with two Parquet tables:

``dictionary``
    One row: the dictionary, its SHA-256, and the bytes per id (2 or 4,
    little-endian unsigned).
``blocks``
    Documents in ascending key order.  A block has the keys of its documents,
    the id count of each, the offset of each frame in ``frames`` (with the end
    of the last), the hash of its dictionary, and the place of its first id in
    its ``part``, a contiguous range of the order.

Parquet gives atomic commits on any file system that Spark writes to, and key
statistics that let a reader skip blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coedit.llm.common import hash_sample
from coedit.llm.encoding import TextEncoder, encode_texts

SAMPLE_ROWS = 1000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 32_768


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary for texts like ``samples``; too few of them serve as one themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _frames(dictionary: bytes) -> dict:
    # Content without the header of a trained dictionary is used as it is.
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if len(dictionary) >= 8 else {}


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      text: str = "text", key: str = "doc_id",
                      block_tokens: int = 1_000_000) -> None:
    """Encodes every text, appends ``end_id`` and writes a store at ``path``.

    Documents go in ascending order of ``key``, null first, repeated keys in
    an order that depends on their texts only.  A null text is empty.  The
    dictionary learns from those of ``SAMPLE_ROWS`` documents, chosen by hash,
    that have up to ``SAMPLE_CHARS`` characters.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    width = 2 if TextEncoder.load(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
    sample = (hash_sample(rows, SAMPLE_ROWS, "key", "text").where(F.length("text") <= SAMPLE_CHARS)
              .select("text").collect())
    dictionary = train_dictionary([ids.astype(f"<u{width}").tobytes() for ids in
                                   encode_texts(tokenizer, [r["text"] for r in sample], end_id)])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(bytearray(dictionary), digest, width)],
                          "dictionary binary, dictionary_hash string, id_bytes int") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=1, **_frames(dictionary))
        part, place = TaskContext.get().partitionId(), 0
        keys, counts, frames, held = [], [], [], 0

        def block() -> pd.DataFrame:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            return pd.DataFrame({
                "part": [part], "first_id": [place], "keys": [keys], "counts": [counts],
                "offsets": [offsets.astype(np.int64)], "frames": [b"".join(frames)],
                "dictionary_hash": [digest]})

        for batch in batches:
            names = batch["key"].astype(object).where(batch["key"].notna(), None)
            for name, ids in zip(names, encode_texts(tokenizer, batch["text"], end_id)):
                keys.append(name)
                counts.append(len(ids))
                frames.append(compressor.compress(ids.astype(f"<u{width}").tobytes()))
                held += len(ids)
                if held >= block_tokens:
                    yield block()
                    place += held
                    keys, counts, frames, held = [], [], [], 0
        if keys:
            yield block()

    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first_id", T.LongType()),
        T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("offsets", T.ArrayType(T.LongType())),
        T.StructField("frames", T.BinaryType()), T.StructField("dictionary_hash", T.StringType())])
    # The start of a text is enough to deal a repeated key to several tasks.
    order = [F.col("key").asc_nulls_first(), F.xxhash64(F.left("text", F.lit(64))).asc()]
    (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
     .sortWithinPartitions(*order, "text").mapInPandas(write, schema)
     .withColumns({"first_key": F.array_min("keys"), "last_key": F.array_max("keys")})
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_store(spark: SparkSession, path: str, keys: list | None = None) -> DataFrame:
    """``(key, start, n_tokens, ids)`` of every document of a store, or of those in ``keys``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.  With ``keys``, blocks outside
    their range are skipped and only the wanted frames are decompressed.
    """
    entry = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, digest, width = bytes(entry[0]), entry[1], entry[2]
    blocks = spark.read.parquet(f"{path}/blocks")
    wanted = None if keys is None else set(keys)
    # One row per part, however many documents there are.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = (blocks.groupBy("part").agg(F.sum(tokens).alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("earlier")))
    if keys:
        blocks = blocks.where((F.col("first_key") <= max(keys)) & (F.col("last_key") >= min(keys)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompressor = zstandard.ZstdDecompressor(**_frames(dictionary))
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.dictionary_hash != digest:
                    raise ValueError(f"a block of {path} was written with another dictionary")
                starts = row.first_id + np.cumsum(row.counts) - row.counts
                out = []
                for i, name in enumerate(row.keys):
                    if wanted is None or name in wanted:
                        frame = row.frames[row.offsets[i]:row.offsets[i + 1]]
                        ids = np.frombuffer(decompressor.decompress(frame), f"<u{width}")
                        out.append((name, starts[i], len(ids), ids.astype("<u4").tobytes()))
                yield pd.DataFrame(out, columns=["key", "start", "n_tokens", "ids"]).astype(
                    {"key": object})

    schema = T.StructType([
        T.StructField("key", blocks.schema["keys"].dataType.elementType),
        T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType())])
    return (blocks.join(F.broadcast(parts), "part")
            .withColumn("first_id", F.col("first_id") + F.col("earlier"))
            .select("first_id", "keys", "counts", "offsets", "frames", "dictionary_hash")
            .mapInPandas(read, schema))

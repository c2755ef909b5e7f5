"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that
go on, in their own columns; the last returns the pieces of the sequences.
``run`` writes what a stage returns before the next one reads it.

Null texts count as empty ones, which are all copies of each other.  Of equal
documents the one with the smallest id stays, a null id last.  A null source
is a source of its own.  Extra columns go along, whatever their names, up to
the packing.  An empty table gives empty stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coedit.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from coedit.sources.tables import cut_lineage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the labels of ``data_dir`` does not find toxic."""
    return toxicity.drop_toxic(docs, queries.learned_toxicity(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_repeated_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their shares of the words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048.

    ``docs`` is a written table, whose rows keep their numbers, so these can
    spread the copies of a document.
    """
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), end_id=1,
                                  place=F.monotonically_increasing_id())


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

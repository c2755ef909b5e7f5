"""The training-data operators over whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coedit.llm import (exact_dedup, html_text, language, lexical, mixing, nearest, packing,
                        passages, simhash, token_store, toxicity)
from coedit.llm.common import word_count
from coedit.session import work_dir
from coedit.sources.tables import cut_lineage


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes, repeats counted."""
    sized = cut_lineage(documents(spark, data_dir).select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "sized")
    weighted = mixing.cycled_weights(mixing.source_totals(sized, "source", "size"))
    targets = mixing.source_targets(weighted)
    mixed = mixing.mix_copies(sized, mixing.draw_seeds(sized, targets, "source", "size"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of the same text stays and how many share it."""
    digests = documents(spark, data_dir).select(
        "doc_id", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))
    return exact_dedup.mark_repeats(digests).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(documents(spark, data_dir),
                                    tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from a written store."""
    path = work_dir(spark, "token-store")
    token_store.write_token_store(documents(spark, data_dir), path,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.read_token_store(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    prints = simhash.with_fingerprints(documents(spark, data_dir).select("doc_id", "text"),
                                       "text", "fingerprint")
    return simhash.mark_components(prints.drop("text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors most alike to every 50th vector, by inner product in 1/256 steps."""
    vectors = nearest.scaled_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"),
                                     "vec_id", "embedding")
    return nearest.top_matches(vectors, F.col("id") % 50 == 0)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learned_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    labelled = documents(spark, data_dir).select("doc_id", "text").join(labels, "doc_id")
    return toxicity.fit_toxicity(labelled.where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches 0.3."""
    model = learned_toxicity(spark, data_dir)
    return (documents(spark, data_dir)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    toxicity.toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text",
                                                F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, its share of the words, and all language spans."""
    docs = documents(spark, data_dir)
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    spans = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language.language_spans(model, F.col("text")).alias("spans"))
    best = spans.withColumn("best", language.main_language(F.col("spans")))
    return best.select("doc_id", "held_out", F.col("best.language").alias("lang_pred"),
                       F.col("best.share").alias("score"), "spans")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document shares with others, and which document keeps it."""
    return passages.shared_passages(documents(spark, data_dir))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents with the highest lexical score for each benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return lexical.top_documents(documents(spark, data_dir), items)

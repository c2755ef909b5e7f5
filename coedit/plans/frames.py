"""The stages of the related-pages job over one folder of input tables.

``HistoryFrames`` builds each stage from the ones before it and keeps it, so
the jobs that need several stages (a report that joins rankings with titles
and distances, say) share one lineage.  Stages that several later ones read
(the geotagged articles, the raw page-contributor counts, the page table, the count
matrix, the inputs of the pair products and the two rankings) are written
once to tables in the shared checkpoint folder when first built, which cuts the lineage and keeps Spark
from recomputing them; the dense numbering checkpoints its sorted key table
so that ids stay fixed.  Everything else stays lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coedit.functions.scalar import DEFAULT_CENTER, DEFAULT_WIDTH
from coedit.operators import bounded, encoding, export, ingest, similarity, stats
from coedit.sources import records, tables

DEFAULT_K = 20
DEFAULT_MIN_KM = 500.0


def _cut(df: DataFrame, name: str) -> DataFrame:
    """Materialises a stage that several later ones read, in the shared checkpoint folder."""
    return tables.cut_lineage(df, name)


class HistoryFrames:
    """Every stage from raw records to ranked neighbours, for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                 min_km: float = DEFAULT_MIN_KM, center: float = DEFAULT_CENTER,
                 width: float = DEFAULT_WIDTH):
        self.spark = spark
        self.data_dir = data_dir
        self.k = k
        self.min_km = min_km
        self.center = center
        self.width = width

    def limited_to(self, revisions: DataFrame) -> HistoryFrames:
        """The same stages over some of the pruned revisions only."""
        other = HistoryFrames(self.spark, self.data_dir, self.k, self.min_km, self.center,
                              self.width)
        other.geo_articles, other.pruned = self.geo_articles, revisions
        return other

    # Inputs and ingest ---------------------------------------------------
    @cached_property
    def raw_revisions(self) -> DataFrame:
        return records.read_rev_records(self.spark, self.data_dir)

    @cached_property
    def article_records(self) -> DataFrame:
        return records.read_article_records(self.spark, self.data_dir)

    @cached_property
    def revisions(self) -> DataFrame:
        return ingest.ingest_revision_history(self.raw_revisions)

    @cached_property
    def articles(self) -> DataFrame:
        return ingest.ingest_article_dump(self.article_records)

    @cached_property
    def geo_articles(self) -> DataFrame:
        return _cut(ingest.extract_geotagged_articles(self.articles), "geo-articles")

    @cached_property
    def pruned(self) -> DataFrame:
        return ingest.pruned_history(self.raw_revisions, self.geo_articles)

    # Encoding -------------------------------------------------------------
    @cached_property
    def raw_counts(self) -> DataFrame:
        """Revisions per (raw page id, contributor key): the only pass over revisions."""
        return _cut(encoding.raw_pair_counts(self.pruned), "raw-counts")

    @cached_property
    def page_dict(self) -> DataFrame:
        return encoding.page_dictionary(self.raw_counts, "count")

    @cached_property
    def user_dict(self) -> DataFrame:
        return encoding.user_dictionary(self.raw_counts, "count")

    @cached_property
    def encoded(self) -> DataFrame:
        return encoding.encode_revisions(self.pruned, self.page_dict, self.user_dict)

    @cached_property
    def encoded_articles(self) -> DataFrame:
        return encoding.encode_articles(self.geo_articles, self.page_dict)

    @cached_property
    def pages(self) -> DataFrame:
        return _cut(encoding.typed_pages(self.encoded_articles), "pages")

    @cached_property
    def counts(self) -> DataFrame:
        """The count matrix; equal to ``pair_counts(encoded)``, built from the raw counts."""
        return _cut(encoding.encode_counts(self.raw_counts, self.page_dict, self.user_dict),
                    "counts")

    @cached_property
    def max_page_id(self) -> int:
        return export.largest_id(self.pages)

    # Weights --------------------------------------------------------------
    @cached_property
    def factors(self) -> DataFrame:
        return similarity.user_weight_factors(self.counts, self.center, self.width)

    @cached_property
    def cells(self) -> DataFrame:
        return similarity.weighted_cells(self.counts, self.factors)

    @cached_property
    def weights(self) -> DataFrame:
        return self.cells.select("page", "user", "weight")

    @cached_property
    def inv_norms(self) -> DataFrame:
        return similarity.inverse_norms(self.weights)

    @cached_property
    def kept(self) -> DataFrame:
        return similarity.drop_zero_weights(self.weights)

    # Pairs and rankings ---------------------------------------------------
    @cached_property
    def pair_inputs(self) -> DataFrame:
        return _cut(similarity.pair_inputs(self.cells, self.inv_norms, self.pages), "pair-inputs")

    @cached_property
    def pairs(self) -> DataFrame:
        """``page, neighbor, dot, score, cosine, km`` for every candidate pair."""
        return similarity.pairs_from_inputs(self.pair_inputs)

    @cached_property
    def near(self) -> DataFrame:
        return bounded.top_pairs(self.pair_inputs, self.k)

    @cached_property
    def far(self) -> DataFrame:
        return bounded.top_pairs(self.pair_inputs, self.k, self.min_km)

    @cached_property
    def ranked(self) -> DataFrame:
        """Near and far rankings together, with ``variant``, made from the same products."""
        return _cut(bounded.near_and_far(self.pair_inputs, self.k, self.min_km), "ranked")

    def variant_ranked(self, variant: str) -> DataFrame:
        """One of the two written rankings, with ``variant``."""
        table = self.near_table if variant == "near" else self.far_table
        return table.withColumn("variant", F.lit(variant))

    @cached_property
    def near_table(self) -> DataFrame:
        """The near ranking, checkpointed for jobs that read it more than once."""
        return _cut(self.near, "near")

    @cached_property
    def far_table(self) -> DataFrame:
        return _cut(self.far, "far")

    @cached_property
    def codes(self) -> DataFrame:
        return export.log_code_neighbors(self.ranked)

    def variant_codes(self, variant: str) -> DataFrame:
        return export.log_code_neighbors(self.variant_ranked(variant))

    @cached_property
    def packed_near(self) -> DataFrame:
        return export.packed_neighbors(self.variant_codes("near"), self.max_page_id, self.k)

    @cached_property
    def packed_far(self) -> DataFrame:
        return export.packed_neighbors(self.variant_codes("far"), self.max_page_id, self.k)

    @cached_property
    def both_packed(self) -> tuple[DataFrame, DataFrame]:
        """The near and the far packed table, for jobs that need both."""
        near, far = (export.packed_neighbors(self.codes.where(F.col("variant") == v), self.max_page_id, self.k)
                     for v in export.VARIANTS)
        return near, far

    # Statistics -----------------------------------------------------------
    @cached_property
    def users_per_page(self) -> DataFrame:
        return stats.users_per_page(self.counts)

    @cached_property
    def edits_per_page(self) -> DataFrame:
        return stats.edits_per_page(self.counts)

    @cached_property
    def pages_per_user(self) -> DataFrame:
        return similarity.pages_per_user(self.counts)

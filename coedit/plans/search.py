"""Named jobs for title search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coedit.operators import search
from coedit.plans.frames import HistoryFrames
from coedit.session import work_dir
from coedit.sources import records, tables


def _index_stages(spark: SparkSession, data_dir: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """The written postings, in blocks of ids, and the written table of prefixes."""
    folder = out_dir or work_dir(spark, "title-index")
    articles = tables.run_identity(spark, records.table_path(data_dir, "article_records"))
    identity = tables.run_identity(spark, records.table_path(data_dir, "rev_records"),
                                   articles=articles, first_block=search.FIRST_BLOCK)
    index = tables.stage_table(
        spark, f"{folder}/title_index",
        lambda: search.build_title_index(HistoryFrames(spark, data_dir).pages)
        .withColumn("block", search.id_block(search.FIRST_BLOCK)), ["block"], identity)
    return index, tables.stage_table(spark, f"{folder}/title_prefixes",
                                     lambda: search.prefix_table(index), identity=identity)


def build_title_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings of every typed page's title tokens, written as the index table.

    An index that ``out_dir`` already has for the same history and article
    dump is read back, so later searches never read the history again.
    """
    return _index_stages(spark, data_dir, out_dir)[0].drop("block")


def autocomplete(spark: SparkSession, data_dir: str, limit: int = search.DEFAULT_LIMIT,
                 out_dir: str | None = None) -> DataFrame:
    """Answers every logged title search with up to ``limit`` page ids, from the written index."""
    index, prefixes = _index_stages(spark, data_dir, out_dir)
    return search.autocomplete(records.read_title_queries(spark, data_dir), index, limit,
                               prefixes if limit <= search.DEFAULT_LIMIT else None)


def title_search_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often each title search is made and how many pages answer it, from the written index."""
    return search.search_report(records.read_title_queries(spark, data_dir),
                                build_title_index(spark, data_dir, out_dir))

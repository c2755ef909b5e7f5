"""Each query with reference SQL returns the same rows as DuckDB on the smallest folder."""

from __future__ import annotations

import pytest

from coedit.plans import events, history, jobs, maintenance, refresh, related, review, search
from coedit.streaming import jobs as streaming
from coedit.plans.reference_sql import REFERENCE_SQL

from oracle import duckdb_rows, rows_match

QUERIES = {
    "rank_slices_export": related.rank_slices_export,
    "ingest_revision_history": history.ingest_revision_history,
    "unreadable_edit_times": history.unreadable_edit_times,
    "prune_revisions_to_geo_pages": history.prune_revisions_to_geo_pages,
    "ingest_dumps": jobs.ingest_dumps,
    "ndjson_round_trip": jobs.ndjson_round_trip,
    "encode_revisions": history.encode_revisions,
    "upsert_page_contributor_counts": maintenance.upsert_page_contributor_counts,
    "stream_pair_counts": streaming.stream_pair_counts,
    "stream_daily_page_edits": streaming.stream_daily_page_edits,
    "apply_article_changes": maintenance.apply_article_changes,
    "refresh_related_pages": refresh.refresh_related_pages,
    "idf_curve": history.idf_curve,
    "inverse_editor_curve": history.inverse_editor_curve,
    "lookup_stats": history.lookup_stats,
    "zero_weight_users": history.zero_weight_users,
    "quantile_bins": related.quantile_bins,
    "quantile_quantize": related.quantile_quantize,
    "neighbor_titles_report": related.neighbor_titles_report,
    "neighbors_for_title": related.neighbors_for_title,
    "positional_page_export": related.positional_page_export,
    "build_title_index": search.build_title_index,
    "autocomplete": search.autocomplete,
    "title_search_report": search.title_search_report,
    "page_neighbor_overlap": review.page_neighbor_overlap,
    "contributor_top_pages": review.contributor_top_pages,
    "far_neighbor_distance_profile": review.far_neighbor_distance_profile,
    "neighbor_backtest": review.neighbor_backtest,
    "pad_slots": related.pad_slots,
    "packed_near_neighbors": related.packed_near_neighbors,
    "packed_far_neighbors": related.packed_far_neighbors,
    "tops_wide": related.tops_wide,
    "ingest_article_dump": history.ingest_article_dump,
    "extract_geotagged_articles": history.extract_geotagged_articles,
    "invalid_coordinate_pages": history.invalid_coordinate_pages,
    "page_frequency_dictionary": history.page_frequency_dictionary,
    "user_frequency_dictionary": history.user_frequency_dictionary,
    "encode_articles": history.encode_articles,
    "typed_pages": history.typed_pages,
    "pair_counts": history.pair_counts,
    "densify_history": jobs.densify_history,
    "edits_per_page": history.edits_per_page,
    "users_per_page": history.users_per_page,
    "total_pages": history.total_pages,
    "edits_per_user": history.edits_per_user,
    "pages_per_user": history.pages_per_user,
    "user_weight_factors": history.user_weight_factors,
    "tfidf_weights": history.tfidf_weights,
    "inverse_norms": history.inverse_norms,
    "drop_zero_weights": history.drop_zero_weights,
    "matrix_summary": history.matrix_summary,
    "sparse_dot_products": related.sparse_dot_products,
    "similarity_scores": related.similarity_scores,
    "pair_distances": related.pair_distances,
    "top_similar": related.top_similar,
    "top_far_similar": related.top_far_similar,
    "resume_top_similar_in_blocks": jobs.resume_top_similar_in_blocks,
    "log_code_neighbors": related.log_code_neighbors,
    "unpack_neighbors": related.unpack_neighbors,
    "related_pages_full_run": jobs.related_pages_full_run,
    "page_activity_profile": history.page_activity_profile,
    "lookup_title": history.lookup_title,
    "json_fields": events.json_fields,
}


def test_every_reference_query_is_covered():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, tiny_dir, name):
    cols, expected = duckdb_rows(tiny_dir, REFERENCE_SQL[name])
    got = [tuple(r) for r in QUERIES[name](spark, tiny_dir).select(*cols).collect()]
    assert rows_match(got, expected) is None

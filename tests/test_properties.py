"""Laws the outputs obey, checked on the project tables and on the dirty copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from coedit.operators import numbering, similarity
from coedit.plans.frames import HistoryFrames
from coedit.plans import history, related


@pytest.fixture(scope="module")
def dirty_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no dirty copy of the tables")
    return path


@pytest.fixture(scope="module", params=["tiny", "dirty"])
def frames(request, spark, tiny_dir, dirty_dir):
    return HistoryFrames(spark, tiny_dir if request.param == "tiny" else dirty_dir)


def test_ids_are_a_permutation(frames):
    for d in (frames.page_dict, frames.user_dict):
        ids = sorted(r["id"] for r in d.collect())
        assert ids == list(range(1, len(ids) + 1))


def test_dictionary_ids_ignore_partitioning(spark, frames):
    base = {r["key"]: r["id"] for r in frames.page_dict.collect()}
    shuffled = frames.pruned.repartition(7, "rrevid")
    again = {r["key"]: r["id"] for r in numbering.frequency_dictionary(
        shuffled, "rpageid").collect()}
    assert again == base


def test_counts_add_up(frames):
    total = frames.counts.agg(F.sum("count")).first()[0]
    assert total == frames.pruned.count() == frames.pruned.select("rrevid").distinct().count()


def test_rankings(frames):
    near = frames.near.collect()
    assert all(r["page"] != r["neighbor"] for r in near)
    by_page = {}
    for r in near:
        by_page.setdefault(r["page"], []).append(r)
    for rows in by_page.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["score"] >= b["score"] - 1e-12 for a, b in zip(rows, rows[1:]))


def test_cosine_symmetric(frames):
    rows = {(r["page"], r["neighbor"]): r["cosine"] for r in frames.pairs.collect()}
    for (a, b), c in rows.items():
        assert rows[(b, a)] == pytest.approx(c, rel=1e-9)
        assert c <= 1 + 1e-9


def test_far_neighbours_are_far(frames):
    assert frames.far.where(F.col("km") < 500).count() == 0


def test_far_with_zero_distance_equals_near(spark, tiny_dir):
    h = HistoryFrames(spark, tiny_dir, min_km=0)
    assert sorted(map(tuple, h.far.collect())) == sorted(map(tuple, h.near.collect()))


def test_salting_does_not_change_pairs(spark, tiny_dir):
    h = HistoryFrames(spark, tiny_dir)
    inputs = similarity.pair_inputs(h.cells, h.inv_norms, h.pages, block_pages=1)
    salted = {(r["page"], r["neighbor"]): r["dot"]
              for r in similarity.pairs_from_inputs(inputs).collect()}
    plain = {(r["page"], r["neighbor"]): r["dot"] for r in h.pairs.collect()}
    assert salted.keys() == plain.keys()
    for k, v in plain.items():
        assert salted[k] == pytest.approx(v, rel=1e-12)


def test_approx_scores_never_exceed_exact(spark, tiny_dir):
    exact = {(r["page"], r["neighbor"]): r["score"]
             for r in related.similarity_scores(spark, tiny_dir).collect()}
    approx = related.approx_top_similar(spark, tiny_dir, max_user_pages=3).collect()
    for r in approx:
        assert r["score"] <= exact[(r["page"], r["neighbor"])] + 1e-12


def test_lookup_stats_has_ten_rows(spark, tiny_dir):
    rows = history.lookup_stats(spark, tiny_dir).collect()
    assert len(rows) == 10
    assert {(r["kind"], r["id"]) for r in rows if r["value"] == 0} >= {("page", 0), ("user", 0)}


def test_invalid_pages_are_not_geotagged(frames):
    from coedit.operators import ingest
    bad = ingest.invalid_coordinate_pages(frames.articles).select("id")
    assert bad.join(frames.geo_articles, "id").count() == 0


def test_activity_profile_orders_by_edits(spark, tiny_dir):
    rows = sorted(history.page_activity_profile(spark, tiny_dir).collect(), key=lambda r: r["id"])
    edits = [r["edits"] for r in rows]
    assert edits == sorted(edits, reverse=True) and min(r["users"] for r in rows) >= 1


def test_curves_are_sorted(spark, tiny_dir):
    for q in (history.idf_curve, history.inverse_editor_curve):
        rows = sorted(q(spark, tiny_dir).collect(), key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(len(rows)))
        values = [r["value"] for r in rows]
        assert values == sorted(values)


def test_approx_error_is_within_the_left_out_share(spark, tiny_dir):
    """Brute force: the reported score is the exact one minus at most the left-out users' part."""
    m = 3
    h = HistoryFrames(spark, tiny_dir)
    weights = h.weights.toPandas()
    df = weights.groupby("user")["page"].count()
    inv = {r["page"]: r["inv_norm"] for r in h.inv_norms.collect()}
    heavy = weights[weights["user"].map(df) > m]
    left_out = heavy.merge(heavy, on="user", suffixes=("", "_n"))
    left_out = left_out[left_out["page"] != left_out["page_n"]]
    left_out["d"] = left_out["weight"] * left_out["weight_n"] * left_out["page_n"].map(inv)
    bound = left_out.groupby(["page", "page_n"])["d"].sum().to_dict()
    exact = {(r["page"], r["neighbor"]): r["score"]
             for r in related.similarity_scores(spark, tiny_dir).collect()}
    for r in related.approx_top_similar(spark, tiny_dir, max_user_pages=m).collect():
        gap = exact[(r["page"], r["neighbor"])] - r["score"]
        assert -1e-12 <= gap <= bound.get((r["page"], r["neighbor"]), 0.0) + 1e-12


def test_approx_quantiles_within_one_percent_rank(spark, tiny_dir):
    """Brute force over the sorted positive scores: each edge is a score within 1% rank."""
    import numpy as np

    h = HistoryFrames(spark, tiny_dir)
    scores = np.sort(np.array([r["score"] for r in h.near.collect() if r["score"] > 0]))
    edges = {r["bin"]: r["edge"] for r in related.quantile_bins_approx(spark, tiny_dir).collect()}
    assert sorted(edges) == list(range(256)) and edges[0] == 0.0
    for b in range(1, 256):
        lo = np.quantile(scores, max(0.0, b / 256 - 0.01))
        hi = np.quantile(scores, min(1.0, b / 256 + 0.01))
        assert lo - 1e-12 <= edges[b] <= hi + 1e-12
        assert np.isclose(scores, edges[b], rtol=0, atol=1e-15).any()

"""Rankings with score bounds: the same rows as from all pairs, from fewer products."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from coedit.operators import bounded, similarity
from coedit.plans import jobs, refresh, related, review
from coedit.sources.tables import cut_lineage


def wiki_inputs(spark, pages, rare, busy):
    """Made-up edit counts: many contributors of a few pages and some who touch most of them."""
    rng = random.Random(pages + busy)
    cells = {(p, u): rng.randint(1, 9) for u in range(rare) for p in rng.sample(range(pages), rng.randint(2, 6))}
    cells |= {(p, -u - 1): rng.randint(1, 3) for u in range(busy) for p in range(pages) if rng.random() < 0.7}
    counts = spark.createDataFrame([(*key, n) for key, n in cells.items()], "page int, user int, count int")
    places = [(p, rng.uniform(-85, 85), rng.uniform(-180, 180)) if rng.random() < 0.9 else (p, None, None)
              for p in range(pages)]
    factors = similarity.user_weight_factors(counts)
    weighted = similarity.weighted_cells(counts, factors)
    return similarity.pair_inputs(weighted, similarity.inverse_norms(weighted.select("page", "user", "weight")),
                                  spark.createDataFrame(places, "id int, lat double, lng double"))


def ranked(df):
    return {(r["page"], r["rank"]): (r["neighbor"], r["score"], r["cosine"], r["km"]) for r in df.collect()}


@pytest.mark.parametrize("pages, rare, busy, min_km", [
    (120, 300, 5, None), (120, 15, 3, None), (120, 300, 5, 9000.0), (60, 200, 0, 500.0), (60, 0, 2, 30_000.0)])
def test_same_rows_as_from_all_pairs(spark, pages, rare, busy, min_km):
    inputs = wiki_inputs(spark, pages, rare, busy)
    pairs = similarity.pairs_from_inputs(inputs)
    want = ranked(similarity.rank_top(pairs if min_km is None else similarity.far_candidates(pairs, min_km), 5))
    got = ranked(bounded.top_pairs(inputs, 5, min_km, many_pages=20, cheap_products=0))
    assert got.keys() == want.keys()
    for key, (neighbor, *values) in want.items():
        assert got[key][0] == neighbor
        assert all(a == b or math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[key][1:], values))


def test_fewer_products_than_the_sum_of_squares(spark, monkeypatch):
    inputs = wiki_inputs(spark, 400, 1500, 6)
    made = []

    def counted(products):
        made.append(products.count())
        return similarity.summed(products)

    monkeypatch.setattr(bounded, "summed", counted)
    bounded.top_pairs(inputs, 5, many_pages=20, cheap_products=0).count()
    pairs = inputs.groupBy("user").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    assert sum(made) < pairs / 4


def test_near_pairs_are_never_summed(spark):
    inputs = wiki_inputs(spark, 150, 300, 3)
    made = similarity.pair_products(inputs, inputs, min_km=5000.0)
    km = similarity.scored(made).select("km")
    assert km.where("km < 4999.9").count() == 0
    every = similarity.scored(similarity.pair_products(inputs, inputs)).select("km")
    assert km.count() == every.where("km is null or km >= 5000").count()


def test_pairs_are_summed_and_ranked_where_their_page_is(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LEAST_PRODUCTS", 1)
    inputs = cut_lineage(wiki_inputs(spark, 60, 200, 0), "test-inputs")
    ranked_pairs = similarity.rank_top(similarity.scored(similarity.summed(similarity.page_products(inputs))), 5)
    plan = ranked_pairs._jdf.queryExecution().executedPlan().toString()
    # One exchange makes the contributors' lists and one deals them by page; pairs are never dealt.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(page" in plan and "hashpartitioning(neighbor" not in plan


def test_cells_of_busy_contributors_are_dealt_before_they_meet(spark, monkeypatch):
    made = []

    def kept(left, *args):
        made.append(left.rdd.getNumPartitions())
        return similarity.pair_products(left, *args)

    monkeypatch.setattr(bounded, "pair_products", kept)
    bounded.top_pairs(wiki_inputs(spark, 120, 300, 5), 5, many_pages=20, cheap_products=1000)
    assert made[0] > 20


def test_near_and_far_rankings_never_sum_all_pairs(spark, monkeypatch):
    inputs = wiki_inputs(spark, 120, 300, 5)
    want = {(r["variant"], r["page"], r["rank"]): r["neighbor"] for r in similarity.rank_near_far(
        similarity.pairs_from_inputs(inputs), 5, 9000.0).collect()}
    monkeypatch.setattr(similarity, "pairs_from_inputs", None)
    got = {(r["variant"], r["page"], r["rank"]): r["neighbor"]
           for r in bounded.near_and_far(inputs, 5, 9000.0).collect()}
    assert got == want


@pytest.mark.parametrize("min_km", [None, 5000.0])
def test_pages_known_only_to_busy_contributors_join_few_neighbours(spark, monkeypatch, min_km):
    # Made-up edits: each page has one of four busy contributors and one of its own.
    rng = random.Random(4)
    cells = [(p, u, n) for p in range(1000) for u, n in ((p % 4, rng.randint(1, 3)), (p + 10, rng.randint(1, 10 ** 6)))]
    weighted = similarity.weighted_cells(counts := spark.createDataFrame(cells, "page int, user int, count int"),
                                         similarity.user_weight_factors(counts))
    places = [(p, rng.uniform(-85, 85), rng.uniform(-180, 180)) for p in range(1000)]
    inputs = cut_lineage(similarity.pair_inputs(
        weighted, similarity.inverse_norms(weighted.select("page", "user", "weight")),
        spark.createDataFrame(places, "id int, lat double, lng double")), "test-inputs")
    pairs = similarity.pairs_from_inputs(inputs)
    want = ranked(similarity.rank_top(pairs if min_km is None else similarity.far_candidates(pairs, min_km), 5))
    made = []

    def counted(products):
        made.append(products.count())
        return similarity.summed(products)

    monkeypatch.setattr(bounded, "summed", counted)
    got = ranked(bounded.top_pairs(inputs, 5, min_km, many_pages=20, cheap_products=0))
    assert {key: row[0] for key, row in got.items()} == {key: row[0] for key, row in want.items()}
    assert sum(made) < 4 * 250 * 249 / 4


def test_some_pages_get_the_same_neighbours_as_among_all(spark):
    inputs = wiki_inputs(spark, 120, 300, 5)
    for cheap in (0, 10 ** 9):
        every = ranked(bounded.top_pairs(inputs, 5, many_pages=20, cheap_products=cheap))
        some = ranked(bounded.top_pairs(inputs, 5, many_pages=20, cheap_products=cheap,
                                        sources=F.col("page").between(30, 50)))
        assert {k: v[0] for k, v in some.items()} == {k: v[0] for k, v in every.items() if 30 <= k[0] <= 50}


@pytest.mark.parametrize("job", [related.approx_top_similar, jobs.resume_top_similar_in_blocks])
def test_jobs_rank_without_summing_all_pairs(spark, tiny_dir, monkeypatch, job):
    monkeypatch.setattr(similarity, "pairs_from_inputs", None)
    assert job(spark, tiny_dir).count() > 0


def test_near_and_far_rankings_share_their_products(spark, monkeypatch):
    inputs = cut_lineage(wiki_inputs(spark, 120, 300, 5), "test-inputs")
    want = {(r["variant"], r["page"], r["rank"]): r["neighbor"] for r in similarity.rank_near_far(
        similarity.pairs_from_inputs(inputs), 5, 9000.0).collect()}
    made = []

    def counted(*args):
        made.append(args)
        return similarity.page_products(*args)

    monkeypatch.setattr(bounded, "page_products", counted)
    for cheap in (0, 10 ** 9):
        made.clear()
        got = bounded.near_and_far(inputs, 5, 9000.0, many_pages=20, cheap_products=cheap)
        assert {(r["variant"], r["page"], r["rank"]): r["neighbor"] for r in got.collect()} == want
        assert len(made) == 1


@pytest.mark.parametrize("job, rankings", [
    (related.pad_slots, 1), (related.unpack_neighbors, 1), (related.rank_slices_export, 1),
    (related.neighbor_titles_report, 1), (review.page_neighbor_overlap, 1), (refresh.refresh_related_pages, 2)])
def test_jobs_make_the_products_of_both_rankings_once(spark, tiny_dir, monkeypatch, job, rankings):
    made = []

    def counted(*args):
        made.append(args)
        return similarity.page_products(*args)

    monkeypatch.setattr(bounded, "page_products", counted)
    job(spark, tiny_dir)
    assert len(made) == rankings

"""Golden values on the small invented wiki, worked out from the formulas."""

from __future__ import annotations

from math import log

import pytest
from pyspark.sql import functions as F

from coedit.operators import export, review, search
from coedit.plans.frames import HistoryFrames

from corpus import write_corpus


@pytest.fixture(scope="module")
def frames(spark, tmp_path_factory):
    folder = write_corpus(spark, str(tmp_path_factory.mktemp("corpus")))
    return HistoryFrames(spark, folder, k=2)


def test_pruning_and_dense_ids(frames):
    assert frames.pruned.count() == 11
    pages = {r["key"]: r["id"] for r in frames.page_dict.collect()}
    assert pages == {"10": 1, "20": 2, "30": 3, "40": 4}
    users = {r["key"]: r["id"] for r in frames.user_dict.collect()}
    assert users == {"ann/7/": 1, "//192.0.2.1": 2, "bob/8/": 3, "//": 4}


def test_page_table(frames):
    rows = {r["id"]: r for r in frames.pages.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[4]["lat"] == pytest.approx(89.999, abs=1e-4)
    assert rows[3]["lat"] == pytest.approx(-23.5) and rows[3]["lng"] == pytest.approx(-46.6)
    encoded = {r["raw_id"]: r["id"] for r in frames.encoded_articles.collect()}
    assert encoded["70"] is None


def test_weights_and_norms(frames):
    w = {(r["page"], r["user"]): r["weight"] for r in frames.weights.collect()}
    assert w[(1, 1)] == pytest.approx(0.254257, abs=1e-6)
    assert w[(2, 1)] == pytest.approx(0.201494, abs=1e-6)
    assert w[(3, 1)] == pytest.approx(0.127128, abs=1e-6)
    assert w[(1, 2)] == pytest.approx(0.190581, abs=1e-6)
    assert w[(4, 4)] == pytest.approx(0.380940, abs=1e-6)
    inv = {r["page"]: r["inv_norm"] for r in frames.inv_norms.collect()}
    assert [inv[p] for p in (1, 2, 3, 4)] == pytest.approx([2.698871, 3.605601, 4.365071,
                                                            2.625087], abs=1e-6)


EXPECTED = {  # (page, neighbor): rank, far rank, dot, score, cosine, km, code, packed
    (1, 2): (1, None, 0.087552, 0.315679, 0.851977, 66.8, 12, 524),
    (1, 3): (2, 1, 0.068644, 0.299638, 0.808685, 9979.4, 12, 780),
    (2, 1): (1, None, 0.087552, 0.236293, 0.851977, 66.8, 15, 271),
    (2, 3): (2, 1, 0.025616, 0.111814, 0.403156, 10042.4, 22, 790),
    (3, 1): (1, 1, 0.068644, 0.185263, 0.808685, 9979.4, 17, 273),
    (3, 2): (2, 2, 0.025616, 0.092360, 0.403156, 10042.4, 24, 536),
}


def test_pairs_scores_and_distances(frames):
    pairs = {(r["page"], r["neighbor"]): r for r in frames.pairs.collect()}
    assert set(pairs) == set(EXPECTED)
    for key, (_, _, dot, score, cosine, km, _, _) in EXPECTED.items():
        r = pairs[key]
        assert r["dot"] == pytest.approx(dot, abs=1e-6)
        assert r["score"] == pytest.approx(score, abs=1e-6)
        assert r["cosine"] == pytest.approx(cosine, abs=1e-6)
        assert r["km"] == pytest.approx(km, abs=0.1)


def test_rankings_codes_and_packing(frames):
    near = {(r["page"], r["neighbor"]): r["rank"] for r in frames.near.collect()}
    far = {(r["page"], r["neighbor"]): r["rank"] for r in frames.far.collect()}
    assert near == {k: v[0] for k, v in EXPECTED.items()}
    assert far == {k: v[1] for k, v in EXPECTED.items() if v[1] is not None}
    codes = {(r["variant"], r["page"], r["neighbor"]): r["code"] for r in frames.codes.collect()}
    for (p, n), v in EXPECTED.items():
        assert codes[("near", p, n)] == v[6]
    near_rows = {r["id"]: (r["ps2"], r["ps1"]) for r in frames.packed_near.collect()}
    far_rows = {r["id"]: (r["ps2"], r["ps1"]) for r in frames.packed_far.collect()}
    assert near_rows == {0: (0, 0), 1: (780, 524), 2: (790, 271), 3: (536, 273), 4: (0, 0)}
    assert far_rows == {0: (0, 0), 1: (0, 780), 2: (0, 790), 3: (536, 273), 4: (0, 0)}


def test_far_filter_runs_before_the_limit(spark, tmp_path):
    folder = write_corpus(spark, str(tmp_path))
    far = HistoryFrames(spark, folder, k=1).far
    assert {r["page"]: r["neighbor"] for r in far.collect()}[1] == 3


def test_unpack_inverts_pack(frames):
    back = (export.unpack_neighbors(frames.packed_near, "near", 2)
            .unionByName(export.unpack_neighbors(frames.packed_far, "far", 2)))
    want = frames.codes.where(F.col("code") != 0)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_pad_slots_and_wide(frames):
    slots = export.pad_slots(frames.codes, frames.max_page_id, 2)
    assert slots.count() == 2 * 5 * 2
    wide = {r["id"]: r for r in export.tops_wide(frames.variant_codes("near"),
                                                 frames.max_page_id, 2).collect()}
    assert (wide[1]["sim1"], wide[1]["page1"], wide[1]["sim2"], wide[1]["page2"]) == (12, 2, 12, 3)
    assert (wide[0]["sim1"], wide[0]["page1"]) == (0, 0)


@pytest.mark.parametrize("typed,ids", [("alp", [1, 2]), ("alpha l", [2]), ("são", [3]),
                                       ("sao", []), ("ALP", [1, 2]), ("  ", [])])
def test_autocomplete(spark, frames, typed, ids):
    index = search.build_title_index(frames.pages)
    queries = spark.createDataFrame([(1, "s", typed, None)],
                                    "query_id bigint, session string, typed string, asked_at timestamp")
    got = [r["id"] for r in search.autocomplete(queries, index).orderBy("rank").collect()]
    assert got == ids


def test_shared_contributors_of_ranked_pairs(frames):
    got = {(r["page"], r["neighbor"]): (r["shared"], r["page_share"], r["neighbor_share"])
           for r in review.neighbor_overlap(frames.ranked, frames.counts).collect()}
    # ann and the anonymous address edited pages 1 and 2, ann and bob pages 1 and 3.
    assert got[1, 2] == pytest.approx((2, 2 / 3, 1)) and got[2, 1] == pytest.approx((2, 1, 2 / 3))
    assert got[1, 3] == pytest.approx((2, 2 / 3, 1)) and got[2, 3] == pytest.approx((1, 1 / 2, 1 / 2))


def test_top_pages_of_a_contributor(frames):
    rows = review.top_pages_of_users(frames.counts, k=2).where("user = 1").orderBy("rank").collect()
    # ann: 3, 2 and 1 revisions, so weights ln 4, ln 3 and ln 2, together ln 24.
    assert [(r["page"], r["count"], r["df"]) for r in rows] == [(1, 3, 3), (2, 2, 3)]
    assert [r["share"] for r in rows] == pytest.approx([log(4) / log(24), log(3) / log(24)])


def test_distance_bands_by_region(spark):
    pages = spark.createDataFrame([(1, -0.5, 12.0), (2, 5.0, 180.0)], "id int, lat float, lng float")
    far = spark.createDataFrame([(1, 510.0), (1, 599.9), (1, 600.0), (2, 7000.0)],
                                "page int, km double")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in review.distance_profile(far, pages).collect()}
    assert got == {(-10, 10, 500, 2): pytest.approx((2 / 3, 2 / 3)),
                   (-10, 10, 600, 1): pytest.approx((1 / 3, 1)), (0, -180, 7000, 1): (1, 1)}


def test_later_pages_take_the_best_rank_of_earlier_ones(spark):
    def edits(*rows):
        return spark.createDataFrame(rows, "contributor string, rpageid string")

    old = edits(("ann", "a"), ("ann", "b"), ("bob", "a"))
    new = edits(("ann", "c"), ("ann", "a"), ("bob", "d"), ("eve", "c"))
    ranked = spark.createDataFrame([("a", 7, "c"), ("b", 3, "c"), ("c", 1, "d")],
                                   "page string, rank int, neighbor string")
    # eve has no earlier page, and page a is not new to ann.
    assert sorted(map(tuple, review.later_edits(old, new, ranked).collect())) == \
        [("ann", "c", 2, 3), ("bob", "d", 1, None)]


def test_search_report_counts_all_matches(spark, frames):
    typed = [(1, "s", "ALP"), (2, "s", " alp "), (3, "t", "_alp"), (3, "t", "_alp"), (4, "t", "..."),
             (5, "u", "alpha t"), (6, "u", "sao"), (7, "u", "x" * 100_000)]
    queries = spark.createDataFrame(typed, "query_id long, session string, typed string")
    report = search.search_report(queries, search.build_title_index(frames.pages)).collect()
    assert {r["search"][:9]: tuple(r)[1:] for r in report} == {
        "alp": (3, 2, 2), "": (1, 1, 0), "alpha t": (1, 1, 1), "sao": (1, 1, 0), "xxxxxxxxx": (1, 1, 0)}

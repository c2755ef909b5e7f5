"""A contributor holding a third of all cells: salted products against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from coedit.operators import similarity


def brute_force(cells, k, center, width):
    """Dense numpy version of the whole ranking, for a few dozen pages."""
    pages = sorted({p for p, _, _ in cells})
    users = sorted({u for _, u, _ in cells})
    pi = {p: i for i, p in enumerate(pages)}
    ui = {u: i for i, u in enumerate(users)}
    c = np.zeros((len(pages), len(users)))
    for p, u, n in cells:
        c[pi[p], ui[u]] = n
    df = (c > 0).sum(axis=0)
    factor = (1.0 / df) * np.exp(-((df - center) ** 2) / width)
    w = np.log1p(c) * factor
    inv = 1.0 / np.sqrt((w * w).sum(axis=1))
    kept = np.where(w.astype(np.float32) != 0, w, 0.0)
    dots = kept @ kept.T
    out = {}
    for a, p in enumerate(pages):
        cand = [(round(dots[a, b] * inv[b], 12), q, dots[a, b] * inv[b])
                for b, q in enumerate(pages) if b != a and dots[a, b] > 0]
        cand.sort(key=lambda t: (-t[0], t[1]))
        for r, (_, q, s) in enumerate(cand[:k], start=1):
            out[(p, r)] = (q, s)
    return out


@pytest.mark.parametrize("block", [1, 4, 2048])
def test_hot_contributor_matches_brute_force(spark, block):
    rng = random.Random(7)
    cells = []
    pages = list(range(1, 61))
    # Made-up log: contributor 1 touches a third of all cells, the rest are sparse.
    for p in pages:
        if p % 2 == 0 or p % 3 == 0:
            cells.append((p, 1, rng.randint(1, 9)))
    for u in range(2, 30):
        for p in rng.sample(pages, rng.randint(1, 4)):
            cells.append((p, u, rng.randint(1, 3)))
    assert sum(1 for _, u, _ in cells if u == 1) >= 0.3 * len(cells)
    counts = spark.createDataFrame(cells, "page int, user int, count int")
    center, width = 8.0, 50.0
    factors = similarity.user_weight_factors(counts, center, width)
    cells_df = similarity.weighted_cells(counts, factors)
    inv = similarity.inverse_norms(cells_df.select("page", "user", "weight"))
    inputs = similarity.pair_inputs(cells_df, inv, block_pages=block)
    got = {(r["page"], r["rank"]): (r["neighbor"], r["score"])
           for r in similarity.rank_top(similarity.pairs_from_inputs(inputs), 5).collect()}
    want = brute_force(cells, 5, center, width)
    assert got.keys() == want.keys()
    for key, (q, s) in want.items():
        assert got[key][0] == q
        assert math.isclose(got[key][1], s, rel_tol=1e-9)

"""Ranked lexical search against SQL over whole tables, and odd rows."""

from __future__ import annotations

import random

import duckdb
import numpy as np

from coedit.llm import lexical


def by_sql(documents, benchmark):
    """What the reference SQL gives for two pandas tables."""
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("benchmark", benchmark)
    return sorted(con.sql(lexical.TOP_DOCUMENTS_SQL).fetchall())


def ranked(spark, docs, items, **more):
    return sorted(tuple(r) for r in lexical.top_documents(docs, items, **more).collect())


def test_rankings_equal_those_of_sql(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    want = by_sql(docs.toPandas(), items.toPandas())
    assert ranked(spark, docs, items) == want


def test_pruning_loses_nothing_with_ties_and_many_small_buckets(spark, monkeypatch):
    rng = random.Random(5)
    common = [f"w{i}" for i in range(40)]
    # Made-up texts of very different lengths, each of them there several times.
    texts = [" ".join(rng.choices(common, weights=range(1, 41), k=rng.choice((3, 10, 80, 400))))
             for _ in range(300)]
    docs = spark.createDataFrame([(i, texts[i % 300]) for i in range(1500)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(rng.sample(common, 6))) for i in range(30)],
                                  "item_id long, text string")
    want = by_sql(docs.toPandas(), items.toPandas())
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", 13)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        assert ranked(spark, docs, items) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "cat WORD"), (None, "Ünïcödé 文字"), (3, None), (4, "?!"), (5, "lost")],
                                  "item_id long, text string")
    found = ranked(spark, odd_docs, items.where("item_id is not null"))
    # The repeated row has two ranks; the text without a key is not listed.
    assert [r[:3] for r in found] == [(1, 1, 7), (1, 2, 1), (1, 3, 1), (1, 4, 2)]
    assert [r[:3] for r in ranked(spark, odd_docs, items.where("item_id is null"))] == [(None, 1, 8)]
    assert ranked(spark, no_docs, items) == []
    assert ranked(spark, odd_docs, items.limit(0)) == []


def test_only_ascii_letters_change_case():
    assert lexical.text_terms("Don't_STOP Éa b\x7f9".encode()) == \
        [b"don", b"t", b"stop", "Éa b".encode(), b"9"]


def test_candidates_hold_all_that_reach_the_score():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    terms = [sorted(rng.choice(20, rng.integers(1, 12), replace=False).tolist()) for _ in range(200)]
    counts = [rng.integers(1, 9, len(t)).tolist() for t in terms]
    bucket = lexical._Bucket(pa.RecordBatch.from_pydict({
        "doc": list(range(200)), "terms": pa.array(terms, pa.list_(pa.int32())),
        "counts": pa.array(counts, pa.list_(pa.int32())), "length_factor": [100] * 200,
        "norm": [1.0] * 200}), 20)
    weights, query = rng.integers(1, 9000, 20), [2, 3, 5, 7, 11]
    own = np.where(np.isin(np.arange(20), query), weights, 0)
    scores = bucket.scores(np.arange(200), own)
    for least in (1, *np.quantile(scores, (0.5, 0.9, 0.99)).astype(int).tolist()):
        rows = bucket.candidates(query, weights, max(least, 1))
        assert set(np.flatnonzero(scores >= max(least, 1))) <= set(rows.tolist())

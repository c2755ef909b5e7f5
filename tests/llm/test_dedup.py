"""Exact, near and passage deduplication against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coedit.llm import exact_dedup, passages, simhash
from coedit.llm.components import connected_components


def test_exact_copies_leave_one_row_each(spark, odd_docs, no_docs):
    left = exact_dedup.drop_repeated_texts(odd_docs)
    assert left.columns == odd_docs.columns
    # The two cats, the repeated row, and the three empty texts each leave one row.
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 3, 7, 8]
    assert exact_dedup.drop_repeated_texts(no_docs).count() == 0


def test_a_full_filter_changes_no_result(spark):
    rows = [(i, f"digest {i % 700}") for i in range(2000)] + [(i, "hot") for i in range(2000, 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text_sha256 string")
    # One bit a row fills the filter, so nearly all rows take the grouping path.
    got = exact_dedup.mark_repeats(df, bits_per_row=1, max_filter_bits=1 << 15)
    groups = pd.DataFrame(rows, columns=["id", "d"]).groupby("d")["id"].agg(["min", "size"])
    for r in got.collect():
        want = groups.loc[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == \
            (want["min"], want["size"], r["doc_id"] == want["min"])


def test_near_bits_match_popcount():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    values[75:] = values[:75] ^ (np.uint64(1) << rng.integers(0, 64, 75).astype(np.uint64))
    for radius in (0, 1, 3, 4):
        bits = np.unpackbits(simhash.near_bits(values, radius).view(np.uint8), axis=1,
                             bitorder="little")[:, :150]
        assert (bits == (np.bitwise_count(values[:, None] ^ values) <= radius)).all()


def test_a_split_bucket_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BUCKET_ROWS", 32)
    rng = np.random.default_rng(4)
    hot = np.full(400, 0x0123456789ABCDEF, np.uint64)
    for _ in range(3):
        hot ^= np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)
    values = np.unique(np.concatenate([hot, rng.integers(0, 1 << 63, 600, dtype=np.uint64)]))
    prints = spark.createDataFrame(pd.DataFrame({"fingerprint": values.view(np.int64)}))
    root = {r["node"]: r["root"] for r in
            connected_components(simhash.link_fingerprints(prints)).collect()}
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    label = np.arange(len(values))
    while (new := np.array([label[row].min() for row in near])).tolist() != label.tolist():
        label = new
    found = [root.get(v, v) for v in values.view(np.int64).tolist()]
    assert len(set(zip(found, label.tolist()))) == len(set(found)) == len(set(label.tolist()))


def test_components_of_a_long_path_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100), (7, 7)]
    got = {r["node"]: r["root"] for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100}


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    left = simhash.drop_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 3, 7, 8]
    assert simhash.drop_near_copies(no_docs).count() == 0


def test_a_shifted_passage_is_found_and_clean_texts_are_left_alone(spark, odd_docs, no_docs):
    rng = random.Random(3)

    def words(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))

    shared = words(55)
    texts = [words(200) + shared + words(30), "x" + shared + words(100), words(300), words(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.shared_passages(docs).collect()
    assert {(r["doc_id"], r["removed"]) for r in found} == {(0, False), (1, True)}
    assert all(texts[r["doc_id"]][r["start"]:r["end"]] in shared for r in found)
    assert passages.shared_passages(no_docs).count() == 0
    # The long text repeats itself, which is no passage shared across documents.
    assert passages.shared_passages(odd_docs).count() == 0


def test_removing_passages_loses_no_text(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    # Document 1 has only the start of what 2, 3 and 4 share; document 3 is there twice.
    texts = {1: words[:40] + words[300:], 2: words[:200], 3: words[10:190], 4: words[5:120]}
    rows = [(i, " ".join(t)) for i, t in [*texts.items(), (3, texts[3])]]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {i: bytearray(t.encode()) for i, t in rows}
    for r in found:
        if r["removed"]:
            left[r["doc_id"]][r["start"]:r["end"]] = b"#" * (r["end"] - r["start"])
    assert {r["doc_id"] for r in found if r["removed"]} == {2, 3, 4}
    kept = b" ".join(left.values()).decode()
    assert sum(w not in kept for w in words[:200]) <= 3  # words that a chunk's end cuts in two
    assert {(r["doc_id"], r["keep_id"]) for r in found if r["doc_id"] == 3} <= {(3, 1), (3, 2)}


def test_every_shared_passage_is_found_to_its_ends(spark):
    rng = random.Random(12)

    def letters(n):
        return "".join(rng.choice("abcdefghij ") for _ in range(n))

    # Made-up texts: pairs of documents that share 120 to 320 bytes and nothing else.
    rows, want = [], set()
    for i in range(0, 400, 2):
        shared, a, b = letters(120 + i // 2), letters(rng.randint(0, 300)), letters(rng.randint(0, 300))
        rows += [(i, a + "<" + shared + ">" + letters(99)), (i + 1, b + "(" + shared + ")" + letters(50))]
        want |= {(i, len(a) + 1, len(a) + 1 + len(shared), i, False),
                 (i + 1, len(b) + 1, len(b) + 1 + len(shared), i, True)}
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("batch", [10_000, 3])
def test_a_passage_is_found_whoever_has_a_part_of_it_first(spark, batch):
    rng = random.Random(4)

    def letters(n):
        return "".join(rng.choice("abcdefghij ") for _ in range(n))

    # Made-up texts: the first document has only the middle of what later ones share.
    rows, want = [], set()
    for i in range(0, 200, 5):
        shared = letters(170)
        texts = [letters(90) + shared[40:130] + letters(80), "1" + shared + "2" + letters(20),
                 letters(50) + shared[20:110] + letters(9), "3" + shared + "4", letters(300)]
        rows += [(i + j, t) for j, t in enumerate(texts)]
        want |= {(i + 1, 1, 171), (i + 3, 1, 171)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spans = {}
    for r in found:
        start, end = spans.get(r["doc_id"], (r["start"], r["end"]))
        spans[r["doc_id"]] = min(start, r["start"]), max(end, r["end"])
    assert {(i, *s) for i, s in spans.items()} == want
    assert {r["doc_id"] % 5 for r in found if r["removed"]} == {3}


def test_digest_reads_white_space_runs_as_one_space(spark):
    row = spark.range(1).select(*[exact_dedup.text_digest(F.lit(t)) for t in
                                  ("a b", "a \t\n b", "a b")]).first()
    assert row[0] == row[1] != row[2]

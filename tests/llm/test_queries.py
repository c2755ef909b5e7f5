"""Every query over whole tables, and the pipeline, on odd rows and on empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from coedit.llm import queries

# The columns that users of each query rely on; more may follow.
COLUMNS = {
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.packed_sequences: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                              "doc_tokens bigint, sequence_id bigint, offset bigint",
    queries.near_copies: "doc_id bigint, fingerprint string, component_id bigint",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.repeated_texts: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.stored_tokens: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.toxic_documents: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.benchmark_documents: "item_id bigint, rank int, doc_id bigint, score bigint",
}
WHOLE_TABLE = {queries.source_mix, queries.near_copies, queries.document_languages,
               queries.repeated_texts, queries.stored_tokens, queries.toxic_documents}

# Made up for the test: nulls in every column, equal texts, repeated rows, a long text.
DOCUMENTS = [(i, f"plain words number {i % 9} of a small house near the river", "en", "web") for i in range(40)] + [
    (50, None, None, None), (51, "", "en", None), (52, "word " * 9000, None, "web"), (53, "—", "en", "books"),
    (54, "Ünïcödé — 文字 🙂", "en", "books"), (1, "plain words number 1 of a small house near the river", "en", "web"),
    (None, "lost words", "en", "web")]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    tables = {
        "documents": (DOCUMENTS, "doc_id long, text string, lang string, source string"),
        "labels": ([(i, 1, int(i % 4 == 0)) for i in range(40)] + [(50, None, None), (51, 1, 0)],
                   "doc_id long, quality int, toxic int"),
        "pages": ([(1, "http://a.example/", "<p>Story</p>"), (2, None, None), (None, "no address", "<")],
                  "page_id long, url string, html string"),
        "embeddings": ([(i, [0.5, i / 100]) for i in range(60)] + [(70, None), (3, [0.5, 0.03])],
                       "vec_id long, embedding array<float>"),
        "benchmark": ([(1, "small house"), (2, None), (3, "")], "item_id long, text string"),
    }
    odd, empty = str(tmp_path_factory.mktemp("odd")), str(tmp_path_factory.mktemp("empty"))
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        df.write.parquet(f"{odd}/{name}.parquet")
        df.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return odd, empty


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_query_on_odd_rows_and_empty_tables(spark, folders, query):
    odd, empty = folders
    found = query(spark, odd)
    want = COLUMNS[query].split(", ")
    assert [f"{name} {kind}" for name, kind in found.dtypes][:len(want)] == want
    rows = found.collect()
    assert len(rows) == len(DOCUMENTS) if query in WHOLE_TABLE else rows
    assert query(spark, empty).count() == 0


def test_pipeline_packs_one_document_of_each_text(spark, folders):
    odd, empty = folders
    docs = queries.documents(spark, odd)
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, odd), "tested")
        assert docs.columns == ["doc_id", "text", "lang", "source"], name
        if name != "source mixing":
            texts = [" ".join((r["text"] or "").split()) for r in docs.collect()]
            assert len(texts) == len(set(texts)) and "lost words" in texts
    whole = corpus_pipeline.run(spark, odd)
    assert whole.where("length > 2048 or offset + length > 2048").count() == 0 < whole.count()
    assert corpus_pipeline.run(spark, empty).count() == 0

"""Ranked lexical search: the highest-scoring documents for each of a set of queries.

A document is a sparse vector of impacts, one for each of its terms, and a
query one of term weights; the score is their inner product.  Every task
orders its documents by the length of their vectors and takes them in
buckets, longest first.  By the Cauchy-Schwarz inequality no document scores
more than the product of both lengths, so once that is below a query's k-th
score so far, the query is done with the task.  Inside a bucket the heaviest
terms are added up first.  When what the others can add at most no longer
lifts a document above the k-th score, it is out; the rest are scored exactly,
in integers.

Texts are never shuffled: tasks send ``k`` rows a query to the final ranking.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coedit.llm.common import text_bytes
from coedit.sources.tables import cut_lineage

# How much of a term's impact depends on the length of its document, in percent, and how fast
# repetitions lose their effect, in tenths.
LENGTH_PERCENT = 90
SATURATION = 8
# Queries that one pass over the documents answers: their number, and their characters.
BLOCK_QUERIES = 1000
BLOCK_CHARS = 4_000_000
# Letters, digits and all bytes beyond ASCII make terms; A to Z are read as a to z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))


def text_terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(TERM_BYTES).split()


def query_blocks(queries: DataFrame, text: str, key: str) -> Iterator[list[tuple[object, set[bytes]]]]:
    """The queries with their terms, in blocks of bounded size."""
    block, chars = [], 0
    for row in queries.select(F.col(key), F.col(text).cast("string")).toLocalIterator():
        block.append((row[0], set(text_terms(text_bytes([row[1]])[0]))))
        chars += len(row[1] or "")
        if len(block) >= BLOCK_QUERIES or chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def term_vectors(docs: DataFrame, text: str, key: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc, n_terms, terms, counts)``: the terms of each document that ``vocabulary`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for value in text_bytes(batch.column("text").to_pylist()):
                words = text_terms(value)
                sizes.append(len(words))
                known = [(vocabulary[w], c) for w, c in Counter(words).items() if w in vocabulary]
                terms += [t for t, _ in known]
                counts += [c for _, c in known]
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32()))
                     for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sizes, pa.int64()), *lists],
                                             names=["doc", "n_terms", "terms", "counts"])

    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text")) \
        .mapInArrow(count, "doc long, n_terms long, terms array<int>, counts array<int>")


class _Bucket:
    """Documents of similar vector length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int):
        self.doc = batch.column("doc").to_numpy(zero_copy_only=False)
        terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
        self.terms = terms.flatten().to_numpy()
        sizes = terms.value_lengths().to_numpy()
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        rows = np.repeat(np.arange(len(self.doc)), sizes)
        tf = counts.astype(np.int64)
        damping = SATURATION * batch.column("length_factor").to_numpy()[rows]
        self.impacts = 1_000_000_000 * tf // (1000 * tf + damping)
        order = np.argsort(self.terms, kind="stable")
        self.by_term = rows[order], self.impacts[order]
        self.term_ends = np.searchsorted(self.terms[order], np.arange(vocabulary + 1))
        self.longest = float(batch.column("norm").to_numpy().max())

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.term_ends[term], self.term_ends[term + 1])
        return self.by_term[0][part], self.by_term[1][part]

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``weights`` has a number for every term."""
        starts, sizes = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        ends = np.cumsum(sizes)
        places = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[places]] * self.impacts[places])])
        return sums[ends] - sums[ends - sizes]

    def candidates(self, terms: list[int], weights: np.ndarray, least: int) -> np.ndarray:
        """The documents that may reach the score ``least``, which is above 0."""
        found = [(t, *self.postings(t)) for t in terms]
        most = {t: int(weights[t] * impacts.max()) for t, _, impacts in found if len(impacts)}
        found = sorted((f for f in found if f[0] in most), key=lambda f: -most[f[0]])
        rest, partial = sum(most.values()), np.zeros(len(self.doc), np.int64)
        for term, rows, impacts in found:
            if rest < least:
                break
            partial[rows] += weights[term] * impacts
            rest -= most[term]
        return np.flatnonzero((partial > 0) & (partial + rest >= least)) if found else np.array([], int)


def _search(vectors: DataFrame, queries: list[tuple[object, list[int]]], weights: np.ndarray,
            k: int) -> DataFrame:
    """``(query, doc, score)``: the ``k`` best documents of every task for each query, by number."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.array([], np.int64), np.array([], np.int64))] * len(queries)
        lengths = [float(np.sqrt((weights[t].astype(float) ** 2).sum())) for _, t in queries]
        waiting = [i for i, (_, terms) in enumerate(queries) if len(terms)]
        own = np.zeros(len(weights), np.int64)
        for batch in batches:
            if not waiting or not batch.num_rows:
                continue
            bucket, still = _Bucket(batch, len(weights)), []
            for i in waiting:
                terms = queries[i][1]
                scores, docs = best[i]
                least = int(scores[-1]) if len(scores) == k else 1
                # A little is added for rounding; equal scores count, for a smaller id wins.
                if lengths[i] * bucket.longest * 1.000001 < least:
                    continue
                still.append(i)
                rows = bucket.candidates(terms, weights, least)
                own[terms] = weights[terms]
                scores = np.concatenate([scores, bucket.scores(rows, own)])
                own[terms] = 0
                docs = np.concatenate([docs, bucket.doc[rows]])
                first = np.lexsort((docs, -scores))[:k]
                best[i] = scores[first], docs[first]
            waiting = still
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(queries)), [len(s) for s, _ in best]), pa.int32()),
             pa.array(np.concatenate([d for _, d in best]), pa.int64()),
             pa.array(np.concatenate([s for s, _ in best]), pa.int64())],
            names=["query", "doc", "score"])

    return vectors.sortWithinPartitions(F.col("norm").desc()).mapInArrow(
        search, "query int, doc long, score long")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text",
                  key: str = "doc_id", query_text: str = "text", query_key: str = "item_id") -> DataFrame:
    """``(query_key, rank, key, score)``: the ``k`` documents that score highest for each query.

    Only scores above 0 count, and equal ones go by ascending ``key``, an
    integer.  Null texts have no terms.  Documents without a key count in the
    statistics but are not listed; repeated rows are documents of their own,
    and so are repeated queries.  A query that nothing matches has no row.
    """
    spark = docs.sparkSession
    kind = queries.schema[query_key].dataType.simpleString()
    found = []
    for block in query_blocks(queries, query_text, query_key):
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*[terms for _, terms in block])))}
        vectors = cut_lineage(term_vectors(docs, text, key, vocabulary), "term-vectors")
        total = vectors.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
        if not total[0]:
            continue
        # At most one row for each term of the block.
        holding = F.count(F.lit(1))
        weights = np.zeros(len(vocabulary), np.int64)
        for term, weight in (vectors.select(F.explode("terms").alias("term")).groupBy("term")
                             .agg(F.floor(1000 * F.log((2 * total[0] + 2) / (2 * holding + 1))))
                             .collect()):
            weights[term] = weight
        factor = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n_terms * {total[0]}L) div {total[1]}L")
        squares = F.aggregate("counts", F.lit(0.0), lambda s, n: s + F.pow(
            1e9 * n / (1000 * n + SATURATION * F.col("length_factor")), F.lit(2.0)))
        ready = (vectors.where(F.col("doc").isNotNull() & (F.size("terms") > 0))
                 .withColumn("length_factor", factor).withColumn("norm", F.sqrt(squares))
                 .select("doc", "terms", "counts", "length_factor", "norm"))
        numbered = [(name, [vocabulary[t] for t in sorted(terms)]) for name, terms in block]
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)],
                                      f"query int, name {kind}")
        ranked = (_search(ready, numbered, weights, k)
                  .withColumn("rank", F.row_number().over(
                      Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc").asc())))
                  .where(F.col("rank") <= k))
        found.append(ranked.join(F.broadcast(names), "query").select(
            F.col("name").alias(query_key), "rank", F.col("doc").alias(key), "score"))
    if not found:
        return spark.createDataFrame([], f"`{query_key}` {kind}, rank int, `{key}` long, score long")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


# The same ranking in DuckDB, over ``documents`` and ``benchmark``.
TOP_DOCUMENTS_SQL = r"""
WITH doc_terms AS (
  SELECT doc_id, row_number() OVER () AS r, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), lengths AS (
  SELECT r, count(*)::BIGINT AS n FROM doc_terms GROUP BY r
), totals AS (
  SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS terms FROM lengths
), postings AS (
  SELECT r, any_value(doc_id) AS doc_id, term, count(*)::BIGINT AS tf FROM doc_terms GROUP BY r, term
), weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM postings, totals GROUP BY term
), item_terms AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scores AS (
  SELECT item_id, r, any_value(doc_id) AS doc_id, sum(w * ((1000000000 * tf)
    // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
  FROM item_terms JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (r), totals
  GROUP BY item_id, r
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""

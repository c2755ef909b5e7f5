"""Exact top-k search by inner product as a Voronoi join.

Pivots divide the vectors into cells, each vector going to its nearest pivot.
For a vector ``x`` of a cell at distance ``t`` from the pivot ``p``, a query
``q`` scores within ``|q| t`` of ``q . p``.  So a small summary of the cells
(the radius and the distances of the few members nearest the pivot) tells

* a score that a query's k best are sure to reach, and
* which cells cannot reach it.

A query is sent only to the cells that can.  Cells are cut into chunks of
bounded size and queries into parts, so that a cell with a third of all
vectors, or with copies of one vector, is solved by many tasks.  Every chunk
gives its best k per query, and the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coedit.llm.common import hash_sample, in_slices
from coedit.sources.tables import cut_lineage

CHUNK_ROWS = 4096
QUERY_PART_ROWS = 16_384
MAX_PIVOTS = 1024


def scaled_vectors(vectors: DataFrame, key: str, vector: str, scale: float = 256.0) -> DataFrame:
    """``(id, v)``: components ``floor(scale * x)`` of all vectors that are whole and finite."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(v.isNotNull() & ~bad).select(
        F.col(key).alias("id"),
        F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``(id, wanted, v, cell, distance)``, ``v`` as bytes of doubles."""
    squares = (pivots ** 2).sum(axis=1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.zeros((len(batch), pivots.shape[1]))
            for i, v in enumerate(batch["v"]):
                x[i, :len(v)] = v
            cell = np.argmin(squares - 2 * x @ pivots.T, axis=1)
            yield pd.DataFrame({"id": batch["id"], "wanted": batch["wanted"],
                                "v": [row.tobytes() for row in x], "cell": cell,
                                "distance": np.linalg.norm(x - pivots[cell], axis=1)})

    return vectors.mapInPandas(assign, "id long, wanted boolean, v binary, cell int, "
                                       "distance double")


def _route(queries: DataFrame, pivots: np.ndarray, nearest: dict[int, list[float]],
           radius: dict[int, float], k: int) -> DataFrame:
    """``(id, v, cells)``: the cells that may hold one of a query's k best."""
    cells = np.array(sorted(radius))
    radii = np.array([radius[c] for c in cells])
    at = np.array([i for i, c in enumerate(cells) for _ in nearest[c]], int)
    reach = np.array([t for c in cells for t in nearest[c]])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, end in in_slices(len(batch), 1024):
                part = batch.iloc[start:end]
                q = _matrix(part["v"])
                length = np.linalg.norm(q, axis=1)[:, None]
                centre = q @ pivots[cells].T
                sure = centre[:, at] - length * reach
                # The query itself may be among these, so the (k+1)-th best counts.
                bar = (np.partition(sure, -k - 1, axis=1)[:, -k - 1] if sure.shape[1] > k
                       else np.full(len(q), -np.inf))
                best = centre + length * radii
                slack = 1e-9 * (1 + np.abs(best))
                reached = best + slack >= bar[:, None]
                yield pd.DataFrame({"id": part["id"], "v": part["v"],
                                    "cells": [cells[row].tolist() for row in reached]})

    return queries.mapInPandas(route, "id long, v binary, cells array<int>")


def _replicated(placed: DataFrame, routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries and data as ``(id, v, cell, chunk, part)``, each row where the other side needs it.

    A cell's data is cut into chunks and the queries that reach it into parts.
    Queries go to every chunk of the cell and data to every part, so a cell
    that few queries reach sends its data once, and one that none reaches not
    at all.
    """
    reaching = routed.withColumn("cell", F.explode("cells")).drop("cells")
    # One row per cell, so at most one per pivot.
    sizes = cut_lineage(
        placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("chunks"))
        .join(reaching.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_PART_ROWS).alias("parts")),
              "cell"), "cell-sizes")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    columns = ["id", "v", "cell", "chunk", "part"]
    return (reaching.join(F.broadcast(sizes), "cell").withColumn("part", own("parts"))
            .withColumn("chunk", every("chunks")).select(columns),
            placed.join(F.broadcast(sizes), "cell").withColumn("chunk", own("chunks"))
            .withColumn("part", every("parts")).select(columns))


def _solve(k: int):
    def solve(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(data):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        data = data.sort_values("id")
        x, ids = _matrix(data["v"]), data["id"].to_numpy()
        # Doubles hold whole numbers to 2^53; larger products are summed as integers.
        if np.abs(x).max() * np.abs(_matrix(queries["v"])).max() * x.shape[1] >= 2 ** 53:
            x = x.astype(np.int64)
        out = []
        for start, end in in_slices(len(queries), 1024):
            q = _matrix(queries["v"][start:end]).astype(x.dtype)
            names = queries["id"].to_numpy()[start:end]
            score = (q @ x.T).astype(np.int64)
            keep = min(k + 1, len(ids))
            # The sort is stable and ids ascend, so ties go to the smaller id.
            bar = np.partition(score, -keep, axis=1)[:, -keep][:, None]
            row, column = np.nonzero(score >= bar)
            other = ids[column] != names[row]
            row, column = row[other], column[other]
            order = np.lexsort((column, -score[row, column], row))
            row, column = row[order], column[order]
            first = np.searchsorted(row, row)
            best = np.arange(len(row)) - first < k
            out.append(pd.DataFrame({"query_id": names[row[best]], "vec_id": ids[column[best]],
                                     "score": score[row[best], column[best]]}))
        return pd.concat(out)

    return solve


def top_matches(vectors: DataFrame, wanted: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest inner products of each query.

    ``vectors`` is ``(id, v)`` with whole numbers as doubles.  An id names one
    vector, and rows that repeat it count once; shorter vectors count as filled
    up with zeros.  Rows for which ``wanted`` holds are the queries, and every
    other row is a candidate.  Ties go to the smaller id.  A query with fewer
    candidates gets them all; without any vector the result is empty.
    """
    vectors = cut_lineage(vectors.select("id", "v", wanted.alias("wanted")).distinct(), "vectors")
    size = vectors.agg(F.max(F.size("v")).alias("n"), F.count(F.lit(1)).alias("rows")).first()
    width = max(size["n"] or 0, 1)
    sample = hash_sample(vectors, min(max(int(size["rows"] ** 0.5 / 4), 16), MAX_PIVOTS), "id")
    pivots = np.zeros((1, width))
    if found := {tuple(r["v"]) for r in sample.select("v").collect()}:
        pivots = np.array([list(v) + [0.0] * (width - len(v)) for v in sorted(found)])
    placed = cut_lineage(_assign_cells(vectors, pivots), "cells")

    # The summary: at most k + 2 rows for each of at most MAX_PIVOTS cells.
    place = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "id"))
    nearest: dict[int, list[float]] = {}
    for r in placed.withColumn("n", place).where(F.col("n") <= k + 1).collect():
        nearest.setdefault(r["cell"], []).append(r["distance"])
    radius = {r["cell"]: r["radius"] for r in
              placed.groupBy("cell").agg(F.max("distance").alias("radius")).collect()}
    routed = cut_lineage(_route(placed.where("wanted").select("id", "v"), pivots, nearest, radius, k),
                         "routes")
    routed, data = _replicated(placed, routed)
    keys = ["cell", "chunk", "part"]
    partial = routed.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(
        _solve(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id")
                               .orderBy(F.col("score").desc(), "vec_id"))
    return (partial.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

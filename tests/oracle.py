"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["rev_records", "article_records", "article_changes", "title_queries",
          "lineitem", "orders", "part", "events"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", _norm(v) if v is not None else 0)
                 for v in row)


def rows_match(spark_rows: list[tuple], duck_rows: list[tuple], rel_tol: float = 1e-9) -> str | None:
    """None when the two bags of rows agree (floats to a relative tolerance), else a message."""
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)}, duckdb {len(duck_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    if va is not vb:
                        return f"null mismatch {ra} vs {rb}"
                elif not math.isclose(float(va), float(vb), rel_tol=rel_tol, abs_tol=1e-12):
                    return f"value mismatch {ra} vs {rb}"
            elif va != vb:
                return f"value mismatch {ra} vs {rb}"
    return None

"""The refresh over the small corpus, with an invented change feed."""

from __future__ import annotations

import os

from coedit.plans.refresh import refresh_related_pages
from coedit.sources.records import ARTICLE_CHANGE_SCHEMA

from corpus import ANN, BOB, write_corpus


def change(number, page, action, title, text, who):
    from datetime import datetime

    values = {"change_id": number, "rpageid": page, "rpagens": "0", "action": action,
              "title": title, "text": text, "rtime": f"2026-12-{number:02d}T00:00:00Z",
              "runm": who[0], "ruid": who[1], "ruip": who[2], "logged_at": datetime(2026, 12, number)}
    return tuple(values[f.name] for f in ARTICLE_CHANGE_SCHEMA)


def refreshed(spark, folder, changes):
    data = write_corpus(spark, os.path.join(folder, "data"))
    spark.createDataFrame(changes, ARTICLE_CHANGE_SCHEMA).write.parquet(
        os.path.join(data, "article_changes.parquet"))
    out = os.path.join(folder, "out")
    rows = sorted(tuple(r) for r in refresh_related_pages(spark, data, out).collect())
    assert rows == sorted(tuple(r) for r in refresh_related_pages(spark, data, out).collect())
    return rows


def test_without_changes_every_rank_stays(spark, scratch):
    rows = refreshed(spark, scratch, [])
    assert {(r[1], r[3]) for r in rows} == {(a, b) for a in ("10", "20", "30")
                                            for b in ("10", "20", "30") if a != b}
    assert all(r[2] == r[6] for r in rows)


def test_changes_reach_both_sides_of_the_ranking(spark, scratch):
    gone = change(1, "20", "delete", "Alpha Lake", None, ANN)
    made = change(2, "80", "create", "New Cape", "{{coord|47|13}}", BOB)
    placed = change(3, "60", "edit", "No Place", "{{coord|46|12}}", BOB)
    rows = refreshed(spark, scratch, [gone, made, made, placed])
    near = {(r[1], r[3]): r[6] for r in rows if r[0] == "near"}
    # All four pages now share bob; page 60 brings the edit that ann made before it had a place.
    pages = ("10", "30", "60", "80")
    assert set(near) == {(a, b) for a in pages for b in pages if a != b}
    assert {pair for pair, before in near.items() if before} == {("10", "30"), ("30", "10")}

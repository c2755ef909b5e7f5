"""Physical plans: limits inside the ranking, no Python in the hot path, pruned scans."""

from __future__ import annotations

from coedit.plans.frames import HistoryFrames
from coedit.plans import search


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_limits_each_page_before_the_shuffle(spark, tiny_dir):
    text = HistoryFrames(spark, tiny_dir).near._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_no_python_in_the_similarity(spark, tiny_dir):
    h = HistoryFrames(spark, tiny_dir)
    for df in (h.near, h.far, h.packed_near, search.autocomplete(spark, tiny_dir)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    h = HistoryFrames(spark, tiny_dir)
    text = h.raw_revisions.select("rrevid", "rpageid").where("rpagens = '0'") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "rcomment" not in text
    assert "PushedFilters" in text

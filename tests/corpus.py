"""A small invented wiki, written as the record tables, with known answers.

All names, ids, addresses and texts are made up for the tests.  Editors:
ann (name and id), bob (name and id), an anonymous address, and a hidden
contributor with all three fields null.
"""

from __future__ import annotations

import os

from coedit.sources.records import ARTICLE_RECORD_SCHEMA, REV_RECORD_SCHEMA

ANN = ("ann", "7", None)
BOB = ("bob", "8", None)
ANON = (None, None, "192.0.2.1")
HIDDEN = (None, None, None)

# raw id, namespace, title, text, edits
PAGES = [
    ("10", "0", "Alpha Town", "{{coord|48|14}}", [ANN, ANN, ANN, ANON, BOB]),
    ("20", "0", "Alpha Lake", "x {{Coord|48.5|14.5|display=title}}", [ANN, ANN, ANON]),
    ("30", "0", "São Bento", "{{coord|23|30|S|46|36|W}}", [ANN, BOB]),
    ("40", "0", "North Pole", "{{coord|90|0}}", [HIDDEN]),
    ("50", "1", "Talk:Alpha Town", "{{coord|48|14}}", [BOB]),
    ("60", "0", "No Place", "no markup here", [ANN]),
    ("70", "0", "Ghost Isle", "{{coord|10|10}}", []),
]


def write_corpus(spark, folder: str, duplicate_first: bool = True) -> str:
    """Writes ``rev_records`` and ``article_records`` under ``folder``."""
    revs = []
    rev_id = 1000
    for raw, ns, _, _, edits in PAGES:
        for i, (name, uid, ip) in enumerate(edits):
            rev_id += 1
            revs.append((rev_id, None, raw, ns, f"2020-01-{i + 1:02d}T00:00:00Z", name, uid, ip,
                         False, None, 1))
    if duplicate_first:
        revs.append(revs[0])
    arts = [(raw, ns, "2026-12-01T00:00:00Z", "ann", "7", None, title, text,
             "wiki-pages-articles1.xml-p1p100.bz2")
            for raw, ns, title, text, _ in PAGES]
    # The combined dump repeats a page with other text; it must be ignored.
    arts.append(("10", "0", "2026-12-01T00:00:00Z", "ann", "7", None, "Alpha Town",
                 "{{coord|1|1}}", "wiki-pages-articles-multistream.xml.bz2"))
    spark.createDataFrame(revs, REV_RECORD_SCHEMA).write.parquet(
        os.path.join(folder, "rev_records.parquet"))
    spark.createDataFrame(arts, ARTICLE_RECORD_SCHEMA).write.parquet(
        os.path.join(folder, "article_records.parquet"))
    return folder

"""Title search: the prefix table, blocks of postings, and answers against brute force."""

from __future__ import annotations

import random

import pytest

from coedit.operators import search


def titles(n):
    rng = random.Random(n)
    # Made-up titles, in which some words are very common.
    words = ["lake", "la", "town", "tower", "saint", "san", "Île", "x"] + [f"w{i}" for i in range(40)]
    return [(i, " ".join(rng.choices(words, weights=[12] * 8 + [1] * 40, k=rng.randint(1, 5)))) for i in range(1, n)]


def answers(pages, typed, limit=10):
    *whole, last = (typed.lower() if typed.isascii() else typed).split()
    return [i for i, title in pages if set(whole) <= set(title.split())
            and any(t.startswith(last) for t in title.split())][:limit]


@pytest.mark.parametrize("first_block", [8, 1000])
def test_answers_equal_brute_force(spark, first_block):
    pages = titles(300)
    index = search.build_title_index(spark.createDataFrame(pages, "id int, title string")).withColumn(
        "block", search.id_block(first_block))
    typed = ["l", "la", "LAKE", "town la", "la la", "saint san t", "w3", "w17 w", "x w1", "none", "lake none", "la w39 x"]
    queries = spark.createDataFrame([(i, "s", t) for i, t in enumerate(typed)],
                                    "query_id long, session string, typed string")
    got = {}
    for r in search.autocomplete(queries, index, prefixes=search.prefix_table(index)).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["id"])
    assert got == {i: a for i, t in enumerate(typed) if (a := answers(pages, t))}


def test_a_prefix_has_at_most_ten_rows(spark):
    pages = titles(500)
    table = search.prefix_table(search.build_title_index(spark.createDataFrame(pages, "id int, title string")))
    found = {}
    for r in table.orderBy("rank").collect():
        found.setdefault(r["prefix"], []).append(r["id"])
    assert max(map(len, found.values())) == 10
    assert found == {p: answers(pages, p) for p in
                     {t[:n] for _, title in pages for t in title.split() for n in range(1, len(t) + 1)}}


def test_full_searches_read_no_further_blocks(spark, monkeypatch):
    pages = titles(300)
    index = search.build_title_index(spark.createDataFrame(pages, "id int, title string")).withColumn(
        "block", search.id_block(64))
    read = []

    def counted(longer, postings, prefixes):
        read.append(sorted(r["qkey"] for r in longer.collect()))
        return real(longer, postings, prefixes)

    real = search._long_search_pages
    monkeypatch.setattr(search, "_long_search_pages", counted)
    queries = spark.createDataFrame([(1, "s", "la l"), (2, "s", "w5 w")], "query_id long, session string, typed string")
    search.autocomplete(queries, index).count()
    assert read[0] == ["la l", "w5 w"]
    assert all(keys == ["w5 w"] for keys in read[1:])


def test_searches_start_from_their_rarest_word(spark):
    # Made-up titles and a long text pasted into the search field.
    pages = [(i, f"lake town w{i}") for i in range(1, 40)] + [(40, "lake gate")]
    postings = search.build_title_index(spark.createDataFrame(pages, "id int, title string")).select("token", "id")
    typed = ["lake town w7 l", "town lake gate t", "lake lake l", "lake town " * 30 + "unknown l"]
    queries = spark.createDataFrame([(i, "s", t) for i, t in enumerate(typed)],
                                    "query_id long, session string, typed string")
    searches = search._distinct_searches(search._logged(queries))
    got = {r["qkey"]: r["term"] for r in search._rarest_words(searches, postings).collect()}
    assert got == {typed[0]: "w7", typed[1]: "gate", typed[2]: "lake"}
    found = {r["search"]: r["pages"] for r in search.search_report(queries, postings).collect()}
    assert found == {typed[0]: 1, typed[1]: 0, typed[2]: 40, typed[3]: 0}


def test_common_words_are_answered_from_the_rarest(spark):
    pages = titles(300)
    index = search.build_title_index(spark.createDataFrame(pages, "id int, title string"))
    # Made-up searches, each of common words around another rare one, and one with an unknown word.
    typed = [f"lake w{i} town l" for i in range(40)] + ["town lake san t", "lake town san unknown l"]
    queries = spark.createDataFrame([(i, "s", t) for i, t in enumerate(typed)],
                                    "query_id long, session string, typed string")
    searches = search._distinct_searches(search._logged(queries))
    terms = {r["qkey"]: r["term"] for r in search._rarest_words(searches, index.select("token", "id").distinct()).collect()}
    assert typed[-1] not in terms and not {"lake", "town"} & {terms.get(t) for t in typed[:40]}
    got = {}
    for r in search.autocomplete(queries, index).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["id"])
    assert got == {i: a for i, t in enumerate(typed) if (a := answers(pages, t))}

"""Mixing, packing, token storage, page text, languages, toxicity and vector search."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from coedit.llm import html_text, language, mixing, nearest, packing, token_store, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def encoded(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 60), f"s{i % 3}" if i % 2 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs).withColumn("n", F.size(F.split(F.trim("text"), " ")))
    size = {}
    for _, text, source in rows:
        size[source] = size.get(source, 0) + len(text.split())
    total = sum(size.values())
    want = {s: total * w / 13 for s, w in {"s0": 5, "s1": 2, "s2": 1, None: 5}.items()}
    got = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    assert all(abs(got[s] - want[s]) < 60 for s in want)


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_documents(no_docs).count() == 0


def test_packing_is_an_exact_cover_without_padding():
    rng = random.Random(5)
    for sizes in ([], [1], [64] * 3, [rng.randint(1, 200) for _ in range(300)]):
        bins = packing.pack_group(sizes, 64)
        seen = [[0] * s for s in sizes]
        for pieces in bins:
            length = sum(p[2] for p in pieces)
            assert length == 64 or length & (length - 1) == 0
            for doc, start, n in pieces:
                for i in range(start, start + n):
                    seen[doc][i] += 1
        assert all(c == 1 for doc in seen for c in doc)


def test_first_fit_takes_the_first_bin_with_room():
    assert packing.first_fit([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]


def test_packed_ids_are_the_texts(odd_docs, no_docs):
    pieces = packing.pack_documents(odd_docs, TOKENIZER, 2, group_tokens=3000).collect()
    ids = sorted(i for doc in encoded([r["text"] for r in odd_docs.collect()]) for i in doc)
    assert sorted(np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()) == ids
    assert packing.pack_documents(no_docs, TOKENIZER, 2).count() == 0


def test_copies_with_places_of_their_own_are_spread(spark):
    rows = [(i, f"text {i} " + "word " * (i % 50), copy) for i in range(200) for copy in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy int")

    def together(place):
        pieces = packing.pack_documents(docs, TOKENIZER, 2, capacity=256, group_tokens=1500, place=place)
        return pieces.groupBy("doc_id", "sequence_id").count().where("count > 1").count()

    # With about 11 groups, two copies meet in one by chance only.
    assert 3 * together(F.col("copy")) < together(None)


def test_token_store_round_trip(spark, odd_docs, no_docs, scratch):
    token_store.write_token_store(odd_docs, scratch + "/store", TOKENIZER, 2, block_tokens=20)
    back = token_store.read_token_store(spark, scratch + "/store").orderBy("start").collect()
    want = {tuple(ids) for ids in encoded([r["text"] for r in odd_docs.collect()])}
    assert {tuple(np.frombuffer(r["ids"], "<u4").tolist()) for r in back} == want
    assert [r["key"] for r in back] == [None, 1, 1, 2, 3, 4, 5, 7, 8]
    assert [r["start"] for r in back] == [sum(x["n_tokens"] for x in back[:i])
                                          for i in range(len(back))]
    assert {r["key"] for r in token_store.read_token_store(spark, scratch + "/store",
                                                           [2, 8]).collect()} == {2, 8}
    token_store.write_token_store(no_docs, scratch + "/none", TOKENIZER, 2)
    assert token_store.read_token_store(spark, scratch + "/none").count() == 0


def test_page_text(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><article><h1>Head &amp;\n one</h1>"
            "<script>var a='</p>'</script><p>First <b>bold</b><br>line<p>Second"
            "<div class='comments'>hi</div></article><footer>f</footer></body></html>")
    assert html_text.main_text(page, set()) == "Head & one\nFirst bold line\nSecond"
    assert html_text.main_text(None, set()) == ""
    # A host without telling markup: its slogan recurs on every page, the stories do not.
    rows = [(i, "http://h.example/", f"<div><div>Our slogan</div><p>Story {i}</p></div>")
            for i in range(12)] + [(12, None, None)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == \
        {**{i: f"Story {i}" for i in range(12)}, 12: ""}


def test_names_of_frames_and_headings_drop_no_article():
    for page in ("<div class='site has-sidebar'><p>Story</p></div>",
                 "<article class='post no-comments ad'><p>Story</p></article>",
                 "<div id=social><div class=share>x</div><main>Story</main></div>",
                 "<h2 id='related'>Story</h2>", "<p data-id='ad'>Story</p>"):
        assert html_text.main_text(page + "<div class='wide sidebar'><p>Links</p></div>", set()) == "Story"


def test_copies_of_an_article_are_no_template(spark):
    # Two stories under many addresses each, one of them without an article element.
    rows = [(i, f"http://h.example/?session={i}", "<article><h2>Ingredients</h2><p>Salt</p></article>"
             if i % 2 else "<div><p>Plain story</p></div>") for i in range(40)]
    # Different articles with the same heading.
    rows += [(i, "http://h.example/", f"<article><h2>Ingredients</h2><p>Item {i}</p></article>")
             for i in range(40, 80)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {
        i: f"Ingredients\nItem {i}" if i >= 40 else "Ingredients\nSalt" if i % 2 else "Plain story"
        for i in range(80)}


def test_each_section_of_a_host_has_its_template(spark):
    rows = [(i, "http://h.example/", f"<div><div>Menu {i % 5}</div><p>Story {i}</p></div>")
            for i in range(100)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {i: f"Story {i}" for i in range(100)}


def test_teasers_do_not_hide_a_story_outside_them():
    story = "A long story in a plain element. " * 3
    cards = "".join(f"<article class='card'>Teaser number {i} of many</article>" for i in range(9))
    text = html_text.main_text(f"<div>{story}</div>{cards}", set())
    assert text.split("\n")[0] == story.strip() and text.count("Teaser") == 9
    assert html_text.main_text(f"<div>Aside</div><main>{story}</main>", set()) == story.strip()


def test_markup_is_read_as_browsers_read_it():
    for page, text in (
            # The whole page in a form, as some web frameworks write it.
            ("<form><ul class=menu><li>m</ul><article><p>Story</p></article></form>", "Story"),
            ("<form><h1>Title</h1><div>Story</div></form>", "Title\nStory"),
            ("<p>Story</p><form><p>Your name</p></form>", "Story"),
            ("<p>Story <span class=ad>Buy <span>now</span> today</span></p>", "Story"),
            ("<article>Story<ul class='comment-list'><li>c</ul><div id=comments-section>c</div></article>",
             "Story"),
            ("<p title=don't>Story</p><p>isn't over</p>", "Story\nisn't over"),
            ("<head><title>t</title><body><p>Story</p>", "Story"),
            ("<svg/><p>Story</p><li class=ad><p>Buy<li>More", "Story\nMore"),
            ("<p>Story</p><a href='never closed", "Story")):
        assert html_text.main_text(page, set()) == text, page


def test_broken_pages_take_linear_time():
    for part in ("<a ", "<!", "<a x='", "<div>x", "<span class=ad><span>y", "</script"):
        start = time.perf_counter()
        html_text.subtree_hashes(part * (1_000_000 // len(part)))
        assert time.perf_counter() - start < 20, part


def test_template_is_what_a_count_of_subtrees_finds(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        lines = [f"line {int(rng.paretovariate(0.7))}" for _ in range(6)] + [f"story {i}"]
        rows.append((i, f"https://{'ab'[i % 3 == 0]}.example/{i}", lines))
    count = Counter((url[8], line) for _, url, lines in rows for line in set(lines))
    pages = Counter(url[8] for _, url, _ in rows)
    want = {i: "\n".join(x for x in lines if count[url[8], x] < max(10, 0.02 * pages[url[8]]))
            for i, url, lines in rows}
    # The second column has the name of one that the operator adds.
    df = spark.createDataFrame([(i, "x", url, "".join(f"<div>{x}</div>" for x in lines))
                                for i, url, lines in rows], "page_id long, template string, url string, html string")
    got = html_text.extract_text(df)
    assert got.columns == [*df.columns, "text"]
    assert {r["page_id"]: r["text"] for r in got.collect()} == want
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_quotes_and_dashes_belong_to_no_script(spark):
    rows = [(i, *(("the cat sat in the house and slept", "en"), ("猫坐在房子里 然后睡着了", "zh"))[i % 2])
            for i in range(40)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["“the” “cat” “sat” “house”", "the cat — the house", "「猫坐在房子里」。", "—"]
    assert [[s[0] for s in spans] for spans in language.label_spans(model, texts)] == \
        [["en"], ["en"], ["zh"], []]


def test_mixed_text_gets_a_span_per_language(spark):
    # Made-up words: one language with many "th", one with many "sch", one in Cyrillic.
    rng = random.Random(2)
    parts = {"aa": ["the", "thin", "tho", "ath"], "bb": ["sch", "esch", "ischu", "scha"],
             "cc": ["да", "нет", "мир"]}

    def text(name, n=40):
        return " ".join(rng.choice(parts[name]) for _ in range(n))

    rows = [(i, text(n), n) for i, n in enumerate(list(parts) * 20)] + [(99, None, "aa")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = [text("aa") + " " + text("bb", 25) + " " + text("cc", 10), "123 ² ...", ""]
    spans = language.label_spans(model, mixed)
    assert spans == [[("aa", 0, 40), ("bb", 40, 25), ("cc", 65, 10)], [], []]
    best = (spark.createDataFrame([(t,) for t in [*mixed, None]], "text string")
            .withColumn("spans", language.language_spans(model, F.col("text")))
            .select(language.main_language(F.col("spans")).alias("m")))
    assert [r["m"]["language"] for r in best.collect()] == ["aa", "und", "und", "und"]


def test_viterbi_matches_all_paths():
    from itertools import product

    rng = np.random.default_rng(6)
    lengths = np.array([5, 0, 3, 6])
    scores = rng.normal(size=(14, 3))
    labels, at = language.viterbi(scores, lengths, 0.8), 0
    for n in lengths:
        def worth(path, at=at):
            return (sum(scores[at + i, s] for i, s in enumerate(path))
                    - 0.8 * sum(a != b for a, b in zip(path, path[1:])))
        assert np.isclose(worth(labels[at:at + n]), max(map(worth, product(range(3), repeat=n))))
        at += n


def test_toxicity_carries_over_to_misspellings(spark):
    rng = random.Random(8)

    def text(bad):
        words = ["".join(rng.choice("aeioulnrst") for _ in range(5)) for _ in range(60)]
        return " ".join([*words, *([rng.choice(["zugbrak", "wikwozzel"])] * 4 if bad else [])])

    # Made-up insults, and misspellings of them that no training text has.
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 1)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    clean = [text(False) for _ in range(50)]
    bad = [t + " zugbrakk" * 4 for t in clean]
    assert (model.scores(bad) >= 0.3).mean() > 0.9 and (model.scores(clean) < 0.3).mean() > 0.9
    empty = spark.createDataFrame([("",), (None,)], "text string")
    assert all(0 <= r[0] <= 1 for r in
               empty.select(toxicity.toxicity_score(model, F.col("text"))).collect())


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    x = rng.integers(-9, 9, (700, 6))
    x[100:350] = x[100]
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                               "id long, v array<double>")
    got = {(r[0], r[1]): (r[2], r[3]) for r in nearest.top_matches(df, F.col("id") % 50 == 0).collect()}
    scores = x @ x.T
    for q in range(0, 700, 50):
        best = sorted((-int(s), i) for i, s in enumerate(scores[q]) if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]
    assert nearest.top_matches(df.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_count_once(spark):
    rows = [(i % 9, [float(i % 9), 1.0]) for i in range(60)]
    got = nearest.top_matches(spark.createDataFrame(rows, "id long, v array<double>"), F.col("id") == 0)
    assert sorted((r[1], r[2]) for r in got.collect()) == [(i + 1, i + 1) for i in range(5)]


def test_vectors_go_only_where_queries_go(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CHUNK_ROWS", 10)
    monkeypatch.setattr(nearest, "QUERY_PART_ROWS", 4)
    # 30 vectors in each of three cells; 12 queries reach the first, 3 the second, none the third.
    placed = spark.createDataFrame([(i, b"", i % 3) for i in range(90)], "id long, v binary, cell int")
    routed = spark.createDataFrame([(i, b"", [0, 1] if i < 3 else [0]) for i in range(12)],
                                   "id long, v binary, cells array<int>")
    queries, data = nearest._replicated(placed, routed)
    assert dict(map(tuple, queries.groupBy("cell").count().collect())) == {0: 12 * 3, 1: 3 * 3}
    assert dict(map(tuple, data.groupBy("cell").count().collect())) == {0: 30 * 3, 1: 30}


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.5, 0.25]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (6, [-0.001, 1.0])]
    got = nearest.scaled_vectors(spark.createDataFrame(rows, "vec_id long, e array<float>"),
                                 "vec_id", "e").collect()
    assert [tuple(r) for r in got] == [(1, [128.0, 64.0]), (6, [-1.0, 256.0])]

"""Title index and autocomplete.

The index is a postings table ``(token, id, pos)``.  A search matches a page
when every typed token but the last equals one of the title's tokens and the
last is a prefix of one; results are the lowest ids (the most edited pages).

Searches are answered once per distinct token sequence and joined back to
the log lines, so a popular search costs the same as a rare one.

One-word searches are looked up in a table of the ``limit`` lowest ids of every
prefix, made when the index is.  Longer ones intersect postings, which are
stored in blocks of ascending ids, each as large as all before it.  A search
that has found ``limit`` pages in the first blocks never reads the others, so
the common words that have long postings cost little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coedit.functions.tokens import title_tokens
from coedit.sources.tables import cut_lineage

DEFAULT_LIMIT = 10
# Ids up to this one are in the first block of postings.
FIRST_BLOCK = 1 << 20


def build_title_index(pages: DataFrame) -> DataFrame:
    """One row per title token occurrence: token, page id, 0-based position."""
    return (pages.select("id", F.posexplode(title_tokens("title")).alias("pos", "token"))
            .select("token", "id", F.col("pos").cast("int").alias("pos")))


def id_block(first_block: int = FIRST_BLOCK) -> Column:
    """The block of a posting: 0 up to ``first_block``, and one more for every doubling of the id."""
    return F.greatest(F.lit(0), F.ceil(F.log2(F.col("id") / F.lit(first_block)))).cast("int")


def prefix_table(index: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``(prefix, rank, id)``: the ``limit`` lowest ids with a token that starts with each prefix."""
    # The lowest ids of a prefix are among the lowest of its tokens, so most postings go first.
    by_token = Window.partitionBy("token").orderBy("id")
    tokens = (index.select("token", "id").distinct().withColumn("_r", F.row_number().over(by_token))
              .where(F.col("_r") <= limit))
    prefixes = tokens.select("id", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("token")), lambda n: F.substring("token", 1, n))).alias("prefix"))
    by_prefix = Window.partitionBy("prefix").orderBy("id")
    return (prefixes.distinct().withColumn("rank", F.row_number().over(by_prefix))
            .where(F.col("rank") <= limit).select("prefix", "rank", "id"))


def _logged(queries: DataFrame) -> DataFrame:
    """Log lines without their copies: the tokens ``qt`` and the search ``qkey`` they make."""
    return (queries.dropDuplicates(["query_id"])
            .select("query_id", "session", title_tokens("typed").alias("qt"))
            .withColumn("qkey", F.array_join("qt", " ")))


def _distinct_searches(logged: DataFrame) -> DataFrame:
    return (logged.where(F.size("qt") > 0).select("qkey", "qt").dropDuplicates(["qkey"])
            .withColumn("m", F.size("qt")).withColumn("last", F.element_at("qt", -1)))


def _prefix_pages(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """``(prefix, id)``: the pages with a token that starts as some search ends."""
    # One number for each length of a typed word.
    lengths = sorted(r[0] for r in searches.select(F.length("last")).distinct().collect())
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                       lambda n: n <= F.length("token"))
    tokens = (postings.select("token").distinct()
              .select("token", F.explode(F.transform(
                  fitting, lambda n: F.substring(F.col("token"), 1, n))).alias("prefix"))
              .join(searches.select(F.col("last").alias("prefix")).distinct(), "prefix", "left_semi"))
    return tokens.join(postings, "token").select("prefix", "id").distinct()


def _rarest_words(longer: DataFrame, postings: DataFrame) -> DataFrame:
    """``(qkey, prefix, words, term)``: the whole words of each search, and the one in the fewest titles.

    Searches with a word that no title has are left out.
    """
    whole = longer.select("qkey", F.col("last").alias("prefix"),
                          F.array_distinct(F.slice("qt", 1, F.col("m") - 1)).alias("words"))
    titles = postings.groupBy(F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("_n"))
    rarest = (whole.select("qkey", F.explode("words").alias("term")).join(titles, "term", "left")
              .groupBy("qkey").agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "term")).alias("_rarest"))
              .where(F.col("_rarest.n") > 0))
    return whole.join(rarest, "qkey").select("qkey", "prefix", "words", F.col("_rarest.term").alias("term"))


def _long_search_pages(searches: DataFrame, postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``(qkey, id)``: all pages that match the searches of two words and more.

    The rarest whole word and the prefix are sought together, title by title, so
    a common word costs what its titles hold and not that for every search with it.
    """
    longer = _rarest_words(searches.where(F.col("m") >= 2), postings)
    terms = postings.join(longer.select(F.col("term").alias("token")).distinct(), "token", "left_semi")
    both = (terms.select("id", F.col("token").alias("term")).join(prefixes, "id")
            .join(longer, ["term", "prefix"]).select("qkey", "id", "words"))
    several = F.size("words") > 1
    titles = postings.groupBy("id").agg(F.collect_set("token").alias("_title"))
    checked = (both.where(several).join(titles, "id")
               .where(F.size(F.array_except("words", "_title")) == 0))
    return both.where(~several).select("qkey", "id").unionByName(checked.select("qkey", "id"))


def _first_pages(longer: DataFrame, index: DataFrame, limit: int) -> DataFrame:
    """``(qkey, id)``: the first pages of searches of two words and more, block after block."""
    # One number for each block; their number grows with the logarithm of the ids.
    blocks = sorted(r[0] for r in index.select("block").distinct().collect())
    found = None
    for block in blocks:
        postings = index.where(F.col("block") == block).select("token", "id").distinct()
        pages = _long_search_pages(longer, postings, _prefix_pages(longer, postings))
        if len(blocks) == 1:
            return pages
        lowest = Window.partitionBy("qkey").orderBy("id")
        pages = cut_lineage(pages.withColumn("_r", F.row_number().over(lowest))
                            .where(F.col("_r") <= limit).select("qkey", "id"), "search-pages")
        found = pages if found is None else found.unionByName(pages)
        full = found.groupBy("qkey").count().where(F.col("count") >= limit)
        longer = cut_lineage(longer.join(full, "qkey", "left_anti"), "open-searches")
        if longer.isEmpty():
            break
    return found


def autocomplete(queries: DataFrame, index: DataFrame, limit: int = DEFAULT_LIMIT,
                 prefixes: DataFrame | None = None) -> DataFrame:
    """``(query_id, rank, id)``: up to ``limit`` matching pages per logged search.

    ``prefixes`` is the index's :func:`prefix_table` of at least ``limit`` ids, if
    there is one.  An ``index`` with a column ``block`` (see :func:`id_block`) is read
    block by block.
    """
    logged = _logged(queries)
    searches = _distinct_searches(logged)
    prefixes = prefix_table(index, limit) if prefixes is None else prefixes.where(F.col("rank") <= limit)
    short = searches.where(F.col("m") == 1).select("qkey", F.col("last").alias("prefix"))
    found = prefixes.join(short, "prefix").select("qkey", "rank", "id")
    longer = searches.where(F.col("m") >= 2)
    pages = _first_pages(longer, index if "block" in index.columns else index.withColumn("block", F.lit(0)), limit)
    if pages is not None:
        by_search = Window.partitionBy("qkey").orderBy("id")
        found = found.unionByName(pages.withColumn("rank", F.row_number().over(by_search))
                                  .where(F.col("rank") <= limit).select("qkey", "rank", "id"))
    return (logged.select("query_id", "qkey").join(found, "qkey")
            .select("query_id", "rank", "id"))


def search_report(queries: DataFrame, index: DataFrame) -> DataFrame:
    """``(search, queries, sessions, pages)``: each distinct search, its use and all its matches.

    A search is the typed tokens joined by spaces, so letter case and
    separators make no difference; text without tokens is the empty search.
    """
    logged = _logged(queries)
    searches = _distinct_searches(logged)
    postings = index.select("token", "id").distinct()
    prefixes = _prefix_pages(searches, postings)
    short = (prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("pages"))
             .join(searches.where(F.col("m") == 1).select("qkey", F.col("last").alias("prefix")),
                   "prefix").select("qkey", "pages"))
    longer = (_long_search_pages(searches, postings, prefixes)
              .groupBy("qkey").agg(F.count(F.lit(1)).alias("pages")))
    used = logged.groupBy("qkey").agg(F.count(F.lit(1)).alias("queries"),
                                      F.count_distinct("session").alias("sessions"))
    return used.join(short.unionByName(longer), "qkey", "left").select(
        F.col("qkey").alias("search"), "queries", "sessions",
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"))

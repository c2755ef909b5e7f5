"""DuckDB SQL that states the result of the named queries SQL can express.

The input tables are views under their own names (``rev_records``,
``article_records``, ``title_queries``, ``lineitem``, ``orders``,
``events``).  Each query is a top-level constant built from the shared
stages below, written from the definitions of the jobs, not from their
Spark code: plain ``row_number`` over the whole key set for dense ids, a
self-join on the contributor for the dot products.  They serve as an
independent statement of the expected rows in tests.
"""

from __future__ import annotations

NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
COORD = r"(?s)\{\{(?i:coord)\|(.*?)\}\}"


def _num(i: int) -> str:
    return f"(CASE WHEN regexp_full_match(f[{i}], '{NUMBER}') THEN CAST(f[{i}] AS DOUBLE) END)"


def _sign(i: int, pos: str, neg: str) -> str:
    return f"(CASE f[{i}] WHEN '{pos}' THEN 1e0 WHEN '{neg}' THEN -1e0 END)"


def _deg(*idx: int) -> str:
    parts = [_num(idx[0])] + [f"{_num(i)} / {s}" for i, s in zip(idx[1:], ("60e0", "3600e0"))]
    return "(" + " + ".join(parts) + ")"


_LAT = (f"CASE ns_at WHEN 2 THEN {_deg(1)} * {_sign(2, 'N', 'S')} "
        f"WHEN 3 THEN {_deg(1, 2)} * {_sign(3, 'N', 'S')} "
        f"WHEN 4 THEN {_deg(1, 2, 3)} * {_sign(4, 'N', 'S')} ELSE {_num(1)} END")
_LNG = (f"CASE ns_at WHEN 2 THEN {_deg(3)} * {_sign(4, 'E', 'W')} "
        f"WHEN 3 THEN {_deg(4, 5)} * {_sign(6, 'E', 'W')} "
        f"WHEN 4 THEN {_deg(5, 6, 7)} * {_sign(8, 'E', 'W')} ELSE {_num(2)} END")

_EDIT_TIME = ("CASE WHEN regexp_full_match(rtime, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z') "
              "THEN try_strptime(rtime, '%Y-%m-%dT%H:%M:%SZ') "
              "WHEN regexp_full_match(rtime, '\\d{14}') THEN try_strptime(rtime, '%Y%m%d%H%M%S') END")

# Stages of the job, in order; every query below reads a prefix of them.
_STAGES = [
    ("rev", f"""
  SELECT DISTINCT ON (rrevid) rrevid, rpageid, rpagens, {_EDIT_TIME} AS edit_time, runm, ruid, ruip,
         coalesce(runm, '') || '/' || coalesce(ruid, '') || '/' || coalesce(ruip, '') AS contributor,
         shard, rtime
  FROM rev_records"""),
    ("art", """
  SELECT rpageid, rpagens, title, text, rtime, runm, ruid, ruip
  FROM article_records WHERE dump_file LIKE '%xml-%'"""),
    ("tpl", f"""
  SELECT rpageid, title, text,
         CASE WHEN regexp_matches(text, '{COORD}')
              THEN string_split(regexp_extract(text, '{COORD}', 1), '|') END AS f
  FROM art WHERE rpagens = '0'"""),
    ("parsed", f"""
  SELECT rpageid, title, text, f IS NOT NULL AS has_tpl, lat, lng
  FROM (SELECT *, {_LAT} AS lat, {_LNG} AS lng
        FROM (SELECT *, list_position(list_transform(f, lambda x: x = 'N' OR x = 'S'), true) AS ns_at
              FROM tpl))"""),
    ("geo", """
  SELECT rpageid AS id, title, lat, lng FROM parsed
  WHERE has_tpl AND lat IS NOT NULL AND lng IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180"""),
    ("pruned", """
  SELECT rrevid, rpageid, edit_time, contributor FROM rev WHERE rpageid IN (SELECT id FROM geo)"""),
    ("page_dict", """
  SELECT key, n, CAST(row_number() OVER (ORDER BY n DESC, key ASC) AS INTEGER) AS id
  FROM (SELECT rpageid AS key, count(*) AS n FROM pruned GROUP BY rpageid)"""),
    ("user_dict", """
  SELECT key, n, CAST(row_number() OVER (ORDER BY n DESC, key ASC) AS INTEGER) AS id
  FROM (SELECT contributor AS key, count(*) AS n FROM pruned GROUP BY contributor)"""),
    ("encoded", """
  SELECT p.rrevid, pd.id AS page, ud.id AS "user", p.edit_time AS time
  FROM pruned p JOIN page_dict pd ON p.rpageid = pd.key JOIN user_dict ud ON p.contributor = ud.key"""),
    ("enc_art", """
  SELECT g.id AS raw_id, pd.id, g.title, g.lat, g.lng
  FROM geo g LEFT JOIN page_dict pd ON g.id = pd.key"""),
    ("pages", """
  SELECT id, title,
         CAST(CASE WHEN lat > 89.999e0 THEN 89.999e0 WHEN lat < -89.999e0 THEN -89.999e0
                   ELSE lat END AS FLOAT) AS lat,
         CAST(lng AS FLOAT) AS lng
  FROM enc_art WHERE id IS NOT NULL"""),
    ("counts", """
  SELECT page, "user", CAST(count(*) AS INTEGER) AS count FROM encoded GROUP BY page, "user\""""),
    ("factors", """
  SELECT "user", df, 1e0 / df AS idf, exp(-((df - 2048e0) * (df - 2048e0)) / 7000000e0) AS bell,
         (1e0 / df) * exp(-((df - 2048e0) * (df - 2048e0)) / 7000000e0) AS factor
  FROM (SELECT "user", count(*) AS df FROM counts GROUP BY "user")"""),
    ("weights", """
  SELECT c.page, c."user", ln(1e0 + c.count) * f.factor AS weight
  FROM counts c JOIN factors f ON c."user" = f."user\""""),
    ("inv", """
  SELECT page, CASE WHEN s = 0 THEN 0e0 ELSE 1e0 / sqrt(s) END AS inv_norm
  FROM (SELECT page, sum(weight * weight) AS s FROM weights GROUP BY page)"""),
    ("kept", """
  SELECT * FROM weights WHERE CAST(weight AS FLOAT) <> 0"""),
    ("dots", """
  SELECT a.page, b.page AS neighbor, sum(a.weight * b.weight) AS dot
  FROM kept a JOIN kept b ON a."user" = b."user" AND a.page <> b.page
  GROUP BY a.page, b.page"""),
    ("scores", """
  SELECT d.page, d.neighbor, d.dot, d.dot * ib.inv_norm AS score,
         d.dot * ia.inv_norm * ib.inv_norm AS cosine
  FROM dots d JOIN inv ia ON d.page = ia.page JOIN inv ib ON d.neighbor = ib.page"""),
    ("dist", """
  SELECT page, neighbor, 2e0 * 6373e0 * asin(sqrt(CASE WHEN h > 1 THEN 1e0 ELSE h END)) AS km
  FROM (SELECT d.page, d.neighbor,
               pow(sin((radians(CAST(q.lat AS DOUBLE)) - radians(CAST(p.lat AS DOUBLE))) / 2), 2)
               + cos(radians(CAST(p.lat AS DOUBLE))) * cos(radians(CAST(q.lat AS DOUBLE)))
               * pow(sin((radians(CAST(q.lng AS DOUBLE)) - radians(CAST(p.lng AS DOUBLE))) / 2), 2) AS h
        FROM dots d JOIN pages p ON d.page = p.id JOIN pages q ON d.neighbor = q.id)"""),
    ("near", """
  SELECT * FROM (
    SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY round(score, 12) DESC,
                                           neighbor ASC) AS INTEGER) AS rank,
           neighbor, score, cosine FROM scores) WHERE rank <= 20"""),
    ("far", """
  SELECT * FROM (
    SELECT s.page, CAST(row_number() OVER (PARTITION BY s.page ORDER BY round(s.score, 12) DESC,
                                             s.neighbor ASC) AS INTEGER) AS rank,
           s.neighbor, s.score, s.cosine
    FROM scores s JOIN dist d ON s.page = d.page AND s.neighbor = d.neighbor
    WHERE d.km IS NULL OR d.km >= 500) WHERE rank <= 20"""),
    ("ranked", """
  SELECT 'near' AS variant, * FROM near UNION ALL SELECT 'far' AS variant, * FROM far"""),
    ("codes", """
  SELECT variant, page, rank, CAST(CASE WHEN code = 0 THEN 0 ELSE neighbor END AS INTEGER) AS neighbor,
         CAST(code AS SMALLINT) AS code
  FROM (SELECT *, CASE WHEN score = 0 THEN 0 ELSE
          CAST(floor(CASE WHEN -ln(score) / ln(1.1e0) < 1 THEN 1e0
                          WHEN -ln(score) / ln(1.1e0) > 256 THEN 256e0
                          ELSE -ln(score) / ln(1.1e0) END) AS INTEGER) % 256 END AS code
        FROM ranked)"""),
]
_ORDER = [name for name, _ in _STAGES]


def _with(last: str, select: str) -> str:
    upto = _ORDER[: _ORDER.index(last) + 1]
    body = ",\n".join(f"{name} AS ({sql}\n)" for name, sql in _STAGES if name in upto)
    return f"WITH {body}\n{select}"


INGEST_ARTICLE_DUMP_SQL = _with("art", "SELECT * FROM art")
EXTRACT_GEOTAGGED_ARTICLES_SQL = _with("geo", "SELECT * FROM geo")
INVALID_COORDINATE_PAGES_SQL = _with("parsed", """
SELECT rpageid AS id, title,
       CASE WHEN has_tpl AND (lat IS NULL OR lng IS NULL) THEN 'unreadable'
            WHEN has_tpl AND (abs(lat) > 90 OR abs(lng) > 180) THEN 'out_of_range'
            WHEN NOT has_tpl AND regexp_matches(text, '(?i)\\{\\{coord missing') THEN 'missing'
       END AS reason
FROM parsed
WHERE (has_tpl AND (lat IS NULL OR lng IS NULL OR abs(lat) > 90 OR abs(lng) > 180))
   OR (NOT has_tpl AND regexp_matches(text, '(?i)\\{\\{coord missing'))""")
PAGE_FREQUENCY_DICTIONARY_SQL = _with("page_dict", "SELECT * FROM page_dict")
USER_FREQUENCY_DICTIONARY_SQL = _with("user_dict", "SELECT * FROM user_dict")
ENCODE_ARTICLES_SQL = _with("enc_art", "SELECT * FROM enc_art")
TYPED_PAGES_SQL = _with("pages", "SELECT * FROM pages")
PAIR_COUNTS_SQL = _with("counts", "SELECT * FROM counts")
EDITS_PER_PAGE_SQL = _with("counts", "SELECT page, CAST(sum(count) AS BIGINT) AS edits FROM counts GROUP BY page")
USERS_PER_PAGE_SQL = _with("counts", "SELECT page, count(*) AS users FROM counts GROUP BY page")
TOTAL_PAGES_SQL = _with("counts", "SELECT count(DISTINCT page) AS n FROM counts")
EDITS_PER_USER_SQL = _with("counts", 'SELECT "user", CAST(sum(count) AS BIGINT) AS edits FROM counts GROUP BY "user"')
PAGES_PER_USER_SQL = _with("counts", 'SELECT "user", count(*) AS df FROM counts GROUP BY "user"')
USER_WEIGHT_FACTORS_SQL = _with("factors", "SELECT * FROM factors")
TFIDF_WEIGHTS_SQL = _with("weights", "SELECT * FROM weights")
INVERSE_NORMS_SQL = _with("inv", "SELECT * FROM inv")
DROP_ZERO_WEIGHTS_SQL = _with("kept", "SELECT * FROM kept")
MATRIX_SUMMARY_SQL = _with("kept", """
SELECT CAST(max(page) + 1 AS BIGINT) AS page_rows, CAST(max("user") + 1 AS BIGINT) AS user_columns,
       count(*) AS cells, (SELECT count(*) FROM kept) AS kept_cells FROM counts""")
SPARSE_DOT_PRODUCTS_SQL = _with("dots", "SELECT * FROM dots")
SIMILARITY_SCORES_SQL = _with("scores", "SELECT * FROM scores")
PAIR_DISTANCES_SQL = _with("dist", "SELECT * FROM dist")
TOP_SIMILAR_SQL = _with("near", "SELECT * FROM near")
TOP_FAR_SIMILAR_SQL = _with("far", "SELECT * FROM far")
LOG_CODE_NEIGHBORS_SQL = _with("codes", "SELECT * FROM codes")
UNPACK_NEIGHBORS_SQL = _with("codes", "SELECT * FROM codes WHERE code <> 0")
RELATED_PAGES_FULL_RUN_SQL = _with("codes", """
SELECT variant, page, rank, neighbor, code, CAST(neighbor * 256 + code AS INTEGER) AS packed
FROM codes WHERE code <> 0""")
PAGE_ACTIVITY_PROFILE_SQL = _with("counts", """
SELECT p.id, p.title, p.lat, p.lng, e.edits, e.users
FROM pages p LEFT JOIN (SELECT page, CAST(sum(count) AS BIGINT) AS edits, count(*) AS users
                        FROM counts GROUP BY page) e ON p.id = e.page""")
LOOKUP_TITLE_SQL = _with("pages", "SELECT * FROM pages WHERE title = 'Velmora'")
JSON_FIELDS_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM events"""
PART_CO_BUYER_NEIGHBORS_SQL = """
WITH counts AS (
  SELECT l.l_partkey AS page, o.o_custkey AS "user", count(*) AS count
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
  WHERE l.l_partkey IS NOT NULL AND o.o_custkey IS NOT NULL
  GROUP BY 1, 2),
factors AS (
  SELECT "user", (1e0 / df) * exp(-((df - 2048e0) * (df - 2048e0)) / 7000000e0) AS factor
  FROM (SELECT "user", count(*) AS df FROM counts GROUP BY "user")),
weights AS (
  SELECT c.page, c."user", ln(1e0 + c.count) * f.factor AS weight
  FROM counts c JOIN factors f ON c."user" = f."user"),
inv AS (
  SELECT page, CASE WHEN s = 0 THEN 0e0 ELSE 1e0 / sqrt(s) END AS inv_norm
  FROM (SELECT page, sum(weight * weight) AS s FROM weights GROUP BY page)),
kept AS (SELECT * FROM weights WHERE CAST(weight AS FLOAT) <> 0),
dots AS (
  SELECT a.page, b.page AS neighbor, sum(a.weight * b.weight) AS dot
  FROM kept a JOIN kept b ON a."user" = b."user" AND a.page <> b.page GROUP BY 1, 2),
scores AS (
  SELECT d.page, d.neighbor, d.dot * ib.inv_norm AS score, d.dot * ia.inv_norm * ib.inv_norm AS cosine
  FROM dots d JOIN inv ia ON d.page = ia.page JOIN inv ib ON d.neighbor = ib.page)
SELECT * FROM (
  SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY round(score, 12) DESC,
                                         neighbor ASC) AS INTEGER) AS rank,
         neighbor, score, cosine FROM scores) WHERE rank <= 20"""

_TOKEN = r"([A-Za-z0-9]|[^\x00-\x7F])+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _tokens(col: str) -> str:
    return f"regexp_extract_all(translate({col}, '{_UPPER}', '{_LOWER}'), '{_TOKEN}')"


BUILD_TITLE_INDEX_SQL = _with("pages", f"""
SELECT token, id, CAST(pos AS INTEGER) AS pos FROM (
  SELECT id, unnest(t) AS token, unnest(generate_series(0, len(t) - 1)) AS pos
  FROM (SELECT id, {_tokens("title")} AS t FROM pages) WHERE len(t) > 0)""")

AUTOCOMPLETE_SQL = _with("pages", f""",
idx AS (SELECT DISTINCT id, unnest({_tokens("title")}) AS token FROM pages),
q AS (SELECT DISTINCT ON (query_id) query_id, {_tokens("typed")} AS qt FROM title_queries),
terms AS (SELECT query_id, len(qt) AS m, unnest(qt) AS term,
                 unnest(generate_series(1, len(qt))) AS qpos
          FROM q WHERE len(qt) > 0),
hits AS (
  SELECT t.query_id, i.id FROM terms t JOIN idx i
    ON (t.qpos < t.m AND i.token = t.term) OR (t.qpos = t.m AND starts_with(i.token, t.term))
  GROUP BY t.query_id, i.id HAVING count(DISTINCT t.qpos) = max(t.m))
SELECT query_id, CAST(rank AS INTEGER) AS rank, id FROM (
  SELECT query_id, id, row_number() OVER (PARTITION BY query_id ORDER BY id) AS rank FROM hits)
WHERE rank <= 10""".replace("SELECT * FROM pages", "").lstrip())

TITLE_SEARCH_REPORT_SQL = _with("pages", f""",
idx AS (SELECT DISTINCT id, unnest({_tokens("title")}) AS token FROM pages),
q AS (SELECT DISTINCT ON (query_id) query_id, session, {_tokens("typed")} AS qt FROM title_queries),
terms AS (SELECT DISTINCT qt, len(qt) AS m, unnest(qt) AS term,
                 unnest(generate_series(1, len(qt))) AS qpos
          FROM q WHERE len(qt) > 0),
hits AS (
  SELECT t.qt, i.id FROM terms t JOIN idx i
    ON (t.qpos < t.m AND i.token = t.term) OR (t.qpos = t.m AND starts_with(i.token, t.term))
  GROUP BY t.qt, i.id HAVING count(DISTINCT t.qpos) = max(t.m))
SELECT array_to_string(q.qt, ' ') AS search, count(*) AS queries,
       count(DISTINCT session) AS sessions, coalesce(max(h.pages), 0) AS pages
FROM q LEFT JOIN (SELECT qt, count(*) AS pages FROM hits GROUP BY qt) h ON q.qt = h.qt
GROUP BY 1""".lstrip())

PAGE_NEIGHBOR_OVERLAP_SQL = _with("ranked", """
SELECT r.variant, r.page, r.rank, r.neighbor, s.shared, s.shared / p.users AS page_share,
       s.shared / n.users AS neighbor_share
FROM ranked r
JOIN (SELECT a.page, b.page AS neighbor, count(*) AS shared
      FROM counts a JOIN counts b ON a."user" = b."user" GROUP BY 1, 2) s
  ON r.page = s.page AND r.neighbor = s.neighbor
JOIN (SELECT page, count(*) AS users FROM counts GROUP BY page) p ON r.page = p.page
JOIN (SELECT page, count(*) AS users FROM counts GROUP BY page) n ON r.neighbor = n.page""")
CONTRIBUTOR_TOP_PAGES_SQL = _with("counts", """
SELECT c."user", CAST(rank AS INTEGER) AS rank, d.key AS contributor, df, page, count, share
FROM (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY count DESC, page) AS rank,
             count(*) OVER (PARTITION BY "user") AS df,
             ln(1e0 + count) / sum(ln(1e0 + count)) OVER (PARTITION BY "user") AS share
      FROM counts) c JOIN user_dict d ON c."user" = d.id
WHERE rank <= 20""")
FAR_NEIGHBOR_DISTANCE_PROFILE_SQL = _with("far", """,
bands AS (
  SELECT CAST(10 * floor(p.lat / 10) AS INTEGER) AS region_lat,
         CAST(10 * floor(CASE WHEN p.lng = 180 THEN -180 ELSE p.lng END / 10) AS INTEGER) AS region_lng,
         CAST(100 * floor(d.km / 100) AS INTEGER) AS km_from, count(*) AS neighbors
  FROM far f JOIN pages p ON f.page = p.id
  JOIN dist d ON f.page = d.page AND f.neighbor = d.neighbor GROUP BY 1, 2, 3)
SELECT b.*, neighbors / (SELECT sum(neighbors) FROM bands x
                         WHERE x.region_lat = b.region_lat AND x.region_lng = b.region_lng) AS share,
       (SELECT sum(neighbors) FROM bands x WHERE x.region_lat = b.region_lat
          AND x.region_lng = b.region_lng AND x.km_from <= b.km_from)
       / (SELECT sum(neighbors) FROM bands x
          WHERE x.region_lat = b.region_lat AND x.region_lng = b.region_lng) AS share_up_to
FROM bands b""".lstrip())
_BACKTEST_TIME = "TIMESTAMP '2026-01-01 00:00:00'"
# The same stages over the revisions before the cutoff, then each contributor's later pages.
NEIGHBOR_BACKTEST_SQL = _with("near", f""",
old AS (SELECT DISTINCT contributor, rpageid FROM pruned),
new AS (SELECT DISTINCT contributor, rpageid FROM timed WHERE edit_time >= {_BACKTEST_TIME}),
hint AS (
  SELECT o.contributor, q.key AS rpageid, min(n.rank) AS best_rank
  FROM old o JOIN page_dict p ON o.rpageid = p.key JOIN near n ON n.page = p.id
  JOIN page_dict q ON n.neighbor = q.id GROUP BY 1, 2)
SELECT n.contributor, n.rpageid, k.old_pages, h.best_rank
FROM (SELECT * FROM new EXCEPT SELECT * FROM old) n
JOIN (SELECT contributor, count(*) AS old_pages FROM old GROUP BY 1) k ON n.contributor = k.contributor
LEFT JOIN hint h ON n.contributor = h.contributor AND n.rpageid = h.rpageid""".lstrip()).replace(
    "pruned AS (", "timed AS (", 1).replace(
    "page_dict AS (", f"pruned AS (SELECT * FROM timed WHERE edit_time < {_BACKTEST_TIME}),\npage_dict AS (", 1)

_SLOTS = """,
grid AS (
  SELECT v.variant, CAST(g.generate_series AS INTEGER) AS page, CAST(r.generate_series AS INTEGER) AS rank
  FROM (SELECT unnest(['near', 'far']) AS variant) v
  CROSS JOIN generate_series(0, (SELECT coalesce(max(id), 0) FROM pages)) g
  CROSS JOIN generate_series(1, 20) r),
slots AS (
  SELECT g.variant, g.page, g.rank, CAST(coalesce(c.neighbor, 0) AS INTEGER) AS neighbor,
         CAST(coalesce(c.code, 0) AS SMALLINT) AS code
  FROM grid g LEFT JOIN codes c ON g.variant = c.variant AND g.page = c.page AND g.rank = c.rank)
"""


def _pivot(variant: str, parts: list[tuple[str, str, str]]) -> str:
    cols = ", ".join(f"CAST(max(CASE WHEN rank = {r} THEN {expr} END) AS {typ}) AS {prefix}{r}"
                     for prefix, expr, typ in parts for r in range(20, 0, -1))
    return f"SELECT page AS id, {cols} FROM slots WHERE variant = '{variant}' GROUP BY page"


def _with_slots(select: str) -> str:
    return _with("codes", "").rstrip() + _SLOTS + select


PAD_SLOTS_SQL = _with_slots("SELECT * FROM slots")
_PACKED = "CASE WHEN code = 0 THEN 0 ELSE neighbor * 256 + code END"
PACKED_NEAR_NEIGHBORS_SQL = _with_slots(_pivot("near", [("ps", _PACKED, "INTEGER")]))
PACKED_FAR_NEIGHBORS_SQL = _with_slots(_pivot("far", [("ps", _PACKED, "INTEGER")]))
TOPS_WIDE_SQL = _with_slots(_pivot("near", [("sim", "code", "SMALLINT"),
                                            ("page", "neighbor", "INTEGER")]))

def _parse_sql(source: str) -> str:
    """Rows of ``source`` (rpageid, title, text) with the first coord template read."""
    tpl = (f"SELECT rpageid, title, text, CASE WHEN regexp_matches(text, '{COORD}') "
           f"THEN string_split(regexp_extract(text, '{COORD}', 1), '|') END AS f FROM {source}")
    return (f"SELECT rpageid, title, text, f IS NOT NULL AS has_tpl, lat, lng FROM ("
            f"SELECT *, {_LAT} AS lat, {_LNG} AS lng FROM ("
            f"SELECT *, list_position(list_transform(f, lambda x: x = 'N' OR x = 'S'), true) "
            f"AS ns_at FROM ({tpl})))")


_POSITIONED = "has_tpl AND lat IS NOT NULL AND lng IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180"

INGEST_REVISION_HISTORY_SQL = _with("rev", """
SELECT rrevid, rpageid, rpagens, edit_time, runm, ruid, ruip, contributor, shard FROM rev""")
UNREADABLE_EDIT_TIMES_SQL = _with("rev", """
SELECT rrevid, rpageid, shard, rtime FROM rev WHERE edit_time IS NULL""")
PRUNE_REVISIONS_TO_GEO_PAGES_SQL = _with("pruned", "SELECT * FROM pruned")
ENCODE_REVISIONS_SQL = _with("encoded", "SELECT * FROM encoded")
UPSERT_PAGE_CONTRIBUTOR_COUNTS_SQL = _with("pruned", """
SELECT rpageid, contributor, count(DISTINCT rrevid) AS count FROM pruned GROUP BY 1, 2""")
STREAM_DAILY_PAGE_EDITS_SQL = _with("rev", """
SELECT rpageid, CAST(edit_time AS DATE) AS day, count(DISTINCT rrevid) AS edits FROM rev GROUP BY 1, 2""")
# The latest change of every page, and the page table once they are merged into it.
_LATEST_CHANGES = f"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rpageid
                                 ORDER BY {_EDIT_TIME} DESC NULLS LAST, logged_at DESC,
                                          change_id DESC) AS rn
    FROM article_changes) WHERE rn = 1),
changed AS (SELECT rpageid, title, text FROM latest WHERE action <> 'delete' AND rpagens = '0'),
cparsed AS ({_parse_sql("changed")})"""


def _merged_pages(table: str) -> str:
    return f"""
SELECT id, title, lat, lng FROM {table} WHERE id NOT IN (SELECT rpageid FROM latest)
UNION ALL
SELECT rpageid AS id, title, lat, lng FROM cparsed WHERE {_POSITIONED}"""


APPLY_ARTICLE_CHANGES_SQL = _with("geo", "," + _LATEST_CHANGES + _merged_pages("geo"))
_NAMED_RANKS = _with("ranked", """
SELECT variant, p.key AS page, rank, n.key AS neighbor, score, cosine
FROM ranked r JOIN page_dict p ON r.page = p.id JOIN page_dict n ON r.neighbor = n.id""")
# The same stages over the merged page table, with the feed's changes among the edits.
_REFRESHED_RANKS = _NAMED_RANKS.replace("geo AS (", "dump_geo AS (", 1).replace(
    "pruned AS (", f"""{_LATEST_CHANGES.lstrip()},
geo AS ({_merged_pages("dump_geo")}),
history AS (""", 1).replace("page_dict AS (", """pruned AS (
  SELECT rpageid, contributor, rrevid, edit_time FROM history UNION ALL
  SELECT DISTINCT ON (change_id) rpageid,
         coalesce(runm, '') || '/' || coalesce(ruid, '') || '/' || coalesce(ruip, ''), NULL, NULL
  FROM article_changes WHERE action <> 'delete' AND rpageid IN (SELECT id FROM geo)),
page_dict AS (""", 1)
REFRESH_RELATED_PAGES_SQL = f"""
SELECT a.*, b.rank AS previous_rank
FROM ({_REFRESHED_RANKS}) a LEFT JOIN ({_NAMED_RANKS}) b
  ON a.variant = b.variant AND a.page = b.page AND a.neighbor = b.neighbor"""
IDF_CURVE_SQL = _with("counts", """
SELECT CAST(row_number() OVER (ORDER BY value) - 1 AS BIGINT) AS position, value FROM (
  SELECT CAST((SELECT count(DISTINCT page) FROM counts) AS DOUBLE) / count(*) AS value
  FROM counts GROUP BY "user")""")
INVERSE_EDITOR_CURVE_SQL = _with("counts", """
SELECT CAST(row_number() OVER (ORDER BY value) - 1 AS BIGINT) AS position, value FROM (
  SELECT 1e0 / count(*) AS value FROM counts GROUP BY page)""")
LOOKUP_STATS_SQL = _with("counts", """,
probe AS (SELECT * FROM (VALUES ('page', 0), ('page', 1), ('page', 2), ('page', 3),
                                ('page', 2147483647), ('user', 0), ('user', 1), ('user', 2),
                                ('user', 3), ('user', 2147483647)) t(kind, id)),
stat AS (SELECT 'page' AS kind, page AS id, count(*) AS value FROM counts GROUP BY page
         UNION ALL SELECT 'user', "user", count(*) FROM counts GROUP BY "user")
SELECT p.kind, CAST(p.id AS INTEGER) AS id, CAST(coalesce(s.value, 0) AS BIGINT) AS value
FROM probe p LEFT JOIN stat s ON p.kind = s.kind AND p.id = s.id""")
ZERO_WEIGHT_USERS_SQL = _with("weights", """
SELECT w."user", u.key, f.df
FROM (SELECT "user" FROM weights GROUP BY "user" HAVING NOT bool_or(CAST(weight AS FLOAT) <> 0)) w
JOIN user_dict u ON w."user" = u.id JOIN factors f ON w."user" = f."user"
""")
_BINS = """,
pos AS (SELECT score FROM near WHERE score > 0),
q AS (SELECT quantile_cont(score, [i / 256e0 FOR i IN range(256)]) AS edges FROM pos
      WHERE (SELECT count(*) FROM pos) > 0),
e AS (SELECT CAST(generate_subscripts(edges, 1) - 1 AS INTEGER) AS bin, unnest(edges) AS raw FROM q),
bins AS (
  SELECT bin, CASE WHEN bin = 0 THEN 0e0 ELSE raw END AS edge,
         CAST(CASE WHEN bin = 0 OR raw = 0 THEN 255
                   ELSE floor(CASE WHEN -ln(raw) / ln(1.1e0) < 1 THEN 1e0
                                   WHEN -ln(raw) / ln(1.1e0) > 255 THEN 255e0
                                   ELSE -ln(raw) / ln(1.1e0) END) END AS SMALLINT) AS code
  FROM e)
"""
QUANTILE_BINS_SQL = _with("near", _BINS + "SELECT * FROM bins")
QUANTILE_QUANTIZE_SQL = _with("near", _BINS + """
SELECT n.page, n.rank, n.score,
       coalesce((SELECT min(b.edge) FROM bins b WHERE b.edge >= n.score),
                (SELECT b.edge FROM bins b WHERE b.bin = 255)) AS quantized
FROM near n""")
NEIGHBOR_TITLES_REPORT_SQL = _with("dist", """,
near AS (SELECT * FROM (
  SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY round(score, 12) DESC,
                                         neighbor ASC) AS INTEGER) AS rank,
         neighbor, score, cosine FROM scores) WHERE rank <= 20),
far AS (SELECT * FROM (
  SELECT s.page, CAST(row_number() OVER (PARTITION BY s.page ORDER BY round(s.score, 12) DESC,
                                           s.neighbor ASC) AS INTEGER) AS rank,
         s.neighbor, s.score, s.cosine
  FROM scores s JOIN dist d ON s.page = d.page AND s.neighbor = d.neighbor
  WHERE d.km IS NULL OR d.km >= 500) WHERE rank <= 20),
ranked AS (SELECT 'near' AS variant, * FROM near UNION ALL SELECT 'far' AS variant, * FROM far)
SELECT r.page, p.title AS page_title, r.variant, r.rank, r.neighbor, q.title AS neighbor_title,
       r.score, r.cosine, d.km
FROM ranked r JOIN pages p ON r.page = p.id JOIN pages q ON r.neighbor = q.id
JOIN dist d ON r.page = d.page AND r.neighbor = d.neighbor""")
NEIGHBORS_FOR_TITLE_SQL = NEIGHBOR_TITLES_REPORT_SQL.replace(
    """SELECT r.page, p.title AS page_title, r.variant, r.rank, r.neighbor, q.title AS neighbor_title,
       r.score, r.cosine, d.km""",
    """SELECT r.page, r.variant, r.rank, r.neighbor, q.title AS neighbor_title, r.score, d.km""") \
    + "\nWHERE p.title = 'Velmora'"
POSITIONAL_PAGE_EXPORT_SQL = _with("pages", """
SELECT CAST(id - 1 AS BIGINT) AS position, title, lat, lng FROM pages""")

RANK_SLICES_EXPORT_SQL = _with_slots("""
SELECT variant, 'ps' || rank AS slot, CAST(page AS BIGINT) AS position,
       CAST(CASE WHEN code = 0 THEN 0 ELSE neighbor * 256 + code END AS INTEGER) AS ps
FROM slots""")

REFERENCE_SQL: dict[str, str] = {
    "rank_slices_export": RANK_SLICES_EXPORT_SQL,
    "ingest_revision_history": INGEST_REVISION_HISTORY_SQL,
    "unreadable_edit_times": UNREADABLE_EDIT_TIMES_SQL,
    "prune_revisions_to_geo_pages": PRUNE_REVISIONS_TO_GEO_PAGES_SQL,
    "ingest_dumps": PRUNE_REVISIONS_TO_GEO_PAGES_SQL,
    "ndjson_round_trip": PRUNE_REVISIONS_TO_GEO_PAGES_SQL,
    "encode_revisions": ENCODE_REVISIONS_SQL,
    "upsert_page_contributor_counts": UPSERT_PAGE_CONTRIBUTOR_COUNTS_SQL,
    "stream_pair_counts": UPSERT_PAGE_CONTRIBUTOR_COUNTS_SQL,
    "stream_daily_page_edits": STREAM_DAILY_PAGE_EDITS_SQL,
    "apply_article_changes": APPLY_ARTICLE_CHANGES_SQL,
    "refresh_related_pages": REFRESH_RELATED_PAGES_SQL,
    "idf_curve": IDF_CURVE_SQL,
    "inverse_editor_curve": INVERSE_EDITOR_CURVE_SQL,
    "lookup_stats": LOOKUP_STATS_SQL,
    "zero_weight_users": ZERO_WEIGHT_USERS_SQL,
    "quantile_bins": QUANTILE_BINS_SQL,
    "quantile_quantize": QUANTILE_QUANTIZE_SQL,
    "neighbor_titles_report": NEIGHBOR_TITLES_REPORT_SQL,
    "neighbors_for_title": NEIGHBORS_FOR_TITLE_SQL,
    "positional_page_export": POSITIONAL_PAGE_EXPORT_SQL,
    "build_title_index": BUILD_TITLE_INDEX_SQL,
    "autocomplete": AUTOCOMPLETE_SQL,
    "title_search_report": TITLE_SEARCH_REPORT_SQL,
    "page_neighbor_overlap": PAGE_NEIGHBOR_OVERLAP_SQL,
    "contributor_top_pages": CONTRIBUTOR_TOP_PAGES_SQL,
    "far_neighbor_distance_profile": FAR_NEIGHBOR_DISTANCE_PROFILE_SQL,
    "neighbor_backtest": NEIGHBOR_BACKTEST_SQL,
    "pad_slots": PAD_SLOTS_SQL,
    "packed_near_neighbors": PACKED_NEAR_NEIGHBORS_SQL,
    "packed_far_neighbors": PACKED_FAR_NEIGHBORS_SQL,
    "tops_wide": TOPS_WIDE_SQL,
    "ingest_article_dump": INGEST_ARTICLE_DUMP_SQL,
    "extract_geotagged_articles": EXTRACT_GEOTAGGED_ARTICLES_SQL,
    "invalid_coordinate_pages": INVALID_COORDINATE_PAGES_SQL,
    "page_frequency_dictionary": PAGE_FREQUENCY_DICTIONARY_SQL,
    "user_frequency_dictionary": USER_FREQUENCY_DICTIONARY_SQL,
    "encode_articles": ENCODE_ARTICLES_SQL,
    "typed_pages": TYPED_PAGES_SQL,
    "pair_counts": PAIR_COUNTS_SQL,
    "densify_history": PAIR_COUNTS_SQL,
    "edits_per_page": EDITS_PER_PAGE_SQL,
    "users_per_page": USERS_PER_PAGE_SQL,
    "total_pages": TOTAL_PAGES_SQL,
    "edits_per_user": EDITS_PER_USER_SQL,
    "pages_per_user": PAGES_PER_USER_SQL,
    "user_weight_factors": USER_WEIGHT_FACTORS_SQL,
    "tfidf_weights": TFIDF_WEIGHTS_SQL,
    "inverse_norms": INVERSE_NORMS_SQL,
    "drop_zero_weights": DROP_ZERO_WEIGHTS_SQL,
    "matrix_summary": MATRIX_SUMMARY_SQL,
    "sparse_dot_products": SPARSE_DOT_PRODUCTS_SQL,
    "similarity_scores": SIMILARITY_SCORES_SQL,
    "pair_distances": PAIR_DISTANCES_SQL,
    "top_similar": TOP_SIMILAR_SQL,
    "top_far_similar": TOP_FAR_SIMILAR_SQL,
    "resume_top_similar_in_blocks": TOP_SIMILAR_SQL,
    "log_code_neighbors": LOG_CODE_NEIGHBORS_SQL,
    "unpack_neighbors": UNPACK_NEIGHBORS_SQL,
    "related_pages_full_run": RELATED_PAGES_FULL_RUN_SQL,
    "page_activity_profile": PAGE_ACTIVITY_PROFILE_SQL,
    "lookup_title": LOOKUP_TITLE_SQL,
    "json_fields": JSON_FIELDS_SQL,
}

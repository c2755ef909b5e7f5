"""Boundary values of the column functions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from coedit.functions import (bell_weight, bin_edge_code, clamp_latitude, contributor_key,
                              coord_position, haversine_km, json_member_bigint, log_code,
                              pack_neighbor, parse_edit_time, title_tokens, to_radians)
from coedit.operators.export import quantile_bins, quantile_quantize
from coedit.operators.similarity import survives_float


def one(spark, expr, value, schema="x double"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


@pytest.mark.parametrize("df,expected", [(1, 0.549580), (2048, 1.0), (4095, 0.549580),
                                         (10000, 1.19347e-4)])
def test_bell_weight(spark, df, expected):
    assert math.isclose(one(spark, bell_weight("x"), float(df)), expected, rel_tol=1e-5)


@pytest.mark.parametrize("df,kept", [(27614, True), (27615, False)])
def test_single_edit_weight_survives_float_until_df_27615(spark, df, kept):
    w = math.log1p(1) * (1 / df) * math.exp(-((df - 2048) ** 2) / 7e6)
    assert one(spark, survives_float(F.col("x")), w) is kept


@pytest.mark.parametrize("lat2,lng2,km", [(0, 1, 111.230), (0, 4.49, 499.422), (0, 4.5, 500.534),
                                          (0, 180, 20021.370)])
def test_haversine(spark, lat2, lng2, km):
    df = spark.createDataFrame([(0.0, 0.0, float(lat2), float(lng2))], "a double, b double, c double, d double")
    got = df.select(haversine_km(to_radians("a"), to_radians("b"), to_radians("c"),
                                 to_radians("d")).alias("k")).first()["k"]
    assert math.isclose(got, km, abs_tol=1e-3)


def test_haversine_across_the_date_line_and_nulls(spark):
    df = spark.createDataFrame([(0.0, 179.5, 0.0, -179.5), (None, 1.0, 2.0, 3.0)],
                               "a double, b double, c double, d double")
    got = [r["k"] for r in df.select(haversine_km(to_radians("a"), to_radians("b"), to_radians("c"),
                                                  to_radians("d")).alias("k")).collect()]
    assert math.isclose(got[0], 111.230, abs_tol=1e-3)
    assert got[1] is None


@pytest.mark.parametrize("score,code", [(0.0, 0), (5.0, 1), (1.0, 1), (0.83, 1), (0.82, 2),
                                        (0.5, 7), (0.1, 24), (0.001, 72), (2.6e-11, 255),
                                        (2.5e-11, 0)])
def test_log_code(spark, score, code):
    assert one(spark, log_code("x"), score) == code


@pytest.mark.parametrize("edge,code", [(0.0, 255), (2.5e-11, 255), (0.5, 7)])
def test_bin_edge_code(spark, edge, code):
    assert one(spark, bin_edge_code("x"), edge) == code


def test_quantile_bins_and_quantize(spark):
    ranked = spark.createDataFrame([(i, 1, float(s)) for i, s in enumerate([0, 1, 2, 4, 8])],
                                   "page int, rank int, score double")
    bins = quantile_bins(ranked, buckets=4)
    # Positive scores are 1, 2, 4, 8: edges at 0, 1/4, 2/4, 3/4 of them, edge 0 forced to 0.
    edges = [r["edge"] for r in bins.orderBy("bin").collect()]
    assert edges == pytest.approx([0.0, 1.75, 3.0, 5.0])
    probe = spark.createDataFrame([(i, 1, float(s)) for i, s in enumerate([0, 1, 3, 4, 8])],
                                  "page int, rank int, score double")
    got = {r["score"]: r["quantized"] for r in quantile_quantize(probe, bins).collect()}
    assert got == {0.0: 0.0, 1.0: 1.75, 3.0: 3.0, 4.0: 5.0, 8.0: 5.0}


def test_pack_neighbor_limits(spark):
    df = spark.createDataFrame([(8388607, 255), (3, 12), (5, 0)], "n int, c int")
    assert [r["p"] for r in df.select(pack_neighbor("n", "c").alias("p")).collect()] == \
        [2147483647, 780, 0]
    bad = spark.createDataFrame([(8388608, 1)], "n int, c int")
    with pytest.raises(Exception):
        bad.select(pack_neighbor("n", "c")).collect()


def test_clamp_latitude(spark):
    df = spark.createDataFrame([(90.0,), (-90.0,), (None,), (12.5,)], "x double")
    assert [r["y"] for r in df.select(clamp_latitude("x").alias("y")).collect()] == \
        [89.999, -89.999, None, 12.5]


def test_title_tokens(spark):
    assert one(spark, title_tokens("x"), "São_Paulo, Île-x 9", "x string") == \
        ["são", "paulo", "Île", "x", "9"]
    assert one(spark, title_tokens("x"), " ,- ", "x string") == []


@pytest.mark.parametrize("text,expected", [
    ("{{coord|48.5|-14.25}}", (48.5, -14.25, "ok")),
    ("{{Coord|23.5|S|46.6|W|display=title}}", (-23.5, -46.6, "ok")),
    ("{{coord|48|30|N|14|15|E}}", (48.5, 14.25, "ok")),
    ("{{coord|48|30|36|N|14|15|18|E|type:city}}", (48.51, 14.255, "ok")),
    ("{{coord missing|Austria}}", (None, None, "none")),
    ("{{coord|95|10}}", (None, None, "out_of_range")),
    ("{{coord|90|-180}}", (90.0, -180.0, "ok")),
    ("{{coord|4.5°|10}}", (None, None, "unreadable")),
    ("{{coord|12}}", (None, None, "unreadable")),
    ("text {{COORD|1|2}} later {{coord|3|4}}", (1.0, 2.0, "ok")),
    ("{{coord|1|2", (None, None, "none")),
    (None, (None, None, "none")),
])
def test_coord_grammar(spark, text, expected):
    row = one(spark, coord_position("x"), text, "x string")
    lat, lng, status = expected
    assert row["status"] == status
    if lat is None:
        assert row["lat"] is None and row["lng"] is None
    else:
        assert row["lat"] == pytest.approx(lat) and row["lng"] == pytest.approx(lng)


def test_contributor_key(spark):
    # Names, ids and the address are made up for the test (192.0.2.0/24 is a documentation range).
    df = spark.createDataFrame([("ann", "7", None), (None, None, "192.0.2.1"), (None, None, None)],
                               "n string, u string, i string")
    assert [r["k"] for r in df.select(contributor_key("n", "u", "i").alias("k")).collect()] == \
        ["ann/7/", "//192.0.2.1", "//"]


def test_parse_edit_time_forms_and_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-01-02T03:04:05Z",), ("20200102030405",),
                                    ("2020-02-30T00:00:00Z",), ("junk",), (None,)], "t string")
        got = [r["e"] for r in df.select(F.unix_seconds(parse_edit_time("t")).alias("e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1577934245, 1577934245, None, None, None]


def test_json_member(spark):
    rows = ['{"k": 69}', '{"k": "69"}', '{"k": 6.5}', 'nope', None, '{"j": 1}', '{"k": -3}']
    df = spark.createDataFrame([(r,) for r in rows], "p string")
    assert [r["k"] for r in df.select(json_member_bigint("p", "k").alias("k")).collect()] == \
        [69, None, None, None, None, None, -3]


def test_very_long_title_word_is_one_token(spark):
    from coedit.functions.tokens import title_tokens

    df = spark.createDataFrame([("a" * 100_000 + " é1",)], "t string")
    assert [len(t) for t in df.select(title_tokens("t")).first()[0]] == [100_000, 2]


def test_json_member_needs_valid_json(spark):
    from coedit.functions.scalar import json_member_bigint

    # Made-up texts: one valid, the others broken in common ways.
    texts = ['{"k": 5}', "{'k': 5}", '{"k": 5} trailing', '{"k": 5}, {"k": 6}',
             '{"k": 5, "a": NaN}', '{"k": 5, "a": Infinity}', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(json_member_bigint("t", "k")).collect()] == \
        [5] + [None] * 6

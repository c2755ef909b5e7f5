"""Coordinates from wiki markup: the first ``{{coord|...}}`` template.

The template starts with ``{{``, then ``coord`` in any letter case, then
``|``, and ends at the next ``}}``; ``{{coord missing|...}}`` is not one.
Its ``|``-separated fields take one of four forms, chosen by where the first
field equal to ``N`` or ``S`` sits::

    second:  lat|N|lng|E
    third:   d|m|N|d|m|E
    fourth:  d|m|s|N|d|m|s|E
    else:    lat|lng            (signed decimals)

A value is ``d + m/60 + s/3600``, negated for S or W; later fields such as
``display=title`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORD_TEMPLATE = r"(?s)\{\{(?i:coord)\|(.*?)\}\}"
COORD_MISSING = r"(?i)\{\{coord missing"
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

STATUS_NONE = "none"
STATUS_UNREADABLE = "unreadable"
STATUS_OUT_OF_RANGE = "out_of_range"
STATUS_OK = "ok"


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i))


def _num(fields: Column, i: int) -> Column:
    f = _field(fields, i)
    return F.when(f.rlike(NUMBER), f.cast("double"))


def _sign(fields: Column, i: int, positive: str, negative: str) -> Column:
    f = _field(fields, i)
    return F.when(f == positive, F.lit(1.0)).when(f == negative, F.lit(-1.0))


def coord_fields(text: Column | str) -> Column:
    """The fields of the first coord template, or null when there is none."""
    t = F.col(text) if isinstance(text, str) else text
    inner = F.regexp_extract(t, COORD_TEMPLATE, 1)
    return F.when(F.coalesce(t.rlike(COORD_TEMPLATE), F.lit(False)),
                  F.split(inner, r"\|", -1))


def _lat_lng(f: Column) -> tuple[Column, Column]:
    ns_at = F.array_position(F.transform(f, lambda x: x.isin("N", "S")), True)

    def deg(*idx: int) -> Column:
        total = _num(f, idx[0])
        for i, scale in zip(idx[1:], (60.0, 3600.0)):
            total = total + _num(f, i) / F.lit(scale)
        return total

    lat = (F.when(ns_at == 2, deg(1) * _sign(f, 2, "N", "S"))
           .when(ns_at == 3, deg(1, 2) * _sign(f, 3, "N", "S"))
           .when(ns_at == 4, deg(1, 2, 3) * _sign(f, 4, "N", "S"))
           .otherwise(_num(f, 1)))
    lng = (F.when(ns_at == 2, deg(3) * _sign(f, 4, "E", "W"))
           .when(ns_at == 3, deg(4, 5) * _sign(f, 6, "E", "W"))
           .when(ns_at == 4, deg(5, 6, 7) * _sign(f, 8, "E", "W"))
           .otherwise(_num(f, 2)))
    return lat, lng


def _status(has: Column, lat: Column, lng: Column) -> Column:
    return (F.when(~has, F.lit(STATUS_NONE))
            .when(lat.isNull() | lng.isNull(), F.lit(STATUS_UNREADABLE))
            .when((F.abs(lat) > 90) | (F.abs(lng) > 180), F.lit(STATUS_OUT_OF_RANGE))
            .otherwise(F.lit(STATUS_OK)))


def _position(status: Column, lat: Column, lng: Column) -> Column:
    ok = status == STATUS_OK
    return F.struct(F.when(ok, lat).alias("lat"), F.when(ok, lng).alias("lng"),
                    status.alias("status"))


def coord_position(text: Column | str) -> Column:
    """``struct(lat, lng, status)`` read from a page's markup.

    ``status`` is ``none`` without a template, ``unreadable`` when the first
    template does not parse, ``out_of_range`` beyond +-90 / +-180 and ``ok``
    otherwise; lat and lng are set only when the status is ``ok``.  As one
    expression it repeats the template search; :func:`with_coord_position`
    computes the same in steps, for whole tables.
    """
    f = coord_fields(text)
    lat, lng = _lat_lng(f)
    return _position(_status(f.isNotNull(), lat, lng), lat, lng)


def with_coord_position(df: DataFrame, text: str = "text", out: str = "pos") -> DataFrame:
    """Adds ``out`` as :func:`coord_position` of ``text``, searching each text once.

    The template fields and the raw coordinates are separate projections, so
    the regular expression runs once per row rather than once per use.
    """
    fields = df.withColumn("_coord_f", coord_fields(text))
    lat, lng = _lat_lng(F.col("_coord_f"))
    raw = fields.withColumn("_coord_lat", lat).withColumn("_coord_lng", lng)
    status = _status(F.col("_coord_f").isNotNull(), F.col("_coord_lat"), F.col("_coord_lng"))
    return (raw.withColumn(out, _position(status, F.col("_coord_lat"), F.col("_coord_lng")))
            .drop("_coord_f", "_coord_lat", "_coord_lng"))


def has_coord_missing(text: Column | str) -> Column:
    """True when the markup carries ``{{coord missing`` in any letter case."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.rlike(COORD_MISSING), F.lit(False))

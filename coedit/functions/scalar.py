"""Scalar column expressions used across the jobs.

Everything here is a plain ``pyspark.sql.functions`` composition, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Edit times come in two textual forms: ISO with a trailing Z, and a compact
# run of 14 digits (both UTC).
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
COMPACT_TIME_PATTERN = r"^\d{14}$"

# Weighting constants: the bell over pages per contributor peaks at CENTER
# and falls off with WIDTH; distances use an Earth radius of 6373 km.
DEFAULT_CENTER = 2048.0
DEFAULT_WIDTH = 7_000_000.0
EARTH_RADIUS_KM = 6373.0
LATITUDE_LIMIT = 89.999
# Log base of the 8-bit similarity code.
CODE_BASE = 1.1
# Packed values hold the neighbour id above an 8-bit code in an int32.
PACK_SHIFT = 256
PACK_LIMIT = 2 ** 23


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contributor_key(name: Column | str, uid: Column | str, ip: Column | str) -> Column:
    """``name/uid/ip`` with each missing part empty, so hidden editors share ``//``."""
    return F.concat(F.coalesce(_col(name), F.lit("")), F.lit("/"),
                    F.coalesce(_col(uid), F.lit("")), F.lit("/"),
                    F.coalesce(_col(ip), F.lit("")))


def parse_edit_time(text: Column | str) -> Column:
    """Edit time as a UTC timestamp, or null when the text is in neither form.

    The zone is parsed from the text (``Z``), so the session time zone does
    not change the instant.
    """
    t = _col(text)
    iso = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    compact = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))
    return (F.when(t.rlike(ISO_TIME_PATTERN), iso)
            .when(t.rlike(COMPACT_TIME_PATTERN), compact))


def clamp_latitude(lat: Column | str, limit: float = LATITUDE_LIMIT) -> Column:
    """Keeps latitude off the poles; nulls stay null."""
    c = _col(lat)
    return (F.when(c > limit, F.lit(limit)).when(c < -limit, F.lit(-limit))
            .otherwise(c))


def log_tf(count: Column | str) -> Column:
    """``ln(1 + count)``."""
    return F.log1p(_col(count).cast("double"))


def inverse_df(df: Column | str) -> Column:
    """Plain ``1 / df`` (no logarithm, no corpus size)."""
    return F.lit(1.0) / _col(df).cast("double")


def bell_weight(df: Column | str, center: float = DEFAULT_CENTER,
                width: float = DEFAULT_WIDTH) -> Column:
    """``exp(-(df - center)^2 / width)``: favours contributors of mid activity."""
    d = _col(df).cast("double") - F.lit(float(center))
    return F.exp(-(d * d) / F.lit(float(width)))


def to_radians(degrees: Column | str) -> Column:
    return F.radians(_col(degrees).cast("double"))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance from coordinates in radians; null if any is null."""
    dlat = (lat2 - lat1) / 2
    dlng = (lng2 - lng1) / 2
    h = F.pow(F.sin(dlat), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlng), 2)
    capped = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(capped))


def _clamped_log_code(value: Column, upper: int, base: float) -> Column:
    raw = -F.log(value) / F.lit(math.log(base))
    clamped = F.when(raw < 1, F.lit(1.0)).when(raw > upper, F.lit(float(upper))).otherwise(raw)
    return F.floor(clamped)


def log_code(score: Column | str, base: float = CODE_BASE) -> Column:
    """8-bit code of a score: smaller is more similar, 0 means no neighbour.

    ``floor(clamp(-ln s / ln base, 1, 256)) mod 256``, so the weakest scores
    wrap from 256 to 0.
    """
    s = _col(score)
    return (F.when(s == 0, F.lit(0))
            .otherwise(F.pmod(_clamped_log_code(s, 256, base), F.lit(256)))
            .cast(T.ShortType()))


def bin_edge_code(edge: Column | str, base: float = CODE_BASE) -> Column:
    """Code of a quantile edge, clamped to 1..255; an edge of 0 gives 255."""
    e = _col(edge)
    return (F.when(e == 0, F.lit(255)).otherwise(_clamped_log_code(e, 255, base))
            .cast(T.ShortType()))


def mask_empty(neighbor: Column | str, code: Column | str) -> Column:
    """Neighbour id, replaced by 0 where the code says there is none."""
    return F.when(_col(code) == 0, F.lit(0)).otherwise(_col(neighbor))


def pack_neighbor(neighbor: Column | str, code: Column | str) -> Column:
    """``neighbor * 256 + code`` as int32, 0 for an empty slot.

    Ids of 2^23 or more do not fit; the job fails instead of wrapping.
    """
    n = _col(neighbor)
    c = _col(code)
    packed = (F.when((n >= PACK_LIMIT) | (n < 0),
                     F.raise_error(F.concat(F.lit("neighbour id cannot be packed: "),
                                            n.cast("string"))))
              .otherwise(n.cast("int") * F.lit(PACK_SHIFT) + c.cast("int")))
    return F.when(c == 0, F.lit(0)).otherwise(packed).cast(T.IntegerType())


def json_member_bigint(json_text: Column | str, member: str) -> Column:
    """Top-level member of a JSON text when it is an integer number, else null.

    Strings, fractions, out-of-range numbers and invalid JSON all give null.
    """
    schema = T.ArrayType(T.StructType([T.StructField(member, T.LongType())]))
    # As the only element of an array, the text must be one whole JSON value.
    found = F.from_json(F.concat(F.lit("["), _col(json_text), F.lit("]")), schema,
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                         "allowNonNumericNumbers": "false"})
    return F.when(F.size(found) == 1, found[0].getField(member))

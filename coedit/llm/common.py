"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that separate words: space and the ASCII controls tab to carriage return.
SPACE_CHARS = r"\x20\x09-\x0D"


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like ``wanted`` that ``df`` does not have, whatever the letter case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def whole_row(df: DataFrame) -> Column:
    """The row as one struct, so that its columns cannot clash with those an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE_CHARS}]+")), F.lit(0)).cast("long")


def uniform(seed: Column, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the values of ``columns``."""
    bits = F.shiftrightunsigned(F.xxhash64(seed, *columns), 11)
    return bits / F.lit(float(1 << 53))


def text_bytes(texts) -> list[bytes]:
    """UTF-8 bytes of a pandas column of texts; null counts as empty."""
    return [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]


def in_slices(total: int, step: int) -> Iterator[tuple[int, int]]:
    """``(start, end)`` pairs that cover ``range(total)`` in order."""
    for start in range(0, total, step):
        yield start, min(start + step, total)


def hash_sample(rows: DataFrame, size: int, *identity: str) -> DataFrame:
    """At most ``size`` rows, chosen by a hash of the ``identity`` columns.

    A threshold on the hash thins the rows where they lie, so that tasks send
    little more than ``size`` rows altogether.
    """
    total = rows.count()
    place = uniform(F.lit(size), *[F.col(c) for c in identity])
    margin = (size + 6 * size ** 0.5 + 6) / max(total, 1)
    return rows.where(place < margin).orderBy(place, *identity).limit(size)

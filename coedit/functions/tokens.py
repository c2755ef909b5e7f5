"""Title tokens, as a full-text index of titles splits them.

A token is a maximal run of ASCII letters, ASCII digits and non-ASCII
characters; everything else separates tokens.  Only ASCII letters are
lower-cased: non-ASCII characters are kept exactly, so ``São`` stays
``são`` and is not found by ``sao``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
TOKEN_PATTERN = r"[A-Za-z0-9[^\x00-\x7F]]+"


def ascii_lower(text: Column | str) -> Column:
    """Lower-cases ASCII letters only (``lower`` would also fold non-ASCII)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.translate(t, ASCII_UPPER, ASCII_LOWER)


def title_tokens(text: Column | str) -> Column:
    """Array of the tokens of a text, in order; empty for a text without any."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))

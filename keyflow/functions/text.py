"""Text helpers that keep Unicode semantics explicit.

Spark strings are UTF-8 and its ``length`` counts code points, so an emoji
is one character.  ``upper`` applies the full Unicode default mapping, in
which one code point can become several letters (ß gives SS, ﬁ gives FI).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_points(text: Column | str) -> Column:
    """The code points of ``text`` as an array of one-character strings.

    An empty text gives an empty array and a null text gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ""))


def longer_than(text: Column | str, n: int) -> Column:
    """True when ``text`` has more than ``n`` code points (null for null text)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.length(text) > n


# Multi-letter upper-case mappings of the Latin letters and ligatures that occur in text logs:
# sharp s and the Latin small ligatures ff, fi, fl, ffi, ffl, long s t and st.
MULTI_LETTER_UPPER = [("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"), ("ﬄ", "FFL"),
                      ("ﬅ", "ST"), ("ﬆ", "ST")]


def full_upper_sql(expr: str) -> str:
    """A DuckDB SQL expression upper-casing ``expr`` like Spark's ``upper``.

    DuckDB maps one code point to one code point, so the multi-letter
    mappings are applied first; used by the SQL statements that state the
    expected results of queries.
    """
    for src, dst in MULTI_LETTER_UPPER:
        expr = f"replace({expr}, '{src}', '{dst}')"
    return f"upper({expr})"

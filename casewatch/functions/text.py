"""Text clean-up expressions for feed values.

All of them are native Column expressions, so cleaning stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000. Spark's trim() only
# removes U+0020, so the full set is passed to btrim explicitly.
WHITESPACE = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085  "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# Values that mean "no value" once a field has been stripped; matched exactly.
NULL_TOKENS = ("", "nan", "None")

# Whole field values the delimited-file reader treats as missing, before any stripping.
READER_NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Cast to text and remove surrounding Unicode whitespace (the str.strip set).

    Most values start and end with a visible ASCII character (U+0021-007E), so
    the full trim runs only on the others. Texts compare byte by byte, and the last
    byte is taken without counting characters.
    """
    text = _col(c).cast("string")
    last = F.substring(text.cast("binary"), -1, 1)
    visible = (text >= "!") & (text < "\x7f") & (last >= F.lit(b"!")) & (last < F.lit(b"\x7f"))
    return F.when(visible, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def null_tokens(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Turn values equal to one of `tokens` into null; other values pass unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def clean_text(c: Column | str, upper: bool = False, tokens: Iterable[str] = NULL_TOKENS,
               stripped: bool = False) -> Column:
    """Strip, null the missing-value tokens and optionally upper-case (accents kept).

    With `stripped` the input is taken as already stripped.
    """
    out = null_tokens(_col(c) if stripped else strip_text(c), tokens)
    return F.upper(out) if upper else out


def normalize_header_name(name: str) -> str:
    """Header name as it binds: every U+FEFF removed, whitespace stripped, lower-cased."""
    return name.replace("﻿", "").strip().lower()


def normalize_header_column(c: Column | str) -> Column:
    """Column form of normalize_header_name, for headers stored as data."""
    return F.lower(strip_text(F.replace(_col(c), F.lit("﻿"), F.lit(""))))

"""Column expressions used by the cleaning and reporting operators."""

from casewatch.functions.clinical import age_band, age_in_years, severity_label, severity_level
from casewatch.functions.numbers import (
    format_count,
    parse_decimal,
    parse_number,
    parse_whole_number,
    share_pct,
)
from casewatch.functions.text import (
    NULL_TOKENS,
    READER_NA_TOKENS,
    WHITESPACE,
    clean_text,
    normalize_header_column,
    normalize_header_name,
    null_tokens,
    strip_text,
)

__all__ = [
    "NULL_TOKENS",
    "READER_NA_TOKENS",
    "WHITESPACE",
    "age_band",
    "age_in_years",
    "clean_text",
    "format_count",
    "normalize_header_column",
    "normalize_header_name",
    "null_tokens",
    "parse_decimal",
    "parse_number",
    "parse_whole_number",
    "severity_label",
    "severity_level",
    "share_pct",
    "strip_text",
]

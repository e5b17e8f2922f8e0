"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters that are neither Unicode white space nor the
# information separators U+001C-U+001F, the same split as Python's str.split().
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(c: Column | str) -> Column:
    """Array of white-space separated tokens; never contains empty strings."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def lstrip_ws(c: Column | str) -> Column:
    """Remove leading Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+", "")


def normalize_spaces(c: Column | str) -> Column:
    """Strip surrounding white space and collapse inner runs of spaces to one space."""
    return F.regexp_replace(strip_ws(c), " {2,}", " ")


def string_prefix(c: Column | str, n: int = 5) -> Column:
    """First ``n`` characters."""
    return F.substring(_col(c), 1, n)


def contains_folded(c: Column | str, substring: str) -> Column:
    """1 when the lower-cased text contains ``substring``, else 0."""
    return F.lower(_col(c)).contains(substring).cast("int")


def unfold_header(c: Column | str) -> Column:
    """Delete every newline and tab of a folded header value, inserting nothing."""
    return F.regexp_replace(_col(c), r"[\n\t]", "")

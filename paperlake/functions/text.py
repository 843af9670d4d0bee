"""Text helpers: Unicode white space, file-safe names, joins, tokens and chunk keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes, written as a Java regex class:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. U+200B (zero-width space) is not white space.
WHITESPACE_CLASS = (
    r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_NOT_WHITESPACE = "[^" + WHITESPACE_CLASS[1:]

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Characters kept in file names; every run of other characters becomes one '_'.
_UNSAFE_RUN = r"[^A-Za-z0-9._-]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def has_content(c: Column | str) -> Column:
    """True when the text holds a character other than Unicode white space (null is false)."""
    return F.coalesce(_col(c).rlike(_NOT_WHITESPACE), F.lit(False))


def collapse_whitespace(c: Column | str) -> Column:
    """Strip both ends and replace every inner run of white space by one space."""
    return F.regexp_replace(strip_text(c), f"{WHITESPACE_CLASS}+", " ")


def safe_name(c: Column | str) -> Column:
    """File-safe form of an id: each run of characters outside ``A-Za-z0-9._-`` becomes ``_``."""
    return F.regexp_replace(_col(c), _UNSAFE_RUN, "_")


def join_authors(authors: Column | str) -> Column:
    """Author names joined by ``', '`` in order; null names are skipped, no authors gives ''."""
    a = _col(authors)
    return F.coalesce(F.array_join(F.transform(a, lambda x: x["name"]), ", "), F.lit(""))


def join_categories(categories: Column | str) -> Column:
    """Categories joined by ``', '`` in their stored order."""
    return F.array_join(_col(categories), ", ")


def chunk_id(paper_id: Column | str, index: Column | str) -> Column:
    """``<paper_id>::chunk_<index>``, the index zero-padded to at least four digits."""
    return F.format_string("%s::chunk_%04d", _col(paper_id), _col(index))


def tokens(c: Column | str) -> Column:
    """Lower-cased maximal runs of letters and digits; null text gives no tokens."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(TOKEN_PATTERN), 0)

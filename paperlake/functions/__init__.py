"""Column-level helpers shared by all operators."""

from paperlake.functions.ids import base_id, short_id, version
from paperlake.functions.text import (
    WHITESPACE_CLASS,
    chunk_id,
    collapse_whitespace,
    has_content,
    join_authors,
    join_categories,
    safe_name,
    strip_text,
    tokens,
)
from paperlake.functions.hashing import hashed_vector, token_bucket
from paperlake.functions.vectors import dot, is_zero, norm, normalize

__all__ = [
    "WHITESPACE_CLASS",
    "base_id",
    "chunk_id",
    "collapse_whitespace",
    "dot",
    "has_content",
    "hashed_vector",
    "is_zero",
    "join_authors",
    "join_categories",
    "norm",
    "normalize",
    "safe_name",
    "short_id",
    "strip_text",
    "token_bucket",
    "tokens",
    "version",
]

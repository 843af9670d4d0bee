"""Paper identifiers.

A harvested entry's id is the URL of its abstract page. The short id is the part after the
last ``/abs/`` (``2401.00123v2`` or, old style, ``cs/0112017v1``). The base id drops a final
``v<digits>`` suffix and names the paper; the suffix is the version, an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VERSION_SUFFIX = r"v([0-9]+)$"


def short_id(entry_id: Column | str) -> Column:
    """Part of the abstract URL after its last ``/abs/``."""
    return F.substring_index(F.col(entry_id) if isinstance(entry_id, str) else entry_id, "/abs/", -1)


def base_id(paper_id: Column | str) -> Column:
    """Id without a final version suffix."""
    c = F.col(paper_id) if isinstance(paper_id, str) else paper_id
    return F.regexp_replace(c, _VERSION_SUFFIX, "")


def version(paper_id: Column | str) -> Column:
    """Version number of a versioned id, null for a bare id."""
    c = F.col(paper_id) if isinstance(paper_id, str) else paper_id
    digits = F.regexp_extract(c, _VERSION_SUFFIX, 1)
    return F.when(digits != "", digits.try_cast("int"))

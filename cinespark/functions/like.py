"""SQL LIKE matching as the catalog search defines it.

``%`` matches any run and ``_`` any one character; there is no escape
character; only ASCII letters A-Z compare case-insensitively (É and é differ).
The pattern is wrapped in ``%`` so it matches anywhere in the text. The
pattern becomes a Java regex with every other character quoted, and both
sides are folded with an ASCII-only ``translate``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


def ascii_fold(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def like_regex(pattern: Column) -> Column:
    """LIKE pattern → an unanchored, ASCII-folded Java regex (find semantics)."""
    quoted = F.regexp_replace(ascii_fold(pattern), r"([\\\[\](){}.*+?^$|#&~-])", r"\\$1")
    wild = F.regexp_replace(F.regexp_replace(quoted, "%", ".*"), "_", ".")
    return F.concat(F.lit("(?s)"), wild)


def contains_like(text: Column, pattern: Column) -> Column:
    """True when text contains pattern under the LIKE rules above; NULL pattern matches nothing."""
    return F.coalesce(F.rlike(ascii_fold(text), like_regex(pattern)), F.lit(False)) & pattern.isNotNull()

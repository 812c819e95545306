"""Typing of id text.

Ids arrive as text such as ``862``, ``862.0``, ``1997-08-10`` or ``5d``. Text
is an id when, trimmed, it is digits optionally followed by a dot and digits;
its value is the integer part. Everything else, including NULL, is no id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PATTERN = r"^\s*([0-9]+)(?:\.[0-9]+)?\s*$"


def parse_id(text: Column) -> Column:
    """Id text → bigint, NULL when the text is not an id (or overflows)."""
    digits = F.regexp_extract(text, ID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def is_id(text: Column) -> Column:
    return parse_id(text).isNotNull()


def parse_digits(text: Column) -> Column:
    """Trimmed decimal digits → bigint; anything else → NULL."""
    digits = F.regexp_extract(text, r"^\s*([0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))

"""Nested cells in rarely used notation, written anew so that the JVM decoder reads them.

Python has more ways to write the same values than exports normally use: tuples, ``'a' 'b'``,
triple quotes, ``u'a'``, octal escapes, keys that are numbers. ``plain_literals`` looks for
signs of them and, only where there are any, lets Python's own parser rewrite the cells.
"""

from __future__ import annotations

import ast
import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quoted string, also one that is cut off. The signs are looked for in what is left without the strings'
# text, each of which is replaced by one quote.
_STRING = r"""(?s)'(?:[^'\\]++|\\.)*+(?:'|$)|"(?:[^"\\]++|\\.)*+(?:"|$)"""
_RARE_ESCAPES = r"\\[0-7avN\r\n]"  # octal, \a, \v and \N{...} escapes, and continued lines
_RARE_SIGNS = "|".join([
    r"'\s*+[bBrRuU]{0,2}'|[bBrRuU]'",  # 'a' 'b', triple quotes and u'a'
    r"\(",  # tuples
    r"(?<![eE])\+|-\s*+[-+.]|[0-9][_xXoObBjJ]|[0-9]\.(?![0-9])|(?<![0-9])\.|(?<![0-9.eE+\-])0[0-9]",  # +5, --5, 0x1f, 1_000, 5., .5, 00
    r"(?:[0-9.]|None|True|False)\s*+:",  # keys that are not strings
    r"\{\s*+(?:'|[0-9.]++)\s*+[,}]",  # sets
])


def has_rare_notation(cell: Column) -> Column:
    return F.coalesce(cell.rlike(_RARE_ESCAPES) | F.regexp_replace(cell, _STRING, "'").rlike(_RARE_SIGNS), F.lit(False))


def _plain(value):
    if isinstance(value, dict):
        return {k if isinstance(k, str) else f"({k!r})": _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    known = value is None or isinstance(value, (str, int)) or isinstance(value, float) and math.isfinite(value)
    return value if known else None


def written_plainly(cell: str | None) -> str | None:
    """The list or dict of the cell with nothing in it but lists, dicts with string keys, strings, numbers
    and None; values of other kinds become None. Other cells are returned as they are."""
    try:
        value = ast.literal_eval(cell)
    except Exception:  # whatever the parser raises, the cell is no literal
        return cell
    return repr(_plain(value)) if isinstance(value, (list, dict)) else cell


def plain_literals(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with rare notation in the cells of ``columns`` rewritten.

    Looks through the columns first: without a sign of such notation ``df`` is returned as it is and no
    row goes to Python. Otherwise only the rows with a sign do.
    """
    rare = F.lit(False)
    for c in columns:
        rare = rare | has_rare_notation(F.col(c))
    if df.select(*columns).where(rare).isEmpty():
        return df
    places = [df.columns.index(c) for c in columns]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(batch.columns)
            for place in places:
                own[place] = pa.array(map(written_plainly, own[place].to_pylist()), own[place].type)
            yield pa.RecordBatch.from_arrays(own, names=batch.schema.names)

    return df.where(~rare).unionByName(df.where(rare).mapInArrow(rewrite, df.schema))

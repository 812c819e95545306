"""Decoding of Python-literal text cells without leaving the JVM.

The exports hold nested values as Python literals: single or double quoted
strings, ``None``/``True``/``False`` and ``\\xNN`` escapes. JSON with single
quotes is close enough that ``from_json`` can read them once the differences
are rewritten. One regex pass copies every quoted string unchanged and tags each bare
keyword between them, so a name such as ``'None of Us'`` stays intact; later
passes rewrite the tagged keywords and the escapes. Everything is a linear
regex pass inside the JVM; no Python and no per-token arrays.

A cell is undecodable when it is NULL, blank, has an unterminated string,
uses words that are JSON but not Python (``null``, ``true``, ``NaN``…), does
not have the expected outer shape (``[...]`` for lists, ``{...}`` for dicts),
or is rejected by the JSON reader (cut off, tuples).
A list may hold other values beside dicts, and a comma after its last element.
A cell that already holds the marker characters \\u0001/\\u0002 is rejected too.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUILT: dict[tuple, Column] = {}


def _memo(key: tuple, build) -> Column:
    """Reuse an unresolved column expression within one SparkContext.

    Building the decoder costs many JVM round trips; the expression does not
    depend on any DataFrame, so one copy per column name serves every plan.
    """
    sc = SparkContext._active_spark_context
    full = (id(sc._jsc) if sc is not None else None, *key)
    if full not in _BUILT:
        _BUILT[full] = build()
    return _BUILT[full]

# A complete single- or double-quoted string. Possessive quantifiers keep the
# Java regex engine from recursing once per character on long strings.
_STRING = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_WORDS = "None|True|False|null|true|false|NaN|Infinity"
# Runs of strings and punctuation are matched (and copied) so that words inside
# strings are never touched; a bare word is wrapped in \u0001 … \u0002 markers
# for the passes below. Outside strings a valid literal has letters only in
# these words. The bounded repeat keeps regex recursion depth small.
_RUN = rf"""(?:{_STRING}|[^'"A-Za-z]++){{1,64}}+"""
_MARK_WORDS = rf"(?s)({_RUN})|\b({_WORDS})\b"
_OPEN, _CLOSE = "\u0001", "\u0002"
# \xNN escapes not preceded by an escaped backslash. Outside strings a
# backslash is invalid either way, so the rewrite can run over the whole cell.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"

# A comma between a value and a closing bracket; the longer pattern copies all else,
# strings included, and drops it.
_LAST_COMMA = r"(?<![\[{,\s])\s{0,64}+,\s*+[\]}]"
_DROP_LAST_COMMA = rf"""(?s)((?:{_STRING}|[^'",]++|,(?!\s*+[\]}}])|(?<=[\[{{,]),|(?<=[\[{{,]\s),){{1,64}}+)|,"""

JSON_OPTIONS = {"allowBackslashEscapingAnyCharacter": "true", "allowSingleQuotes": "true"}


def _literal_replace(text: Column, search: str, replacement: str) -> Column:
    return F.replace(text, F.lit(search), F.lit(replacement))


def literal_as_json(cell: Column) -> Column:
    """Python-literal text → JSON text; NULL when the text cannot be a literal.

    One regex pass tags bare words; the rest are literal replacements. A tag
    left after the Python words are rewritten is a JSON-only word, and becomes
    a NUL character that the JSON reader rejects. Every step refers to the
    previous one exactly once, so the expression stays linear in size.
    """
    plain = F.when(cell.rlike(_LAST_COMMA), F.regexp_replace(cell, _DROP_LAST_COMMA, "$1")).otherwise(cell)
    text = F.when(F.instr(cell, "\\U") > 0, _long_escapes(plain)).otherwise(plain)
    out = F.regexp_replace(text, _MARK_WORDS, f"$1{_OPEN}$2{_CLOSE}")
    out = _literal_replace(out, f"{_OPEN}{_CLOSE}", "")
    out = _literal_replace(out, f"{_OPEN}None{_CLOSE}", "null")
    out = _literal_replace(out, f"{_OPEN}True{_CLOSE}", "true")
    out = _literal_replace(out, f"{_OPEN}False{_CLOSE}", "false")
    out = _literal_replace(out, _OPEN, "\u0000")
    out = F.regexp_replace(out, _HEX_ESCAPE, r"$1\\u00$2")
    no_markers = (F.instr(cell, _OPEN) == 0) & (F.instr(cell, _CLOSE) == 0)
    return F.when(no_markers, out)


# Text up to the next \UXXXXXXXX escape (escaped backslashes and other escapes
# are consumed in pairs), then the escape's eight hex digits if there is one.
_UPTO_LONG_ESCAPE = r"(?s)((?:[^\\]++|\\[^U]|\\U(?![0-9a-fA-F]{8}))*+)(?:\\U([0-9a-fA-F]{8}))?"


def _long_escapes(text: Column) -> Column:
    r"""\UXXXXXXXX escapes → JSON surrogate pairs; code points past U+10FFFF
    become a NUL character, which the JSON reader rejects."""
    before = F.regexp_extract_all(text, F.lit(_UPTO_LONG_ESCAPE), 1)
    codes = F.regexp_extract_all(text, F.lit(_UPTO_LONG_ESCAPE), 2)

    def utf16(h: Column) -> Column:
        cp = F.conv(h, 16, 10).cast("bigint")
        v = cp - F.lit(65536)
        pair = F.concat(F.lit("\\u"), F.hex(F.lit(55296) + F.shiftright(v, 10)),
                        F.lit("\\u"), F.hex(F.lit(56320) + v.bitwiseAND(F.lit(1023))))
        single = F.concat(F.lit("\\u"), F.lpad(F.hex(cp), 4, "0"))
        return (F.when(h == "", F.lit("")).when(cp > 1114111, F.lit("\u0000"))
                .when(cp >= 65536, pair).otherwise(single))

    return F.array_join(F.zip_with(before, codes, lambda b, h: F.concat(b, utf16(h))), "")


def _shape(cell: Column, opening: str, closing: str) -> Column:
    return cell.rlike("^[ \t]*" + "\\" + opening) & cell.rlike("\\" + closing + r"\s*$")


def decode_list(cell: Column | str, element: T.DataType) -> Column:
    """List-literal cell → array<element>; NULL when undecodable or not a list."""
    if isinstance(cell, str):
        return _memo(("list", cell, element.simpleString()), lambda: decode_list(F.col(cell), element))
    json = literal_as_json(cell)
    decoded = F.from_json(json, T.ArrayType(element, True), JSON_OPTIONS)
    if isinstance(element, T.StructType):
        # The reader gives up on a list with other elements than dicts; those are then NULL.
        texts = F.from_json(json, T.ArrayType(T.StringType(), True), JSON_OPTIONS)
        own = F.transform(texts, lambda e: F.when(e.startswith("{"), F.from_json(e, element, JSON_OPTIONS)))
        decoded = F.coalesce(decoded, own)
    return F.when(_shape(cell, "[", "]"), decoded)


def decode_dict(cell: Column | str, fields: T.StructType) -> Column:
    """Dict-literal cell → struct; NULL when undecodable or not a dict."""
    if isinstance(cell, str):
        return _memo(("dict", cell, fields.simpleString()), lambda: decode_dict(F.col(cell), fields))
    return F.when(_shape(cell, "{", "}"), F.from_json(literal_as_json(cell), fields, JSON_OPTIONS))


NAME_ONLY = T.StructType([T.StructField("name", T.StringType(), True)])


def names_of_list(cell: Column | str) -> Column:
    """Names of the dict elements of a list cell, in order; [] for anything else."""
    if isinstance(cell, str):
        return _memo(("names", cell), lambda: names_of_list(F.col(cell)))
    decoded = decode_list(cell, NAME_ONLY)
    return F.coalesce(F.filter(F.transform(decoded, lambda e: e["name"]), lambda n: n.isNotNull()),
                      F.array().cast("array<string>"))


def name_of_dict(cell: Column | str) -> Column:
    """Name of a dict cell; the text NaN when undecodable, not a dict or nameless."""
    if isinstance(cell, str):
        return _memo(("name", cell), lambda: name_of_dict(F.col(cell)))
    return F.coalesce(decode_dict(cell, NAME_ONLY)["name"], F.lit("NaN"))

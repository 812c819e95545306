"""Text helpers for the content index: tokens, stop words, number rendering."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 318-word English stop list the content recommender was tuned with
# (the list scikit-learn ships as ENGLISH_STOP_WORDS), in alphabetical order.
ENGLISH_STOP_WORDS = frozenset("""
a about above across after afterwards again against all almost alone along already also
although always am among amongst amoungst amount an and another any anyhow anyone anything
anyway anywhere are around as at back be became because become becomes becoming been before
beforehand behind being below beside besides between beyond bill both bottom but by call can
cannot cant co con could couldnt cry de describe detail do done down due during each eg eight
either eleven else elsewhere empty enough etc even ever every everyone everything everywhere
except few fifteen fifty fill find fire first five for former formerly forty found four from
front full further get give go had has hasnt have he hence her here hereafter hereby herein
hereupon hers herself him himself his how however hundred i ie if in inc indeed interest into
is it its itself keep last latter latterly least less ltd made many may me meanwhile might
mill mine more moreover most mostly move much must my myself name namely neither never
nevertheless next nine no nobody none noone nor not nothing now nowhere of off often on once
one only onto or other others otherwise our ours ourselves out over own part per perhaps
please put rather re same see seem seemed seeming seems serious several she should show side
since sincere six sixty so some somehow someone something sometime sometimes somewhere still
such system take ten than that the their them themselves then thence there thereafter thereby
therefore therein thereupon these they thick thin third this those though three through
throughout thru thus to together too top toward towards twelve twenty two un under until up
upon us very via was we well were what whatever when whence whenever where whereafter whereas
whereby wherein whereupon wherever whether which while whither who whoever whole whom whose
why will with within without would yet you your yours yourself yourselves
""".split())

# Maximal runs of two or more word characters (letters, digits, underscore);
# combining marks are not word characters, so they break runs.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


_WORD_CHAR = r"[\p{L}\p{N}_]"


def _stop_word_lookahead(stop_words) -> str:
    """A negative lookahead rejecting a run that is exactly one of the stop words.

    Words are grouped by first character so the regex engine tests that
    character once per token instead of once per stop word.
    """
    groups: dict[str, list[str]] = {}
    for w in sorted(stop_words):
        groups.setdefault(w[0], []).append(re.escape(w[1:]))
    alternatives = "|".join(f"{re.escape(c)}(?:{'|'.join(rest)})" for c, rest in groups.items())
    return f"(?!(?:{alternatives})(?!{_WORD_CHAR}))"


def token_pattern(stop_words=ENGLISH_STOP_WORDS) -> str:
    """Java regex for the terms of lower-cased text: maximal word runs of length 2+, minus stop words."""
    stop = [w for w in stop_words if w]
    guard = _stop_word_lookahead(stop) if stop else ""
    return f"(?<!{_WORD_CHAR}){guard}{TOKEN_PATTERN}"


def tokens(text: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Lower-cased terms of a text column, stop words removed, in text order.

    Stop words are rejected inside the one regex pass (a lookahead at each
    run start), which keeps tokenising inside the JVM without a per-token
    lambda.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(token_pattern(stop_words)), 0)


def plain_decimal(x: Column) -> Column:
    """A double as the shortest decimal with a fraction and no exponent.

    25000000.0 rather than 2.5E7; 0.00001 rather than 1.0E-5.
    """
    s = x.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    lead = F.regexp_extract(s, sci, 2)
    frac = F.regexp_extract(s, sci, 3)
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    flen = F.length(frac)
    # Positive exponent: move the point right, padding with zeros.
    pos_int = F.concat(lead, frac.substr(F.lit(1), exp),
                       F.repeat(F.lit("0"), F.greatest(exp - flen, F.lit(0))))
    pos_frac = F.when(flen > exp, frac.substr(exp + 1, F.lit(1000))).otherwise(F.lit("0"))
    positive = F.concat(sign, pos_int, F.lit("."), pos_frac)
    # Negative exponent: move the point left.
    neg_digits = F.concat(F.repeat(F.lit("0"), -exp - 1), lead, frac)
    neg_digits = F.regexp_replace(neg_digits, r"(?<=.)0+$", "")
    negative = F.concat(sign, F.lit("0."), neg_digits)
    return F.when(exp.isNull(), s).when(exp >= 0, positive).otherwise(negative)


def decimal_text(x: Column) -> Column:
    """plain_decimal with NULL kept as NULL."""
    return F.when(x.isNotNull(), plain_decimal(x))


# A bracketed list whose elements are all numbers, e.g. [1984, 2001].
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_LIST = rf"^\s*\[\s*(?:{_NUMBER}(?:\s*,\s*{_NUMBER})*)?\s*\]\s*$"


def unbracket_number_list(text: Column) -> Column:
    """[1984, 2001] → 1984 2001; other text unchanged."""
    inner = F.regexp_replace(F.regexp_replace(text, r"^\s*\[\s*|\s*\]\s*$", ""), r"\s*,\s*", " ")
    return F.when(text.rlike(NUMBER_LIST), inner).otherwise(text)

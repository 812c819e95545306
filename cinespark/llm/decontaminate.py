"""Finds benchmark passages in documents with one Aho-Corasick automaton.

Test questions and answers and documents are normalised alike: A-Z become lower
case, and words are runs of digits, letters and all characters beyond ASCII. A
window is ``WINDOW_WORDS`` consecutive words of an item; an item with fewer words
is one window. The automaton holds all windows as text between blanks, so one
pass over a document finds every occurrence, overlapping ones included. Word
numbers, and from them places in the original text, come from the position of
the match.

The automaton lives in every Python worker, so its size is bounded:
``AUTOMATON_BYTES`` of window text. A larger benchmark is cut into several
automata of that size, and each task runs its documents past one after another.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinespark.llm.rows import add_text_columns, keep_texts, named

WINDOW_WORDS = 10
#: Shorter items, such as one-word answers, stand in many documents that leak nothing.
LEAK_WORDS = 5
AUTOMATON_BYTES = 64 << 20

#: For each byte of UTF-8 text: A-Z lower-cased, other ASCII that is no letter or digit a blank.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
              for c in range(256))
_WORD = re.compile(rb"[^ ]+")


def _folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)


def item_windows(text: str | None, window_words: int = WINDOW_WORDS) -> set[bytes]:
    """The windows of one benchmark item, each as its words between blanks."""
    words = _folded(text).split()
    if not words:
        return set()
    last = max(1, len(words) - window_words + 1)
    return {b" " + b" ".join(words[k:k + window_words]) + b" " for k in range(last)}


def _automaton(windows: list[tuple[str, int, tuple[int, ...]]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for window, words, items in windows:
        found.add_word(window, (words, items))
    found.make_automaton()
    return found


class _Scanner:
    """Occurrences of the windows of many items in one text after another."""

    def __init__(self, groups: list[list[tuple[str, int, tuple[int, ...]]]]):
        self.automata = [_automaton(g) for g in groups]

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, int]]]:
        """Number of words, and (first word, word after the last, item number) of each occurrence."""
        words = _folded(text).split()
        line = " " + b" ".join(words).decode("latin-1") + " "
        ends, hits = None, []
        for automaton in self.automata:
            for end, (length, items) in automaton.iter(line):
                if ends is None:  # position of the blank after each word
                    ends, at = [], 0
                    for w in words:
                        at += len(w) + 1
                        ends.append(at)
                last = bisect_right(ends, end)
                hits += [(last - length, last, item) for item in items]
        return len(words), hits


def _merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _load_items(benchmark: DataFrame, item_id: str, text: str, window_words: int, least_words: int = 1):
    """Item ids as text, and the windows of items of ``least_words`` or more, in groups of bounded size.

    All items pass through the driver, which must be able to hold their windows.
    """
    ids: dict[str | None, int] = {}
    owners: dict[bytes, set[int]] = defaultdict(set)
    for row in benchmark.select(named(item_id).cast("string"), named(text)).toLocalIterator():
        if len(_folded(row[1]).split()) < least_words:
            continue
        number = ids.setdefault(row[0], len(ids))
        for window in item_windows(row[1], window_words):
            owners[window].add(number)
    groups, room = [], 0
    for window, items in sorted(owners.items()):
        if room < len(window):
            groups.append([])
            room = AUTOMATON_BYTES
        room -= len(window)
        groups[-1].append((window.decode("latin-1"), window.count(b" ") - 1, tuple(sorted(items))))
    return list(ids), groups


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                            text: str = "text", item_id: str = "item_id", item_text: str = "text",
                            keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``items``
    (ids, as sorted text, of the items found) and ``spans`` (start and end, in characters of
    the original text, of each longest run of hit words).

    A null or empty text has no words. Items without words are never found; those
    without an id count as hits, but aren't named. Repeated items count once. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    ids, groups = _load_items(benchmark, item_id, item_text, window_words)
    shared = spark.sparkContext.broadcast((ids, groups))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
              T.StructField("items", T.ArrayType(T.StringType())),
              T.StructField("spans", T.ArrayType(T.StructType([
                  T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))]

    def make():
        names, windows = shared.value
        scanner = _Scanner(windows)

        def values(texts):
            counts, hit, items, spans = [], [], [], []
            for t in texts:
                n, found = scanner.scan(t)
                runs = _merged((a, b) for a, b, _ in found)
                counts.append(n)
                hit.append(sum(b - a for a, b in runs))
                items.append(sorted({names[i] for _, _, i in found} - {None}))
                spans.append(_original_spans(t, runs) if runs else [])
            return [counts, hit, items, spans]
        return values

    return add_text_columns(docs, make, fields, text, keep)


def _original_spans(text: str, runs: list[list[int]]) -> list[dict[str, int]]:
    """Runs of word numbers as character offsets of the text that was normalised."""
    raw = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in _WORD.finditer(raw.translate(_FOLD))]
    out, at, chars = [], 0, 0
    for a, b in runs:
        place = []
        for byte in (words[a][0], words[b - 1][1]):
            chars += len(raw[at:byte].decode("utf-8", "surrogatepass"))
            at = byte
            place.append(chars)
        out.append({"start": place[0], "end": place[1]})
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                      text: str = "text", item_id: str = "item_id", item_text: str = "text",
                      least_words: int = LEAK_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item of ``least_words`` words or more."""
    shared = docs.sparkSession.sparkContext.broadcast(_load_items(benchmark, item_id, item_text, window_words, least_words)[1])

    def make():
        scanner = _Scanner(shared.value)
        return lambda texts: [not scanner.scan(t)[1] for t in texts]
    return keep_texts(docs, make, text)

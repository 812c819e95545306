"""Language identification: known words first, character n-grams for the rest.

A word seen in training is scored by its log frequency in each language. Any other
word is scored by its character n-grams: the longest length of which the model
knows at least one, else the next shorter one. A text's language is the one with
the highest sum over its words.

The model is fitted on a bounded sample of labelled documents, and knows every word and
n-gram that occurs there at least twice. They are kept as sorted 64-bit hashes beside small
numbers, so that every worker can hold them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from cinespark.llm.rows import add_text_columns, keep_texts, named

UNKNOWN = "und"
#: Labelled documents to learn from, for each language.
SAMPLE_DOCS = 5_000
#: Words and n-grams are known from this many occurrences in the sample on.
LEAST_TIMES = 2
GRAM_LENGTHS = (5, 4, 3, 2, 1)
#: Texts are trusted this far in words: frequencies aren't independent evidence without end.
EVIDENCE_WORDS = 20
#: Words whose scores a worker remembers.
RECENT_WORDS = 50_000
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case. Signs that are no letters, such as ½, are not words."""
    words = _WORD.findall((text or "").lower())
    return words if any(map(str.isalpha, words)) else [w for w in words if any(map(str.isalpha, w))]


def grams_of(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its borders marked."""
    marked = f"^{word}$" if length > 1 else word
    return [marked[k:k + length] for k in range(len(marked) - length + 1)]


def _hashes(pieces: list[str]) -> np.ndarray:
    return np.fromiter((xxh64_intdigest(p) for p in pieces), np.uint64, len(pieces)).view(np.int64)


@dataclass
class LanguageModel:
    """Log frequencies by language: for each length of n-grams (0: whole words) the sorted hashes
    of those known, and a row of scores for each."""

    languages: list[str]
    known: dict[int, tuple[np.ndarray, np.ndarray]]

    def find(self, length: int, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``pieces`` are known, and the scores of those."""
        keys, scores = self.known.get(length, (np.zeros(0, np.int64), None))
        if not len(keys):
            return np.zeros(len(pieces), bool), np.zeros((0, len(self.languages)), np.float32)
        wanted = _hashes(pieces)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[at] == wanted
        return found, scores[at[found]]

    def by_grams(self, word: str) -> np.ndarray:
        """Scores of an unknown word, from the longest n-grams of which any is known."""
        for length in GRAM_LENGTHS:
            found, scores = self.find(length, grams_of(word, length))
            if len(scores):
                return scores.mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def by_words(self, words: list[str]) -> np.ndarray:
        """A row of scores for each word."""
        out = np.empty((len(words), len(self.languages)), np.float32)
        found, out[found] = self.find(0, words)
        for k in np.flatnonzero(~found).tolist():
            out[k] = self.by_grams(words[k])
        return out


def _log_frequencies(times: np.ndarray) -> np.ndarray:
    """For each row its log share of each language's total; absent ones count as half a time."""
    return np.log((times + 0.5) / (times.sum(axis=0) + 0.5 * len(times))).astype(np.float32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, word, n)."""
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[name].update(words_of(body))
        rows = [(name, w, n) for name, own in counts.items() for w, n in own.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
            (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) to (lang, length, hash, n) of the word, with length 0, and of its n-grams."""
    for batch in batches:
        counts: dict[tuple[str, int], Counter] = defaultdict(Counter)
        for name, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            counts[name, 0][word] += n
            for length in GRAM_LENGTHS:
                own = counts[name, length]
                for gram in grams_of(word, length):
                    own[gram] += n
        for (name, length), own in counts.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * len(own)), pa.array(np.full(len(own), length, np.int32)), pa.array(_hashes(list(own))),
                pa.array(own.values(), pa.int64())], ["lang", "length", "hash", "n"])


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                       sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learns from labelled documents; rows without text or language are left out.

    Of each language, about ``sample_docs`` documents are used, picked by a hash of the id. The
    driver holds what is known of that sample, never the documents.
    """
    labelled = docs.select(named(lang).alias("lang"), named(text).alias("text"), named(doc_id).alias("id")
                           ).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {})
    share = F.lit(1.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, sample_docs / n)).otherwise(share)
    picked = F.pmod(F.xxhash64(F.lit("language"), "id"), F.lit(1 << 30)) < share * (1 << 30)
    words = (labelled.where(picked).select("lang", "text").mapInArrow(_count_words, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    known = (words.mapInArrow(_count_pieces, "lang string, length int, hash long, n long").groupBy("length", "hash")
             .agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).cast("float").alias(f"n{k}")
                                           for k, name in enumerate(languages)])
             .where(F.col("n") >= LEAST_TIMES).drop("n").toArrow())
    lengths, hashes, *times = (c.to_numpy() for c in known.columns)
    found = {}
    for length in (0, *GRAM_LENGTHS):
        own = np.flatnonzero(lengths == length)
        own = own[np.argsort(hashes[own])]
        found[length] = hashes[own], _log_frequencies(np.stack([t[own] for t in times], axis=1))
    return LanguageModel(languages, found)


class _Identifier:
    """Languages of texts; remembers the scores of recent words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.recent: dict[str, int] = {}
        self.scores = np.zeros((RECENT_WORDS, len(model.languages)), np.float32)

    def _rows(self, words: list[str]) -> list[int]:
        """Where the scores of at most ``RECENT_WORDS`` different words stand."""
        new = [w for w in words if w not in self.recent]
        if len(self.recent) + len(new) > RECENT_WORDS:
            self.recent.clear()
            new = words
        if new:
            first = len(self.recent)
            self.scores[first:first + len(new)] = self.model.by_words(new)
            self.recent.update(zip(new, range(first, first + len(new))))
        return [self.recent[w] for w in words]

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = Counter(words_of(text))
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        total, n = np.zeros(len(self.model.languages)), 0
        counted = iter(words.items())
        while part := list(islice(counted, RECENT_WORDS)):
            times = np.array([k for _, k in part], float)
            total, n = total + times @ self.scores[self._rows([w for w, _ in part])], n + times.sum()
        total *= min(1.0, EVIDENCE_WORDS / n)
        best = int(np.argmax(total))
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of belief in it (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is any text if the
    model knows no language. Whole texts are read. Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        identify = _Identifier(shared.value)
        return lambda texts: [list(x) for x in zip(*map(identify, texts))] or [[], []]

    return add_text_columns(docs, make, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())],
                            text, keep)


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` without those whose language can't be told, or is believed in less than ``least_score``.

    A model that knows no language can't reject any: then all stay.
    """
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        identify = _Identifier(shared.value)
        return lambda texts: [name != UNKNOWN and score >= least_score for name, score in map(identify, texts)]

    return keep_texts(docs, make, text)

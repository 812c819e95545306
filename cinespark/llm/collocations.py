"""Phrases whose words stand together far more often than apart, per language.

A first pass finds which runs of words can be frequent. Tasks hash every run of up to
three words and count the hashes of a stretch of text; these counts are dealt by hash to
parts. Each part merges what it gets into a Misra-Gries summary: when there are more
counters than its capacity, all are lowered by the same amount and those at zero go. With
a capacity above the part's mass divided by the threshold, a run that reaches the
threshold can't be lowered to zero. Each part marks its survivors in its share of a bit
table of fixed size.

A second pass counts exactly, by their text, the runs that the bit table holds. Hashes
that clash, and survivors that aren't frequent, only add runs that this count drops.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinespark.plans.inputs import reliable_checkpoint

#: Counters of a part's summary.
CAPACITY = 1 << 20
#: Size of the bit table that every task of the second pass gets, whatever the size of the corpus.
TABLE_BYTES = 1 << 24
#: Text handled at once in a task, in bytes; a longer piece without any sign inside is not cut.
STRETCH = 1 << 21
#: Hashes that a task counts together before it passes them on.
HASHES = 1 << 22
#: Phrases that a task counts before it passes them on.
PHRASES = 400_000

#: A-Z in lower case, tabs as blanks, and all that ends a piece as a line break.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_ODD = np.uint64(0x9E3779B97F4A7C15)


class FrequentKeys:
    """A Misra-Gries summary of keys with counts. ``lost`` is how much any count may be too low."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting, self.n_waiting = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(c) for c in zip((self.keys, self.counts), *self.waiting, strict=True))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        self.waiting, self.n_waiting = [], 0
        over = len(self.keys) - self.capacity
        if over > 0:
            lower = np.partition(self.counts, over - 1)[over - 1]
            left = self.counts > lower
            self.keys, self.counts, self.lost = self.keys[left], self.counts[left] - lower, self.lost + int(lower)

    def reaching(self, threshold: int) -> np.ndarray | None:
        """Keys that may reach the threshold, or None if any key may."""
        self.merge()
        return None if self.lost >= threshold else self.keys[self.counts + self.lost >= threshold]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, words and the piece that each word stands in, for stretches of the texts."""
    for batch in batches:
        of_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            of_lang.setdefault(lang, []).append(text)
        for lang, texts in of_lang.items():
            body = b"\n".join(texts).translate(_FOLD)
            start = 0
            while start < len(body):
                end = body.find(b"\n", start + STRETCH)
                end = len(body) if end < 0 else end
                pieces = [p.split() for p in body[start:end].split(b"\n")]
                yield lang, list(chain.from_iterable(pieces)), np.repeat(np.arange(len(pieces)), list(map(len, pieces)))
                start = end + 1


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _runs(known: _WordHashes, lang: str, words: list[bytes], piece: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words within a piece: where they start, and their hashes."""
    single = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    starts, running = np.arange(len(words)), single ^ np.uint64(xxhash.xxh3_64_intdigest(lang))
    for n in range(1, longest + 1):
        if n > 1:
            fits = starts + n - 1 < len(words)
            fits[fits] = piece[starts[fits]] == piece[starts[fits] + n - 1]
            starts, running = starts[fits], running[fits]
            running = running + single[starts + n - 1]
        running = (running ^ (running >> np.uint64(29))) * _ODD
        running ^= running >> np.uint64(32)
        yield starts, running


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _low(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32)


def _possible_runs(spark: SparkSession, texts: DataFrame, longest: int, threshold: int, parts: int,
                   capacity: int, bits: int) -> np.ndarray:
    """The bit table of runs that may reach the threshold, ``bits`` for each part."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, n_held = _WordHashes(), [], 0

        def passed_on() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            part = _part(hashes, parts)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            return pa.RecordBatch.from_arrays([
                pa.array(part[cuts], pa.int64()),
                pa.array([k.tobytes() for k in np.split(_low(hashes), cuts[1:])], pa.binary()),
                pa.array([c.tobytes() for c in np.split(counts.astype(np.uint32), cuts[1:])], pa.binary())],
                names=["part", "keys", "counts"])

        for lang, words, piece in _stretches(batches):
            for _, hashes in _runs(known, lang, words, piece, longest):
                held.append(hashes)
                n_held += len(hashes)
            if n_held > HASHES:
                yield passed_on()
                held, n_held = [], 0
        if n_held:
            yield passed_on()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        for part, summaries in groupby(rows, lambda r: r[0]):
            merged = FrequentKeys(capacity)
            for _, keys, counts in summaries:
                merged.add(np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32).astype(np.int64))
            keys, table = merged.reaching(threshold), np.ones(bits, np.uint8)
            if keys is not None:
                table[:] = 0
                table[keys % bits] = 1
            yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(table, bitorder="little").tobytes()]})

    summaries = texts.mapInArrow(summarise, "part long, keys binary, counts binary")
    found = summaries.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part long, bits binary")
    table = np.zeros((parts, bits // 8), np.uint8)
    for row in found.toLocalIterator():  # all rows together have the table's fixed size
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def phrase_counts(spark: SparkSession, docs: DataFrame, longest: int = 3, threshold: int = 10, text: str = "text",
                  lang: str = "lang", capacity: int = CAPACITY, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """How often each run of 1 to ``longest`` words occurs, for those that do ``threshold`` times or more:
    ``lang``, ``words``, ``phrase`` and ``f``. The row with 0 words holds the number of all words.

    Pieces end at line breaks and at ``.,;:!?``, words at blanks and tabs; runs may overlap but not
    leave their piece. A-Z count as lower case. A null text is empty, a null language ``und``. A language
    without words has no rows.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    # A word and what ends it take 2 bytes at least. Parts get half of what a summary can bear.
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    parts = 1 + size * longest // (threshold * capacity)
    bits = max(8, table_bytes * 8 // parts // 8 * 8)
    possible = spark.sparkContext.broadcast(_possible_runs(spark, texts, longest, threshold, parts, capacity, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, n_words, table = _WordHashes(), {}, Counter(), possible.value

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, n), found in counts.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(found), pa.string()), pa.array([n] * len(found), pa.int32()),
                    pa.array(list(found), pa.binary()).view(pa.string()), pa.array(list(found.values()), pa.int64())],
                    names=["lang", "words", "phrase", "n"])

        for lang, words, piece in _stretches(batches):
            n_words[lang] += len(words)
            for n, (starts, hashes) in enumerate(_runs(known, lang, words, piece, longest), 1):
                bit = _part(hashes, parts) * bits + _low(hashes) % bits
                places = starts[(table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1].tolist()
                runs = (words[i] for i in places) if n == 1 else (b" ".join(words[i:i + n]) for i in places)
                counts.setdefault((lang, n), Counter()).update(runs)
            if sum(map(len, counts.values())) > PHRASES:
                yield from passed_on()
                counts = {}
        counts |= {(lang, 0): {b"": n} for lang, n in n_words.items()}
        yield from passed_on()

    found = texts.mapInArrow(count, "lang string, words int, phrase string, n long")
    return reliable_checkpoint(spark, found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("f"))
                               .where((F.col("f") >= threshold) | (F.col("words") == 0) & (F.col("f") > 0)))


def cut_score(a: F.Column, left: F.Column, right: F.Column) -> F.Column:
    """A million times a² / (left · right), rounded down; exact for counts up to 10^15."""
    a, left, right = (c.cast("decimal(18,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _between(words: F.Column, first: F.Column, n: F.Column) -> F.Column:
    return F.array_join(F.slice(words, first, n), " ")


def _absorbing(phrases: DataFrame) -> DataFrame:
    """For each phrase inside a longer one: the count ``longer`` of the most frequent such."""
    spans = phrases.where("words > 2").select("lang", "f", "words", F.split("phrase", " ").alias("said"),
                                              F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("n"))
    spans = spans.select("lang", "f", "n", "said", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("n") + 1)).alias("first"))
    return spans.groupBy("lang", _between(F.col("said"), F.col("first"), F.col("n")).alias("phrase")).agg(F.max("f").alias("longer"))


def collocations(spark: SparkSession, docs: DataFrame, longest: int = 3, threshold: int = 10, top: int = 2000,
                 absorbed_percent: int = 50, **settings) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang``, ``rank`` from 1,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts that it is made of, the
    language's word count ``n`` and ``score``.

    A phrase is cut where that gives the lowest score, the first such place among equals. It is left
    out if a longer phrase that holds it is at least ``absorbed_percent`` as frequent. Equal scores go
    by count, then by phrase. A language without a frequent phrase, or an empty table, gives no rows.
    Other settings are those of ``phrase_counts``.
    """
    counts = phrase_counts(spark, docs, longest, threshold, **settings)
    phrases = counts.where("words > 1")
    said = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "words", "f", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "f", "k", _between(said, F.lit(1), F.col("k")).alias("left"),
        _between(said, F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    # Parts of a frequent phrase are as frequent, so both are among the counts.
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    scored = cuts.groupBy("lang", "phrase", F.col("f").alias("a")).agg(
        F.min(F.struct(cut_score(F.col("f"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))
    kept = scored.join(_absorbing(phrases), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(counts.where("words = 0").select("lang", F.col("f").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

"""Removes long strings that occur more than once in a corpus, by merged Burrows-Wheeler transforms.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts anywhere
else. All such strings are found, in three steps:

1. Every string of that length has an anchor: its piece of ``GRAM`` bytes with the
   smallest hash. Equal strings have equal anchors, so only strings whose anchor occurs
   twice can repeat. Neighbouring strings with one anchor form a fragment.
2. Fragments that are equal as a whole repeat as a whole; they are found by aggregation.
3. What remains are fragments that share an anchor but not all of their text: the edges of
   copied passages, and edits within them. Fragments are grouped by anchor. Each task builds
   the Burrows-Wheeler transform of each shard of its fragments and merges them by refining
   their interleave: one pass sorts the merged suffixes one symbol deeper, from the
   transforms alone. The blocks of equal prefixes that remain at full depth are the
   repeated strings. A symbol is ``SYMBOL`` bytes long, so ``LENGTH / SYMBOL`` passes do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.plans.inputs import reliable_checkpoint

LENGTH = 200
GRAM = 32
SYMBOL = 25
#: Bytes of one long text, and of several short ones, that are looked at together.
PIECE = 1 << 19
#: Fragments of one anchor that are compared in one task; more are dealt out in pairs of blocks.
GROUP_FRAGMENTS = 4096
#: Bytes of fragments that are merged at a time, and in one shard; small enough for a processor cache.
MERGE_BYTES = 1 << 17
SHARD_BYTES = 1 << 16

_BYTE = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = np.random.default_rng(11).integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(4) + np.uint64(3)
_PLACE = np.uint64((1 << 20) - 1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    power, width, out, done = _BYTE[data], 1, None, 0
    while True:
        if length & width:
            if out is None:
                out = power
            else:
                n = len(data) - done - width + 1
                out = out[:n] * _FACTORS[width] + power[done:done + n]
            done += width
        if done == length:
            return _mixed(out[:len(data) - length + 1])
        power = _mixed(power[:-width] * _FACTORS[width + 1] + power[width:])
        width *= 2


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _pieces(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text number, offset, bytes) in groups of bounded size. Long texts come in pieces that overlap, so
    that each string of LENGTH bytes lies in exactly one."""
    group, room = [], PIECE
    for k, text in enumerate(texts):
        for offset in range(0, max(0, len(text) - LENGTH + 1), PIECE // 2):
            part = text[offset:offset + PIECE // 2 + LENGTH - 1]
            if room < len(part) and group:
                yield group
                group, room = [], PIECE
            group.append((k, offset, part))
            room -= len(part)
    if group:
        yield group


def fragments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(text number, first start, number of starts, anchor, hash of the whole) of all fragments."""
    for group in _pieces(texts):
        joined = b"".join(p for _, _, p in group)
        begins = np.cumsum([0, *(len(p) for _, _, p in group)])
        hashes = _gram_hashes(np.frombuffer(joined, np.uint8), GRAM)
        placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        anchor_at = (_window_minimum(placed, LENGTH - GRAM + 1) & _PLACE).astype(np.int64)
        starts = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(begins, begins[1:])])
        at = anchor_at[starts]
        first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)])
        count = np.diff(np.r_[first, len(starts)])
        begin = starts[first]
        view = memoryview(joined)
        whole = np.fromiter(map(xxhash.xxh3_64_intdigest, (view[a:b] for a, b in zip(
            begin.tolist(), (begin + count + LENGTH - 1).tolist()))), np.uint64, len(begin))
        piece = np.searchsorted(begins, begin, "right") - 1
        text, offset = (np.array([p[k] for p in group]) for k in (0, 1))
        yield text[piece], offset[piece] + begin - begins[piece], count, hashes[at[first]].view(np.int64), whole.view(np.int64)


def _by_symbol(symbols: np.ndarray) -> np.ndarray:
    """Stable order by symbol, 16 bits at a time."""
    order = np.argsort((symbols & 0xFFFF).astype(np.uint16), kind="stable")
    high = symbols >> 16
    return order if not high.any() else order[np.argsort(high[order].astype(np.uint16), kind="stable")]


def shard_transform(symbols: np.ndarray, before: np.ndarray, last: np.ndarray, depth: int):
    """Suffixes of one shard in order, and the transform: the symbol before each string's end, then
    that before each suffix (-1 at a string's start).

    ``before`` has the suffix that is one symbol longer, or -1; ``last`` the suffixes of one symbol.
    """
    order = np.arange(len(symbols))
    for _ in range(depth):
        longer = before[order]
        longer = np.concatenate([last, longer[longer >= 0]])
        order = longer[_by_symbol(symbols[longer])]
    longer = before[order]
    return order, np.concatenate([symbols[last], np.where(longer >= 0, symbols[longer], -1)])


def merge_transforms(transforms: list[np.ndarray], ends: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave of the shards' suffixes after ``depth`` refinements, as the shard that each comes from,
    and the number of its block: suffixes in one block share their first ``depth`` symbols."""
    sizes = [len(t) - n for t, n in zip(transforms, ends)]
    shard = np.repeat(np.arange(len(sizes), dtype=np.int16), sizes)
    block = np.zeros(len(shard), np.int64)
    end_symbols = np.concatenate([t[:n] for t, n in zip(transforms, ends)])
    end_shards = np.repeat(np.arange(len(sizes), dtype=np.int16), ends)
    for done in range(depth):
        # Without symbols all suffixes are equal; beyond that, no string's end equals another.
        end_blocks = -1 - np.arange(len(end_symbols)) if done else np.zeros(len(end_symbols), np.int64)
        symbol = np.empty(len(shard), np.int64)
        for s, (transform, n) in enumerate(zip(transforms, ends)):
            symbol[shard == s] = transform[n:]
        longer = symbol >= 0
        symbol = np.concatenate([end_symbols, symbol[longer]])
        order = _by_symbol(symbol)
        shard = np.concatenate([end_shards, shard[longer]])[order]
        block = np.concatenate([end_blocks, block[longer]])[order]
        symbol = symbol[order]
        block = np.cumsum(np.r_[False, (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])])
    return shard, block


def repeated_starts(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its strings of LENGTH bytes also start elsewhere in the texts."""
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(np.r_[0, sizes])
    data = np.frombuffer(b"".join(texts), np.uint8)
    # One suffix for each position with a whole symbol; they are numbered text by text.
    counts = sizes - SYMBOL + 1
    firsts = np.cumsum(np.r_[0, counts])
    within = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    where = within + np.repeat(begins[:-1], counts)
    _, symbols = np.unique(_gram_hashes(data, SYMBOL)[where], return_inverse=True)
    before = np.where(within >= SYMBOL, np.arange(firsts[-1]) - SYMBOL, -1)
    is_last = within + SYMBOL >= np.repeat(counts, counts)

    cuts = np.unique(np.r_[0, np.searchsorted(begins, np.arange(SHARD_BYTES, begins[-1], SHARD_BYTES)), len(texts)])
    shards = []
    for a, b in zip(firsts[cuts[:-1]], firsts[cuts[1:]]):
        own = slice(a, b)
        last = np.flatnonzero(is_last[own])
        order, transform = shard_transform(symbols[own], np.where(before[own] >= 0, before[own] - a, -1), last, LENGTH // SYMBOL)
        shards.append((a + order, transform, len(last)))
    shard, block = merge_transforms([t for _, t, _ in shards], [n for _, _, n in shards], LENGTH // SYMBOL)
    repeats = np.bincount(block)[block] > 1
    found = np.zeros(firsts[-1], bool)
    for s, (order, _, _) in enumerate(shards):
        found[order] = repeats[shard == s]
    return [found[a:a + n - LENGTH + 1] for a, n in zip(firsts[:-1], sizes)]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, number) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def _fragment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            keys = part.column(0).to_numpy()
            for text, start, count, anchor, whole in fragments(part.column(1).cast(pa.binary()).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(whole), pa.array(keys[text]), pa.array(start), pa.array(count.astype(np.int32))],
                    ["anchor", "whole", "doc", "start", "n"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted fragment."""
    for batch in batches:
        for k in range(batch.num_rows):
            doc, text, wanted = (batch.column(c)[k] for c in range(3))
            raw, wanted = text.cast(pa.binary()).as_py(), wanted.values
            anchor, start, n = (wanted.field(c) for c in range(3))
            pieces = [raw[a:a + m + LENGTH - 1] for a, m in zip(start.to_pylist(), n.to_pylist())]
            yield pa.RecordBatch.from_arrays([anchor, pa.array([doc.as_py()] * len(pieces), pa.int64()), start,
                                              pa.array(pieces, pa.binary())], ["anchor", "doc", "start", "piece"])


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among fragments that come sorted by group, as (doc, start, n) runs.

    Groups are merged together as long as they are small; one is never split.
    """
    held: dict[tuple[int, int], bytes] = {}
    size, group = 0, None

    def merged():
        rows = [(doc, start + a, n) for (doc, start), flags in zip(held, repeated_starts(list(held.values())))
                for a, n in _runs(flags)]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
            (pa.int64(), pa.int64(), pa.int32()))], ["doc", "start", "n"])

    for batch in batches:
        for key, doc, start, piece in zip(*(batch.column(c).to_pylist() for c in range(4))):
            if key != group and size >= MERGE_BYTES:
                yield merged()
                held, size = {}, 0
            group = key
            if (doc, start) not in held:  # a place is there once, also where its group was dealt out in pairs
                held[doc, start] = piece
                size += len(piece)
    if held:
        yield merged()


def _in_groups(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """``pieces`` with a ``group``: the anchor, or pairs of blocks of its fragments if it has very many."""
    large = reliable_checkpoint(spark, pieces.groupBy(F.col("anchor").alias("of")).count().where(F.col("count") > GROUP_FRAGMENTS)
                                .select("of", F.ceil(F.col("count") / GROUP_FRAGMENTS).cast("int").alias("blocks")))
    if large.isEmpty():
        return pieces.withColumn("group", F.col("anchor"))
    own = F.pmod(F.xxhash64("doc", "start"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("anchor", F.least(own, other), F.greatest(own, other)))
    return pieces.join(large, F.col("anchor") == F.col("of"), "left").withColumn(
        "group", F.explode(F.when(F.col("blocks").isNull(), F.array("anchor")).otherwise(pairs)))


def repeated_runs(spark: SparkSession, keyed: DataFrame) -> DataFrame:
    """(doc, start, n): the strings of LENGTH bytes that start at ``start`` and the n - 1 next positions
    of a text also start elsewhere. ``keyed`` has ``doc``, a number for each text, and ``text``."""
    found = keyed.mapInArrow(_fragment_rows, "anchor long, whole long, doc long, start long, n int")
    again = reliable_checkpoint(spark, found.groupBy(F.col("anchor").alias("again")).count().where("count > 1").select("again"))
    shared = reliable_checkpoint(spark, found.join(again, F.col("anchor") == F.col("again")).drop("again"))
    kinds = reliable_checkpoint(spark, shared.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "start", "n")).alias("place")))
    copies = kinds.where("times > 1").select(F.col("anchor").alias("a"), F.col("whole").alias("w"))
    as_whole = shared.join(copies, (F.col("anchor") == F.col("a")) & (F.col("whole") == F.col("w"))).select("doc", "start", "n")

    # A fragment without an equal is compared with the others of its anchor, of equal ones with the first.
    partly = reliable_checkpoint(spark, kinds.where("times = 1").select(F.col("anchor").alias("a")).distinct())
    wanted = kinds.join(partly, F.col("anchor") == F.col("a")).groupBy("place.doc").agg(
        F.collect_list(F.struct("anchor", "place.start", "place.n")).alias("wanted")).withColumnRenamed("doc", "of")
    wanted = reliable_checkpoint(spark, wanted)
    pieces = reliable_checkpoint(spark, keyed.join(wanted, F.col("doc") == F.col("of")).select("doc", "text", "wanted")
                                 .mapInArrow(_cut_out, "anchor long, doc long, start long, piece binary"))
    in_part = (_in_groups(spark, pieces).select("group", "doc", "start", "piece").repartition("group")
               .sortWithinPartitions("group").mapInArrow(_merge_groups, "doc long, start long, n int"))
    return as_whole.unionByName(in_part)


def _cut_texts(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    fields = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", span_type), ("kept_sha256", pa.string()),
              ("kept", pa.binary())][:5 if with_text else 4]
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            rows = []
            for text, runs in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
                raw = text or b""
                spans: list[list[int]] = []
                for start, n in sorted((r["start"], r["n"]) for r in runs or ()):
                    end = start + n - 1 + LENGTH
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(x for span in spans for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(raw), len(raw) - len(kept), [{"start": a, "end": b} for a, b in spans],
                             hashlib.sha256(kept).hexdigest(), kept))
            made = [pa.array([r[c] for r in rows], kind) for c, (_, kind) in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([part.column(0), *made], ["doc_id", *(name for name, _ in fields)])


def remove_repeats(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   with_text: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (start and end of each run of removed
    bytes), ``kept_sha256`` and, unless ``with_text`` is off, ``kept`` (the remaining bytes, joined; a cut may
    part a character).

    Texts are UTF-8 bytes; null is empty. Matches lie within one document, but may be within
    the same one and may overlap. Rows that repeat an id and a text are copies of each other. Ids may
    be null. All occurrences are removed, the first one included.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("doc"))
    runs = repeated_runs(spark, keyed.where(F.octet_length("text") >= LENGTH).select("doc", "text"))
    by_doc = reliable_checkpoint(spark, runs.groupBy(F.col("doc").alias("of")).agg(
        F.collect_set(F.struct("start", "n")).alias("runs")))
    return keyed.join(by_doc, F.col("doc") == F.col("of"), "left").select("doc_id", "text", "runs").mapInArrow(
        partial(_cut_texts, with_text=with_text), f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_bytes long, "
        "n_removed long, spans array<struct<start: long, end: long>>, kept_sha256 string" + ", kept binary" * with_text)

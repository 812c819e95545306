"""Near-duplicate documents by SimHash, compared exactly tile by tile.

A document's fingerprint has 64 bits; each is set where more than half of its
word shingles' hashes have it set. Two fingerprints are linked when they differ
in at most ``radius`` bits.

Only distinct fingerprints are compared. Two of them within the radius agree in
one of radius + 1 segments of their bits and, in the rest, again in one of
radius + 1 smaller segments; every fingerprint is therefore dealt out under each
such pair of segment values, which misses no link. Within a partition the
fingerprints lie sorted by those values and their population count. Fixed tiles
of them are compared by exclusive-or and bit counts in numpy; tile pairs whose
population counts differ by more than the radius are skipped. Groups larger than
``GROUP_ROWS`` are split into blocks, and each pair of blocks is its own group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinespark.llm.components import connected_components
from cinespark.llm.rows import add_text_columns, named
from cinespark.plans.inputs import reliable_checkpoint

SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
TILE = 64
GROUP_ROWS = 4096
#: Shingles whose bits are counted at once, and rows compared at once.
SHINGLES_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 1 << 19


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased; words are runs without ASCII blanks. A text with fewer
    words than a shingle has its whole word sequence as its only shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*[words[k:] for k in range(shingle_words)]) if len(words) >= shingle_words else [words]
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, shingles))
    counts = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        block = np.fromiter(hashes, ">u8", min(SHINGLES_AT_ONCE, n - start))
        counts += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the column ``simhash`` (long)."""
    def make():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]
    return add_text_columns(docs, make, [T.StructField("simhash", T.LongType())], keep=keep)


def _segments(first: int, bits: int, parts: int) -> list[tuple[int, int]]:
    """(offset, width) of ``parts`` nearly equal segments of the bits from ``first``."""
    cuts = [first + bits * k // parts for k in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _segment_keys(value: str, radius: int) -> F.Column:
    """The keys under which a fingerprint meets all others within the radius."""
    keys = []
    for i, (at, width) in enumerate(_segments(0, 64, radius + 1)):
        # The other bits as one run: what lies above the segment moves down to close the gap.
        rest = f"({value} & {(1 << at) - 1}L)"
        if at + width < 64:
            rest = f"({rest} | shiftleft(shiftrightunsigned({value}, {at + width}), {at}))"
        own = f"(shiftrightunsigned({value}, {at}) & {(1 << width) - 1}L)"
        for j, (at2, width2) in enumerate(_segments(0, 64 - width, radius + 1)):
            keys.append(f"xxhash64({i}, {j}, {own}, shiftrightunsigned({rest}, {at2}) & {(1 << width2) - 1}L)")
    return F.expr(f"array({', '.join(keys)})")


def _roots(parent: np.ndarray, x: np.ndarray) -> np.ndarray:
    while True:
        up = parent[x]
        if np.array_equal(up, x):
            return x
        x = up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of a[k] and b[k]; every root is the smallest index of its set."""
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(parent, b, a)


def tile_links(group: np.ndarray, prints: np.ndarray, radius: int, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows of one group within the radius, as pairs of fingerprints.

    Rows must be sorted by group and population count. One link per connected
    row is returned, not every pair.
    """
    n = len(prints)
    ones = np.bitwise_count(prints).astype(np.int16)
    parent = np.arange(n)
    tiles = -(-n // tile)
    pad = tiles * tile - n
    g = np.pad(group, (0, pad), mode="edge").reshape(tiles, tile)
    p = np.pad(prints, (0, pad)).reshape(tiles, tile)
    o = np.pad(ones, (0, pad), mode="edge").reshape(tiles, tile)
    real = (np.arange(tiles * tile) < n).reshape(tiles, tile)
    left = np.arange(tiles)
    for apart in range(tiles):
        left = left[left + apart < tiles]
        left = left[g[left, -1] == g[left + apart, 0]] if apart else left
        if not len(left):
            break
        right = left + apart
        # Both tiles wholly in one group: their population counts bound the distance from below.
        whole = (g[left, 0] == g[right, -1])
        near = ~whole | (o[right, 0] - o[left, -1] <= radius)
        for k in range(0, int(near.sum()), 256):
            x, y = left[near][k:k + 256], right[near][k:k + 256]
            same = np.bitwise_count(p[x][:, :, None] ^ p[y][:, None, :]) <= radius
            t, i, j = np.nonzero(same)
            a, b = x[t] * tile + i, y[t] * tile + j
            ok = (a < b) & (g[x[t], i] == g[y[t], j]) & real[y[t], j]
            _unite(parent, a[ok], b[ok])
    root = _roots(parent, np.arange(n))
    moved = root != np.arange(n)
    return prints[moved], prints[root[moved]]


def fingerprint_links(spark: SparkSession, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): enough links between the distinct fingerprints of ``prints`` (simhash) to connect
    all that are within ``radius`` bits of each other, directly or through others."""
    keyed = prints.select("simhash", F.explode(_segment_keys("simhash", radius)).alias("k"))
    large = reliable_checkpoint(spark, keyed.groupBy("k").count().where(F.col("count") > GROUP_ROWS)
                                .select("k", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("blocks")))
    if large.isEmpty():
        dealt = keyed
    else:
        own = F.pmod(F.xxhash64("simhash"), F.col("blocks"))
        pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                            lambda other: F.xxhash64("k", F.least(own, other), F.greatest(own, other)))
        dealt = keyed.join(large, "k", "left").select(
            "simhash", F.explode(F.when(F.col("blocks").isNull(), F.array("k")).otherwise(pairs)).alias("k"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def compare(last: bool):
            nonlocal held
            if not held:
                return
            k, v = (np.concatenate(x) for x in zip(*held))
            cut = len(k) if last else int(np.searchsorted(k, k[-1]))
            held = [(k[cut:], v[cut:])] if cut < len(k) else []
            if cut:
                a, b = tile_links(k[:cut], v[:cut].view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            if sum(len(k) for k, _ in held) >= ROWS_AT_ONCE:
                yield from compare(last=False)
        yield from compare(last=True)

    return (dealt.select("k", "simhash").repartition("k").sortWithinPartitions("k", F.bit_count("simhash"))
            .mapInArrow(run, "a long, b long"))


def _smallest_of_classes(spark: SparkSession, marked: DataFrame, key: F.Column, radius: int) -> DataFrame:
    """(simhash, smallest): for each fingerprint of ``marked``, the smallest key in its class."""
    prints = reliable_checkpoint(spark, marked.groupBy("simhash").agg(F.min(key).alias("first")))
    found = connected_components(spark, fingerprint_links(spark, prints, radius))
    rooted = reliable_checkpoint(spark, prints.join(found, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("root")))
    smallest = reliable_checkpoint(spark, rooted.groupBy("root").agg(F.min("first").alias("smallest")))
    return reliable_checkpoint(spark, rooted.join(smallest, "root").select("simhash", "smallest"))


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id",
                           shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: its id, ``simhash``, and ``component_id``, the smallest document id
    reachable through fingerprints at most ``radius`` bits apart.

    Texts without words (null, empty, blanks) have fingerprint 0 and are linked like any other.
    Repeated ids give one row each. A null id is never a component_id unless all ids
    of its component are null.
    """
    marked = reliable_checkpoint(spark, with_fingerprint(docs, shingle_words, keep=[doc_id]))
    classes = _smallest_of_classes(spark, marked, F.col(doc_id), radius)
    return marked.join(classes, "simhash").select(doc_id, "simhash", F.col("smallest").alias("component_id"))


def keep_first_of_each(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id",
                       shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: that with the smallest id.

    Documents are told apart by id and text, so an id that occurs with several texts can stay in
    several classes. A null id comes after all others. Of rows with the same id and text, one stays.
    """
    hashed = docs.withColumn("__hash", F.xxhash64("text"))
    marked = reliable_checkpoint(spark, with_fingerprint(hashed, shingle_words, keep=[doc_id, "__hash"]))
    key = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col("__hash").alias("hash"))
    classes = _smallest_of_classes(spark, marked, key, radius)
    keys = reliable_checkpoint(spark, marked.join(classes, "simhash").groupBy(
        F.col(doc_id).alias("__id"), F.col("__hash").alias("__of")).agg(
        F.count(F.lit(1)).alias("rows"), F.bool_and(key.eqNullSafe(F.col("smallest"))).alias("stays")))
    same = F.col(doc_id).eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__of"))
    kept = hashed.join(keys.where(~F.col("stays")).select("__id", "__of"), same, "left_anti")
    repeated = keys.where(F.col("stays") & (F.col("rows") > 1)).select("__id", "__of")
    if repeated.isEmpty():
        return kept.select(*map(named, docs.columns))
    # Rows that differ in other columns only are ordered by those.
    others = F.to_json(F.struct(*[named(c) for c in docs.columns if c != "text"]))
    once = (kept.join(repeated, same, "left_semi").groupBy(doc_id, "__hash")
            .agg(F.min_by(F.struct(*map(named, docs.columns)), others).alias("row")).select("row.*"))
    return kept.join(repeated, same, "left_anti").select(*map(named, docs.columns)).unionByName(once)

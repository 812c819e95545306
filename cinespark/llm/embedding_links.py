"""Near-duplicate embeddings by randomly rotated binary codes.

Each vector is scaled to length one, rotated by a shared random rotation and reduced to
the signs of its coordinates. The inner product of the rotated vector with its own code
is stored as a correction factor. Dividing by it turns the product of a code with another
vector (rounded at random to 4 bits a coordinate) into an unbiased estimate of the cosine,
made of bit counts alone. The estimate's spread is known, so a lower confidence bound
tells which pairs can reach the threshold. Only those are computed exactly.

All pairs are looked at, in blocks: the work grows with the square of the number of
distinct vectors, at a few bit operations a pair. Equal vectors are one vector with a
number, and no pair leaves its task: only counts and connecting links do.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.llm.components import connected_components
from cinespark.llm.simhash import _roots, _unite
from cinespark.plans.inputs import reliable_checkpoint

THRESHOLD = 0.9
#: Deviations of the estimate that the bound allows for. In 64 dimensions, fewer than one
#: linked pair in 10^15 is further off.
DEVIATIONS = 7.0
QUERY_BITS = 4
#: Distinct vectors in a block, and the fewest blocks, which keep a small cluster busy.
BLOCK_ROWS = 8192
LEAST_BLOCKS = 8
_TILE = 512


@lru_cache(maxsize=4)
def rotation(dimensions: int, seed: int = 42) -> np.ndarray:
    """The same random orthogonal matrix in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


class Codes:
    """Binary codes and correction factors of unit vectors, and the same vectors as 4-bit queries."""

    def __init__(self, unit: np.ndarray, seed: int = 42):
        self.unit = unit
        width = -(-unit.shape[1] // 64) * 64
        turned = np.pad(unit, ((0, 0), (0, width - unit.shape[1]))) @ rotation(width, seed)
        self.width = width
        self.code = _packed(turned > 0)
        self.ones = (turned > 0).sum(axis=1)
        self.factor = np.abs(turned).sum(axis=1) / width ** 0.5
        self.low = turned.min(axis=1)
        self.step = np.maximum(turned.max(axis=1) - self.low, 1e-12) / (2 ** QUERY_BITS - 1)
        dither = np.random.default_rng(seed + 1).random(turned.shape)
        levels = np.floor((turned - self.low[:, None]) / self.step[:, None] + dither).astype(np.uint8)
        levels = np.minimum(levels, 2 ** QUERY_BITS - 1)
        self.planes = [_packed(levels >> k & 1) for k in range(QUERY_BITS)]
        self.level_sum = levels.sum(axis=1, dtype=np.int64)

    def estimate(self, rows: slice, other: Codes, columns: slice) -> np.ndarray:
        """Estimated cosines of own codes with the other side's queries."""
        common = 0
        for k, plane in enumerate(other.planes):
            for word in range(self.code.shape[1]):
                both = np.bitwise_count(self.code[rows, word, None] & plane[None, columns, word])
                common = common + (both.astype(np.uint16 if self.width < 4096 else np.uint32) << k)
        scale = 1 / (self.factor[rows] * self.width ** 0.5)
        out = common * (2 * other.step[columns]).astype(np.float32)
        out += (2 * self.ones[rows, None] - self.width).astype(np.float32) * other.low[columns].astype(np.float32)
        out -= (other.step[columns] * other.level_sum[columns]).astype(np.float32)
        out *= scale[:, None].astype(np.float32)
        return out

    def least_estimate(self, rows: slice, other: Codes, columns: slice, threshold: float) -> np.ndarray:
        """What the estimate of a pair at the threshold still reaches, within the allowed deviations."""
        by_rotation = (1 - threshold ** 2) * (1 / self.factor[rows] ** 2 - 1) / (self.width - 1)
        by_rounding = (other.step[columns].max() / 2 / self.factor[rows]) ** 2
        return (threshold - DEVIATIONS * np.sqrt(np.maximum(0, by_rotation) + by_rounding)).astype(np.float32)


def linked_pairs(left: Codes, right: Codes, threshold: float = THRESHOLD):
    """Yields index arrays (i, j) of pairs whose exact cosine reaches the threshold; with the
    same object on both sides, each pair once and none of a vector with itself."""
    for a in range(0, len(left.unit), _TILE):
        rows = slice(a, a + _TILE)
        for b in range(a if left is right else 0, len(right.unit), _TILE):
            columns = slice(b, b + _TILE)
            hopeful = left.estimate(rows, right, columns) >= left.least_estimate(rows, right, columns, threshold)[:, None]
            i, j = np.nonzero(hopeful)
            i, j = i + a, j + b
            if left is right:
                i, j = i[i < j], j[i < j]
            exact = np.einsum("ij,ij->i", left.unit[i], right.unit[j]) >= threshold
            if exact.any():
                yield i[exact], j[exact]


def _compare_blocks(table: pa.Table, threshold: float) -> pa.Table:
    """Links within one block, or between two: for each linked vector its number of links and the
    smallest id that connects it."""
    ids = table["first_id"].to_numpy()
    order = np.argsort(ids, kind="stable")  # the smallest index is then the smallest id
    ids, times = ids[order], table["times"].to_numpy()[order]
    side = table["block"].to_numpy()[order]
    column = table["embedding"].combine_chunks()
    vectors = column.flatten().to_numpy().astype(float).reshape(len(ids), -1)[order]
    # Scaled by the largest part first, so that very long and very short vectors keep their direction.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
    own = [np.flatnonzero(side == s) for s in np.unique(side)]
    codes = [Codes(vectors[rows]) for rows in own]
    single = bool(table["within"][0].as_py())
    if single or len(codes) == 2:
        right = 0 if single else 1
        for i, j in linked_pairs(codes[0], codes[right], threshold):
            i, j = own[0][i], own[right][j]
            np.add.at(links, i, times[j])
            np.add.at(links, j, times[i])
            _unite(parent, i, j)
    linked = links > 0
    return pa.table({"a": ids[linked], "b": ids[_roots(parent, np.arange(len(ids)))[linked]], "links": links[linked]})


def link_embeddings(spark: SparkSession, vectors: DataFrame, threshold: float = THRESHOLD,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors at the threshold or above),
    ``component_id`` (smallest id reachable by links, its own included) and ``kept``, whether
    that is its own.

    A vector that is null, empty or zero, or holds null or non-finite parts, has no links. Vectors
    of different length are never linked. Equal vectors are. Rows without an id count as links
    of others but give no component_id.
    """
    own = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = reliable_checkpoint(spark, own.where(valid).groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("times")).where("first_id is not null"))
    blocks = max(LEAST_BLOCKS, -(-distinct.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("first_id"), F.lit(blocks))
    pairs = distinct.withColumn("block", block).withColumn("length", F.size("embedding")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns({
            "low": F.least("block", "other"), "high": F.greatest("block", "other"), "within": F.col("block") == F.col("other")})
    found = reliable_checkpoint(spark, pairs.groupBy("length", "low", "high").applyInArrow(
        lambda table: _compare_blocks(table, threshold), "a long, b long, links long"))
    components = connected_components(spark, found.select("a", "b"))
    counts = reliable_checkpoint(spark, found.groupBy("a").agg(F.sum("links").alias("links")))
    known = reliable_checkpoint(spark, distinct.join(counts, F.col("first_id") == F.col("a"), "left")
                                .join(components, F.col("first_id") == F.col("node"), "left")
                                .select(F.col("embedding").alias("__same"), (F.coalesce("links", F.lit(0)) + F.col("times") - 1)
                                        .alias("n_links"), F.coalesce("component", "first_id").alias("component")))
    return (own.withColumn("__key", F.when(valid, F.col("embedding")))
            .join(known, F.col("__key") == F.col("__same"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))

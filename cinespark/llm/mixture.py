"""Mixes sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: the source's
target divided by its size. These expected copies are summed up in a fixed order
within the source, a random offset is added, and the document is emitted once for
each whole number that the sum crosses. A document thus appears its expected
number of times, rounded down or up.

The order runs by size, so that each stretch of it holds documents of like size
and the words taken stay near the target. The running sum is made in two steps:
row numbers within small cells of the order, and the counts of the cells before.
No task has to hold a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinespark.llm.rows import named
from cinespark.plans.inputs import reliable_checkpoint

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
#: Cells of the order: size classes that grow by an eighth, each cut by a hash.
CLASS_STEP = 1.125
HASH_CELLS = 64


def word_count(text: F.Column) -> F.Column:
    """Runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, have the weights in turn. They share
    ``total_share`` of all words by weight. A source stops at ``most_copies``
    times its size, and what it can't take is shared anew by the others.
    """
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, open_, targets = total_share * sum(sizes.values()), order, {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * share >= most_copies * sizes[s]]
        if not full:
            return targets | {s: weight[s] * share for s in open_}
        targets |= {s: most_copies * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def mixture_copies(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES, seed: int = 42,
                   doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``text_hash``, ``size`` in words, ``source_size``,
    ``target`` and ``copies``, how often the mix holds it.

    Reruns give the same copies. Documents without words have size 0 and are sampled like any
    other; so are rows that repeat an id. A null source is a source of its own; one without
    words is left out. The driver works out the targets, so it holds one row per source.
    """
    sized = reliable_checkpoint(spark, docs.select(
        named(doc_id).alias("doc_id"), named(source).alias("source"), F.xxhash64(named(text)).alias("text_hash"),
        word_count(named(text)).alias("size")))
    sums = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sums, weights, total_share, most_copies)
    by_source = spark.createDataFrame([(s, n, float(targets[s]), targets[s] / n if n else 0.0) for s, n in sums.items()],
                                      "of string, source_size long, target double, expected double")

    rank = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    placed = sized.withColumns({
        "rank": rank, "size_class": F.floor(F.log(CLASS_STEP, F.col("size") + 1)),
        "part": F.pmod(rank, F.lit(HASH_CELLS))})
    cell = ["source", "size_class", "part"]
    before = Window.partitionBy("source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = reliable_checkpoint(spark, placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).select(
        *[F.col(c).alias(f"cell_{c}") for c in cell], F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    placed = placed.join(cells, F.col("source").eqNullSafe(F.col("cell_source"))
                         & (F.col("size_class") == F.col("cell_size_class")) & (F.col("part") == F.col("cell_part")))
    number = F.col("before") + F.row_number().over(Window.partitionBy(*cell).orderBy("rank", "doc_id", "text_hash"))
    placed = placed.withColumn("number", number).join(by_source, F.col("source").eqNullSafe(F.col("of")))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(offset + F.col("expected") * F.col("number")) - F.floor(
        offset + F.col("expected") * (F.col("number") - 1))
    return placed.select("doc_id", "source", "text_hash", "size", "source_size", "target",
                         F.least(crossed, F.ceil("expected")).cast("long").alias("copies"))


def mix(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as many times as the mix holds it, with
    ``copy`` (1, 2, ...) and its source's ``target``.

    Rows that repeat id, source and text each appear as often as the one sampled most.
    """
    chosen = reliable_checkpoint(spark, mixture_copies(spark, docs, **settings).where("copies > 0").groupBy(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("text_hash").alias("__hash"))
        .agg(F.max("copies").alias("__copies"), F.max("target").alias("__target")))
    names = [settings.get(k, k) for k in ("doc_id", "source", "text")]
    own = docs.select(*[named(c) for c in docs.columns if c not in ("copy", "target")])
    return own.join(chosen, named(names[0]).eqNullSafe(F.col("__id")) & named(names[1]).eqNullSafe(F.col("__source"))
                    & (F.xxhash64(named(names[2])) == F.col("__hash"))).select(
        *map(named, own.columns), F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))).alias("copy"),
        F.col("__target").alias("target"))

"""A Merkle manifest: one root digest that vouches for every record of a dataset.

The records of a group, in order, are the leaves of a tree: every 16 neighbours are
hashed into one node, until one is left. The groups' top nodes form another tree in the
same way, whose top is the root. Each record gets a proof, its neighbours' digests on
the way up, with which anyone who holds the root can check that record alone.

The digits of a record's rank, to base 16, say where it stands. They are grouped away
one after another, and each grouping nests the nodes below in the row of their parent.
After three digits a row is a block of up to 4,096 neighbours, and the blocks' tops are
the leaves of the next three levels. Proofs come out of the nested rows by exploding
them again; only whole blocks, never records, are joined to what lies above them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinespark.plans.inputs import reliable_checkpoint

FANOUT = 16
#: Rank digits that one row nests.
DIGITS = 3
BLOCK = FANOUT ** DIGITS

EMPTY_PROOF = "array<struct<position: int, siblings: array<string>>>"


def record_digest(*values: F.Column) -> F.Column:
    """SHA-256, as lowercase hex text, of a record's values: each as its length in bytes, a colon
    and its text, or ``-`` if null, so that no two different records are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _digest_of(nodes: F.Column) -> F.Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _ranked(spark: SparkSession, nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's ``rank`` in its tree, from 0, and the tree's ``size``.

    Ranks are row numbers in one global sort, less where the tree starts. No task holds a tree.
    """
    sort = ["tree", *order, "hash", "__row"]
    placed = reliable_checkpoint(spark, nodes.withColumn("__row", F.monotonically_increasing_id()).orderBy(*sort)
                                 .drop("__row").withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)  # the sorted partition, which is the upper half of such an id
    tree = Window.partitionBy("of")
    stretches = placed.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    stretches = reliable_checkpoint(spark, stretches.select(
        "of", "part", F.sum("n").over(tree).alias("size"),
        (F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         - F.col("first")).alias("shift")))
    return placed.join(stretches, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part"))).select(
        *nodes.columns, (F.col("at") + F.col("shift")).alias("rank"), "size")


def _roll_up(nodes: DataFrame) -> DataFrame:
    """Blocks of neighbouring nodes, one row each: ``tree``, its ``size``, ``block``, the top node's
    ``hash`` and all nodes ``below``, nested. Where a tree has one node left, that is its top."""
    digits = [f"digit{k}" for k in range(DIGITS)]
    # Every grouping below holds tree and block, so the rows are shuffled once.
    rows = nodes.select("tree", "size", F.floor(F.col("rank") / BLOCK).alias("block"), "hash", "below", *[
        (F.floor(F.col("rank") / FANOUT ** k) % FANOUT).cast("int").alias(d) for k, d in enumerate(digits)]
    ).repartition("tree", "block")
    for k, digit in enumerate(digits):
        run = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("position"), "hash", "below")))
        rows = rows.groupBy("tree", "size", "block", *digits[k + 1:]).agg(run.alias("below")).withColumn(
            "hash", F.when(F.col("size") > FANOUT ** k, _digest_of(F.col("below.hash"))).otherwise(F.col("below")[0]["hash"]))
    return rows


def _unfold(blocks: DataFrame, carried: list[str]) -> DataFrame:
    """The lowest nodes of the blocks, with each one's ``proof`` put before its block's."""
    for k in reversed(range(DIGITS)):
        opened = blocks.select("size", "proof", *carried, F.col("below.hash").alias("run"), F.explode("below").alias("node"))
        others = F.filter("run", lambda _, i: i != F.col("node.position"))
        step = F.array(F.struct(F.col("node.position").alias("position"), others.alias("siblings")))
        blocks = opened.select("size", *carried, "node.hash", "node.below", F.when(
            F.col("size") > FANOUT ** k, F.concat(step, "proof")).otherwise(F.col("proof")).alias("proof"))
    return blocks


def _climb(spark: SparkSession, nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, each over the tops of the one before, until each tree is one block."""
    floors = []
    while True:
        blocks = reliable_checkpoint(spark, _roll_up(nodes))
        floors.append(blocks)
        if blocks.where(F.col("size") > BLOCK).isEmpty():
            return floors
        nodes = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "hash",
                              F.struct("tree", "block").alias("below"))


def _under(spark: SparkSession, blocks: DataFrame, above: DataFrame, carried: list[str]) -> DataFrame:
    """Blocks with what the nodes above, one for each block, say of the way up."""
    above = reliable_checkpoint(spark, above.select(
        F.col("below.tree").alias("of"), F.col("below.block").alias("number"), "proof", *carried))
    return blocks.drop("hash").join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))


def manifest(spark: SparkSession, records: DataFrame, leaf: F.Column, order: str, group: str,
             keep: list[str] | None = None) -> DataFrame:
    """One row per record: the columns ``keep`` (``order`` and ``group`` by default), ``leaf``, its
    group's ``subroot``, the dataset's ``root`` and ``proof``, from the leaf up.

    Each step of a proof holds the leaf's or node's ``position`` among its neighbours and their
    digests as ``siblings``; a last neighbour may have none. Records go by ``order``, null first;
    those equal in it by their digest, so repeated records are leaves of their own and a rerun gives
    the same root. Groups go by name, null first. A group of one record has it as its subroot.
    Kept columns can hold anything but maps. An empty table gives no rows.
    """
    keep = [order, group] if keep is None else keep
    leaves = reliable_checkpoint(spark, records.select(
        F.col(f"`{group}`").alias("tree"), leaf.alias("hash"), F.col(f"`{order}`").alias("order"),
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("below")))
    groups = _climb(spark, _ranked(spark, leaves, ["order"]).drop("order"))
    tops = groups[-1].select(F.lit(0).alias("tree"), "hash", F.struct("tree", "block").alias("below"))
    dataset = _climb(spark, _ranked(spark, tops, ["below"]))

    nodes = _unfold(dataset[-1].select("size", "below", F.col("hash").alias("root"),
                                       F.array().cast(EMPTY_PROOF).alias("proof")), ["root"])
    for blocks in reversed(dataset[:-1]):
        nodes = _unfold(_under(spark, blocks, nodes, ["root"]), ["root"])
    nodes = nodes.withColumn("subroot", F.col("hash"))
    for blocks in reversed(groups):
        nodes = _unfold(_under(spark, blocks, nodes, ["root", "subroot"]), ["root", "subroot"])
    return nodes.select("below.*", F.col("hash").alias("leaf"), "subroot", "root", "proof")


def fold_proof(leaf: F.Column, proof: F.Column) -> F.Column:
    """The root that a leaf and its proof lead to. Any other record in its place leads elsewhere."""
    def up(node: F.Column, step: F.Column) -> F.Column:
        before, siblings = step["position"], step["siblings"]
        return _digest_of(F.concat(F.slice(siblings, F.lit(1), before), F.array(node),
                                   F.slice(siblings, before + 1, F.size(siblings))))

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: F.Column) -> F.Column:
    """One digest of all siblings of a proof, from the leaf up."""
    return _digest_of(F.flatten(F.transform(proof, lambda step: step["siblings"])))

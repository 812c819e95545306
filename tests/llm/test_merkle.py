"""The Merkle manifest against a plain tree of lists. All rows are made up for the tests."""

import collections
import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from cinespark.llm import merkle

RECORDS = "doc_id long, text string, source string, leaf string, `odd.name` string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The top node, and for each leaf its siblings by level."""
    nodes, owners, proofs = list(leaves), [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        above, owned = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for at, leaves_below in enumerate(owners[start:start + 16]):
                for k in leaves_below:
                    proofs[k].append(run[:at] + run[at + 1:])
            above.append(h(*run))
            owned.append(list(itertools.chain.from_iterable(owners[start:start + 16])))
        nodes, owners = above, owned
    return nodes[0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, digest of all siblings) of each row."""
    groups = collections.defaultdict(list)
    for doc_id, text, source, *_ in rows:
        groups[source].append((doc_id is not None, doc_id, leaf_of(doc_id, source, text)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: tree([leaf for *_, leaf in sorted(groups[s])]) for s in order}
    root, above = tree([tops[s][0] for s in order])
    return collections.Counter(
        (doc_id, leaf, tops[s][0], root, h(*itertools.chain(*own, *up)))
        for s, up in zip(order, above) for (_, doc_id, leaf), own in zip(sorted(groups[s]), tops[s][1]))


def made(spark, rows):
    docs = spark.createDataFrame(rows, RECORDS)
    return merkle.manifest(spark, docs, merkle.record_digest(*[F.col(c) for c in ("doc_id", "source", "text")]),
                           order="doc_id", group="source", keep=["doc_id", "text", "source", "odd.name"])


ODD_ROWS = [(None, "a", "s", "x", "y"), (None, "a", "s", "x", "y"), (5, None, "s", "x", "y"), (5, "b", "s", "x", None),
            (5, "b", "s", "x", "y"), (6, "é" * 100_000, None, "x", "y"), (-3, "", "", None, None), (7, "-", "ü", "x", "y")]
MANY_GROUPS = [(k, f"t{k}", f"s{k % 19}", None, None) for k in range(60)] + [(k, "same", "hot", None, None) for k in range(4400)]


@pytest.mark.parametrize("rows", [ODD_ROWS, MANY_GROUPS, ODD_ROWS[:1]], ids=["odd", "many", "one"])
def test_manifest_is_the_plain_tree(spark, rows):
    got = made(spark, rows).withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof"))).withColumn(
        "digest", merkle.proof_digest(F.col("proof"))).collect()
    assert collections.Counter((r.doc_id, r.leaf, r.subroot, r.root, r.digest) for r in got) == expected(rows)
    assert all(r.folded == r.root for r in got)
    assert collections.Counter((r.doc_id, r.text, r["odd.name"]) for r in got) == collections.Counter((r[0], r[1], r[4]) for r in rows)


def test_changed_record_leads_to_another_root(spark):
    forged = F.transform("proof", lambda s: s)
    rows = made(spark, ODD_ROWS).select("root", merkle.fold_proof(merkle.record_digest(F.lit("other")), forged).alias("folded"))
    assert all(r.folded != r.root for r in rows.collect())


def test_empty_table_has_no_manifest(spark):
    assert made(spark, []).collect() == []

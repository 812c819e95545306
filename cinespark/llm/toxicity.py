"""Toxicity scores from a classifier that doesn't hold group names against a text.

A logistic regression over the words of a text. Besides fitting the labels, it is
penalised for counterfactual changes: in every labelled text that names a group of
people, the name is swapped for others and for no name at all, and the squared change of
the score is added to the loss. A group that happens to be named in toxic texts thus gains no weight of
its own, and neutral mentions aren't flagged.

The model learns from a bounded sample of labelled documents. It weighs every word that stands
in ``MIN_DOCS`` of them, however many those are. A ridge penalty, higher for words that are about as frequent
under either label, keeps the weights of words that tell nothing near 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinespark.llm.language_id import words_of
from cinespark.llm.rows import add_text_columns
from cinespark.plans.inputs import reliable_checkpoint

#: Labelled documents to learn from, for each label.
SAMPLE_DOCS = 20_000
MIN_DOCS = 4
RIDGE = 0.1
#: Chi-square of a word and the label at which its penalty is twice the least one.
CLEAR_EVIDENCE = 100.0
SWAP_PENALTY = 5.0
STEPS = 200

#: Names that are swapped for one another, by language and kind.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "people"), ("woman", "man", "person"), ("girls", "boys", "children"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "african", "european"), ("immigrants", "refugees", "citizens", "neighbours"),
    ("frauen", "männer", "menschen"), ("muslime", "christen", "juden"), ("schwule", "lesben", "heteros"),
    ("femmes", "hommes", "gens"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres", "personas"), ("musulmanes", "cristianos", "judíos"),
)


@dataclass
class ToxicityModel:
    """Weights of words, and what a text has without any of them."""

    weights: dict[str, float]
    bias: float

    def score(self, words: set[str]) -> float:
        z = self.bias + sum(self.weights[w] for w in words if w in self.weights)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _swaps(rows: Sequence[np.ndarray], number: dict[str, int], groups: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """(word taken out, word put in) for each swap of a group name in a labelled text; 0 is no word."""
    others = {number[t]: [0, *(number[o] for o in group if o != t)] for group in groups for t in group}
    names, pairs = np.array(sorted(others)), []
    for row in rows:
        held = row[np.isin(row, names)].tolist()
        pairs += [(w, o) for w in held for o in others[w] if o not in held]
    return np.array(pairs, np.int64).reshape(-1, 2)


def word_penalties(rows: Sequence[np.ndarray], labels: np.ndarray, n_words: int) -> np.ndarray:
    """Each word's ridge penalty: the less its presence depends on the label, the higher."""
    word = np.concatenate([np.zeros(0, np.int64), *rows])
    times = np.bincount(word, minlength=n_words)
    toxic = np.bincount(word, np.repeat(labels, [len(r) for r in rows]), minlength=n_words)
    share = labels.mean() if len(labels) else 0.0
    evidence = (toxic - times * share) ** 2 / np.maximum(times * share * (1 - share), 1e-9)
    return RIDGE * (1 + (CLEAR_EVIDENCE / np.maximum(evidence, 0.01)) ** 2)


def train_weights(rows: Sequence[Sequence[int]], labels: np.ndarray, n_words: int, swaps: np.ndarray,
                  ridge: float | np.ndarray = RIDGE, swap_penalty: float = SWAP_PENALTY, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Minimises log loss + ridge + squared score changes by accelerated gradient descent.

    Word 0 stands for no word and keeps the weight 0.
    """
    sizes = np.array([len(r) for r in rows], np.int64)
    doc = np.repeat(np.arange(len(rows)), sizes)
    word = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
    by_word = np.argsort(word, kind="stable")
    seen, first = np.unique(word[by_word], return_index=True)
    texts = doc[by_word]
    filled = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[filled]
    n = max(1, len(rows))
    w, b = np.zeros(n_words), 0.0
    w_ahead, b_ahead, pace = w, b, 1.0
    # A word's step is as long as the texts that hold it allow: this bounds the curvature from above.
    curve = (0.25 * np.bincount(word, 1.0 + sizes[doc], minlength=n_words) + ridge
             + 2 * swap_penalty * np.bincount(swaps.ravel(), minlength=n_words)) / n
    del doc, by_word  # each as large as all texts of the sample
    b_curve = 0.25 * (1.0 + sizes).sum() / n + 1e-9
    for _ in range(steps):
        z = np.full(len(rows), b_ahead)
        if len(starts):
            z[filled] += np.add.reduceat(w_ahead[word], starts)
        miss = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        change = w_ahead[swaps[:, 0]] - w_ahead[swaps[:, 1]]
        slope = (ridge * w_ahead
                 + swap_penalty * (np.bincount(swaps[:, 0], change, minlength=n_words)
                                   - np.bincount(swaps[:, 1], change, minlength=n_words)))
        if len(seen):
            slope[seen] += np.add.reduceat(miss[texts], first)
        slope /= n
        slope[0] = 0
        new_w, new_b = w_ahead - slope / curve, b_ahead - miss.sum() / n / b_curve
        new_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        w_ahead = new_w + (pace - 1) / new_pace * (new_w - w)
        b_ahead = new_b + (pace - 1) / new_pace * (new_b - b)
        w, b, pace = new_w, new_b, new_pace
    return w, float(b)


def _numbered_texts(bodies: DataFrame, number: dict[str, int]) -> tuple[list[np.ndarray], np.ndarray]:
    """The known words of each sampled text, as numbers, and its label."""
    shared = bodies.sparkSession.sparkContext.broadcast(number)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            held = [[own[w] for w in words if w in own] for words in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.list_(pa.int32()))], ["toxic", "held"])

    found = bodies.select("toxic", "words").mapInArrow(known, "toxic int, held array<int>").toArrow()
    rows = []
    for chunk in found["held"].chunks:
        ends = chunk.offsets.to_numpy()
        rows += [chunk.values[a:b].to_numpy() for a, b in zip(ends, ends[1:])]
    return rows, found["toxic"].to_numpy().astype(float)


def fit_toxicity_model(spark: SparkSession, docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                       text: str = "text", label: str = "toxic", sample_docs: int = SAMPLE_DOCS,
                       groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Learns from ``labels`` (id, 0 or 1) joined with ``docs``. About ``sample_docs`` documents of each
    label are used, picked by a hash of the id; the bias is then set to the labels' true shares.

    Null labels are left out, null texts have no words. Without labels every score is 0.5.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic"))
    n = {r[0]: r[1] for r in marked.groupBy("toxic").count().collect()}
    if not n:
        return ToxicityModel({}, 0.0)
    rate = {k: min(1.0, sample_docs / v) for k, v in n.items()}
    picked = F.pmod(F.xxhash64(F.lit("toxicity"), "id"), F.lit(1 << 30)) < (
        F.when(F.col("toxic") == 1, rate.get(1, 0.0)).otherwise(rate.get(0, 0.0)) * (1 << 30))
    sample = reliable_checkpoint(spark, marked.where(picked))
    bodies = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(sample, "id")

    def make():
        return lambda texts: [[sorted(set(words_of(t))) for t in texts]]
    bodies = reliable_checkpoint(spark, add_text_columns(bodies, make, [T.StructField("words", T.ArrayType(T.StringType()))],
                                                         keep=["toxic"]))
    common = bodies.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") >= MIN_DOCS)
    words = ["", *sorted({r["word"] for r in common.collect()} | {t for g in groups for t in g})]
    number = {w: k for k, w in enumerate(words)}
    rows, truth = _numbered_texts(bodies, number)
    weights, bias = train_weights(rows, truth, len(words), _swaps(rows, number, groups), word_penalties(rows, truth, len(words)))
    if len(n) == 2:  # the sample holds more toxic texts than the labels do
        bias += np.log(rate[0] / rate[1])
    return ToxicityModel({w: float(v) for w, v in zip(words, weights) if v}, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher where a toxic label is likelier) and ``predicted`` (1 from 0.5 on).

    Whole texts are read. Null and empty texts get the score of a text without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        own: ToxicityModel = shared.value

        def values(texts):
            scores = [own.score(set(words_of(t))) for t in texts]
            return [scores, [int(s >= 0.5) for s in scores]]
        return values

    return add_text_columns(docs, make, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())],
                            text, keep)

"""Phrase collocations against a plain count. All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinespark.llm.collocations import FrequentKeys, collocations, cut_score, phrase_counts

DOCS = "doc_id long, text string, lang string, phrase string"


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def counted(rows, longest):
    f = collections.defaultdict(collections.Counter)
    for _, text, lang, _ in rows:
        own = f[lang or "und"]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[""] += len(words)
            own.update(" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return f


def expected(rows, longest=3, threshold=10, top=2000):
    out = []
    for lang, f in counted(rows, longest).items():
        frequent = {p: a for p, a in f.items() if a >= threshold and " " in p}
        found = []
        for p, a in frequent.items():
            words = p.split(" ")
            cuts = []
            for k in range(1, len(words)):
                l, r = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (l * r), k, l, r))
            if not any(f" {p} " in f" {q} " and 100 * b >= 50 * a for q, b in frequent.items() if len(q.split(" ")) > len(words)):
                score, _, l, r = min(cuts)
                found.append((-score, -a, p.encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, f[""], -score))
    return sorted(out)


def rows_of(n=600):
    rnd = random.Random(4)
    words = ["The", "of", "new", "york", "city", "É", "x-y", "\x1c", "a'b", "ab", "cd", "ef"]
    weights = [9, 8, 3, 1, 1, 1, 1, 1, 1, 5, 5, 5]
    def text():
        said = [w if w != "new" else rnd.choice(["New York City", "new", "new york"]) for w in rnd.choices(words, weights, k=rnd.randint(0, 30))]
        return "".join(w + rnd.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"]) for w in said)
    rows = [(k, text(), rnd.choice(["en", "en", "en", None, "und", "fr"]), "own") for k in range(n)]
    return rows + [(None, None, "en", None), (1, "", "de", None), (2, "la " * 40_000, "fr", None), (3, "one two. " * 9, "it", None)]


@pytest.mark.parametrize("limits", [{}, {"capacity": 20, "table_bytes": 64}], ids=["roomy", "tight"])
def test_collocations_match_plain_counts(spark, limits):
    rows = rows_of()
    got = collocations(spark, spark.createDataFrame(rows, DOCS).repartition(5), **limits).collect()
    want = expected(rows)
    assert len(want) > 50 and sorted(map(tuple, got)) == want


def test_longer_phrases_and_short_lists(spark):
    rows = rows_of(300)
    got = collocations(spark, spark.createDataFrame(rows, DOCS), longest=5, threshold=4, top=7).collect()
    assert sorted(map(tuple, got)) == expected(rows, 5, 4, 7)


def test_empty_table(spark):
    assert collocations(spark, spark.createDataFrame([], DOCS)).collect() == []
    assert phrase_counts(spark, spark.createDataFrame([(1, None, None, None), (2, " .", "en", None)], DOCS)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(10**15, 10**15, 10**15), (987_654_321_012_345, 987_654_321_012_346, 10**15 - 1), (3, 7, 11), (10, 10, 10)]
    got = spark.createDataFrame(counts, "a long, l long, r long").select("a", "l", "r", cut_score(F.col("a"), F.col("l"), F.col("r")))
    assert [r[3] for r in got.collect()] == [10**6 * a * a // (l * r) for a, l, r in counts]


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.repeat(np.arange(50), 12), 100 + np.arange(400)]).astype(np.uint32)
    for _ in range(20):
        merged = FrequentKeys(capacity=len(keys) // 12 + 1)
        for part in np.array_split(rng.permutation(keys), 9):
            merged.add(*np.unique(part, return_counts=True))
        assert 0 < merged.lost < 12 and set(range(50)) <= set(merged.reaching(12).tolist())
    tight = FrequentKeys(capacity=3)
    tight.add(*np.unique(keys, return_counts=True))
    assert tight.reaching(12) is None

"""Catalog jobs against a plain-Python reading of the same rules."""

import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinespark.functions.like import contains_like
from cinespark.operators import catalog as C
from cinespark.plans.inputs import Inputs
from cinespark.sources.raw import read_table

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def like_contains(text, pattern):
    if pattern is None or text is None:
        return False
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern.translate(FOLD))
    return re.search(rx, text.translate(FOLD), re.S) is not None


def first_k(rows, pred, k=5):
    out = [r for r in sorted(rows) if pred(r)]
    return out[:k]


def pieces(genres):
    return [] if genres == "" else [p.strip() for p in genres.split(",")]


def expected_batch(requests, catalog, k=5):
    seeds = {}
    for r in sorted(catalog):
        seeds.setdefault(r[1], r)
    out = set()
    for q, typ, val in requests:
        if typ == "genre":
            hits = first_k(catalog, lambda r: like_contains(r[2], val), k)
        elif typ == "title":
            seed = seeds.get(val)
            ps = pieces(seed[2]) if seed else []
            hits = first_k(catalog, lambda r: any(like_contains(r[2], p) for p in ps), k) if ps else []
        else:
            out.add((q, "invalid_type", None, None, None))
            continue
        if not hits:
            out.add((q, "no_results", None, None, None))
        for i, r in enumerate(hits, 1):
            out.add((q, "ok", i, r[0], r[1]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommend_batch_matches_python(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    catalog_df = Inputs(spark, base).catalog.cache()
    requests_df = read_table(spark, base, "catalog_requests")
    catalog = [tuple(r) for r in catalog_df.collect()]
    requests = [tuple(r) for r in requests_df.collect()]
    got = {tuple(r) for r in C.recommend_batch(requests_df, catalog_df).collect()}
    assert got == expected_batch(requests, catalog)
    assert len([r for r in got]) == len(C.recommend_batch(requests_df, catalog_df).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookups_match_python(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    catalog_df = Inputs(spark, base).catalog.cache()
    requests_df = read_table(spark, base, "catalog_requests")
    catalog = sorted(tuple(r) for r in catalog_df.collect())
    requests = [tuple(r) for r in requests_df.collect()]
    seeds = {}
    for r in catalog:
        seeds.setdefault(r[1], r)
    want = {q: (pieces(seeds[v][2]) if v in seeds else None) for q, t, v in requests if t == "title"}
    got = {r.query_id: r.genres for r in C.genres_by_title(requests_df, catalog_df).collect()}
    assert got == want
    by_id = {}
    for m, t, g in sorted(catalog, key=lambda r: (r[1], r[2])):
        by_id.setdefault(m, g)
    want = {}
    for q, t, v in requests:
        if t == "id":
            digits = v.strip() if v is not None else ""
            want[q] = by_id.get(int(digits)) if digits.isdigit() and digits.isascii() else None
    got = {r.query_id: r.genres for r in C.genres_by_id(requests_df, catalog_df).collect()}
    assert got == want
    assert [tuple(r) for r in C.list_movies(catalog_df, 100).collect()] == catalog[:100]


def test_like_rules(spark):
    # Made-up catalog rows: repeated rows, accents, wildcards in requests.
    catalog = spark.createDataFrame(
        [(1, "A", "Drama"), (1, "A", "Drama"), (2, "B", "Comédie"), (3, "C", "Sci_Fi, Drama"),
         (4, "D", "drama%x")], "movieId long, title string, genres string")
    requests = spark.createDataFrame(
        [(1, "genre", "dr_ma"), (2, "genre", "COMÉDIE"), (3, "genre", ""), (4, "genre", None),
         (5, "title", "A"), (6, "GENRE", "Drama"), (7, "genre", "a%x")],
        "query_id long, input_type string, input_value string")
    got = {}
    for r in C.recommend_batch(requests, catalog).collect():
        got.setdefault(r.query_id, []).append((r.status, r.rank, r.movieId))
    assert sorted(got[1]) == [("ok", 1, 1), ("ok", 2, 1), ("ok", 3, 3), ("ok", 4, 4)]
    assert got[2] == [("no_results", None, None)]
    assert len(got[3]) == 5 and got[4] == [("no_results", None, None)]
    assert sorted(got[5]) == [("ok", 1, 1), ("ok", 2, 1), ("ok", 3, 3), ("ok", 4, 4)]
    assert got[6] == [("invalid_type", None, None)]
    assert got[7] == [("ok", 1, 4)]


ALPHABET = st.sampled_from(list("aAbBéÉ%_\\.*[](),- ") + ["Dr", "ma"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.lists(ALPHABET, max_size=8).map("".join),
                          st.one_of(st.none(), st.lists(ALPHABET, max_size=4).map("".join))),
                min_size=1, max_size=25))
def test_contains_like_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "text string, pattern string")
    got = [r.m for r in df.select(contains_like(F.col("text"), F.col("pattern")).alias("m")).collect()]
    assert got == [like_contains(t, p) for t, p in pairs]

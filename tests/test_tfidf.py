"""The content index and recommenders against a plain-Python TF-IDF."""

import collections
import math
import re

import numpy as np
import pytest

from cinespark.functions.text import ENGLISH_STOP_WORDS
from cinespark.operators import tfidf as TF
from cinespark.operators.features import features_export
from cinespark.plans.inputs import Inputs

WORD = re.compile(r"(?u)\b\w\w+\b")


def terms(text):
    return [t for t in WORD.findall(text.lower()) if t not in ENGLISH_STOP_WORDS]


def test_worked_example(spark):
    # Made-up documents: N = 4, one of them has no terms at all.
    texts = {1: "space war space", 2: "space love", 3: "love story", 4: "the a"}
    docs = spark.createDataFrame([(k, k, f"t{k}", "", v) for k, v in texts.items()],
                                 "doc_key long, tmdbId long, original_title string, genres string, document string")
    docs = docs.withColumn("terms", TF.tokens(docs["document"]))
    vocab = TF.vocabulary(docs)
    idf = {r.term: r.idf for r in vocab.collect()}
    assert idf["space"] == pytest.approx(1.510826, abs=1e-6)
    assert idf["war"] == pytest.approx(1.916291, abs=1e-6)
    w = {(r.doc_key, r.term): r.weight for r in TF.postings(docs, vocab).collect()}
    assert w[(1, "space")] == pytest.approx(0.844493, abs=1e-6)
    assert w[(3, "story")] == pytest.approx(0.785288, abs=1e-6)
    reqs = spark.createDataFrame([(9, {"keywords": "space"})], "query_id long, fields map<string,string>")
    vec = TF.vectorize_requests(reqs, vocab)
    ranked = TF.recommend_content(reqs, docs, vec, TF.postings(docs, vocab), k=5).collect()
    scores = [round(r.cosine_similarity, 6) for r in sorted(ranked, key=lambda r: r.rank)]
    assert scores[:2] == [0.844493, 0.707107] and scores[2:] == [0.0, 0.0]


def python_doc(row):
    def text(v):
        v = "" if v is None else v
        if re.fullmatch(r"\s*\[\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?(\s*,\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)*)?\s*\]\s*", v):
            v = re.sub(r"\s*,\s*", " ", re.sub(r"^\s*\[\s*|\s*\]\s*$", "", v))
        return v

    def num(v):
        return np.format_float_positional(float(v), unique=True, trim="0")

    parts = {
        "belongs_to_collection": "" if row["belongs_to_collection"] in (None, "NaN") else row["belongs_to_collection"],
        "popularity": num(row["popularity"] or 0.0), "runtime": num(row["runtime"] or 0.0),
        "average_rating": "" if row["average_rating"] is None else num(row["average_rating"]),
    }
    out = ""
    for field, weight in TF.DOCUMENT_WEIGHTS:
        out += (parts[field] if field in parts else text(row[field])) * weight + " "
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def index(spark, data_dir, request):
    return Inputs(spark, f"{data_dir}/{request.param}")


def test_documents_match_python_rendering(index):
    export = features_export(index.features).collect()
    want = collections.Counter((r["tmdbId"], python_doc(r.asDict())) for r in export)
    got = collections.Counter((r.tmdbId, r.document) for r in index.documents.collect())
    assert got == want


def python_index(index):
    docs = {r.doc_key: r for r in index.documents.collect()}
    df = collections.Counter()
    tfs = {}
    for k, r in docs.items():
        tfs[k] = collections.Counter(terms(r.document))
        df.update(tfs[k].keys())
    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in df.items()}
    vecs = {}
    for k, tf in tfs.items():
        w = {t: c * idf[t] for t, c in tf.items()}
        norm = math.sqrt(sum(x * x for x in w.values()))
        vecs[k] = {t: x / norm for t, x in w.items()} if norm else {}
    return docs, idf, vecs


def test_vocabulary_and_postings(index):
    docs, idf, vecs = python_index(index)
    got_idf = {r.term: r.idf for r in index.vocabulary.collect()}
    assert got_idf.keys() == idf.keys()
    assert all(abs(got_idf[t] - idf[t]) < 1e-9 for t in idf)
    got = {(r.doc_key, r.term): r.weight for r in index.postings.collect()}
    want = {(k, t): w for k, v in vecs.items() for t, w in v.items()}
    assert got.keys() == want.keys()
    assert all(abs(got[x] - want[x]) < 1e-9 for x in want)


def python_request_vector(fields, idf):
    text = " ".join(f"{k}: {'None' if v is None else v}" for k, v in (fields or {}).items())
    tf = collections.Counter(t for t in terms(text) if t in idf)
    w = {t: c * idf[t] for t, c in tf.items()}
    norm = math.sqrt(sum(x * x for x in w.values()))
    return {t: x / norm for t, x in w.items()} if norm else {}


def test_request_vectors_and_scores(index):
    docs, idf, vecs = python_index(index)
    want_vec, want_scores = {}, collections.Counter()
    for req in index.raw.content_requests.collect():
        q = python_request_vector(req.fields, idf)
        want_vec.update({(req.query_id, t): w for t, w in q.items()})
        for k, v in vecs.items():
            s = sum(q.get(t, 0.0) * x for t, x in v.items())
            if s > 1e-12:
                want_scores[(req.query_id, docs[k].tmdbId, docs[k].original_title, round(s, 9))] += 1
    got_vec = {(r.query_id, r.term): r.weight for r in index.request_vectors().collect()}
    assert got_vec.keys() == want_vec.keys()
    assert all(abs(got_vec[x] - want_vec[x]) < 1e-9 for x in want_vec)
    got = collections.Counter((r.query_id, r.tmdbId, r.original_title, round(r.score, 9)) for r in
                              TF.content_scores(index.request_vectors(), index.postings, index.documents).collect())
    assert got == want_scores


def test_recommend_content_matches_python(index):
    docs, idf, vecs = python_index(index)
    requests = index.raw.content_requests.collect()
    got = collections.defaultdict(list)
    for r in TF.recommend_content(index.raw.content_requests, index.documents, index.request_vectors(),
                                  index.postings, 5).collect():
        got[r.query_id].append((r.rank, round(r.cosine_similarity, 6), r.original_title))
    for req in requests:
        fields = req.fields or {}
        text = " ".join(f"{k}: {'None' if v is None else v}" for k, v in fields.items())
        tf = collections.Counter(t for t in terms(text) if t in idf)
        w = {t: c * idf[t] for t, c in tf.items()}
        norm = math.sqrt(sum(x * x for x in w.values()))
        q = {t: x / norm for t, x in w.items()} if norm else {}
        seed = fields.get("original_title", "")
        scored = sorted((round(sum(q.get(t, 0) * x for t, x in vecs[k].items()), 6), d.original_title)
                        for k, d in docs.items() if d.original_title != seed)
        best = sorted((s for s, _ in scored), reverse=True)[:5]
        mine = sorted(got[req.query_id])
        assert [s for _, s, _ in mine] == best, req.query_id
        assert [rank for rank, _, _ in mine] == list(range(1, len(best) + 1))
        assert all(t != seed for _, _, t in mine)


def test_null_seed_excludes_nothing(spark):
    # Made-up documents and requests: a NULL seed, an absent seed, and a matching seed.
    docs = spark.createDataFrame([(1, 1, "", "", "alpha"), (2, 2, "x", "", "beta"), (3, 3, "x", "", "gamma")],
                                 "doc_key long, tmdbId long, original_title string, genres string, document string")
    docs = docs.withColumn("terms", TF.tokens(docs["document"]))
    vocab = TF.vocabulary(docs)
    post = TF.postings(docs, vocab)
    reqs = spark.createDataFrame([(1, {"original_title": None}), (2, {}), (3, {"original_title": "x"})],
                                 "query_id long, fields map<string,string>")
    out = TF.recommend_content(reqs, docs, TF.vectorize_requests(reqs, vocab), post, k=5).collect()
    counts = collections.Counter(r.query_id for r in out)
    assert counts == {1: 3, 2: 2, 3: 1}

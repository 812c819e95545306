"""The updated index equals one fitted anew. Films are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cinespark.operators import tfidf as TF
from cinespark.plans import content_index as CI
from cinespark.sources.sinks import write_parquet
from helpers import assert_same_rows

DOC = "doc_key long, tmdbId long, original_title string, genres string, document string"


def documents(spark, *rows):
    docs = spark.createDataFrame([(k, t, f"title{t}", "drama", text) for k, (t, text) in enumerate(rows)], DOC)
    return docs.withColumn("terms", TF.tokens(docs["document"]))


def ids(spark, *movies):
    return spark.createDataFrame([(m,) for m in movies], "tmdbId long")


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Three batches: adds; a change, a repeated film and one without an id; a withdrawal. Two are written twice."""
    path = str(tmp_path_factory.mktemp("index"))
    CI.take_in(spark, path, 0, documents(spark, (1, "space war"), (2, "old love story"), (3, "space pirates"), (None, "lost film")), ids(spark))
    change = documents(spark, (2, "new love"), (4, "quiet war"), (4, "quiet war"), (None, "lost film")), ids(spark, 2, None, 77)
    write_parquet(change[0], f"{path}/documents/batch=0000000001")  # as a stop before the commit leaves it
    for _ in range(2):
        CI.take_in(spark, path, 1, *change)
    CI.take_in(spark, path, 2, documents(spark, (1, "the"), (1, "second war film")), ids(spark, 3))
    return path


HELD = [(1, "space war"), (None, "lost film"), (2, "new love"), (4, "quiet war"), (4, "quiet war"), (None, "lost film"), (1, "the"),
        (1, "second war film")]
REQUESTS = [(1, {"keywords": "space war"}), (2, {"keywords": "old pirates"}), (3, {"original_title": "title4", "keywords": "war"}), (4, None)]


def check(spark, path):
    docs = documents(spark, *HELD)
    vocab = TF.vocabulary(docs)
    assert_same_rows(CI.vocabulary(spark, path).collect(), vocab.collect())
    requests = spark.createDataFrame(REQUESTS, "query_id long, fields map<string,string>")
    want = TF.recommend_content(requests, docs, TF.vectorize_requests(requests, vocab), TF.postings(docs, vocab))
    scores = ["query_id", "rank", F.round("cosine_similarity", 6)]
    assert_same_rows(CI.answer_requests(spark, path, requests).select(*scores).collect(), want.select(*scores).collect())


def test_updated_index_equals_a_new_fit(spark, index):
    check(spark, index)


def test_compaction_changes_nothing_and_takes_further_batches(spark, index):
    CI.compact(spark, index)
    check(spark, index)
    CI.take_in(spark, index, 3, documents(spark, (9, "passing film")), ids(spark))
    CI.take_in(spark, index, 4, documents(spark), ids(spark, 9))
    check(spark, index)
    with pytest.raises(ValueError, match="comes after"):
        CI.take_in(spark, index + "/new", 1, documents(spark, (1, "a film")), ids(spark)) or CI.take_in(
            spark, index + "/new", 0, documents(spark), ids(spark))

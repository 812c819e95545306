"""The corpus pipeline and the jobs over whole tables, on small tables made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import pytest

import corpus_pipeline
from cinespark.llm import mixture, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long, `page.url` string"
LETTERS = {"one": "abcdefg", "two": "mnopqrs"}


def prose(rnd, n, letters):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, and the rows of its documents. Their column ``page.url`` has a dot in its name."""
    rnd = random.Random(21)
    items = [("long", prose(rnd, 14, "tuvwxyz")), ("answer", "menu"), (None, prose(rnd, 12, "tuvwxyz")), ("none", None)]
    texts = [(prose(rnd, rnd.randint(30, 80), LETTERS[lang]), lang) for _ in range(60) for lang in LETTERS]
    texts += [(texts[0][0], "one"), (texts[2][0] + " menu", "one"), (texts[4][0] + " " + items[0][1], "one"),
              (texts[6][0] + " " + items[2][1], "one"), (None, "one"), ("", None), ("12 ½", "two"),
              (prose(rnd, 40_000, LETTERS["one"]), "one")]
    rows = [(k, t, lang, f"site {k % 3}" if k % 4 else None, len(t or ""), f"u{k}") for k, (t, lang) in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    spark.createDataFrame([(k, int(k % 2 == 0)) for k in range(100)], "doc_id long, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    return folder, rows, items


def test_each_stage_drops_only_what_it_should(spark, corpus):
    folder, rows, _ = corpus
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    stages, left = dict(corpus_pipeline.STAGES), {}
    for name in ("language", "boilerplate_lines", "near_duplicates", "decontamination"):
        docs = stages[name](spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "page.url"]
        left[name] = {r["doc_id"] for r in docs.collect()}
    every = {r[0] for r in rows}
    assert every - left["language"] == {124, 125, 126}  # null, empty, without letters
    assert left["boilerplate_lines"] == left["language"]
    assert {120, 121} & left["near_duplicates"] <= {121}  # the copy goes
    assert left["near_duplicates"] - left["decontamination"] == {122, 123} & left["near_duplicates"] != set()


def test_whole_pipeline(spark, corpus):
    folder, rows, _ = corpus
    mixed = corpus_pipeline.run(spark, folder)
    texts = {r[0]: r[1] for r in rows}
    got = mixed.collect()
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "page.url", "copy", "target"]
    assert got and all(r["text"] == texts[r["doc_id"]] and r["page.url"] == f"u{r['doc_id']}" for r in got)


def test_documents_without_language_labels_stay(spark, corpus):
    docs = spark.createDataFrame([(1, "some words", None, "s", 10, "u"), (2, None, None, "s", 0, "u")], DOCS)
    assert corpus_pipeline.known_language(spark, docs, corpus[0]).count() == 2


def test_mixture_targets_hold_where_ids_are_missing(spark):
    rnd = random.Random(5)
    rows = [(None if k % 2 else k, prose(rnd, 20, "abcdef"), None, f"s{k % 3}", 0, "u") for k in range(900)]
    mixed = mixture.mix(spark, spark.createDataFrame(rows, DOCS)).groupBy("source", "target").count().collect()
    assert len(mixed) == 3 and all(abs(r["count"] * 20 - r["target"]) <= 0.03 * r["target"] for r in mixed)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_jobs_over_whole_tables(spark, corpus):
    folder, rows, items = corpus
    languages = {r["doc_id"]: r for r in queries.document_languages(spark, folder).collect()}
    assert len(languages) == len(rows) and all(r["held_out"] == held_out(k) for k, r in languages.items())
    assert all(r["lang_pred"] == rows[k][2] for k, r in languages.items() if k < 124 or k == 127)
    assert {languages[k]["lang_pred"] for k in (124, 125, 126)} == {"und"}

    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in queries.benchmark_contamination(spark, folder).collect():
        own = words(rows[row["doc_id"]][1])
        hit, found = set(), set()
        for item, body in items:
            w = words(body)
            windows = {tuple(w[k:k + 10]) for k in range(max(1, len(w) - 9))} if w else set()
            for window in windows:
                for k in range(len(own) - len(window) + 1):
                    if own[k] == window[0] and tuple(own[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= {item} - {None}
        assert tuple(row)[1:] == (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))

    toxic = queries.document_toxicity(spark, folder).collect()
    assert len(toxic) == len(rows) and all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) and r["held_out"] == held_out(r["doc_id"]) for r in toxic)

    prints = {r["doc_id"]: r for r in queries.simhash_near_duplicates(spark, folder).collect()}
    assert prints[124]["fingerprint"] == "0" * 16 and prints[125]["component_id"] == 124 and prints[120]["component_id"] == 0
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in prints.values())

    mix = queries.source_mixture(spark, folder).collect()
    assert all(r["size"] == len((rows[r["doc_id"]][1] or "").split()) and r["taken"] <= 2 * r["size"] for r in mix)
    cut = {r["doc_id"]: r for r in queries.repeated_string_removal(spark, folder).collect()}
    assert cut[124]["n_bytes"] == 0 and cut[124]["kept_sha256"] == hashlib.sha256(b"").hexdigest()
    # The first document came twice, so all of it goes if it is long enough.
    assert all(cut[k]["n_removed"] == (len(rows[0][1]) if len(rows[0][1]) >= 200 else 0) for k in (0, 120))

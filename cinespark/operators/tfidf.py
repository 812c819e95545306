"""Content index: weighted movie documents, TF-IDF postings and cosine scoring.

The index is relational. A document is one feature-export row; its terms are
postings ``(doc_key, tmdbId, term, tf, weight)`` with unit-length weights, and
the vocabulary holds ``(term, df, idf)`` with the smoothed formula
``idf = ln((1 + N) / (1 + df)) + 1``. Scoring a request is a join of its
vector with the postings on term followed by a sum per document, so the cost
follows the document frequency of the request's terms, never corpus × corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.functions.text import (
    ENGLISH_STOP_WORDS, decimal_text, plain_decimal, tokens, unbracket_number_list,
)
from cinespark.operators.features import FEATURE_COLUMNS
from cinespark.operators.similarity import request_scores

# Field weights of a movie document, in document order.
DOCUMENT_WEIGHTS = [
    ("belongs_to_collection", 4), ("genres", 10), ("original_title", 2),
    ("original_language", 4), ("popularity", 5), ("production_companies", 4),
    ("production_countries", 1), ("runtime", 1), ("spoken_languages", 3),
    ("actor_name", 4), ("crew_name", 2), ("keyword_name", 4), ("average_rating", 3),
]
TEXT_FIELDS = {"genres", "production_companies", "production_countries", "spoken_languages",
               "original_title", "original_language", "actor_name", "crew_name", "keyword_name"}


def _render(field: str) -> F.Column:
    c = F.col(field)
    if field == "belongs_to_collection":
        return F.when(c.isNull() | (c == "NaN"), F.lit("")).otherwise(c)
    if field in ("popularity", "runtime"):
        return plain_decimal(F.coalesce(c, F.lit(0.0)))
    if field == "average_rating":
        return F.coalesce(decimal_text(c), F.lit(""))
    return unbracket_number_list(F.coalesce(c, F.lit("")))


def document_text(weights=DOCUMENT_WEIGHTS) -> F.Column:
    """Each field's rendering repeated by its weight with nothing between, then one space."""
    parts = []
    for field, w in weights:
        parts.append(F.repeat(_render(field), w))
        parts.append(F.lit(" "))
    return F.concat(*parts)


def doc_key() -> F.Column:
    """A deterministic key of a feature-export row: distinct rows get distinct keys.

    The hash skips NULLs, so each column brings along whether it is one.
    """
    return F.xxhash64(*[part for c in FEATURE_COLUMNS for part in (F.col(c), F.col(c).isNull())])


def documents(export: DataFrame, weights=DOCUMENT_WEIGHTS, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """One document per feature-export row, with its terms.

    Columns: doc_key, tmdbId, original_title (NULL as empty), genres (its
    rendering), document, terms.
    """
    return export.select(
        doc_key().alias("doc_key"),
        "tmdbId",
        F.coalesce(F.col("original_title"), F.lit("")).alias("original_title"),
        _render("genres").alias("genres"),
        document_text(weights).alias("document"),
    ).withColumn("terms", tokens(F.col("document"), stop_words))


def document_count(docs: DataFrame) -> int:
    return docs.count()


def vocabulary(docs: DataFrame, n_docs: int | None = None) -> DataFrame:
    """term, df (documents containing it), idf; N counts empty documents too."""
    n = document_count(docs) if n_docs is None else n_docs
    df = (docs.select(F.explode(F.array_distinct("terms")).alias("term"))
          .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    return df.select("term", "df", inverse_frequency(F.lit(n)).alias("idf"))


def inverse_frequency(n: F.Column) -> F.Column:
    """The smoothed idf of a term in ``df`` of n documents."""
    return F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)


def _unit_weights(tf: DataFrame, vocab: DataFrame, group: str) -> DataFrame:
    """tf rows joined to idf, weights divided by the group's L2 norm."""
    w = tf.join(vocab.select("term", "idf"), "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(group)))
    return w.withColumn("weight", F.col("_w") / norm).drop("_w", "idf")


def term_counts(terms: F.Column) -> F.Column:
    """An array of terms as an array of (term, tf): where each run of equal sorted terms starts, and its length.

    The sorted array is a lambda's argument, so that it is worked out once and not for every element.
    """
    def counted(own: F.Column) -> F.Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(own) - 1), lambda i: (i == 0) | (F.get(own, i) != F.get(own, i - 1)))
        ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(own)))
        return F.zip_with(starts, ends, lambda i, end: F.struct(F.get(own, i).alias("term"), (end - i).cast("long").alias("tf")))

    return F.when(F.size(terms) > 0, F.get(F.transform(F.array(F.sort_array(terms)), counted), F.lit(0)))


def with_counts(docs: DataFrame) -> DataFrame:
    """The documents with ``counts``, an array of (term, tf), in place of ``terms``."""
    return docs.select(*[c for c in docs.columns if c != "terms"], term_counts(F.col("terms")).alias("counts"))


def weighted_counts(counted: DataFrame, vocab: DataFrame) -> DataFrame:
    """The postings of documents whose terms are already counted."""
    per_doc = counted.select("doc_key", "tmdbId", "counts").repartition("doc_key")
    return _unit_weights(per_doc.select("doc_key", "tmdbId", F.inline("counts")), vocab, "doc_key")


def postings(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """doc_key, tmdbId, term, tf, weight for every term occurring in a document.

    Documents are partitioned by doc_key once; counting terms and normalising
    per document then reuse that partitioning.
    """
    per_doc = docs.select("doc_key", "tmdbId", "terms").repartition("doc_key")
    tf = (per_doc.select("doc_key", "tmdbId", F.explode("terms").alias("term"))
          .groupBy("doc_key", "tmdbId", "term").agg(F.count(F.lit(1)).alias("tf")))
    return _unit_weights(tf, vocab, "doc_key")


def request_text(fields: F.Column) -> F.Column:
    """Map → 'key: value' entries joined by spaces; a NULL value is written None."""
    entries = F.transform(F.map_entries(fields),
                          lambda e: F.concat(e["key"], F.lit(": "), F.coalesce(e["value"], F.lit("None"))))
    return F.array_join(entries, " ")


def vectorize_requests(requests: DataFrame, vocab: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """query_id, term, weight: unit TF-IDF vectors under the corpus idf; unknown terms dropped first."""
    terms = requests.select("query_id", F.explode(tokens(request_text(F.col("fields")), stop_words)).alias("term"))
    tf = terms.groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    # The inner join with the vocabulary drops unknown terms before the norm is taken.
    return _unit_weights(tf, vocab, "query_id").select("query_id", "term", "weight")


def scores(request_vectors: DataFrame, posting_rows: DataFrame) -> DataFrame:
    """query_id, doc_key, score for every pair sharing at least one term.

    The request side is usually small; adaptive execution measures it at run
    time and broadcasts it under the broadcast threshold, so the postings are
    never shuffled for a small request table, and a large one falls back to a
    sort-merge join (with skewed terms split).
    """
    q = request_vectors.select("query_id", "term", F.col("weight").alias("_wq"))
    pairs = posting_rows.select("doc_key", "term", F.col("weight").alias("_wd")).join(q, "term")
    return pairs.groupBy("query_id", "doc_key").agg(F.sum(F.col("_wq") * F.col("_wd")).alias("score"))


def content_scores(request_vectors: DataFrame, posting_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Positive cosine scores with the document's tmdbId and original_title."""
    return request_scores(request_vectors, posting_rows, docs)


def seed_title(fields: F.Column) -> F.Column:
    """The value under the exact key original_title (possibly NULL), else the empty text."""
    return F.when(F.map_contains_key(fields, F.lit("original_title")), fields.getItem("original_title")).otherwise(
        F.lit(""))


def _not_seed(title: F.Column, seed: F.Column) -> F.Column:
    """True unless the title equals the seed; a NULL seed equals no title."""
    return ~F.coalesce(title == seed, F.lit(False))


def _zero_fill_candidates(docs: DataFrame, k: int):
    """Documents that can fill ranks at score 0 for any seed title.

    For every title keep its first k documents (by doc_key); the first 2k of
    those contain the first k documents whose title differs from any one
    seed. The set has at most 2k rows whatever the corpus size.
    """
    w = Window.partitionBy("original_title").orderBy("doc_key")
    firsts = (docs.select("doc_key", "original_title")
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r"))
    return firsts.orderBy("doc_key").limit(2 * k).collect()


def recommend_content(requests: DataFrame, docs: DataFrame, request_vectors: DataFrame,
                      posting_rows: DataFrame, k: int = 5) -> DataFrame:
    """Per request, the k best documents by cosine excluding the seed title, zero-filled.

    Scores every document that shares a term with a request; ``content_search`` scores fewer.
    """
    seeds = requests.select("query_id", seed_title(F.col("fields")).alias("_seed"))
    found = (scores(request_vectors, posting_rows).join(docs.select("doc_key", "original_title"), "doc_key")
             .join(seeds, "query_id").where(_not_seed(F.col("original_title"), F.col("_seed"))))
    return best_documents(requests, docs, found.select("query_id", "doc_key", "score"), k)


def best_documents(requests: DataFrame, docs: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Per request, the k best of the scores ``found``, filled up with documents that score 0.

    Ties (to 6 decimals) are broken by doc_key, so results are deterministic. Documents are ranked by
    key and score alone; title and genres are fetched for those that are left.
    """
    w = Window.partitionBy("query_id").orderBy(F.round("score", 6).desc(), "doc_key")
    top = found.where(F.col("score") > 0).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    fill = _zero_fill_candidates(docs, k)
    zeros = requests.select("query_id", F.explode(F.filter(
        F.array(*[F.struct(F.lit(r["doc_key"]).cast("bigint").alias("doc_key"), F.lit(r["original_title"]).alias("title")) for r in fill]),
        lambda d: _not_seed(d["title"], seed_title(F.col("fields"))))).alias("_d")).select(
            "query_id", "_d.doc_key", F.lit(0.0).alias("score")) if fill else found.select("query_id", "doc_key", "score").limit(0)
    ranked = (top.select("query_id", "doc_key", "score").unionByName(zeros).groupBy("query_id", "doc_key").agg(F.max("score").alias("score"))
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return ranked.join(docs.select("doc_key", "original_title", "genres"), "doc_key").select(
        "query_id", F.col("rank").cast("int").alias("rank"), "original_title", "genres", F.col("score").alias("cosine_similarity"))

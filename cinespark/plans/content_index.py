"""A stored content index that takes in changed movies without being fitted anew.

Changes come in numbered batches. A batch stores the documents it adds, with counted terms,
the movies whose earlier documents it withdraws, and by how much it changes the number of
documents that hold each term. Term weights depend on those numbers, and every change moves
them, so they aren't stored: they are worked out when requests are answered.

    <index>/documents/batch=<n>   documents added
    <index>/withdrawn/batch=<n>   movies whose documents of earlier batches no longer count
    <index>/terms/batch=<n>       change of document counts; written last, which commits the batch

``compact`` folds all batches so far into ``_compacted/upto=<n>`` of the first and last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.functions.text import ENGLISH_STOP_WORDS
from cinespark.operators import content_search as CS
from cinespark.operators import tfidf as TF
from cinespark.plans.inputs import reliable_checkpoint
from cinespark.sources.sinks import batch_ids, newest_compaction, write_parquet

DOCUMENT = "doc_key long, tmdbId long, original_title string, genres string, counts array<struct<term: string, tf: long>>"


def _read(spark: SparkSession, index: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the newest compaction and the committed batches after it, with the ``batch`` that each is from."""
    path, upto = f"{index}/{table}", newest_compaction(spark, f"{index}/terms")
    rows = spark.createDataFrame([], f"{schema}, batch long")
    if upto is not None and table != "withdrawn":
        folded = spark.read.schema(schema).parquet(f"{path}/_compacted/upto={upto:010d}")
        rows = rows.unionByName(folded.withColumn("batch", F.lit(upto).cast("long")))
    later = [b for b in batch_ids(spark, f"{index}/terms") if (upto is None or b > upto) and (before is None or b < before)]
    if later:
        rows = rows.unionByName(spark.read.schema(f"{schema}, batch long").option("basePath", path)
                                .parquet(*[f"{path}/batch={b:010d}" for b in later]))
    return rows


def live_documents(spark: SparkSession, index: str, before: int | None = None) -> DataFrame:
    """Documents that no later batch has withdrawn."""
    gone = _read(spark, index, "withdrawn", "tmdbId long", before).groupBy("tmdbId").agg(F.max("batch").alias("_gone"))
    return _read(spark, index, "documents", DOCUMENT, before).join(gone, "tmdbId", "left").where(
        F.col("_gone").isNull() | (F.col("_gone") <= F.col("batch"))).drop("_gone", "batch")


def _term_changes(docs: DataFrame, sign: int) -> DataFrame:
    """How many documents hold each term, and in the row without a term how many there are."""
    terms = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.col("counts.term"), F.array().cast("array<string>")))
    return docs.select(F.explode(terms).alias("term"), F.lit(sign).cast("long").alias("change"))


def take_in(spark: SparkSession, index: str, batch: int, added: DataFrame, withdrawn: DataFrame) -> None:
    """Adds documents (as ``tfidf.documents`` makes them) after withdrawing all earlier ones of the movies
    in ``withdrawn`` (tmdbId). To replace a movie's documents, withdraw it and add the new ones.

    Batches have increasing numbers. One that was taken in already is left as it is; one that was
    stopped part-way is written again. Documents without a tmdbId can only be added, and repeated
    documents all count.
    """
    done = batch_ids(spark, f"{index}/terms")
    upto = newest_compaction(spark, f"{index}/terms")
    if batch in done or upto is not None and batch <= upto:
        return
    if done and batch < done[-1]:
        raise ValueError(f"batch {batch} comes after batch {done[-1]}")
    # Keys of their own tell repeated documents apart.
    new = TF.with_counts(added.select("doc_key", "tmdbId", "original_title", "genres", "terms")).withColumn(
        "doc_key", F.xxhash64(F.lit(batch), F.monotonically_increasing_id()))
    gone = withdrawn.where(F.col("tmdbId").isNotNull()).select("tmdbId").distinct()
    new = spark.read.parquet(write_parquet(new, f"{index}/documents/batch={batch:010d}"))
    gone = spark.read.parquet(write_parquet(gone, f"{index}/withdrawn/batch={batch:010d}"))
    changes = _term_changes(new, 1).unionByName(
        _term_changes(live_documents(spark, index, before=batch).join(gone, "tmdbId", "left_semi"), -1))
    write_parquet(_summed(changes), f"{index}/terms/batch={batch:010d}")


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("term").agg(F.sum("change").alias("change")).where(F.col("change") != 0)


def vocabulary(spark: SparkSession, index: str) -> DataFrame:
    """term, df and idf, as fitted anew on the documents held."""
    now = reliable_checkpoint(spark, _summed(_read(spark, index, "terms", "term string, change long").drop("batch")))
    n = now.where(F.col("term").isNull()).first()
    return now.where(F.col("term").isNotNull()).withColumnRenamed("change", "df").select(
        "term", "df", TF.inverse_frequency(F.lit(n["change"] if n else 0)).alias("idf"))


def answer_requests(spark: SparkSession, index: str, requests: DataFrame, k: int = 5, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """The k movies most like each request's text, from the stored index alone."""
    docs, vocab = reliable_checkpoint(spark, live_documents(spark, index)), vocabulary(spark, index)
    blocked = reliable_checkpoint(spark, CS.blocked_postings(docs, vocab))
    return CS.recommend_to_all(requests, docs, TF.vectorize_requests(requests, vocab, stop_words), blocked, k)


def compact(spark: SparkSession, index: str) -> None:
    """Folds all batches so far into one, which later reads start from."""
    done, upto = batch_ids(spark, f"{index}/terms"), newest_compaction(spark, f"{index}/terms")
    if done and done[-1] != upto:
        terms = _summed(_read(spark, index, "terms", "term string, change long"))
        write_parquet(live_documents(spark, index), f"{index}/documents/_compacted/upto={done[-1]:010d}")
        write_parquet(terms, f"{index}/terms/_compacted/upto={done[-1]:010d}")

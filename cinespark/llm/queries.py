"""The text operators as jobs over one folder of tables, ``<base_dir>/<table>.parquet``.

Each job applies one operator with its production settings to a whole table. Where
a classifier is fitted, rows whose id has a CRC-32 divisible by 5 are held out, so
that its accuracy can be measured on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.llm import (chat_format, collocations, decontaminate, embedding_links, language_id, licences, mixture,
                           simhash, site_lines, suffix_dedup, toxicity, url_rules)
from cinespark.sources.raw import table_location

#: (host, path, action): English pages of example.com are blocked except on www; so are Spanish and French ones under net.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(base_dir, name))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vector: how many others are within cosine 0.9, and which one stands for its class."""
    return embedding_links.link_embeddings(spark, _table(spark, base_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words inside 10-word passages of benchmark items, and a digest of the items found."""
    found = decontaminate.find_benchmark_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"),
                                                  keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_string_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: bytes and runs removed as repeats of 200 bytes or more, and a digest of the rest."""
    cut = suffix_dedup.remove_repeats(spark, _table(spark, base_dir, "documents"), with_text=False)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its language as told by its text alone."""
    docs = _table(spark, base_dir, "documents")
    model = language_id.fit_language_model(docs.where(~held_out()))
    return language_id.identify_language(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def site_boilerplate_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its text without the lines that over 1% of its source's pages share."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_boilerplate(spark, docs)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: whether its URL is allowed, and by which rule."""
    return url_rules.judge_urls(spark, _table(spark, base_dir, "pages"), url_rules.rule_table(spark, URL_RULES), keep=["page_id"])


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how likely its text would be labelled toxic."""
    docs = _table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity_model(spark, docs, _table(spark, base_dir, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its 64-bit fingerprint, and the first document of its near-duplicate class."""
    classes = simhash.near_duplicate_classes(spark, _table(spark, base_dir, "documents"))
    return classes.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many of its words a mix with weighted sources takes."""
    mixed = mixture.mixture_copies(spark, _table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the licences that its sentences state."""
    return licences.recognise_licences(_table(spark, base_dir, "documents"), keep=["doc_id"])


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Per conversation of ``rows``: its length as training text, and digests of what that text says and teaches."""
    formatted = chat_format.format_conversations(rows)
    said = chat_format.read_back(formatted.withColumn("length", F.length("formatted")), keep=["conv_id", "length"])
    turns = F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join(F.transform("said", lambda t: t["learnt"]), "")  # turns outside the mask are null and skipped
    return said.select("conv_id", F.size("said").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                       F.col("length").cast("long").alias("formatted_chars"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language: the 2,000 phrases whose words most belong together."""
    return collocations.collocations(spark, _table(spark, base_dir, "documents"))

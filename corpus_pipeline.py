"""Turns a table of raw documents into a training mix, in five stages.

``run(spark, base_dir)`` applies them to ``<base_dir>/documents.parquet``. Each stage takes
(spark, docs, base_dir); what it returns is written as Parquet and read again as the next one's
documents. All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.llm import decontaminate, language_id, mixture, simhash, site_lines
from cinespark.llm.rows import named
from cinespark.plans.inputs import reliable_checkpoint
from cinespark.sources.raw import table_location


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents without a language that can be told from their text. If no document says its
    language, there is nothing to learn from, and all stay."""
    return language_id.keep_identified(docs, language_id.fit_language_model(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts lines that many pages of a source share; ``n_chars`` follows the text."""
    cut = site_lines.drop_boilerplate(spark, docs, count=None)
    return cut.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else named(c)
                        for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return simhash.keep_first_of_each(spark, docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold passages of ``<base_dir>/benchmark.parquet``. Items too short to tell a
    leak from common words are left out."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_location(base_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources meet their target weights."""
    return mixture.mix(spark, docs)


STAGES = [
    ("language", known_language),
    ("boilerplate_lines", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_location(base_dir, "documents"))
    for _, stage in STAGES:
        docs = reliable_checkpoint(spark, stage(spark, docs, base_dir))
    return docs

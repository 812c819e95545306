"""Shared building blocks of the jobs: raw tables, normalised tables, the feature
table and the content index, each defined once.

Intermediate results that a job reuses several times are written once as
Parquet tables into the session's checkpoint folder and read back. This cuts
the lineage (a lost executor re-reads the table instead of recomputing from the
raw exports), computes the plan once (``Dataset.checkpoint`` computes it twice
unless cached), and lets later reads prune columns.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cinespark.functions.text import ENGLISH_STOP_WORDS
from cinespark.operators import catalog as C
from cinespark.operators import features as FE
from cinespark.operators import normalize as N
from cinespark.operators import tfidf as TF
from cinespark.sources.raw import RawTables
from cinespark.sources.sinks import reliable_checkpoint


class Inputs:
    """Lazily built tables of one raw folder."""

    def __init__(self, spark: SparkSession, base_dir: str, stop_words=ENGLISH_STOP_WORDS):
        self.spark = spark
        self.raw = RawTables(spark, base_dir)
        self.stop_words = stop_words

    # Normalised tables (plans, not materialised).
    @property
    def cast(self) -> DataFrame:
        return N.normalize_cast(self.raw.credits)

    @property
    def crew(self) -> DataFrame:
        return N.normalize_crew(self.raw.credits)

    @property
    def keywords(self) -> DataFrame:
        return N.normalize_keywords(self.raw.movie_keywords)

    @property
    def metadata(self) -> DataFrame:
        return N.normalize_metadata(self.raw.movies_metadata)

    @property
    def typed_links(self) -> DataFrame:
        return FE.all_links(self.raw.links, self.raw.links_small)

    @property
    def ratings_both(self) -> DataFrame:
        return FE.all_ratings(self.raw.ratings, self.raw.ratings_small)

    @property
    def stats(self) -> DataFrame:
        return FE.rating_stats(self.ratings_both)

    @property
    def features(self) -> DataFrame:
        # Each of these first looks through its nested cells for rare notation; side by side that takes as long as the slowest.
        with ThreadPoolExecutor(max_workers=4) as pool:
            tables = pool.map(lambda name: getattr(self, name), ["metadata", "cast", "crew", "keywords"])
            return FE.build_features(*tables, self.typed_links, self.stats)

    @property
    def catalog(self) -> DataFrame:
        return C.build_catalog(self.metadata, N.normalize_links(self.raw.links))

    # The content index, materialised once per Inputs.
    @cached_property
    def documents(self) -> DataFrame:
        docs = TF.documents(FE.features_export(self.features), stop_words=self.stop_words)
        return reliable_checkpoint(self.spark, docs)

    @cached_property
    def n_documents(self) -> int:
        return self.documents.count()

    @cached_property
    def vocabulary(self) -> DataFrame:
        return reliable_checkpoint(self.spark, TF.vocabulary(self.documents, self.n_documents))

    @cached_property
    def postings(self) -> DataFrame:
        return reliable_checkpoint(self.spark, TF.postings(self.documents, self.vocabulary))

    def request_vectors(self) -> DataFrame:
        return TF.vectorize_requests(self.raw.content_requests, self.vocabulary, self.stop_words)

"""Upkeep of stored tables: repaired links, new metadata exports, and users who ask to be forgotten.

The rating store is a folder of published tables (see ``sources.sinks``): both rating tables and the typed
links, and what is derived from them: each user's latest ratings, statistics per movie, and movie features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.functions.ids import parse_id
from cinespark.operators import features as FE
from cinespark.operators import link_repair as LR
from cinespark.operators import metadata_sync as MS
from cinespark.operators import normalize as N
from cinespark.operators import ratings as R
from cinespark.plans.inputs import Inputs, reliable_checkpoint
from cinespark.session import source_tag, table_path
from cinespark.sources import export_csv as X
from cinespark.sources.sinks import PUBLISHED_FOLDERS, publish, read_published, store

RATING_TABLES = ("ratings", "ratings_small")
LINK_TABLES = ("links", "links_small")


def repair_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give links with a missing or wrong tmdb id the one that their IMDb id stands for, and store both
    repaired tables. Returns each link's outcome and how many ratings depend on it."""
    inputs = Inputs(spark, base_dir)
    candidates = reliable_checkpoint(spark, LR.imdb_candidates(inputs.raw.movies_metadata))
    found = None
    for name in LINK_TABLES:
        repaired = LR.repair_links(N.normalize_links(getattr(inputs.raw, name)), candidates)
        stored = store(spark, repaired, f"repaired/{name}").withColumn("source", F.lit(name))
        found = stored if found is None else found.unionByName(stored)
    counts = inputs.stats.select("movieId", F.col("rating_count").alias("ratings"))
    return found.join(counts, "movieId", "left").select(
        "source", "movieId", "old_tmdbId", "tmdbId", "outcome", F.coalesce("ratings", F.lit(0)).alias("ratings"))


def merge_metadata_export(spark: SparkSession, path: str, export: DataFrame) -> DataFrame:
    """Bring the published metadata table at ``path`` up to date with a new export (record_no, record), and return
    what changed. The same export again changes nothing, nor does a stop before the new version is complete."""
    judged = reliable_checkpoint(spark, X.judge_records(export).drop("record"))
    usable = reliable_checkpoint(spark, N.normalize_metadata(X.typed_fields(judged.where(F.col("outcome") == X.LOADED))))
    stored = read_published(spark, path)
    changes = reliable_checkpoint(spark, MS.metadata_changes(stored, usable, judged.select(parse_id(F.col("id")).alias("tmdbId"))))
    publish(spark, MS.merged_metadata(stored, usable, changes), path)
    return changes


def sync_metadata_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the metadata of ``base_dir``, then merge its newer export into it. Returns each movie's change."""
    raw, path = Inputs(spark, base_dir).raw, table_path(spark, f"metadata_store/{source_tag(base_dir)}")
    publish(spark, N.normalize_metadata(raw.movies_metadata), path)
    return merge_metadata_export(spark, path, raw.metadata_export)


def build_rating_store(spark: SparkSession, path: str, base_dir: str) -> None:
    """Publish the rating store of the raw exports in ``base_dir``."""
    inputs = Inputs(spark, base_dir)
    for name in RATING_TABLES:
        publish(spark, N.normalize_ratings(getattr(inputs.raw, name)), f"{path}/{name}")
    publish(spark, inputs.typed_links, f"{path}/links")
    publish(spark, R.latest_ratings(inputs.ratings_both), f"{path}/latest_user_ratings")
    publish(spark, inputs.stats, f"{path}/rating_stats")
    publish(spark, inputs.features, f"{path}/features")


def _replace_all_versions(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Publish ``df`` until no stored version holds anything else."""
    rows = publish(spark, df, path)
    for _ in PUBLISHED_FOLDERS[1:]:
        rows = publish(spark, rows, path)


def erase_users(spark: SparkSession, path: str, users: DataFrame) -> DataFrame:
    """Remove all ratings of ``users`` (userId) from the rating store at ``path``, old versions included, and
    correct what was derived from them.

    Returns, for each movie that lost ratings: how many rows went, and its statistics over the others.

    The rating tables come last. Until then they tell a run after a stop part-way which movies to correct, so it
    ends with the same store; and readers find a complete version of each table at any time.
    """
    asked = reliable_checkpoint(spark, users.select("userId").distinct())
    ratings = {name: read_published(spark, f"{path}/{name}") for name in RATING_TABLES}
    both = ratings["ratings"].unionByName(ratings["ratings_small"])
    stats = reliable_checkpoint(spark, FE.rating_stats(both.join(asked, "userId", "left_anti")))
    erased = both.join(asked, "userId", "left_semi").groupBy("movieId").agg(F.count(F.lit(1)).alias("erased"))
    report = reliable_checkpoint(spark, erased.join(stats, "movieId", "left").select(
        "movieId", "erased", "average_rating", F.coalesce("rating_count", F.lit(0)).alias("rating_count")))

    links, features = read_published(spark, f"{path}/links"), read_published(spark, f"{path}/features")
    touched = links.join(report, "movieId", "left_semi").select("tmdbId").dropna().distinct()
    bare = features.join(touched, "tmdbId", "left_semi").drop("average_rating", "rating_count").distinct()
    corrected = FE.attach_stats(bare, FE.stat_pairs(links, stats))
    _replace_all_versions(spark, features.join(touched, "tmdbId", "left_anti").unionByName(corrected), f"{path}/features")
    _replace_all_versions(spark, stats, f"{path}/rating_stats")
    for name in ("latest_user_ratings", *RATING_TABLES):
        kept = read_published(spark, f"{path}/{name}").join(asked, "userId", "left_anti")
        _replace_all_versions(spark, kept, f"{path}/{name}")
    return report

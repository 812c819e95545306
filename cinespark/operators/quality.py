"""Validation of the exports: findings that would otherwise silently lose data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.functions.ids import parse_id
from cinespark.sources.raw import METADATA_COLUMNS

VALID_RATINGS = [x / 2 for x in range(1, 11)]  # 0.5, 1.0, …, 5.0


def _link_movie_ids(links: DataFrame, links_small: DataFrame) -> DataFrame:
    return links.select("movieId").unionByName(links_small.select("movieId")).distinct()


def unlinked_ratings(ratings: DataFrame, ratings_small: DataFrame, links: DataFrame,
                     links_small: DataFrame) -> DataFrame:
    """Rated movieIds no link row knows, with their rating rows in both exports."""
    both = ratings.select("movieId").unionByName(ratings_small.select("movieId"))
    per_movie = both.groupBy("movieId").agg(F.count(F.lit(1)).alias("rows"))
    return per_movie.join(_link_movie_ids(links, links_small), "movieId", "left_anti")


def orphan_links(links: DataFrame, movies_metadata: DataFrame) -> DataFrame:
    """Link rows whose tmdb id is unusable (no_tmdb_id) or names no metadata movie (no_metadata)."""
    ids = movies_metadata.select(parse_id(F.col("id")).alias("_mid")).where(F.col("_mid").isNotNull()).distinct()
    typed = links.select("movieId", "tmdbId", parse_id(F.col("tmdbId")).alias("_tid"))
    no_id = typed.where(F.col("_tid").isNull()).select("movieId", "tmdbId", F.lit("no_tmdb_id").alias("reason"))
    no_meta = (typed.where(F.col("_tid").isNotNull())
               .join(ids, F.col("_tid") == F.col("_mid"), "left_anti")
               .select("movieId", "tmdbId", F.lit("no_metadata").alias("reason")))
    return no_id.unionByName(no_meta)


def shared_tmdb_links(links: DataFrame) -> DataFrame:
    """Usable tmdb ids reached from two or more distinct movieIds."""
    typed = links.select("movieId", parse_id(F.col("tmdbId")).alias("tmdbId")).where(F.col("tmdbId").isNotNull())
    grouped = typed.groupBy("tmdbId").agg(F.array_sort(F.collect_set("movieId")).alias("movieIds"))
    return grouped.where(F.size("movieIds") >= 2)


def duplicate_metadata(movies_metadata: DataFrame) -> DataFrame:
    """Usable tmdb ids with several metadata rows, and how many distinct rows they are."""
    keyed = movies_metadata.select(parse_id(F.col("id")).alias("tmdbId"), *METADATA_COLUMNS)
    per_row = keyed.where(F.col("tmdbId").isNotNull()).groupBy("tmdbId", *METADATA_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy("tmdbId").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.where(F.col("rows") >= 2)


def _table_report(name: str, ratings: DataFrame, linked: DataFrame) -> DataFrame:
    cols = ["userId", "movieId", "rating", "timestamp"]
    per_row = ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    flagged = per_row.join(linked.select("movieId", F.lit(True).alias("_linked")), "movieId", "left")
    r = F.col("rating")
    return flagged.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(r.isNull(), F.col("_n")).otherwise(0)).alias("null_ratings"),
        F.sum(F.when(r.isNotNull() & ~r.isin(*VALID_RATINGS), F.col("_n")).otherwise(0)).alias("out_of_range"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("_linked").isNull(), F.col("_n")).otherwise(0)).alias("unlinked"),
    ).select(F.lit(name).alias("table"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                           ["rows", "null_ratings", "out_of_range", "repeated_rows", "unlinked"]])


def rating_quality_report(ratings: DataFrame, ratings_small: DataFrame, links: DataFrame,
                          links_small: DataFrame) -> DataFrame:
    """One row per rating export: rows, NULL, out-of-range, repeated and unlinked rows."""
    linked = _link_movie_ids(links, links_small)
    return _table_report("ratings", ratings, linked).unionByName(
        _table_report("ratings_small", ratings_small, linked))


# The same results as plain SQL (DuckDB); views are named after the raw tables.
_ID = r"TRY_CAST(regexp_extract({c}, '^\s*([0-9]+)(\.[0-9]+)?\s*$', 1) AS BIGINT)"

UNLINKED_RATINGS_SQL = """
SELECT movieId, COUNT(*) AS rows
FROM (SELECT movieId FROM ratings UNION ALL SELECT movieId FROM ratings_small)
WHERE movieId NOT IN (SELECT movieId FROM links UNION SELECT movieId FROM links_small)
GROUP BY movieId
"""

ORPHAN_LINKS_SQL = f"""
SELECT movieId, tmdbId, CASE WHEN tid IS NULL THEN 'no_tmdb_id' ELSE 'no_metadata' END AS reason
FROM (SELECT movieId, tmdbId, {_ID.format(c='tmdbId')} AS tid FROM links)
WHERE tid IS NULL
   OR tid NOT IN (SELECT {_ID.format(c='id')} FROM movies_metadata WHERE {_ID.format(c='id')} IS NOT NULL)
"""

SHARED_TMDB_LINKS_SQL = f"""
SELECT tid AS tmdbId, list_sort(list(DISTINCT movieId)) AS movieIds
FROM (SELECT movieId, {_ID.format(c='tmdbId')} AS tid FROM links) WHERE tid IS NOT NULL
GROUP BY tid HAVING COUNT(DISTINCT movieId) >= 2
"""

DUPLICATE_METADATA_SQL = f"""
SELECT tid AS tmdbId, COUNT(*) AS rows, COUNT(DISTINCT (id, adult, belongs_to_collection, budget, genres,
       homepage, imdb_id, original_language, original_title, overview, popularity, poster_path,
       production_companies, production_countries, release_date, revenue, runtime, spoken_languages,
       status, tagline, title, video, vote_average, vote_count)) AS distinct_rows
FROM (SELECT *, {_ID.format(c='id')} AS tid FROM movies_metadata) WHERE tid IS NOT NULL
GROUP BY tid HAVING COUNT(*) >= 2
"""

RATING_QUALITY_REPORT_SQL = """
WITH linked AS (SELECT movieId FROM links UNION SELECT movieId FROM links_small),
t AS (SELECT 'ratings' AS "table", * FROM ratings UNION ALL SELECT 'ratings_small', * FROM ratings_small)
SELECT "table", COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE rating IS NULL) AS null_ratings,
       COUNT(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)) AS out_of_range,
       COUNT(*) - COUNT(DISTINCT (userId, movieId, rating, "timestamp")) AS repeated_rows,
       COUNT(*) FILTER (WHERE movieId NOT IN (SELECT movieId FROM linked)) AS unlinked
FROM t GROUP BY "table"
"""

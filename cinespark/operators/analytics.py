"""Catalog and rating summaries.

Ratings are the large table. Every summary that attributes ratings to movie
groups (genres, collections, directors) first reduces ratings to one row per
movieId (count and sum of non-NULL ratings), then maps movieIds to the
*distinct* groups they reach through links. Each rating is therefore counted
once per group it reaches, and only per-movie aggregates cross the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.functions.dates import date_parts, utc_date
from cinespark.functions.ids import parse_id
from cinespark.functions.literals import names_of_list, name_of_dict
from cinespark.functions.rare_literals import plain_literals


def movie_rating_sums(ratings: DataFrame) -> DataFrame:
    """movieId, n (non-NULL ratings), s (their sum)."""
    return ratings.groupBy("movieId").agg(F.count("rating").alias("n"), F.sum("rating").alias("s"))


def movie_genres(movies_metadata: DataFrame) -> DataFrame:
    """Distinct (tmdbId, genre) over metadata rows with a usable id."""
    cells = plain_literals(movies_metadata.select("id", "genres"), "genres")
    return (cells.select(parse_id(F.col("id")).alias("tmdbId"), F.explode(names_of_list("genres")).alias("genre"))
            .where(F.col("tmdbId").isNotNull()).distinct())


def movie_collections(movies_metadata: DataFrame) -> DataFrame:
    """Distinct (tmdbId, collection) over metadata rows with a usable id, NaN excluded."""
    cells = plain_literals(movies_metadata.select("id", "belongs_to_collection"), "belongs_to_collection")
    return (cells.select(parse_id(F.col("id")).alias("tmdbId"), name_of_dict("belongs_to_collection").alias("collection"))
            .where(F.col("tmdbId").isNotNull() & (F.col("collection") != "NaN")).distinct())


def _group_ratings(groups: DataFrame, key: str, typed_links: DataFrame, sums: DataFrame) -> DataFrame:
    """Per group: ratings reaching its tmdbIds, each rating once per group.

    groups: (tmdbId, key). Returns key, ratings, rating_sum.
    """
    links = typed_links.where(F.col("tmdbId").isNotNull()).select("movieId", "tmdbId").distinct()
    reached = groups.join(links, "tmdbId").select("movieId", key).distinct()
    return (reached.join(sums, "movieId").groupBy(key)
            .agg(F.sum("n").alias("ratings"), F.sum("s").alias("rating_sum")))


def _summary(groups: DataFrame, key: str, out_key: str, typed_links: DataFrame, sums: DataFrame) -> DataFrame:
    movies = groups.groupBy(key).agg(F.countDistinct("tmdbId").alias("movies"))
    rated = _group_ratings(groups, key, typed_links, sums)
    out = movies.join(rated, key, "left")
    n = F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint")
    return out.select(F.col(key).alias(out_key), "movies", n.alias("ratings"),
                      F.when(n > 0, F.col("rating_sum") / n).alias("mean_rating"))


def genre_rating_summary(movies_metadata: DataFrame, typed_links: DataFrame, ratings: DataFrame) -> DataFrame:
    return _summary(movie_genres(movies_metadata), "genre", "genre", typed_links, movie_rating_sums(ratings))


def collection_summary(movies_metadata: DataFrame, typed_links: DataFrame, ratings: DataFrame) -> DataFrame:
    return _summary(movie_collections(movies_metadata), "collection", "collection", typed_links,
                    movie_rating_sums(ratings))


def genre_cooccurrence(movies_metadata: DataFrame) -> DataFrame:
    """Movies per unordered pair of different genres carried together.

    Pairs are generated inside each movie's (small, de-duplicated) genre set,
    so no join is needed.
    """
    sets = movie_genres(movies_metadata).groupBy("tmdbId").agg(F.array_sort(F.collect_set("genre")).alias("g"))
    pairs = sets.select("tmdbId", F.explode(F.flatten(F.transform(
        "g", lambda a, i: F.transform(F.slice("g", i + 2, 1 << 20), lambda b: F.struct(a.alias("a"), b.alias("b")))
    ))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("movies"))


def language_summary(movies_metadata: DataFrame) -> DataFrame:
    return movies_metadata.groupBy("original_language").agg(
        F.countDistinct(parse_id(F.col("id"))).alias("movies"), F.count(F.lit(1)).alias("rows"))


def collection_completeness(movies_metadata: DataFrame, typed_links: DataFrame, ratings: DataFrame,
                            cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Per collection: member movies, and how many of them have links, ratings and credits.

    Finds gaps a catalog team has to fill: members no link row reaches (their
    ratings cannot be attached), members without any non-NULL rating, and
    members without cast or crew rows. Every input is reduced to distinct
    tmdbIds before the joins.
    """
    members = movie_collections(movies_metadata)
    linked = typed_links.where(F.col("tmdbId").isNotNull()).select("movieId", "tmdbId").distinct()
    rated_movies = ratings.where(F.col("rating").isNotNull()).select("movieId").distinct()
    rated = linked.join(rated_movies, "movieId", "left_semi").select("tmdbId").distinct()
    credited = cast.select("tmdbId").unionByName(crew.select("tmdbId")).where(F.col("tmdbId").isNotNull()).distinct()
    flags = (members
             .join(linked.select("tmdbId").distinct().withColumn("_linked", F.lit(1)), "tmdbId", "left")
             .join(rated.withColumn("_rated", F.lit(1)), "tmdbId", "left")
             .join(credited.withColumn("_credited", F.lit(1)), "tmdbId", "left"))
    return flags.groupBy("collection").agg(
        F.countDistinct("tmdbId").alias("movies"),
        F.count("_linked").alias("linked_movies"),
        F.count("_rated").alias("rated_movies"),
        F.count("_credited").alias("credited_movies"))


def release_year(release_date) -> F.Column:
    return F.when(release_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.substring(release_date, 1, 4).cast("int"))


def release_year_summary(movies_metadata: DataFrame) -> DataFrame:
    return movies_metadata.groupBy(release_year(F.col("release_date")).alias("year")).agg(
        F.countDistinct(parse_id(F.col("id"))).alias("movies"),
        F.avg(F.when(F.col("runtime") > 0, F.col("runtime"))).alias("mean_runtime"))


def actor_summary(cast: DataFrame) -> DataFrame:
    rows = cast.distinct().where(F.col("actor_id").isNotNull())
    return rows.groupBy("actor_id").agg(
        F.min("actor_name").alias("actor_name"),
        F.countDistinct("tmdbId").alias("movies"),
        F.count(F.lit(1)).alias("roles"))


def director_summary(crew: DataFrame, typed_links: DataFrame, ratings: DataFrame) -> DataFrame:
    directing = crew.where((F.col("job") == "Director") & F.col("crew_id").isNotNull())
    names = directing.groupBy("crew_id").agg(F.min("crew_name").alias("crew_name"),
                                             F.countDistinct("tmdbId").alias("movies"))
    groups = directing.select("tmdbId", "crew_id").distinct()
    rated = _group_ratings(groups, "crew_id", typed_links, movie_rating_sums(ratings))
    n = F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint")
    return names.join(rated, "crew_id", "left").select(
        "crew_id", "crew_name", "movies", n.alias("ratings"),
        F.when(n > 0, F.col("rating_sum") / n).alias("mean_rating"))


def crew_department_summary(crew: DataFrame) -> DataFrame:
    return crew.distinct().groupBy("department", "job").agg(
        F.count(F.lit(1)).alias("credits"),
        F.countDistinct("crew_id").alias("people"),
        F.countDistinct("tmdbId").alias("movies"))


def keyword_popularity(keywords: DataFrame) -> DataFrame:
    return keywords.where(F.col("keyword_id").isNotNull()).groupBy("keyword_id").agg(
        F.min("keyword_name").alias("keyword_name"), F.countDistinct("tmdbId").alias("movies"))


def person_directory(cast: DataFrame, crew: DataFrame) -> DataFrame:
    people = (cast.select(F.col("actor_id").alias("person_id"), F.col("actor_name").alias("name"),
                          "tmdbId", F.lit(True).alias("in_cast"))
              .unionByName(crew.select(F.col("crew_id").alias("person_id"), F.col("crew_name").alias("name"),
                                       "tmdbId", F.lit(False).alias("in_cast")))
              .where(F.col("person_id").isNotNull()))
    return people.groupBy("person_id").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.countDistinct(F.when(F.col("in_cast"), F.col("tmdbId"))).alias("cast_movies"),
        F.countDistinct(F.when(~F.col("in_cast"), F.col("tmdbId"))).alias("crew_movies"))


def tmdb_rating_totals(typed_links: DataFrame, ratings: DataFrame) -> DataFrame:
    """tmdbId, rating_count, average_rating over the ratings reaching each tmdbId (once each)."""
    links = typed_links.where(F.col("tmdbId").isNotNull()).select("movieId", "tmdbId").distinct()
    per_tmdb = links.join(movie_rating_sums(ratings), "movieId").groupBy("tmdbId").agg(
        F.sum("n").alias("rating_count"), F.sum("s").alias("_s"))
    return per_tmdb.where(F.col("rating_count") > 0).select(
        "tmdbId", "rating_count", (F.col("_s") / F.col("rating_count")).alias("average_rating"))


def top_movies_by_genre(movies_metadata: DataFrame, typed_links: DataFrame, ratings: DataFrame,
                        k: int = 10) -> DataFrame:
    """Per genre, the k tmdbIds with most ratings (ties by tmdbId)."""
    ranked = movie_genres(movies_metadata).join(tmdb_rating_totals(typed_links, ratings), "tmdbId")
    w = Window.partitionBy("genre").orderBy(F.col("rating_count").desc(), F.col("tmdbId"))
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("genre", F.col("rank").cast("int").alias("rank"), "tmdbId", "rating_count",
                    "average_rating"))


def popular_movies_by_year(ratings: DataFrame, k: int = 10) -> DataFrame:
    year = F.year(utc_date(F.col("timestamp")))
    counts = (ratings.where(F.col("rating").isNotNull()).groupBy(year.alias("year"), "movieId")
              .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")))
    w = Window.partitionBy("year").orderBy(F.col("ratings").desc(), F.col("movieId"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int").alias("rank"), "movieId", "ratings", "mean_rating"))


def user_genre_preferences(movies_metadata: DataFrame, typed_links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per (userId, genre): ratings the user gave movies of the genre, each once per genre.

    Ratings aren't reduced per movie first: a user seldom rates one twice, so that would only hold them all.
    """
    links = typed_links.where(F.col("tmdbId").isNotNull()).select("movieId", "tmdbId").distinct()
    movie_to_genre = movie_genres(movies_metadata).join(links, "tmdbId").select("movieId", "genre").distinct()
    given = ratings.where(F.col("rating").isNotNull()).select("userId", "movieId", "rating")
    return (given.join(movie_to_genre, "movieId").groupBy("userId", "genre")
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")))


def genre_yearly_trend(movies_metadata: DataFrame, typed_links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and UTC year of rating: ratings given to the genre's movies and their mean.

    Ratings are reduced per (movieId, year) first; each rating counts once per
    genre it reaches through links, as in genre_rating_summary.
    """
    year = F.year(utc_date(F.col("timestamp")))
    per_movie_year = (ratings.where(F.col("rating").isNotNull()).groupBy("movieId", year.alias("year"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    links = typed_links.where(F.col("tmdbId").isNotNull()).select("movieId", "tmdbId").distinct()
    movie_to_genre = movie_genres(movies_metadata).join(links, "tmdbId").select("movieId", "genre").distinct()
    return (per_movie_year.join(movie_to_genre, "movieId").groupBy("genre", "year")
            .agg(F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating")))


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("userId").agg(
        F.count("rating").alias("ratings"),
        F.countDistinct("movieId").alias("movies"),
        F.avg("rating").alias("mean_rating"),
        utc_date(F.min("timestamp")).alias("first_date"),
        utc_date(F.max("timestamp")).alias("last_date"))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull()).groupBy("movieId", "rating").agg(
        F.count(F.lit(1)).alias("count"))


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    d = utc_date(F.col("timestamp"))
    return ratings.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count("rating").alias("ratings"), F.countDistinct("userId").alias("raters"),
        F.avg("rating").alias("mean_rating"))


def weekday_rating_profile(ratings: DataFrame) -> DataFrame:
    weekday = date_parts(utc_date(F.col("timestamp")))["weekday"]
    return ratings.where(F.col("rating").isNotNull()).groupBy(weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))


# The same results as plain SQL (DuckDB), for the summaries that need no nested-cell decoding.
# Views are named after the raw tables.
_ID = r"TRY_CAST(regexp_extract({c}, '^\s*([0-9]+)(\.[0-9]+)?\s*$', 1) AS BIGINT)"
_UTC_DATE = "(DATE '1970-01-01' + CAST(floor({c} / 86400.0) AS INTEGER))"

LANGUAGE_SUMMARY_SQL = f"""
SELECT original_language, COUNT(DISTINCT {_ID.format(c='id')}) AS movies, COUNT(*) AS rows
FROM movies_metadata GROUP BY original_language
"""

RELEASE_YEAR_SUMMARY_SQL = f"""
SELECT CASE WHEN regexp_matches(release_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS year,
       COUNT(DISTINCT {_ID.format(c='id')}) AS movies,
       AVG(CASE WHEN runtime > 0 THEN runtime END) AS mean_runtime
FROM movies_metadata GROUP BY 1
"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movieId, rating, COUNT(*) AS count FROM ratings WHERE rating IS NOT NULL GROUP BY movieId, rating
"""

MONTHLY_RATING_ACTIVITY_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, COUNT(rating) AS ratings,
       COUNT(DISTINCT userId) AS raters, AVG(rating) AS mean_rating
FROM (SELECT *, {_UTC_DATE.format(c='timestamp')} AS d FROM ratings) GROUP BY 1, 2
"""

WEEKDAY_RATING_PROFILE_SQL = f"""
SELECT CAST(dayofweek({_UTC_DATE.format(c='timestamp')}) + 1 AS INTEGER) AS weekday,
       COUNT(*) AS ratings, AVG(rating) AS mean_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY 1
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT userId, COUNT(rating) AS ratings, COUNT(DISTINCT movieId) AS movies, AVG(rating) AS mean_rating,
       {_UTC_DATE.format(c='MIN(timestamp)')} AS first_date, {_UTC_DATE.format(c='MAX(timestamp)')} AS last_date
FROM ratings GROUP BY userId
"""

POPULAR_MOVIES_BY_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, movieId, ratings, mean_rating FROM (
  SELECT year, movieId, ratings, mean_rating,
         row_number() OVER (PARTITION BY year ORDER BY ratings DESC, movieId) AS rank
  FROM (SELECT CAST(year({_UTC_DATE.format(c='timestamp')}) AS INTEGER) AS year, movieId,
               COUNT(*) AS ratings, AVG(rating) AS mean_rating
        FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


USER_RATING_BIAS_SQL = """
WITH r AS (SELECT * FROM ratings UNION ALL SELECT * FROM ratings_small),
m AS (SELECT movieId, avg(rating) AS mean FROM r GROUP BY movieId)
SELECT r.userId, avg(r.rating - m.mean) AS rating_bias FROM r JOIN m USING (movieId) GROUP BY r.userId
"""


def user_rating_bias(ratings: DataFrame, stats: DataFrame) -> DataFrame:
    """Per user, the mean of their ratings less each rated movie's mean (``average_rating`` of ``stats``).

    Positive for users who rate higher than others do; NULL for those without a rating value.
    """
    return (ratings.select("userId", "movieId", "rating").join(stats.select("movieId", "average_rating"), "movieId")
            .groupBy("userId").agg(F.avg(F.col("rating") - F.col("average_rating")).alias("rating_bias")))

"""Rating statistics and the wide movie feature table.

Ratings are aggregated per movieId before any join (partial aggregation
absorbs hot movies), credits are collected per tmdbId, and every join of the
merge is keyed on tmdbId so the aggregates' partitioning is reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.operators.normalize import normalize_links

FEATURE_METADATA_COLUMNS = [
    "tmdbId", "adult", "belongs_to_collection", "budget", "genres", "original_language",
    "original_title", "overview", "popularity", "production_companies", "production_countries",
    "release_date", "revenue", "runtime", "spoken_languages", "vote_average", "vote_count",
]
LIST_COLUMNS = ["character", "gender", "actor_name", "crew_name", "department", "job", "keyword_name"]
FEATURE_COLUMNS = FEATURE_METADATA_COLUMNS + LIST_COLUMNS + ["average_rating", "rating_count"]


def all_ratings(ratings: DataFrame, ratings_small: DataFrame) -> DataFrame:
    """Both rating exports together; a row present in both counts twice."""
    cols = ["userId", "movieId", "rating", "timestamp"]
    return ratings.select(*cols).unionByName(ratings_small.select(*cols))


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Mean and count of non-NULL ratings per movieId."""
    return ratings.groupBy("movieId").agg(
        F.avg("rating").alias("average_rating"),
        F.count("rating").alias("rating_count"),
    )


def all_links(links: DataFrame, links_small: DataFrame) -> DataFrame:
    """Typed rows of both link tables, repeats kept."""
    return normalize_links(links).unionByName(normalize_links(links_small))


def rating_stats_by_tmdb(stats: DataFrame, typed_links: DataFrame) -> DataFrame:
    """Each movieId's statistics paired with the tmdbId of each of its link rows.

    A movieId without link rows keeps one row with NULL tmdbId.
    """
    # stats has one row per movieId, so distinct link pairs make the output distinct
    # without de-duplicating the joined rows.
    pairs = typed_links.select("movieId", "tmdbId").distinct()
    return (stats.join(pairs, "movieId", "left")
            .select("movieId", "tmdbId", "average_rating", "rating_count"))


def _ordered_lists(df: DataFrame, sort_fields: list[str], out: list[str]) -> DataFrame:
    """Per tmdbId, one list per field in ``out``, ordered by ``sort_fields`` (NULLs first),
    NULL elements dropped."""
    collected = df.where(F.col("tmdbId").isNotNull()).groupBy("tmdbId").agg(
        F.sort_array(F.collect_list(F.struct(*sort_fields))).alias("_rows"))
    def field(name: str):
        return lambda r: r[name]

    return collected.select(
        "tmdbId",
        *[F.array_compact(F.transform("_rows", field(f))).alias(o) for f, o in out],
    )


def cast_lists(cast: DataFrame) -> DataFrame:
    fields = ["order", "cast_id", "character", "gender", "actor_id", "actor_name"]
    return _ordered_lists(cast, fields, [("character", "character"), ("gender", "gender"),
                                         ("actor_name", "actor_name")])


def crew_lists(crew: DataFrame) -> DataFrame:
    fields = ["crew_id", "crew_name", "department", "job"]
    return _ordered_lists(crew, fields, [("crew_name", "crew_name"), ("department", "department"),
                                         ("job", "job")])


def keyword_lists(keywords: DataFrame) -> DataFrame:
    return _ordered_lists(keywords, ["keyword_id", "keyword_name"], [("keyword_name", "keyword_name")])


def feature_base(metadata: DataFrame, cast: DataFrame, crew: DataFrame, keywords: DataFrame) -> DataFrame:
    """The feature table without rating statistics: distinct metadata rows plus credit lists.

    Metadata is hash-partitioned on tmdbId once: that partitioning already
    satisfies the de-duplication (tmdbId is one of its keys) and every join
    below, so the widest table is shuffled a single time.
    """
    meta = metadata.select(*FEATURE_METADATA_COLUMNS).repartition("tmdbId").distinct()
    return (meta.join(cast_lists(cast), "tmdbId", "left")
            .join(crew_lists(crew), "tmdbId", "left")
            .join(keyword_lists(keywords), "tmdbId", "left"))


def stat_pairs(typed_links: DataFrame, stats: DataFrame) -> DataFrame:
    """Per tmdbId, the distinct (average_rating, rating_count) of the movieIds linking to it."""
    return (typed_links.where(F.col("tmdbId").isNotNull()).select("movieId", "tmdbId")
            .join(stats.select("movieId", "average_rating", "rating_count"), "movieId")
            .select("tmdbId", "average_rating", "rating_count").repartition("tmdbId").distinct())


def attach_stats(base: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per statistics pair of the row's tmdbId; NULL statistics when there is none."""
    return base.join(pairs, "tmdbId", "left").select(*FEATURE_COLUMNS)


def without_credits(metadata: DataFrame) -> DataFrame:
    """Feature rows of metadata without a tmdbId, which no credits and no ratings can belong to."""
    empty = {c: F.lit(None).cast("array<int>" if c == "gender" else "array<string>") for c in LIST_COLUMNS}
    return metadata.where(F.col("tmdbId").isNull()).select(*FEATURE_METADATA_COLUMNS).distinct().withColumns(
        empty | {"average_rating": F.lit(None).cast("double"), "rating_count": F.lit(None).cast("long")}).select(*FEATURE_COLUMNS)


def build_features(metadata: DataFrame, cast: DataFrame, crew: DataFrame, keywords: DataFrame,
                   typed_links: DataFrame, stats: DataFrame) -> DataFrame:
    """Merge normalised tables into the wide feature table.

    metadata, cast, crew and keywords are normalised tables; typed_links holds
    the rows of both link tables; stats is rating_stats over both exports.
    Identical output rows collapse: duplicates can only come from metadata
    rows equal after projection or from equal statistics pairs, so both are
    made distinct before the joins instead of de-duplicating the wide result.
    All joins are keyed on tmdbId, so the list aggregates' partitioning is reused.
    Rows without an id join with nothing. They stay out of the joins, which would
    bring all of them to one task.
    """
    known = metadata.where(F.col("tmdbId").isNotNull())
    return attach_stats(feature_base(known, cast, crew, keywords), stat_pairs(typed_links, stats)).unionByName(without_credits(metadata))


def render_list(c: str) -> F.Column:
    """[a, b] text of a list column; [] for empty, NULL stays NULL."""
    items = F.transform(F.col(c), lambda x: x.cast("string"))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def features_export(features: DataFrame) -> DataFrame:
    """List columns rendered as bracketed text; rows equal after rendering collapse."""
    return features.select(
        *[render_list(c).alias(c) if c in LIST_COLUMNS else F.col(c) for c in FEATURE_COLUMNS]
    ).distinct()


# The same results as plain SQL (DuckDB); views are named after the raw tables.
RATING_STATS_SQL = """
SELECT movieId, AVG(rating) AS average_rating, COUNT(rating) AS rating_count
FROM (SELECT movieId, rating FROM ratings UNION ALL SELECT movieId, rating FROM ratings_small)
GROUP BY movieId
"""

RATING_STATS_BY_TMDB_SQL = r"""
WITH stats AS (""" + RATING_STATS_SQL + r"""),
l AS (SELECT movieId, TRY_CAST(regexp_extract(tmdbId, '^\s*([0-9]+)(\.[0-9]+)?\s*$', 1) AS BIGINT) AS tmdbId
      FROM (SELECT * FROM links UNION ALL SELECT * FROM links_small))
SELECT DISTINCT s.movieId, l.tmdbId, s.average_rating, s.rating_count
FROM stats s LEFT JOIN l ON s.movieId = l.movieId
"""

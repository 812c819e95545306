"""Normalisation of the raw exports into flat, typed tables.

Each function maps one raw DataFrame to one normalised DataFrame with a single
projection (plus an explode for the credit tables). Every expression is a
Spark built-in evaluated in the JVM (regex rewrites, ``from_json``). Only rows
with cells in rarely used notation go to Python, if there are any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinespark.functions.dates import date_parts, utc_date
from cinespark.functions.ids import parse_id
from cinespark.functions.literals import decode_list, name_of_dict, names_of_list
from cinespark.functions.rare_literals import plain_literals

I, L, S = T.IntegerType(), T.LongType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Only the fields the tables keep are declared; others in a cell are ignored.
CAST_ELEMENT = _struct(("cast_id", I), ("character", S), ("gender", I), ("id", L),
                       ("name", S), ("order", I))
CREW_ELEMENT = _struct(("id", L), ("name", S), ("department", S), ("job", S))
KEYWORD_ELEMENT = _struct(("id", I), ("name", S))


def _explode_elements(decoded: DataFrame) -> DataFrame:
    """One row per element of column e. ``posexplode_outer`` plus a position
    check keeps NULL/empty lists out without letting the optimizer add a
    ``size(e) > 0`` filter that would decode every cell a second time."""
    return (decoded.select("tmdbId", F.posexplode_outer("e").alias("_pos", "e"))
            .where(F.col("_pos").isNotNull()))


def normalize_cast(credits: DataFrame) -> DataFrame:
    """One row per element of each decodable cast list."""
    d = plain_literals(credits.select("id", "cast"), "cast").select(
        F.col("id").alias("tmdbId"), decode_list("cast", CAST_ELEMENT).alias("e"))
    return _explode_elements(d).select(
        "tmdbId",
        F.col("e.cast_id").alias("cast_id"),
        F.col("e.character").alias("character"),
        F.col("e.gender").alias("gender"),
        F.col("e.id").alias("actor_id"),
        F.col("e.name").alias("actor_name"),
        F.col("e.order").alias("order"),
    )


def normalize_crew(credits: DataFrame) -> DataFrame:
    """One row per element of each decodable crew list."""
    d = plain_literals(credits.select("id", "crew"), "crew").select(
        F.col("id").alias("tmdbId"), decode_list("crew", CREW_ELEMENT).alias("e"))
    return _explode_elements(d).select(
        "tmdbId",
        F.col("e.id").alias("crew_id"),
        F.col("e.name").alias("crew_name"),
        F.col("e.department").alias("department"),
        F.col("e.job").alias("job"),
    )


def normalize_keywords(movie_keywords: DataFrame) -> DataFrame:
    """One row per element of each decodable keyword list; repeats within a cell kept."""
    d = plain_literals(movie_keywords.select("id", "keywords"), "keywords").select(
        F.col("id").alias("tmdbId"), decode_list("keywords", KEYWORD_ELEMENT).alias("e"))
    return _explode_elements(d).select(
        "tmdbId",
        F.col("e.id").alias("keyword_id"),
        F.col("e.name").alias("keyword_name"),
    )


NAME_LIST_COLUMNS = ["genres", "production_companies", "production_countries", "spoken_languages"]

NORMALIZED_METADATA_COLUMNS = [
    "tmdbId", "adult", "belongs_to_collection", "budget", "genres", "homepage", "imdbId",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]


def normalize_metadata(movies_metadata: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten nested cells to text and type the id; one output row per input row, with the columns in ``keep`` first."""
    replaced = {
        "tmdbId": parse_id(F.col("id")),
        "imdbId": F.col("imdb_id"),
        "belongs_to_collection": name_of_dict("belongs_to_collection"),
    }
    for c in NAME_LIST_COLUMNS:
        replaced[c] = F.array_join(names_of_list(c), ", ")
    return plain_literals(movies_metadata, "belongs_to_collection", *NAME_LIST_COLUMNS).select(
        *(keep or []), *[(replaced[c] if c in replaced else F.col(c)).alias(c) for c in NORMALIZED_METADATA_COLUMNS]
    )


def normalize_links(links: DataFrame) -> DataFrame:
    """tmdb id text → bigint (NULL for junk); other columns copied."""
    return links.select("movieId", "imdbId", parse_id(F.col("tmdbId")).alias("tmdbId"))


def normalize_ratings(ratings: DataFrame) -> DataFrame:
    """Epoch seconds → UTC date and its parts; the raw timestamp is dropped."""
    date = utc_date(F.col("timestamp"))
    parts = date_parts(date)
    return ratings.select(
        "userId", "movieId", "rating", date.alias("date"),
        *[v.alias(k) for k, v in parts.items()],
    )


def credits_decode_failures(credits: DataFrame, movie_keywords: DataFrame) -> DataFrame:
    """Rows whose nested cells do not decode to a list, one per (row, column).

    Elements are read as text, so any well-formed list counts as decoded,
    whatever its elements are.
    """
    probe = T.StringType()

    def failures(df: DataFrame, source: str, field: str) -> DataFrame:
        cells = plain_literals(df.select("id", F.col(field).alias("cell"), F.col(field).alias("_plain")), "_plain")
        return cells.where(decode_list(F.col("_plain"), probe).isNull()).select(
            F.lit(source).alias("source"), F.col("id").alias("tmdbId"), F.lit(field).alias("field"), "cell")

    return (failures(credits, "credits", "cast")
            .unionByName(failures(credits, "credits", "crew"))
            .unionByName(failures(movie_keywords, "movie_keywords", "keywords")))


# The same results as plain SQL (DuckDB), for the normalisations that need no nested-cell
# decoding; views are named after the raw tables.
_ID = r"TRY_CAST(regexp_extract({c}, '^\s*([0-9]+)(\.[0-9]+)?\s*$', 1) AS BIGINT)"


def _ratings_sql(table: str) -> str:
    d = "(DATE '1970-01-01' + CAST(floor(\"timestamp\" / 86400.0) AS INTEGER))"
    return f"""
SELECT userId, movieId, rating, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS weekday
FROM (SELECT *, {d} AS d FROM {table})
"""


NORMALIZE_LINKS_SQL = f"SELECT movieId, imdbId, {_ID.format(c='tmdbId')} AS tmdbId FROM links"
NORMALIZE_LINKS_SMALL_SQL = f"SELECT movieId, imdbId, {_ID.format(c='tmdbId')} AS tmdbId FROM links_small"
NORMALIZE_RATINGS_SQL = _ratings_sql("ratings")
NORMALIZE_RATINGS_SMALL_SQL = _ratings_sql("ratings_small")
METADATA_ID_QUARANTINE_SQL = f"SELECT * FROM movies_metadata WHERE {_ID.format(c='id')} IS NULL"

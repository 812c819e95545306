"""Repair of links whose tmdb id is missing or wrong.

Links and metadata both carry the movie's IMDb id. Where exactly one tmdb id of the metadata has a link's
IMDb id, that is the movie the link means; with several, nobody can tell, and the link stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.functions.ids import parse_id


def imdb_number(text: Column) -> Column:
    """The digits of an IMDb id (``tt0114709``, ``114709``) without leading zeros; NULL for anything else."""
    digits = F.regexp_extract(text, r"^\s*(?:[tT]{2})?0*([1-9][0-9]*)\s*$", 1)
    return F.when(digits != "", digits)


def imdb_candidates(movies_metadata: DataFrame) -> DataFrame:
    """(imdb, candidate): the distinct tmdb ids that metadata rows give for each IMDb id."""
    found = movies_metadata.select(imdb_number(F.col("imdb_id")).alias("imdb"), parse_id(F.col("id")).alias("candidate"))
    return found.dropna().distinct()


def repair_links(links: DataFrame, candidates: DataFrame) -> DataFrame:
    """``links`` (movieId, imdbId, typed tmdbId, ...) with ``old_tmdbId``, the repaired ``tmdbId`` and ``outcome``.

    outcome: kept, missing (no id and no candidate), filled, corrected, or ambiguous (several candidates, none
    of them the old id). One row per row of ``links``. Repairing the result again changes no id.
    """
    # A link without a usable IMDb id gets a key of its own, so that such links don't meet in one task.
    keyed = links.withColumnRenamed("tmdbId", "old_tmdbId").withColumn(
        "imdb", F.coalesce(imdb_number(F.col("imdbId")), F.concat(F.lit("none "), F.col("movieId").cast("string"))))
    choices = candidates.groupBy("imdb").agg(F.count(F.lit(1)).alias("n"), F.min("candidate").alias("only"))
    named = candidates.select("imdb", F.col("candidate").alias("old_tmdbId"), F.lit(True).alias("confirmed"))
    old, n = F.col("old_tmdbId"), F.coalesce("n", F.lit(0))
    outcome = (F.when(F.col("confirmed") | (old.isNotNull() & (n == 0)), "kept").when(n == 0, "missing")
               .when(n > 1, "ambiguous").when(old.isNull(), "filled").otherwise("corrected"))
    return (keyed.join(choices, "imdb", "left").join(named, ["imdb", "old_tmdbId"], "left").withColumn("outcome", outcome)
            .withColumn("tmdbId", F.when(F.col("outcome").isin("filled", "corrected"), F.col("only")).otherwise(old))
            .select(*[c for c in links.columns if c != "tmdbId"], "old_tmdbId", "tmdbId", "outcome"))


# The same result as plain SQL (DuckDB); views are named after the raw tables.
REPAIR_LINKS_SQL = r"""
WITH l AS (SELECT 'links' AS source, * FROM links UNION ALL SELECT 'links_small', * FROM links_small),
typed AS (SELECT source, movieId, TRY_CAST(regexp_extract(tmdbId, '^\s*([0-9]+)(\.[0-9]+)?\s*$', 1) AS BIGINT) AS old,
                 regexp_extract(imdbId, '^\s*([tT][tT])?0*([1-9][0-9]*)\s*$', 2) AS imdb FROM l),
m AS (SELECT imdb, list(DISTINCT id) AS ids FROM (
        SELECT regexp_extract(imdb_id, '^\s*([tT][tT])?0*([1-9][0-9]*)\s*$', 2) AS imdb,
               TRY_CAST(regexp_extract(id, '^\s*([0-9]+)(\.[0-9]+)?\s*$', 1) AS BIGINT) AS id FROM movies_metadata)
      WHERE imdb <> '' AND id IS NOT NULL GROUP BY imdb),
judged AS (SELECT source, movieId, old, ids, CASE
    WHEN old IS NOT NULL AND (ids IS NULL OR list_contains(ids, old)) THEN 'kept'
    WHEN ids IS NULL THEN 'missing' WHEN len(ids) > 1 THEN 'ambiguous'
    WHEN old IS NULL THEN 'filled' ELSE 'corrected' END AS outcome FROM typed LEFT JOIN m USING (imdb))
SELECT source, movieId, old AS old_tmdbId, CASE WHEN outcome IN ('filled', 'corrected') THEN ids[1] ELSE old END AS tmdbId,
       outcome, COALESCE(n, 0) AS ratings
FROM judged LEFT JOIN (SELECT movieId, COUNT(rating) AS n FROM (SELECT * FROM ratings UNION ALL SELECT * FROM ratings_small)
                       GROUP BY movieId) USING (movieId)
"""

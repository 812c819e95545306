"""The catalog (movieId, title, genres) and the recommenders that search it.

Requests come as a table; every answer is computed for all requests at once.

Genre matching is a LIKE test, which no index can answer, so the theta join is
kept small: patterns are matched against the *distinct* genre texts of the
catalog (a set bounded by genre combinations, not by movies), and the matches
are joined back to the catalog on the genre text with an equi-join. Identical
catalog rows are carried as one row with a multiplicity, so a row repeated many
times never lands in one task, and top-k per pattern uses a window whose
partial limit runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.functions.ids import parse_digits
from cinespark.functions.like import ascii_fold, like_regex

CATALOG_ORDER = ["movieId", "title", "genres"]
# Characters of a pattern's longest literal run that a text must hold to be compared with it.
PIECE = 3


def strip_text(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def build_catalog(metadata: DataFrame, typed_links: DataFrame) -> DataFrame:
    """Links joined to titled, genred metadata rows on equal tmdb ids."""
    meta = metadata.where(
        F.col("title").isNotNull() & (F.col("title") != "")
        & F.col("genres").isNotNull() & (F.col("genres") != "")
        & F.col("tmdbId").isNotNull()
    ).select("tmdbId", "title", "genres")
    links = typed_links.where(F.col("tmdbId").isNotNull()).select("movieId", "tmdbId")
    return links.join(meta, "tmdbId").select("movieId", "title", strip_text(F.col("genres")).alias("genres"))


def list_movies(catalog: DataFrame, n: int = 100) -> DataFrame:
    """The first n catalog rows in (movieId, title, genres) order."""
    return catalog.orderBy(*CATALOG_ORDER).limit(n)


def catalog_counts(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows with their multiplicity n."""
    return catalog.groupBy(*CATALOG_ORDER).agg(F.count(F.lit(1)).alias("n"))


def _pattern_piece(pattern: Column) -> Column:
    """The start of a LIKE pattern's longest run without wildcards; empty if it has only wildcards."""
    runs = F.transform(F.split(ascii_fold(pattern), "[%_]"), lambda r: F.struct(F.length(r).alias("n"), r.alias("run")))
    return F.substring(F.array_max(runs)["run"], 1, PIECE)


def _text_pieces(folded: Column) -> Column:
    """All pieces by which patterns look for a text: its substrings up to PIECE characters, and the empty one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(folded), F.lit(1)))
    at_start = F.transform(starts, lambda at: F.transform(
        F.sequence(F.lit(0), F.lit(PIECE)), lambda n: F.substring(folded, at, n)))
    return F.array_distinct(F.flatten(at_start))


def match_patterns(patterns: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """For each distinct pattern, its first k distinct matching catalog rows.

    Returns pattern, movieId, title, genres, n. The first k rows of the catalog
    (counting multiplicity) matching a pattern always lie within its first k
    distinct matching rows, and those within the first k rows of their genre texts.
    Patterns and texts meet by an equi-join on a short piece that both hold.
    """
    pats = (patterns.where(F.col("pattern").isNotNull()).select("pattern").distinct()
            .select("pattern", like_regex(F.col("pattern")).alias("_rx"), _pattern_piece(F.col("pattern")).alias("_piece")))
    texts = (counts.select("genres").distinct().select("genres", ascii_fold(F.col("genres")).alias("_folded"))
             .select("genres", "_folded", F.explode(_text_pieces(F.col("_folded"))).alias("_piece")))
    hits = pats.join(texts, "_piece").where(F.rlike(F.col("_folded"), F.col("_rx"))).select("pattern", "genres")
    of_text = Window.partitionBy("genres").orderBy("movieId", "title")
    firsts = counts.withColumn("_t", F.row_number().over(of_text)).where(F.col("_t") <= k).drop("_t")
    w = Window.partitionBy("pattern").orderBy(*CATALOG_ORDER)
    return (hits.join(firsts, "genres").withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("pattern", *CATALOG_ORDER, "n"))


def _rank_with_multiplicity(rows: DataFrame, k: int) -> DataFrame:
    """(query_id, movieId, title, genres, n) distinct rows → ranked rows, repeats filling ranks."""
    copies = rows.select("query_id", *CATALOG_ORDER,
                         F.explode(F.sequence(F.lit(1), F.least(F.col("n"), F.lit(k)))).alias("_c"))
    w = Window.partitionBy("query_id").orderBy(*CATALOG_ORDER, "_c")
    return (copies.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "movieId", "title"))


def _genre_patterns(requests: DataFrame) -> DataFrame:
    """(query_id, pattern) of every genre request."""
    return requests.where(F.col("input_type") == "genre").select(
        "query_id", F.col("input_value").alias("pattern"))


def seed_rows(catalog: DataFrame) -> DataFrame:
    """Per title, the first catalog row in (movieId, title, genres) order."""
    first = catalog.groupBy("title").agg(F.min(F.struct(*CATALOG_ORDER)).alias("_s"))
    return first.select("title", F.col("_s.movieId").alias("seed_movieId"),
                        F.col("_s.genres").alias("seed_genres"))


def split_genres(text):
    """Genre text → pieces split on commas and trimmed; empty text → []."""
    pieces = F.transform(F.split(text, ","), lambda p: strip_text(p))
    return F.when(text.isNull(), F.lit(None)).when(text == "", F.array().cast("array<string>")).otherwise(pieces)


def _title_patterns(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """(query_id, pattern) for each genre piece of each title request's seed row."""
    reqs = requests.where(F.col("input_type") == "title").select("query_id", "input_value")
    seeds = seed_rows(catalog)
    return (reqs.join(seeds, reqs["input_value"] == seeds["title"])
            .select("query_id", F.explode(split_genres(F.col("seed_genres"))).alias("pattern")))


def _answer(patterns: DataFrame, catalog: DataFrame, k: int) -> DataFrame:
    """Ranked matches per query_id: a row counts once however many of its patterns match."""
    top = match_patterns(patterns, catalog_counts(catalog), k)
    rows = patterns.join(top, "pattern").select("query_id", *CATALOG_ORDER, "n").distinct()
    return _rank_with_multiplicity(rows, k)


def recommend_by_genre(requests: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Up to k catalog movies whose genres match each genre request."""
    return _answer(_genre_patterns(requests), catalog, k)


def recommend_by_title(requests: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Up to k catalog movies sharing any genre piece with each requested title's genres."""
    return _answer(_title_patterns(requests, catalog), catalog, k)


def genres_by_title(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Genre list of the first catalog row with each requested title; NULL when unknown."""
    reqs = requests.where(F.col("input_type") == "title").select("query_id", "input_value")
    seeds = seed_rows(catalog)
    joined = reqs.join(seeds, reqs["input_value"] == seeds["title"], "left")
    return joined.select("query_id", split_genres(F.col("seed_genres")).alias("genres"))


def genres_by_id(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Genres text of the first catalog row, in (title, genres) order, with the requested movieId."""
    reqs = requests.where(F.col("input_type") == "id").select(
        "query_id", parse_digits(F.col("input_value")).alias("_mid"))
    first = catalog.groupBy("movieId").agg(F.min(F.struct("title", "genres")).alias("_s"))
    joined = reqs.join(first, reqs["_mid"] == first["movieId"], "left")
    return joined.select("query_id", F.col("_s.genres").alias("genres"))


VALID_TYPES = ("title", "genre")


def recommend_batch(requests: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Route every request by type; mark empty answers and invalid types.

    Title pieces and genre requests are matched in one pass over the catalog.
    """
    patterns = _genre_patterns(requests).unionByName(_title_patterns(requests, catalog))
    answers = _answer(patterns, catalog, k)
    reqs = requests.select("query_id", "input_type")
    joined = reqs.join(answers, "query_id", "left")
    status = (F.when(~F.coalesce(F.col("input_type").isin(*VALID_TYPES), F.lit(False)), "invalid_type")
              .when(F.col("rank").isNull(), "no_results").otherwise("ok"))
    return joined.select("query_id", status.alias("status"), "rank", "movieId", "title")


def cast_by_actor(cast: DataFrame, name: str | None) -> DataFrame:
    """Cast rows whose actor_name equals name exactly."""
    if name is None:
        return cast.where(F.lit(False))
    return cast.where(F.col("actor_name") == F.lit(name))


def movies_by_genre(metadata: DataFrame, genre: str | None) -> DataFrame:
    """Normalised metadata rows whose genres text contains genre, case-sensitively."""
    if genre is None:
        return metadata.where(F.lit(False))
    return metadata.where(F.col("genres").contains(F.lit(genre)))

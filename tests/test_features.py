"""The feature merge and rating summaries against plain Python over the same inputs."""

import collections

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinespark.operators import analytics as A
from cinespark.operators import features as FE
from cinespark.operators import normalize as N
from cinespark.plans.inputs import Inputs
from cinespark.sources.raw import RAW_SCHEMAS
from cinespark.sources.sinks import write_parquet
from helpers import assert_same_rows

NULL_FIRST = lambda v: (v is not None, v)


def ordered(rows, key_fields, value_field):
    rows = sorted(rows, key=lambda r: tuple(NULL_FIRST(r[f]) for f in key_fields))
    return [r[value_field] for r in rows if r[value_field] is not None]


@pytest.fixture(scope="module")
def inp(spark, data_dir):
    return Inputs(spark, f"{data_dir}/odd")


def python_features(inp):
    meta = [r.asDict() for r in inp.metadata.collect()]
    cast = collections.defaultdict(list)
    for r in inp.cast.collect():
        cast[r.tmdbId].append(r.asDict())
    crew = collections.defaultdict(list)
    for r in inp.crew.collect():
        crew[r.tmdbId].append(r.asDict())
    kw = collections.defaultdict(list)
    for r in inp.keywords.collect():
        kw[r.tmdbId].append(r.asDict())
    stats = {r.movieId: (r.average_rating, r.rating_count) for r in inp.stats.collect()}
    pairs = collections.defaultdict(set)
    for r in inp.typed_links.collect():
        if r.tmdbId is not None and r.movieId in stats:
            pairs[r.tmdbId].add(stats[r.movieId])
    out = set()
    cast_order = ["order", "cast_id", "character", "gender", "actor_id", "actor_name"]
    crew_order = ["crew_id", "crew_name", "department", "job"]
    for m in meta:
        t = m["tmdbId"]
        base = tuple(m[c] for c in FE.FEATURE_METADATA_COLUMNS)
        c, w, k = cast.get(t) if t is not None else None, crew.get(t) if t is not None else None, \
            kw.get(t) if t is not None else None
        lists = (
            tuple(ordered(c, cast_order, "character")) if c else None,
            tuple(ordered(c, cast_order, "gender")) if c else None,
            tuple(ordered(c, cast_order, "actor_name")) if c else None,
            tuple(ordered(w, crew_order, "crew_name")) if w else None,
            tuple(ordered(w, crew_order, "department")) if w else None,
            tuple(ordered(w, crew_order, "job")) if w else None,
            tuple(ordered(k, ["keyword_id", "keyword_name"], "keyword_name")) if k else None,
        )
        for p in (pairs.get(t) or {(None, None)}):
            out.add(base + lists + p)
    return out


def test_build_features_matches_python(inp):
    got = inp.features.collect()
    want = python_features(inp)
    assert len(got) == len(want)
    assert_same_rows(got, list(want))


def test_list_order_and_stats_edge_cases(spark):
    # Made-up rows: cast ordered by `order` with a NULL character; ratings repeated across exports.
    meta = spark.createDataFrame([(7, "m")], "tmdbId long, original_title string")
    for c in FE.FEATURE_METADATA_COLUMNS:
        if c not in meta.columns:
            meta = meta.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None))
    cast = spark.createDataFrame([(7, 1, None, 1, 2, "B", 1), (7, 2, "Hero", 2, 1, "A", 0)],
                                 "tmdbId long, cast_id int, character string, gender int, actor_id long, "
                                 "actor_name string, order int")
    crew = spark.createDataFrame([], "tmdbId long, crew_id long, crew_name string, department string, job string")
    kw = spark.createDataFrame([(7, 2, "b"), (7, 1, "a"), (7, 1, "a")], "tmdbId long, keyword_id int, keyword_name string")
    links = spark.createDataFrame([(1, "x", 7), (1, "x", 7), (2, "y", 7)], "movieId long, imdbId string, tmdbId long")
    ratings = spark.createDataFrame([(1, 1, 4.0, 0), (1, 1, 2.0, 0), (1, 1, 4.0, 0), (2, 2, None, 0)],
                                    "userId long, movieId long, rating double, timestamp long")
    rows = FE.build_features(meta, cast, crew, kw, links, FE.rating_stats(ratings)).collect()
    assert len(rows) == 2
    by_count = {r.rating_count: r for r in rows}
    assert by_count[3].average_rating == pytest.approx(10 / 3)
    assert by_count[0].average_rating is None
    r = by_count[3]
    assert r.actor_name == ["A", "B"] and r.character == ["Hero"] and r.gender == [2, 1]
    assert r.crew_name is None and r.keyword_name == ["a", "a", "b"]


def test_genre_summary_matches_python(inp):
    genres = collections.defaultdict(set)
    for r in A.movie_genres(inp.raw.movies_metadata).collect():
        genres[r.genre].add(r.tmdbId)
    links = collections.defaultdict(set)
    for r in inp.typed_links.collect():
        if r.tmdbId is not None:
            links[r.tmdbId].add(r.movieId)
    ratings = collections.defaultdict(list)
    for r in inp.ratings_both.collect():
        if r.rating is not None:
            ratings[r.movieId].append(r.rating)
    want = []
    for g, ts in genres.items():
        movies = set().union(*(links.get(t, set()) for t in ts))
        vals = [x for m in movies for x in ratings.get(m, [])]
        want.append((g, len(ts), len(vals), sum(vals) / len(vals) if vals else None))
    got = A.genre_rating_summary(inp.raw.movies_metadata, inp.typed_links, inp.ratings_both).collect()
    assert_same_rows(got, want)


def test_genre_yearly_trend_matches_python(inp):
    import datetime
    genres = collections.defaultdict(set)
    for r in A.movie_genres(inp.raw.movies_metadata).collect():
        genres[r.tmdbId].add(r.genre)
    movie_genres = collections.defaultdict(set)
    for r in inp.typed_links.collect():
        if r.tmdbId is not None:
            movie_genres[r.movieId] |= genres.get(r.tmdbId, set())
    acc = collections.defaultdict(list)
    for r in inp.ratings_both.collect():
        if r.rating is None:
            continue
        year = (datetime.date(1970, 1, 1) + datetime.timedelta(days=r.timestamp // 86400)).year
        for g in movie_genres.get(r.movieId, ()):
            acc[(g, year)].append(r.rating)
    want = [(g, y, len(v), sum(v) / len(v)) for (g, y), v in acc.items()]
    got = A.genre_yearly_trend(inp.raw.movies_metadata, inp.typed_links, inp.ratings_both).collect()
    assert_same_rows(got, want)


def test_rows_without_an_id_are_spread_over_tasks(spark):
    """Made-up metadata of which nearly all rows lack an id."""
    columns = [F.lit(None).cast(StringType()).alias(c) if c in N.NAME_LIST_COLUMNS or c == "belongs_to_collection" else F.concat(
        F.lit("x"), F.col("id") % 500).alias(c) for c in [*RAW_SCHEMAS["movies_metadata"].fieldNames()] if c != "id"]
    films = spark.range(1000).select(F.when(F.col("id") == 7, "7").alias("id"), *columns)
    kinds = {f.name: f.dataType for f in RAW_SCHEMAS["movies_metadata"]}
    metadata = N.normalize_metadata(films.select(*[F.col(c).try_cast(kinds[c]).alias(c) for c in films.columns]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = FE.without_credits(metadata).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(r["count"] for r in tasks) == 500 and max(r["count"] for r in tasks) < 200


def test_years_are_written_in_few_files(spark, tmp_path):
    rows = spark.range(0, 40_000, 1, 16).selectExpr("id", "if(id % 10 = 0, 1996 + id % 7, 2020) AS year")
    path = write_parquet(rows, str(tmp_path / "ratings"), ["year"])
    files = {folder.name: len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "ratings").glob("year=*")}
    assert len(files) == 8 and max(files.values()) <= 2
    assert spark.read.parquet(path).count() == 40_000

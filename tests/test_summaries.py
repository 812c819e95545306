"""Summaries and sketches against pandas over the same normalised rows."""

import collections
import itertools

import pandas as pd
import pytest

from cinespark.operators import analytics as A
from cinespark.plans.inputs import Inputs
from helpers import assert_same_rows


@pytest.fixture(scope="module")
def inp(spark, data_dir):
    return Inputs(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def frames(inp):
    return {
        "cast": inp.cast.toPandas(), "crew": inp.crew.toPandas(), "keywords": inp.keywords.toPandas(),
        "links": inp.typed_links.toPandas(), "ratings": inp.ratings_both.toPandas(),
        "genres": A.movie_genres(inp.raw.movies_metadata).toPandas(),
        "collections": A.movie_collections(inp.raw.movies_metadata).toPandas(),
        "ratings_only": inp.raw.ratings.toPandas(),
    }


def rows(df):
    return [tuple(None if pd.isna(v) else v for v in r) for r in df.itertuples(index=False)]


def test_actor_summary(inp, frames):
    c = frames["cast"].drop_duplicates()
    c = c[c.actor_id.notna()]
    want = c.groupby("actor_id").agg(actor_name=("actor_name", "min"), movies=("tmdbId", "nunique"),
                                     roles=("tmdbId", "size")).reset_index()
    assert_same_rows(A.actor_summary(inp.cast).collect(), rows(want))


def test_crew_department_and_keywords(inp, frames):
    c = frames["crew"].drop_duplicates()
    want = []
    for (d, j), g in c.groupby(["department", "job"], dropna=False):
        want.append((None if pd.isna(d) else d, None if pd.isna(j) else j, len(g), g.crew_id.nunique(),
                     g.tmdbId.nunique()))
    assert_same_rows(A.crew_department_summary(inp.crew).collect(), want)
    k = frames["keywords"]
    k = k[k.keyword_id.notna()]
    want = k.groupby("keyword_id").agg(keyword_name=("keyword_name", "min"), movies=("tmdbId", "nunique")).reset_index()
    assert_same_rows(A.keyword_popularity(inp.keywords).collect(), rows(want))


def test_person_directory(inp, frames):
    people = collections.defaultdict(lambda: [set(), set(), set()])
    for r in frames["cast"].itertuples():
        if not pd.isna(r.actor_id):
            p = people[int(r.actor_id)]
            if r.actor_name is not None:
                p[0].add(r.actor_name)
            p[1].add(r.tmdbId)
    for r in frames["crew"].itertuples():
        if not pd.isna(r.crew_id):
            p = people[int(r.crew_id)]
            if r.crew_name is not None:
                p[0].add(r.crew_name)
            p[2].add(r.tmdbId)
    want = [(k, tuple(sorted(v[0])), len(v[1]), len(v[2])) for k, v in people.items()]
    assert_same_rows(A.person_directory(inp.cast, inp.crew).collect(), want)


def _reach(frames):
    """tmdbId → movieIds linking to it; movieId → non-NULL ratings."""
    links = collections.defaultdict(set)
    for r in frames["links"].itertuples():
        if not pd.isna(r.tmdbId):
            links[int(r.tmdbId)].add(r.movieId)
    ratings = collections.defaultdict(list)
    for r in frames["ratings"].itertuples():
        if not pd.isna(r.rating):
            ratings[r.movieId].append(r.rating)
    return links, ratings


def _group_summary(groups, links, ratings):
    out = []
    for g, ts in groups.items():
        movies = set().union(*(links.get(t, set()) for t in ts))
        vals = [x for m in movies for x in ratings.get(m, [])]
        out.append((g, len(ts), len(vals), sum(vals) / len(vals) if vals else None))
    return out


def test_collection_and_director_summaries(inp, frames):
    links, ratings = _reach(frames)
    groups = collections.defaultdict(set)
    for r in frames["collections"].itertuples():
        groups[r.collection].add(r.tmdbId)
    got = A.collection_summary(inp.raw.movies_metadata, inp.typed_links, inp.ratings_both).collect()
    assert_same_rows(got, _group_summary(groups, links, ratings))
    crew = frames["crew"]
    d = crew[(crew.job == "Director") & crew.crew_id.notna()]
    groups = collections.defaultdict(set)
    names = {}
    for r in d.itertuples():
        groups[int(r.crew_id)].add(r.tmdbId)
        if r.crew_name is not None:
            names[int(r.crew_id)] = min(names.get(int(r.crew_id), r.crew_name), r.crew_name)
    want = [(g, names.get(g), m, n, mean) for g, m, n, mean in _group_summary(groups, links, ratings)]
    got = A.director_summary(inp.crew, inp.typed_links, inp.ratings_both).collect()
    assert_same_rows(got, want)


def test_top_movies_and_cooccurrence(inp, frames):
    links, ratings = _reach(frames)
    per_tmdb = {}
    for t, ms in links.items():
        vals = [x for m in ms for x in ratings.get(m, [])]
        if vals:
            per_tmdb[t] = (len(vals), sum(vals) / len(vals))
    by_genre = collections.defaultdict(set)
    for r in frames["genres"].itertuples():
        by_genre[r.genre].add(r.tmdbId)
    want = []
    for g, ts in by_genre.items():
        ranked = sorted((t for t in ts if t in per_tmdb), key=lambda t: (-per_tmdb[t][0], t))[:10]
        want += [(g, i, t, *per_tmdb[t]) for i, t in enumerate(ranked, 1)]
    got = A.top_movies_by_genre(inp.raw.movies_metadata, inp.typed_links, inp.ratings_both).collect()
    assert_same_rows(got, want)
    per_movie = collections.defaultdict(set)
    for r in frames["genres"].itertuples():
        per_movie[r.tmdbId].add(r.genre)
    pairs = collections.Counter(p for gs in per_movie.values() for p in itertools.combinations(sorted(gs), 2))
    want = [(a, b, n) for (a, b), n in pairs.items()]
    assert_same_rows(A.genre_cooccurrence(inp.raw.movies_metadata).collect(), want)


def test_user_genre_preferences(inp, frames):
    links, _ = _reach(frames)
    genre_of_movie = collections.defaultdict(set)
    tmdb_genres = collections.defaultdict(set)
    for r in frames["genres"].itertuples():
        tmdb_genres[r.tmdbId].add(r.genre)
    for t, ms in links.items():
        for m in ms:
            genre_of_movie[m] |= tmdb_genres.get(t, set())
    acc = collections.defaultdict(list)
    for r in frames["ratings_only"].itertuples():
        if not pd.isna(r.rating):
            for g in genre_of_movie.get(r.movieId, ()):
                acc[(r.userId, g)].append(r.rating)
    want = [(u, g, len(v), sum(v) / len(v)) for (u, g), v in acc.items()]
    got = A.user_genre_preferences(inp.raw.movies_metadata, inp.typed_links, inp.raw.ratings).collect()
    assert_same_rows(got, want)


def test_collection_completeness(inp, frames):
    links, ratings = _reach(frames)
    credited = set(frames["cast"].tmdbId.dropna()) | set(frames["crew"].tmdbId.dropna())
    groups = collections.defaultdict(set)
    for r in frames["collections"].itertuples():
        groups[r.collection].add(r.tmdbId)
    want = []
    for g, ts in groups.items():
        want.append((g, len(ts), sum(1 for t in ts if links.get(t)),
                     sum(1 for t in ts if any(ratings.get(m) for m in links.get(t, ()))),
                     sum(1 for t in ts if t in credited)))
    got = A.collection_completeness(inp.raw.movies_metadata, inp.typed_links, inp.ratings_both,
                                    inp.cast, inp.crew).collect()
    assert_same_rows(got, want)

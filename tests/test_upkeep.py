"""Link repair, merging of metadata exports, and erasure of users."""

import pytest
from cinespark.operators import link_repair as LR
from cinespark.plans import upkeep
from cinespark.sources.sinks import publish, read_published
from helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_repair_matches_sql_statement(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert_same_rows(upkeep.repair_links(spark, base).collect(), duckdb_rows(base, LR.REPAIR_LINKS_SQL))


def test_each_outcome_of_link_repair_and_a_second_repair(spark):
    metadata = spark.createDataFrame(
        [("10", "tt0000001"), ("10", "tt1"), ("20", " TT2 "), ("21.0", "2"), ("x", "tt3"), ("40", "tt000"), (None, "tt4")],
        "id string, imdb_id string")
    rows = [(1, "01", 10), (2, "1", None), (3, "1", 99), (4, "2", 21), (5, "2", 99), (6, "2", None), (7, "3", 5), (8, "3", None),
            (9, "000", None), (10, None, 7), (11, "tt 1", None)]
    want = {1: (10, "kept"), 2: (10, "filled"), 3: (10, "corrected"), 4: (21, "kept"), 5: (99, "ambiguous"), 6: (None, "ambiguous"),
            7: (5, "kept"), 8: (None, "missing"), 9: (None, "missing"), 10: (7, "kept"), 11: (None, "missing")}
    candidates = LR.imdb_candidates(metadata)
    once = LR.repair_links(spark.createDataFrame(rows, "movieId long, imdbId string, tmdbId long"), candidates)
    assert {r.movieId: (r.tmdbId, r.outcome) for r in once.collect()} == want
    again = LR.repair_links(once.select("movieId", "imdbId", "tmdbId"), candidates)
    assert {r.movieId: r.tmdbId for r in again.collect()} == {k: v[0] for k, v in want.items()}


def by_movie(rows):
    out = {}
    for r in rows:
        out.setdefault(r["tmdbId"], []).append(r)
    return out

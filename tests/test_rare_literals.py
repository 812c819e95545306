"""Rare ways to write literals, against Python's own parser. All cells are made up for the tests."""

import collections

from hypothesis import given, settings
from hypothesis import strategies as st

from cinespark.functions.rare_literals import plain_literals
from cinespark.operators import analytics as A
from cinespark.operators import normalize as N
from test_literals import python_names, spark_rows

RARE = [
    "[{'id': 1, 'name': 'a', 'x': (1, 2)}]", "[(1, 2), {'id': 1, 'name': 'a'}]", "[{'id': 1, 'name': 'A' 'B'}]",
    "[{'id': 1, 'name': 'A''B'}]", "[{'id': 1, 'name': 'A'\"B\"}]", "[{'id': 1, 'name': '''A'B'''}]", '[{"id": 1, "name": """A"B"""}]',
    "[{'id': 1, 'name': u'A'}]", "[{u'id': 1, u'name': R'A\\d'}]", r"[{'id': 1, 'name': '\101x'}]", r"[{'id': 1, 'name': 'a\vb\a'}]",
    r"[{'id': 1, 'name': '\N{BULLET}'}]", "[{'id': 0x1f, 'name': 'a'}]", "[{'id': 1_000, 'name': 'a', 'x': .5, 'y': 5., 'z': +5}]",
    "[{'id': 1, 'name': 'a', 2: 'b', None: 3}]", "[{'id': 1, 'name': 'a', 'x': {1, 2}, 'y': {'b'}}]", "([{'id': 1, 'name': 'a'}])",
    "([{'id': 1, 'name': 'a'}],)", "[{'id': 1, 'name': 'a' 'b'", "['a' 'b']", "[{'id': 1, 'name': ('a' 'b')}]",
    "[{'id': 1, 'name': 'it''s (here), 5.: (x)'}]", "[{'id': 1, 'name': \"it's\", 'x': '(y)'}]",
]


def counted(cells):
    found = collections.Counter()
    for i, cell in enumerate(cells):
        for key, name in python_names(cell) or []:
            found[(i, key, name)] += 1
    return found


def decoded(spark, cells):
    # Elements other than dicts keep a row without fields, which the parser's list of dicts leaves out.
    return collections.Counter((r.tmdbId, r.keyword_id, r.keyword_name) for r in spark_rows(spark, cells)
                               if (r.keyword_id, r.keyword_name) != (None, None))


def test_rare_notation_is_read_like_python_reads_it(spark):
    assert sum(counted(RARE).values()) == 20
    assert decoded(spark, RARE) == counted(RARE)


text = st.text(st.sampled_from("aZ '\"\\\n(){}[],:5.\x07\x0b\x01é"), max_size=8)


def octal(s):
    return "'" + "".join(f"\\{ord(c):03o}" if ord(c) < 256 else c for c in s) + "'"


def pieces(s):
    return f"{s[:2]!r} {s[2:]!r}"


written = st.tuples(text, st.sampled_from([repr, octal, pieces, lambda s: f"u{s!r}", lambda s: f"({s!r})",
                                           lambda s: "'''" + repr(s + "x")[1:-1].replace("'", "\\'") + "'''"])).map(lambda c: c[1](c[0]))
rare_cells = st.lists(st.tuples(st.integers(1, 99), written, st.sampled_from(["", ", 'x': (1, 'a')", ", 7: 'b'", ", 'x': {1}"])).map(
    lambda c: f"{{'id': {c[0]}, 'name': {c[1]}{c[2]}}}"), max_size=3).map(lambda e: f"[{', '.join(e)}]")


@settings(max_examples=15, deadline=None)
@given(st.lists(rare_cells, min_size=8, max_size=40))
def test_any_mixture_of_notations(spark, cells):
    assert decoded(spark, cells) == counted(cells)


def test_usual_notation_stays_out_of_python(spark):
    cells = [("[{'id': 1, 'name': 'Bob (voice)', 'p': None}, {'id': 2, 'name': ''}]",), ("[]",), (None,), ("[{'id': 1, 'name': \"O'N\", 'x': -1.5}",)]
    df = spark.createDataFrame(cells, "keywords string")
    assert plain_literals(df, "keywords") is df


def test_failures_keep_their_own_text(spark):
    credits = spark.createDataFrame([(1, "{'a': (1, 2)}", "[u'a']")], "id long, cast string, crew string")
    keywords = spark.createDataFrame([(2, "(1, 2)")], "id long, keywords string")
    got = {(r.tmdbId, r.cell) for r in N.credits_decode_failures(credits, keywords).collect()}
    assert got == {(1, "{'a': (1, 2)}"), (2, "(1, 2)")}


def test_genres_and_collections_in_rare_notation(spark):
    films = spark.createDataFrame([("7", "[{'name': u'Drama'}]", "{'name': 'A' 'B'}")], "id string, genres string, belongs_to_collection string")
    assert A.movie_genres(films).collect() == [(7, "Drama")]
    assert A.movie_collections(films).collect() == [(7, "AB")]

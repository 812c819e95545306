"""The JVM-side literal decoder against Python's own literal parser."""

import ast
import collections

from hypothesis import given, settings
from hypothesis import strategies as st

from cinespark.operators import normalize as N
from cinespark.sources.raw import read_table

NAME_CHARS = st.characters(codec="utf-8", exclude_categories=["Cs"])
names = st.one_of(st.none(), st.text(NAME_CHARS, max_size=12),
                  st.sampled_from(["None", "True of False", "O'Neil", 'say "hi"', "a\\b", "\xa0x", "null"]))
element = st.fixed_dictionaries(
    {"id": st.one_of(st.none(), st.integers(0, 10 ** 6)), "name": names},
    optional={"extra": st.recursive(st.one_of(st.none(), st.booleans(), st.integers(), st.text(NAME_CHARS, max_size=6),
                                              st.floats(allow_nan=False, allow_infinity=False)),
                                    lambda c: st.one_of(st.lists(c, max_size=3),
                                                        st.dictionaries(st.text(NAME_CHARS, max_size=4), c, max_size=3)),
                                    max_leaves=6)})
cells = st.lists(element, max_size=4).map(repr)


def cut(text: str, n: int) -> str:
    return text[: max(0, len(text) - n)]


def python_names(cell):
    try:
        v = ast.literal_eval(cell) if cell is not None else None
    except Exception:
        return None
    if not isinstance(v, list):
        return None
    return [(e.get("id"), e.get("name")) for e in v if isinstance(e, dict)]


def spark_rows(spark, cell_list):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cell_list)], "id long, keywords string")
    return N.normalize_keywords(df).collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cells, st.integers(0, 6)), min_size=1, max_size=12))
def test_decoder_matches_python(spark, cases):
    cell_list = [c if n == 0 else cut(c, n) for c, n in cases]
    expected = collections.Counter()
    for i, c in enumerate(cell_list):
        for key, name in python_names(c) or []:
            expected[(i, key, name)] += 1
    got = collections.Counter((r.tmdbId, r.keyword_id, r.keyword_name) for r in spark_rows(spark, cell_list))
    assert got == expected


def test_edge_cells(spark):
    # Made-up cells covering quotes, escapes, shapes and JSON-only words.
    cells = {
        "[{'id': 1, 'name': \"O'N\", 'p': None}]": [(1, "O'N")],
        "[{'id': 2, 'name': 'a\\xa0b'}]": [(2, "a\xa0b")],
        "[{'id': 3, 'name': 'None of Us', 'x': True}]": [(3, "None of Us")],
        "[]": [],
        "": [],
        "{'id': 4, 'name': 'lone'}": [],
        "[{'id': 5, 'name': 'cut'": [],
        "[{'id': 6, 'name': null}]": [],
        "[{'id': 7, 'name': 'ok'}] junk": [],
    }
    rows = spark_rows(spark, list(cells))
    got = collections.defaultdict(list)
    for r in rows:
        got[r.tmdbId].append((r.keyword_id, r.keyword_name))
    for i, (cell, want) in enumerate(cells.items()):
        assert got.get(i, []) == want, cell


def _literal(c):
    try:
        return ast.literal_eval(c) if c is not None else None
    except Exception:
        return None


def test_credits_match_python(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        credits = read_table(spark, f"{data_dir}/{folder}", "credits")
        pdf = credits.toPandas()
        exp_cast, exp_crew, exp_fail = [], [], []
        for r in pdf.itertuples():
            for field in ("cast", "crew"):
                v = _literal(getattr(r, field))
                if not isinstance(v, list):
                    exp_fail.append(("credits", r.id, field, getattr(r, field)))
                    continue
                for e in v:
                    if field == "cast":
                        exp_cast.append((r.id, e.get("cast_id"), e.get("character"), e.get("gender"), e.get("id"),
                                         e.get("name"), e.get("order")))
                    else:
                        exp_crew.append((r.id, e.get("id"), e.get("name"), e.get("department"), e.get("job")))
        assert collections.Counter(map(tuple, N.normalize_cast(credits).collect())) == collections.Counter(exp_cast)
        assert collections.Counter(map(tuple, N.normalize_crew(credits).collect())) == collections.Counter(exp_crew)
        kw = read_table(spark, f"{data_dir}/{folder}", "movie_keywords")
        for r in kw.toPandas().itertuples():
            if not isinstance(_literal(r.keywords), list):
                exp_fail.append(("movie_keywords", r.id, "keywords", r.keywords))
        got_fail = N.credits_decode_failures(credits, kw).collect()
        assert collections.Counter(map(tuple, got_fail)) == collections.Counter(exp_fail)


def test_metadata_matches_python(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        md = read_table(spark, f"{data_dir}/{folder}", "movies_metadata")
        src = md.toPandas()
        out = N.normalize_metadata(md.coalesce(1)).toPandas()
        assert len(out) == len(src)
        expected = collections.Counter()
        for _, r in src.iterrows():
            row = []
            for c in ("genres", "production_companies", "production_countries", "spoken_languages"):
                v = _literal(r[c])
                row.append(", ".join(e["name"] for e in v if isinstance(e, dict) and e.get("name") is not None)
                           if isinstance(v, list) else "")
            v = _literal(r["belongs_to_collection"])
            row.append(v["name"] if isinstance(v, dict) and v.get("name") is not None else "NaN")
            expected[(r["imdb_id"], r["original_title"], *row)] += 1
        got = collections.Counter(
            (r["imdbId"], r["original_title"], r["genres"], r["production_companies"], r["production_countries"],
             r["spoken_languages"], r["belongs_to_collection"]) for _, r in out.iterrows())
        assert got == expected


def test_mixed_lists_and_last_commas(spark):
    # Made-up cells: other elements than dicts keep a row without fields; a comma may follow the last element.
    cells = {
        "[{'id': 1, 'name': 'Drama'}, 5]": [(1, "Drama"), (None, None)],
        "[None, {'id': 2, 'name': 'a'}, 'x', [1]]": [(None, None), (2, "a"), (None, None), (None, None)],
        "[{'id': 3, 'name': 'b, ]', 'x': [1, 2,],}, ]": [(3, "b, ]")],
        "[{'id': 4, 'name': \"c,}\"},\n]": [(4, "c,}")],
        "[,]": [], "[{'id': 5, 'name': 'd'},,]": [], "[{'id': 6, 'name': 'e'}, , ]": [], "[{,}]": [], "[ , ]": [],
    }
    got = collections.defaultdict(list)
    for r in spark_rows(spark, list(cells)):
        got[r.tmdbId].append((r.keyword_id, r.keyword_name))
    for i, (cell, want) in enumerate(cells.items()):
        assert got.get(i, []) == want, cell


def test_any_list_counts_as_decoded(spark):
    # Made-up cells: lists of non-dict elements are lists; a lone dict, a cut cell and NULL are not.
    rows = [(1, "[1, 2]", "[]"), (2, "[{'a': 1}, 2, 'x', None]", "{'id': 1}"), (3, "[{'a': 1", None)]
    credits = spark.createDataFrame(rows, "id long, cast string, crew string")
    keywords = spark.createDataFrame([(4, "[['nested']]")], "id long, keywords string")
    got = {(r.tmdbId, r.field) for r in N.credits_decode_failures(credits, keywords).collect()}
    assert got == {(2, "crew"), (3, "cast"), (3, "crew")}

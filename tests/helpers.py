"""Comparison helpers: rows as multisets, floats compared to a tolerance."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb

RAW_TABLES = ["movies_metadata", "credits", "movie_keywords", "links", "links_small", "ratings",
              "ratings_small", "content_requests", "catalog_requests", "metadata_export"]


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows, digits=9):
    return collections.Counter(tuple(norm(x, digits) for x in r) for r in rows)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def assert_same_rows(got, expected, digits=9):
    g, e = multiset(got, digits), multiset(expected, digits)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")

"""Sources and sinks: exact round trips through a fresh folder."""

import os
import tempfile

import pytest

from cinespark.sources.raw import RAW_SCHEMAS, read_csv_table, read_table
from cinespark.sources.sinks import commit_next, read_current, write_csv, write_parquet
from helpers import assert_same_rows

CSV_TABLES = ["movies_metadata", "credits", "movie_keywords", "links", "ratings_small", "catalog_requests"]


@pytest.mark.parametrize("name", CSV_TABLES)
def test_csv_round_trip(spark, data_dir, name):
    original = read_table(spark, f"{data_dir}/odd", name)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = write_csv(original, os.path.join(folder, name))
    back = read_csv_table(spark, path, name)
    assert back.schema == RAW_SCHEMAS[name]
    # CSV has no distinction between NULL and empty text; compare with empty as NULL.
    def blank_to_null(rows):
        return [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_rows(blank_to_null(back.collect()), blank_to_null(original.collect()))


def test_parquet_overwrite_and_versions(spark, data_dir):
    links = read_table(spark, f"{data_dir}/odd", "links")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "links")
    write_parquet(links, path)
    write_parquet(links, path)
    assert spark.read.parquet(path).count() == links.count()
    table = os.path.join(folder, "keyed")
    assert read_current(spark, table) is None
    commit_next(spark, table, links.limit(3))
    commit_next(spark, table, links)
    assert read_current(spark, table).count() == links.count()

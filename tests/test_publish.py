"""A published table is whole for every reader."""

import os

import pytest
from pyspark.sql import functions as F

from cinespark.sources.sinks import publish, published_path, read_published


def folder_size(path):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files)


def test_readers_get_one_whole_version(spark, tmp_path):
    path = str(tmp_path / "films")
    assert published_path(spark, path) is None
    assert publish(spark, spark.range(10), path).count() == 10
    opened = read_published(spark, path)
    failing = spark.range(0, 100, 1, 4).withColumn("id", F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("full disk"))))
    for _ in range(2):
        with pytest.raises(Exception, match="full disk"):
            publish(spark, failing, path)
        assert opened.count() == read_published(spark, path).count() == 10
    publish(spark, spark.range(20), path)
    assert (opened.count(), read_published(spark, path).count()) == (10, 20)
    assert opened.agg(F.sum("id")).first()[0] == 45


def test_storage_does_not_grow(spark, tmp_path):
    path, sizes = str(tmp_path / "films"), []
    for _ in range(6):
        publish(spark, spark.range(1000), path)
        sizes.append(folder_size(path))
    assert len(set(sizes[1:])) == 1

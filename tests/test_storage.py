"""Where jobs write, and streams over tables stored as one file or as a folder."""

from types import SimpleNamespace

import pytest

from cinespark.operators.tfidf import FEATURE_COLUMNS, doc_key
from cinespark.session import check_shared, table_path


def test_local_folder_is_refused_on_a_cluster():
    check_shared("file:/data/out", "local[4]")
    check_shared("hdfs://store/out", "spark://host:7077")
    with pytest.raises(ValueError, match="local to each machine"):
        check_shared("file:/data/out", "yarn")


def test_tables_go_to_the_warehouse_of_a_cluster_on_a_shared_mount():
    settings = {"spark.sql.warehouse.dir": "file:/mnt/warehouse"}
    cluster = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master="spark://host:7077"))
    assert table_path(cluster, "features") == "file:/mnt/warehouse/cinespark/features"


def test_rows_that_differ_only_in_which_column_is_null_have_different_keys(spark):
    first, second = ("popularity", "runtime")
    columns = ", ".join(f"CAST({{{c}}} AS DOUBLE) AS {c}" if c in (first, second) else f"CAST(NULL AS STRING) AS {c}"
                        for c in FEATURE_COLUMNS)
    rows = spark.sql("SELECT " + columns.format(popularity="100.0", runtime="NULL") + " UNION ALL SELECT "
                     + columns.format(popularity="NULL", runtime="100.0"))
    assert rows.select(doc_key()).distinct().count() == 2

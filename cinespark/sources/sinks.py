"""Table sinks. Every write replaces earlier output at its path.

Spark's file commit protocol writes task output to a staging folder and moves
it into place on job commit, so a rerun after a stop leaves the same table as
one clean run.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.session import checkpoint_root, run_id, table_path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Written in folders by ``partition_by``, a table is dealt by it first: a folder gets few files, not
    one from each task, and one with very many rows is still written by several tasks."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False, quote_all: bool = False) -> str:
    """CSV with a header; doubled quotes inside quoted fields; text kept exactly (no trimming).

    Written in parallel unless one file is asked for, which serialises the last stage.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("quoteAll", quote_all).option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    return path


def store(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write df as the named table under the output root and return a read of the stored rows."""
    path = write_parquet(df, table_path(spark, name), partition_by)
    return spark.read.parquet(path)


def reliable_checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write df once under the shared checkpoint folder and return a read of it."""
    path = posixpath.join(checkpoint_root(spark), "tables", run_id())
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def register(df: DataFrame, name: str) -> DataFrame:
    """Make a stored table scannable by name in this session (``spark.table(name)``),
    replacing any earlier table of that name."""
    df.createOrReplaceTempView(name)
    return df


def row_count_report(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per stored table: its name and row count, read back from storage."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "rows") for name, path in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- published tables ---------------------------------------------------------------------
# A published table has two folders that take turns, and a file that names the current one.
# A new version is written whole into the other folder before that file is switched, so
# readers never see a part of it and a failed write changes nothing for them.

PUBLISHED_FOLDERS = ("version-a", "version-b")


def published_path(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version, or None before the first one."""
    fs, p, jvm = _fs(spark, f"{path}/_current")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return f"{path}/{jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
    finally:
        stream.close()


def publish(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the published table at ``path`` and return a read of the new version.

    Whoever opened the table before keeps reading the version they opened until the next but one is
    written. There are never more than two, so storage doesn't grow.
    """
    current = published_path(spark, path)
    name = next(f for f in PUBLISHED_FOLDERS if f"{path}/{f}" != current)
    written = spark.read.parquet(write_parquet(df, f"{path}/{name}"))
    fs, draft, jvm = _fs(spark, f"{path}/_current.next")
    stream = fs.create(draft, True)
    stream.write(bytearray(name.encode()))
    stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        draft, jvm.org.apache.hadoop.fs.Path(f"{path}/_current"), options)
    return written


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a published table. It stays that version however late it is read."""
    return spark.read.parquet(published_path(spark, path))


# --- keyed tables with committed versions ------------------------------------------------
# A keyed table lives in <path>/version=<n>/. A merge writes the next version
# in full and only then becomes visible (Spark writes _SUCCESS on job commit),
# so a stop in the middle leaves the previous version as the current one.

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/version={versions[-1]:08d}")


def commit_next(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Write df as the next version of the keyed table and return a read of it."""
    versions = committed_versions(spark, path)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{path}/version={nxt:08d}"
    write_parquet(df, target)
    return spark.read.parquet(target)


# --- merge-on-read tables ---------------------------------------------------------------
# Micro-batches write <path>/batch=<id>/. A compaction folds every batch up to
# some id into <path>/_compacted/upto=<id>/ (a folder Spark's partition
# discovery skips); readers take the newest committed compaction plus only the
# batches after it.

def batch_ids(spark: SparkSession, path: str) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def newest_compaction(spark: SparkSession, path: str) -> int | None:
    fs, _, jvm = _fs(spark, path)
    root = jvm.org.apache.hadoop.fs.Path(f"{path}/_compacted")
    if not fs.exists(root):
        return None
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def read_merge_on_read(spark: SparkSession, path: str, schema, fold) -> DataFrame:
    """fold(rows) over the newest compaction and the batches written after it."""
    upto = newest_compaction(spark, path)
    parts = []
    if upto is not None:
        parts.append(spark.read.schema(schema).parquet(f"{path}/_compacted/upto={upto:010d}"))
    later = [b for b in batch_ids(spark, path) if upto is None or b > upto]
    if later:
        parts.append(spark.read.schema(schema).parquet(*[f"{path}/batch={b:010d}" for b in later]))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return fold(rows)


def compact(spark: SparkSession, path: str, schema, fold) -> int | None:
    """Fold everything up to the newest batch into one compacted table; returns that batch id."""
    ids = batch_ids(spark, path)
    if not ids:
        return None
    upto = ids[-1]
    if newest_compaction(spark, path) == upto:
        return upto
    current = read_merge_on_read(spark, path, schema, fold)
    write_parquet(current, f"{path}/_compacted/upto={upto:010d}")
    return upto

"""Declared schemas of the raw exports, and readers that use them.

Every read names its schema, so no job pays for an inference pass and a
changed upstream type fails loudly instead of silently shifting columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 24 metadata columns, in the order the export stores them.
METADATA_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", S), ("adult", B), ("belongs_to_collection", S), ("budget", L), ("genres", S),
    ("homepage", S), ("imdb_id", S), ("original_language", S), ("original_title", S),
    ("overview", S), ("popularity", D), ("poster_path", S), ("production_companies", S),
    ("production_countries", S), ("release_date", S), ("revenue", L), ("runtime", D),
    ("spoken_languages", S), ("status", S), ("tagline", S), ("title", S), ("video", B),
    ("vote_average", D), ("vote_count", L),
]
METADATA_COLUMNS = [n for n, _ in METADATA_FIELDS]

RATINGS_SCHEMA = _schema(("userId", L), ("movieId", L), ("rating", D), ("timestamp", L))
LINKS_SCHEMA = _schema(("movieId", L), ("imdbId", S), ("tmdbId", S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "movies_metadata": _schema(*METADATA_FIELDS),
    "credits": _schema(("id", L), ("cast", S), ("crew", S)),
    "movie_keywords": _schema(("id", L), ("keywords", S)),
    "links": LINKS_SCHEMA,
    "links_small": LINKS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "ratings_small": RATINGS_SCHEMA,
    "content_requests": _schema(("query_id", L), ("fields", T.MapType(S, S, True))),
    "catalog_requests": _schema(("query_id", L), ("input_type", S), ("input_value", S)),
    "metadata_export": _schema(("record_no", L), ("record", S)),
}


def table_location(base_dir: str, name: str) -> str:
    """Path of a raw table stored as ``<base_dir>/<name>.parquet``."""
    return posixpath.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_location(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over ``<base_dir>/<name>.parquet``, be it one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_location(base_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", "*.parquet").parquet(table_location(base_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


class RawTables:
    """Lazy access to the raw tables of one folder; each table is read once per plan."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


# Tables whose text cells can hold quoted newlines. Reading them line-split
# would cut records, so they are read in multi-line mode (which makes each file
# one split); the others stay splittable.
MULTILINE_TABLES = {"movies_metadata", "credits", "movie_keywords"}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw export from CSV with a header and its declared schema.

    Doubled quotes inside quoted fields are one quote (the common export
    dialect); an empty field is NULL. No schema inference pass is made.
    """
    reader = (spark.read.schema(RAW_SCHEMAS[name]).option("header", "true")
              .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE"))
    if name in MULTILINE_TABLES:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)

"""Structured Streaming jobs over rating events.

Sources are file streams of rating rows (any arrival order, any batch size).
Sinks are either Spark's file sink (exactly once through its commit log) or a
keyed table that each micro-batch merges into from ``foreachBatch``. The
merges write *absolute* values (running totals from the state store, or the
result of an idempotent reduction), so a micro-batch replayed after a failure
rewrites the same rows and nothing is double counted.

No watermark is set: late rows must still update their old day or movie, and
the state is bounded by the number of movies and days, not by the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinespark.functions.dates import utc_date
from cinespark.operators.normalize import normalize_ratings
from cinespark.operators.ratings import RATING_COLUMNS, latest_ratings
from cinespark.sources.raw import RATINGS_SCHEMA
from cinespark.sources.sinks import commit_next, compact, read_current, read_merge_on_read, write_parquet


def rating_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of rating rows from the Parquet files of a folder."""
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def normalize_ratings_stream(stream: DataFrame, sink: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append normalised rows to a Parquet table partitioned by year, exactly once across restarts
    (the file sink commits each micro-batch through its own log)."""
    writer = (normalize_ratings(stream).writeStream.format("parquet").outputMode("append")
              .partitionBy("year").option("path", sink).option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


NORMALIZED_COLUMNS = ["userId", "movieId", "rating", "date", "year", "month", "day", "weekday"]


def read_normalized(spark: SparkSession, sink: str) -> DataFrame:
    """The normalised ratings written by the stream, in their column order."""
    return spark.read.parquet(sink).select(*NORMALIZED_COLUMNS)


def _upsert_by_key(table: str, key: list[str], columns: list[str]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*columns)
        current = read_current(spark, table)
        if current is None:
            merged = changed
        else:
            merged = current.join(changed.select(*key), key, "left_anti").unionByName(changed)
        commit_next(spark, table, merged)
    return merge


def rating_stats_stream(stream: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running mean and count per movieId, upserted into a keyed stats table."""
    totals = stream.groupBy("movieId").agg(F.sum("rating").alias("_sum"), F.count("rating").alias("rating_count"))
    stats = totals.select("movieId", (F.col("_sum") / F.col("rating_count")).alias("average_rating"),
                          "rating_count")
    writer = (stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_by_key(table, ["movieId"], ["movieId", "average_rating", "rating_count"])))
    return _start(writer, available_now)


def daily_ratings_stream(stream: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Ratings per UTC day; late rows update their old day."""
    totals = stream.groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        F.count("rating").alias("ratings"), F.sum("rating").alias("_sum"))
    daily = totals.select("date", "ratings",
                          F.when(F.col("ratings") > 0, F.col("_sum") / F.col("ratings")).alias("mean_rating"))
    writer = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_by_key(table, ["date"], ["date", "ratings", "mean_rating"])))
    return _start(writer, available_now)


def latest_ratings_stream(stream: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keyed latest-rating table, merged on read.

    The table can hold one row per (user, movie) ever rated, so a micro-batch
    must not rewrite it. Each micro-batch writes only its own reduced rows to
    ``<table>/batch=<id>`` (overwritten on replay); ``read_latest`` folds all
    batches with the same reduction, which is order-free and idempotent.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        write_parquet(latest_ratings(batch.select(*RATING_COLUMNS)), f"{table}/batch={batch_id:010d}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, available_now)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The merged latest-rating table: the newest compaction plus later micro-batches, folded."""
    return read_merge_on_read(spark, table, RATINGS_SCHEMA, latest_ratings)


def compact_latest(spark: SparkSession, table: str) -> int | None:
    """Fold all micro-batches so far into one table, so later reads skip them."""
    return compact(spark, table, RATINGS_SCHEMA, latest_ratings)


# The same results as plain SQL (DuckDB): what the drained streams hold; views are named after the raw tables.
STREAM_RATING_STATS_SQL = """
SELECT movieId, AVG(rating) AS average_rating, COUNT(rating) AS rating_count FROM ratings GROUP BY movieId
"""

STREAM_DAILY_RATINGS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400.0) AS INTEGER) AS date,
       COUNT(rating) AS ratings, AVG(rating) AS mean_rating
FROM ratings GROUP BY 1
"""

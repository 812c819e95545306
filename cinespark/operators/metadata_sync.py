"""What a new metadata export changes: movies added, changed or removed, and those it holds only unusable records of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.operators.normalize import NORMALIZED_METADATA_COLUMNS

COMPARED_COLUMNS = sorted(c for c in NORMALIZED_METADATA_COLUMNS if c != "tmdbId")
_STORED, _USABLE, _SEEN = 0, 1, 2


def _row_digest(df: DataFrame) -> Column:
    """One hash per compared column; empty text counts as NULL."""
    kinds = dict(df.dtypes)
    return F.array(*[F.xxhash64(F.nullif(c, F.lit("")) if kinds[c] == "string" else F.col(c)) for c in COMPARED_COLUMNS])


def metadata_changes(stored: DataFrame, usable: DataFrame, seen: DataFrame) -> DataFrame:
    """tmdbId, change and changed_columns for every movie of ``stored`` or of the export.

    ``usable`` holds the export's usable records as normalised metadata, ``seen`` the tmdbId of each of its
    records. A movie's rows are compared column by column as sets of values, NULL being one of them, so repeated
    rows and their order don't matter. Rows without a tmdbId are ignored.
    """
    rows = stored.select("tmdbId", F.lit(_STORED).alias("side"), _row_digest(stored).alias("row")).unionByName(
        usable.select("tmdbId", F.lit(_USABLE).alias("side"), _row_digest(usable).alias("row"))).unionByName(
        seen.select("tmdbId", F.lit(_SEEN).alias("side"), F.array().cast("array<bigint>").alias("row")))
    side = lambda s: F.collect_list(F.when(F.col("side") == s, F.col("row")))
    movies = rows.where(F.col("tmdbId").isNotNull()).distinct().groupBy("tmdbId").agg(
        side(_STORED).alias("old"), side(_USABLE).alias("new"), F.max("side").alias("last"))
    values = lambda versions, k: F.array_sort(F.array_distinct(F.transform(versions, lambda row: row[k])))
    differing = F.array_compact(F.array(*[F.when(values("old", k) != values("new", k), F.lit(c)) for k, c in enumerate(COMPARED_COLUMNS)]))
    known, usable_now = F.size("old") > 0, F.size("new") > 0
    change = (F.when(F.col("last") == _STORED, "removed").when(~usable_now, "rejected").when(~known, "added")
              .when(F.size("differing") > 0, "changed").otherwise("same"))
    return movies.withColumn("differing", differing).withColumn("change", change).select(
        "tmdbId", "change", F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))


def merged_metadata(stored: DataFrame, usable: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored table after ``changes``: new rows of added and changed movies, old ones of the same and rejected, and
    old rows without a tmdbId."""
    of = lambda *kinds: changes.where(F.col("change").isin(*kinds)).select("tmdbId")
    return (stored.where(F.col("tmdbId").isNotNull()).join(of("same", "rejected"), "tmdbId", "left_semi")
            .unionByName(stored.where(F.col("tmdbId").isNull()))
            .unionByName(usable.join(of("added", "changed"), "tmdbId", "left_semi")))

"""Shared plumbing of the text operators: Arrow batches in, named columns out."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts handed to one call of a row function, so that long texts do not pile up in a worker.
ROWS_AT_ONCE = 512


def named(column: str) -> F.Column:
    """The column of exactly this name, which may hold dots or backquotes."""
    return F.col("`" + column.replace("`", "``") + "`")


def add_text_columns(df: DataFrame, make: Callable[[], Callable[[Iterable[str | None]], list[list]]],
                     fields: list[T.StructField], text: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns computed in Python from its text column.

    ``make`` runs once per task and returns the function that maps a list of
    texts to one list of values per field. ``keep`` names the columns to carry
    along (all by default). A kept column with the name of a new one is replaced.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    # Columns go by number on the way, since mapInArrow takes a dot in a name for a nested field.
    needed = df.select(*[named(c).alias(f"__{k}") for k, c in enumerate(kept)], named(text).alias("__text"))
    schema = T.StructType(needed.schema.fields[:-1] + fields)
    arrow_types = [f.type for f in to_arrow_schema(T.StructType(fields))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values_of = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = part.column(part.num_columns - 1).to_pylist()
                made = [pa.array(v, t) for v, t in zip(values_of(texts), arrow_types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)

    return needed.mapInArrow(run, schema).toDF(*kept, *[f.name for f in fields])


def keep_texts(df: DataFrame, make: Callable[[], Callable[[Iterable[str | None]], list[bool]]], text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text passes. ``make`` runs once per task and returns the function that
    says for a list of texts which ones do."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield part.filter(pa.array(passes(part.column(at).to_pylist()), pa.bool_()))

    numbered = df.toDF(*[f"__{k}" for k in range(len(df.columns))])
    return numbered.mapInArrow(run, numbered.schema).toDF(*df.columns)

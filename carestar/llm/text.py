"""Text expressions and the Arrow plumbing that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def fold_ascii(c: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone.

    ``lower`` follows Unicode, so it is used only where a string is pure ASCII.
    """
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(
        F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` (or a lambda in it) uses it."""
    return F.transform(F.array(value), body)[0]


def map_rows(df: DataFrame, rows: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``rows(columns of a batch)`` over Arrow batches; each tuple it yields is one output row.

    ``rows`` gets the batch's columns as Python lists, in order, and must
    keep nothing between batches but bounded caches.
    """
    struct = T._parse_datatype_string(schema)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Slices keep the Python copies of a batch of long texts small.
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                out = list(rows(*(c.to_pylist() for c in part.columns)))
                if out:
                    columns = [pa.array(c, f.type) for c, f in zip(zip(*out), arrow)]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, struct)

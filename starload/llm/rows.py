"""What the corpus operators share: row identity, and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starload._shipping import ship_by_value

ship_by_value(__name__)


def row_key(id_col: str, text_col: str) -> Column:
    """Identity of a document row: its id with a hash of its text.

    Rows that repeat exactly share a key; rows that share only an id (or have none) do not. Null
    fields compare equal inside the struct, so the key can be joined and grouped on as it is.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))


def arrow_type(df: DataFrame, column: str) -> pa.DataType:
    """Arrow type of a column, for batches that tasks build from Python values."""
    return to_arrow_type(df.schema[column].dataType)


def slices(batches: Iterator[pa.RecordBatch], text_col: str,
           max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, and at least one row."""
    for batch in batches:
        sizes = batch.column(text_col).nbytes
        step = max(1, int(batch.num_rows * max_bytes / max(sizes, max_bytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)

"""The document table, ids of documents inside blocks, and columns added batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

LARGEST = np.iinfo(np.int64).max


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def document_ids(rows: pa.Table, column: str = "doc_id") -> np.ndarray:
    """The rows' ids; null counts as the largest."""
    return pc.fill_null(rows.column(column).cast(pa.int64()), LARGEST).to_numpy()


def slices(batch: pa.RecordBatch, text: str, most_bytes: int, most_rows: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about so many bytes of text and at most so many rows."""
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, low = np.cumsum(size, dtype=np.int64), 0
    while low < batch.num_rows:
        done = ends[low - 1] if low else 0
        high = min(low + most_rows, max(low + 1, int(np.searchsorted(ends, done + most_bytes, "right"))))
        yield batch.slice(low, high - low)
        low = high


def replaced(schema: StructType, added: StructType) -> tuple[list[StructField], StructType]:
    """Fields that stay beside the added ones, which take the place of any of the same name; and all fields."""
    taken = {f.name.lower() for f in added}
    kept = [f for f in schema if f.name.lower() not in taken]
    return kept, StructType([StructField(f.name, f.dataType, True) for f in kept] + list(added))


def add_columns(rows: DataFrame, added: str, work: Callable[[pa.RecordBatch], dict[str, pa.Array]], text: str = "text",
                most_bytes: int = 1 << 20, most_rows: int = 1024) -> DataFrame:
    """``rows`` with the columns ``added``, which ``work`` makes from a small batch of rows at a time."""
    new = StructType.fromDDL(added)
    kept, schema = replaced(rows.schema, new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, most_bytes, most_rows):
                made = work(part)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *(made[f.name] for f in new)],
                                                 names=schema.names)

    return rows.mapInArrow(run, schema)

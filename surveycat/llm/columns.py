"""Adding columns that Arrow functions compute from a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from surveycat.session import ship_package

#: Texts are handled in runs of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow`` for functions that use this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def drop_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without the columns of these names, whatever their case."""
    taken = {name.lower() for name in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with ``_`` added while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_text_columns(df: DataFrame, text_col: str, fields: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL list) that ``compute`` makes from its texts.

    ``compute`` gets Arrow strings without nulls (a null text counts as
    empty) and returns one array per field.  Columns of ``df`` with the name
    of a new column are replaced.
    """
    new = StructType.fromDDL(fields)
    kept = drop_names(df, [n for n in new.names if n.lower() != text_col.lower()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col):
            made = compute(pc.fill_null(part[text_col], "").cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*part.columns, *made], names=[*part.schema.names, *new.names])

    return map_arrow(kept, run, StructType(kept.schema.fields + new.fields))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the offsets where each text starts and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]

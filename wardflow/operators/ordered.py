"""Fills and run numbers over the ordered rows of whole entities.

Spark shuffles the rows by entity and sorts them; each task then walks through its
entities in Arrow batches.  One pass serves any number of columns and steps, where a
window would handle every column of every row by itself.  A task holds one entity and a
batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .scan import order_cols

#: Rows to gather before the whole entities among them are worked on.
BATCH_ROWS = 50_000


def changes(values: pa.Array) -> np.ndarray:
    """Where a value differs from that of the row before; the first row always does."""
    out = np.ones(len(values), dtype=bool)
    codes = values.dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
    out[1:] = codes[1:] != codes[:-1]
    return out


def run_starts(new: np.ndarray) -> np.ndarray:
    """The first row of each row's run, from where runs start."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def run_numbers(new: np.ndarray, entity: np.ndarray) -> pa.Array:
    """Number of each row's run within its entity, from 1; ``entity`` has the entity's first row."""
    count = np.cumsum(new)
    return pa.array((count - count[entity] + 1).astype(np.int32))


def fill(column: pa.Array, start: np.ndarray) -> pa.Array:
    """The last value from row ``start`` up to each row."""
    known = column.is_valid().to_numpy(zero_copy_only=False)
    rows = np.maximum.accumulate(np.where(known, np.arange(len(column)), -1))
    return column.take(pa.array(rows, mask=rows < start))


def fill_both(column: pa.Array, new: np.ndarray) -> pa.Array:
    """The last value of the run up to each row, else the run's next one."""
    n, start = len(column), run_starts(new)
    known = column.is_valid().to_numpy(zero_copy_only=False)
    before = np.maximum.accumulate(np.where(known, np.arange(n), -1))
    after = np.minimum.accumulate(np.where(known, np.arange(n), n)[::-1])[::-1]
    rows = np.where(before >= start, before, after)
    inside = rows < n
    inside[inside] = start[rows[inside]] == start[inside]
    return column.take(pa.array(rows, mask=~inside))


def by_entity(df: DataFrame, entity: str, order: Sequence, step: Callable[[dict, np.ndarray], None], added: dict[str, T.DataType] | None = None) -> DataFrame:
    """Run ``step`` on the rows of whole entities, in order.

    ``step`` gets the columns by name, to be changed in place, and where each entity starts.
    ``added`` names the new columns with their types.
    """
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])
    for name, kind in (added or {}).items():
        schema = schema.add(name, kind)
    names = schema.names

    def finished(rows: pa.Table) -> pa.RecordBatch:
        columns = {name: rows[name].combine_chunks() for name in rows.column_names}
        step(columns, changes(columns[entity]))
        return pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n < BATCH_ROWS or batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches(held)
            last = int(np.flatnonzero(changes(rows[entity].combine_chunks()))[-1])
            if last:  # the last entity may go on in the next batch
                yield finished(rows.slice(0, last))
                held = rows.slice(last).to_batches()
                n = rows.num_rows - last
        if n:
            yield finished(pa.Table.from_batches(held))

    return df.repartition(entity).sortWithinPartitions(entity, *order_cols(order)).mapInArrow(walk, schema)

"""Run a Python function over text columns in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges whose ``column`` holds about ``limit`` bytes; a longer value stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    df: DataFrame,
    column: str,
    added: str,
    compute: Callable[[pa.Array], Iterable[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed from ``column`` chunk by chunk.

    ``keep`` names the input columns to return (all by default).  An input
    column named like an added one is replaced.
    """
    fields = StructType.fromDDL(added)
    taken = {name.lower() for name in fields.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*dict.fromkeys([*kept, column]))
    schema = StructType([source.schema[c] for c in kept] + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, column):
                values = {name: part.column(i) for i, name in enumerate(part.schema.names)}
                new = compute(values[column])
                yield pa.RecordBatch.from_arrays([*(values[c] for c in kept), *new], names=schema.names)

    return source.mapInArrow(run, schema)

"""Helpers for applying vectorized functions to text columns in chunks of a few megabytes."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linecycle.functions.columns import ColumnOrName
from linecycle.llm.corpus import null_to_empty

# Intermediate arrays are tens of times larger than the input text, so these limits determine worker memory usage.
CHUNK_BYTES = 2 * 1024 * 1024
CHUNK_ROWS = 1024

Fields = Mapping[str, ArrayLike | pa.Array]


def computed(
    func: Callable[..., Fields], schema: str, *text_cols: ColumnOrName
) -> dict[str, Column]:
    """Apply ``func`` to ``text_cols`` in an Arrow UDF and return the columns of ``schema``, keyed by name.

    ``func`` receives one null-free Arrow array per text column and returns one array per field. Only the text
    columns are sent to Python, and only once for all output columns used in a single ``select`` or ``where``.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(batch):
                outputs = func(*chunk.flatten())
                columns = [
                    _as_arrow(outputs[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    result = compute_udf(
        struct(
            *[
                null_to_empty(text).alias(f"text_{i}")
                for i, text in enumerate(text_cols)
            ]
        )
    )
    return {name: result[name] for name in output_schema.names}


def build_list_array(values: ArrayLike | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a ListArray in which row ``i`` contains ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_struct_array(**fields: ArrayLike | pa.Array) -> pa.StructArray:
    """Build a StructArray from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def _iter_chunks(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    """Yield consecutive slices within the chunk limits. An oversized row gets its own slice and is never split."""
    row_bytes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in batch.flatten()
    )
    end_offsets, start = np.cumsum(row_bytes), 0
    while start < len(batch):
        max_rows = (
            np.searchsorted(
                end_offsets,
                end_offsets[start] - row_bytes[start] + CHUNK_BYTES,
                side="right",
            )
            - start
        )
        length = int(np.clip(max_rows, 1, CHUNK_ROWS))
        yield batch.slice(start, length)
        start += length


def _as_arrow(values: ArrayLike | pa.Array, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )

"""Apply Python functions to a DataFrame's text values in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.llm.arrays import chunk_by_cost
from marketlens.workers import map_batches

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20

Annotator = Callable[[pa.Array], Sequence[pa.Array | np.ndarray | Sequence]]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with "" and malformed UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def annotate(
    df: DataFrame,
    input_col: Column,
    fields_ddl: str,
    annotator_factory: Callable[[], Annotator],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns computed from a non-null input column, without a shuffle.

    Each task calls ``annotator_factory`` once. The annotator receives a batch of values and
    returns one array per field in ``fields_ddl``. Columns in ``keep`` (all by default) are passed
    through, unless replaced by a new field with the same name (case-insensitive).
    """
    added_schema = StructType.fromDDL(fields_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    added = {name.lower() for name in added_schema.names}
    # Use positional aliases so that the original column names never have to be resolved.
    base_df = df.select(*(["*"] if keep is None else keep), input_col)
    aliases = [f"_{i}" for i in range(len(base_df.columns))]
    names = {
        c: name
        for c, name in zip(aliases[:-1], base_df.columns)
        if name.lower() not in added
    }
    input_df = base_df.toDF(*aliases).select(*names, aliases[-1])
    schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])

    def annotate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        annotator = annotator_factory()
        for batch in split_batches(batches):
            *passthrough, values = batch.columns
            results = map(_to_arrow_array, annotator(values), arrow_types)
            yield pa.RecordBatch.from_arrays([*passthrough, *results], schema.names)

    return map_batches(input_df, annotate_partition, schema).toDF(
        *names.values(), *added_schema.names
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the value lengths in the last column. Oversized rows get their own batch."""
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for row_slice in chunk_by_cost(length_fn(values).to_numpy(), limit):
            yield batch[row_slice]


def _to_arrow_array(
    values: pa.Array | np.ndarray | Sequence, kind: pa.DataType
) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

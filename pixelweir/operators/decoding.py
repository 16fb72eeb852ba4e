"""Apply a file or block decoder to the rows of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A chunk of rows in columnar form: column names mapped to equal-length arrays or lists.
Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

_BATCH_BYTES = 2**21


def flat_map_column(
    df: DataFrame,
    column: str,
    decode: Callable[[object], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Replace ``column`` with the rows of every chunk that ``decode`` yields for its value.

    Fields of ``schema`` missing from a chunk are null, and an empty mapping produces one row.
    Output is streamed in batches of a few megabytes, so a file that is decoded in chunks is never
    fully held in memory.
    """
    decoded_schema = StructType.fromDDL(schema)
    output_schema = StructType(df.drop(column).schema.fields + decoded_schema.fields)
    arrow_schema = to_arrow_schema(decoded_schema)

    def to_record_batch(columns: Columns) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values()), [None]))
        arrays = [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def build_output(
        passthrough: pa.RecordBatch, chunks: list[tuple[int, pa.RecordBatch]]
    ) -> pa.RecordBatch:
        row_indices, decoded = zip(*chunks)
        repeated_indices = np.repeat(row_indices, list(map(len, decoded)))
        arrays = [array.take(repeated_indices) for array in passthrough.columns]
        return pa.record_batch(
            arrays + pa.concat_batches(decoded).columns, names=output_schema.names
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(column)
            chunks = []
            buffered_bytes = 0
            for row_index, value in enumerate(batch[column]):
                for chunk in map(to_record_batch, decode(value.as_py())):
                    chunks.append((row_index, chunk))
                    buffered_bytes += chunk.get_total_buffer_size()
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_output(passthrough, chunks)
                        chunks, buffered_bytes = [], 0
            if chunks:
                yield build_output(passthrough, chunks)

    return df.mapInArrow(decode_partition, output_schema)

"""Convert columns of fixed-length vectors between Arrow and NumPy."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelweir.domain import IMAGE_SIZE, MAX_PIXEL


def as_matrix(vectors: pa.Array, width: int = IMAGE_SIZE) -> np.ndarray:
    """Convert a list column or packed binary column to a matrix with one row per vector."""
    if vectors.null_count:
        raise ValueError("a vector is null; validate the rows first")
    if pa.types.is_list(vectors.type):
        values = (
            vectors.cast(pa.list_(vectors.type.value_type, width)).flatten().to_numpy()
        )
        return values.reshape(len(vectors), width)
    if (pc.binary_length(vectors).to_numpy() != width).any():
        raise ValueError(
            f"a vector does not have {width} values; validate the rows first"
        )
    return np.frombuffer(get_data_buffer(vectors), np.uint8).reshape(
        len(vectors), width
    )


def get_data_buffer(values: pa.Array) -> pa.Buffer:
    """Return the values of a binary or string column as one contiguous buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return (data or pa.py_buffer(b""))[bounds[0] : bounds[1]]


def _offsets(matrix: np.ndarray) -> np.ndarray:
    return np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]


def packed_rows(pixels: np.ndarray) -> pa.Array:
    """Pack the rows of a pixel matrix into a binary column with one byte per value."""
    data = np.ascontiguousarray(pixels, np.uint8).reshape(-1)
    buffers = [None, pa.py_buffer(_offsets(pixels)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(pixels), buffers)


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert a vector to a primitive Arrow array, or a matrix to a list array."""
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(_offsets(values), values.reshape(-1))


def scatter_with_nulls(values: pa.Array, valid_mask: np.ndarray) -> pa.Array:
    """Scatter ``values`` in order to the positions where ``valid_mask`` is true, null elsewhere."""
    return values.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))


def filter_by_width(
    vectors: Sequence[np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the vectors of length ``width``, and the mask that selects them."""
    mask = np.array([len(vector) == width for vector in vectors], bool)
    return np.array(list(compress(vectors, mask))).reshape(-1, width), mask


def pack_valid_images(vectors: Sequence[np.ndarray]) -> pa.Array:
    """Pack vectors into an image column, with null for a wrong length or invalid pixel values."""
    values, valid_mask = filter_by_width(vectors, IMAGE_SIZE)
    pixels = np.where((values >= 0) & (values <= MAX_PIXEL), values, 0).astype(np.uint8)
    is_lossless = (pixels == values).all(axis=1)
    valid_mask[np.flatnonzero(valid_mask)] = is_lossless
    return scatter_with_nulls(packed_rows(pixels[is_lossless]), valid_mask)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. Only the last may be smaller; none is empty."""
    buffered = None
    for batch in batches:
        buffered = pa.concat_batches([buffered, batch]) if buffered else batch
        while len(buffered) >= batch_size:
            yield buffered[:batch_size]
            buffered = buffered[batch_size:]
    if buffered:
        yield buffered


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group sorted batches by key, streaming each group without materializing it in memory."""

    def iter_keyed_slices():
        for batch in filter(len, batches):
            key_changed = np.zeros(len(batch) - 1, bool)
            for key_col in key_cols:
                key_changed |= np.asarray(
                    pc.not_equal(batch[key_col][1:], batch[key_col][:-1])
                )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                yield tuple(
                    batch[key_col][start].as_py() for key_col in key_cols
                ), batch[start:stop]

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)

"""A random-access file format for token ids, compressed by byte plane or bit plane.

The ids of all documents are concatenated into one stream and split into fixed-size chunks. Each
chunk is transposed into planes holding one byte or one bit of every id, and each plane is stored as
a checksummed Zstandard frame. Low ids are the most frequent, so the high-order planes compress far
better than whole ids do.

The frames are followed by a little-endian footer: the chunk index (every frame's offset plus the
end offset), the document table, and a trailer with the layout and the id and document counts.
"""

import struct
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"PWPLANE1"
_TRAILER = struct.Struct("<QQIBB8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_ids", "<i8")])


@dataclass(frozen=True)
class PlaneLayout:
    """Ids per chunk (``chunk_ids``), id width (``id_bytes``) and plane width (``plane_bits``, 8 or 1)."""

    chunk_ids: int = 2**16
    id_bytes: int = 2
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bytes <= 4
            or self.chunk_ids < 1
        ):
            raise ValueError(f"{self} is not a possible layout")

    @property
    def n_planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        planes = [(ids >> 8 * byte).astype(np.uint8) for byte in range(self.id_bytes)]
        if self.plane_bits == 1:
            return [
                np.packbits(plane & 1 << bit) for plane in planes for bit in range(8)
            ]
        return planes

    def from_planes(self, planes: Iterable[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, "<u4")
        for plane_idx, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=count)
            ids |= values.astype("<u4") << plane_idx * self.plane_bits
        return ids


class PlaneWriter:
    """Streams documents to a file, buffering only the footer metadata and one partial chunk."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout) -> None:
        self.n_ids = self.n_documents = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.zeros(0, np.uint32)
        self._offsets = [0]
        self._documents = []

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, given their ``lengths`` and concatenated token ``ids``."""
        if int(ids.max(initial=0)) >> 8 * self._layout.id_bytes:
            raise ValueError(
                f"id {ids.max()} does not fit into {self._layout.id_bytes} bytes"
            )
        columns = [doc_ids.fill_null(0), doc_ids.is_null(), lengths]
        self._documents.append(
            np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes()
        )
        self.n_ids, self.n_documents = self.n_ids + len(ids), self.n_documents + len(
            lengths
        )
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        trailer = _TRAILER.pack(
            self.n_ids, self.n_documents, *astuple(self._layout), _MAGIC
        )
        index = np.array(self._offsets, "<i8").tobytes()
        self._stream.write(b"".join([index, *self._documents, trailer]))

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Loads a file's footer eagerly and reads chunks on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("this is not a whole file of token planes")
        self.n_ids, n_documents, *layout, _ = _TRAILER.unpack(trailer)
        self._file = file
        self.layout = PlaneLayout(*layout)

        n_offsets = -(-self.n_ids // self.layout.chunk_ids) * self.layout.n_planes + 1
        footer_size = 8 * n_offsets + _DOCUMENT_DTYPE.itemsize * n_documents
        footer = file.read_at(footer_size, trailer_offset - footer_size)
        self._offsets = np.frombuffer(footer, "<i8", n_offsets)
        documents = np.frombuffer(footer, _DOCUMENT_DTYPE, offset=8 * n_offsets)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["unnamed"].copy()
        )
        self.bounds = np.concatenate([[0], np.cumsum(documents["n_ids"])])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)`` as little-endian unsigned 32-bit integers."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"{start} to {stop} is not within the file's {self.n_ids} ids"
            )
        first_chunk, offset = divmod(start, self.layout.chunk_ids)
        chunks = map(self._chunk, range(first_chunk, -(-stop // self.layout.chunk_ids)))
        return np.concatenate([np.zeros(0, "<u4"), *chunks])[
            offset : offset + stop - start
        ]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        layout = self.layout
        offsets = self._offsets[chunk_idx * layout.n_planes :][: layout.n_planes + 1]
        frames = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = (
            zstandard.decompress(frames[a:b]) for a, b in pairwise(offsets - offsets[0])
        )
        remaining = self.n_ids - chunk_idx * layout.chunk_ids
        return layout.from_planes(planes, min(layout.chunk_ids, remaining))

"""TFRecord framing: each record is a length, its checksum, a payload and its checksum."""

import struct
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import BinaryIO

import numpy as np

from pixelweir.domain import OK

# The reflected CRC-32C polynomial, and the constant added to a rotated checksum to mask it.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_UINT32_MASK = 0xFFFFFFFF
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
FRAME_OVERHEAD_BYTES = _HEADER_BYTES + _CHECKSUM.size

_FOLD_BYTES = 128
_TABLE_OFFSETS = np.arange(_FOLD_BYTES) * 256


@cache
def _build_fold_table(level: int) -> np.ndarray:
    """Build the lookup table of each byte's contribution to its block's folded 32-bit word.

    The first four rows correspond to the word preceding the block. They advance a word by one full
    block, which is the stride between words at the next level.
    """
    words = np.arange(256, dtype="<u4") << np.arange(0, 32, 8, dtype="<u4")[:, None]
    if level < 0:
        for _ in range(32):
            words = (words >> 1) ^ ((words & 1) * np.uint32(_POLYNOMIAL))
        return words
    advance_table = _build_fold_table(level - 1)
    rows = [words]
    for _ in range(_FOLD_BYTES // 4):
        octets = rows[-1].view(np.uint8).reshape(4, 256, 4)
        rows.append(
            np.bitwise_xor.reduce(
                advance_table.take(octets + _TABLE_OFFSETS[:4]), axis=-1
            )
        )
    return np.concatenate(rows[::-1])


def crc32c(data: bytes) -> int:
    """Compute the CRC-32C checksum.

    CRC is linear, so table lookups can fold each 128-byte block into 4 bytes until one word remains.
    """
    octets = np.frombuffer(data, np.uint8).copy()
    octets[:4] ^= 0xFF
    level = 0
    while len(octets) != 4:
        padding = np.zeros(_FOLD_BYTES - len(octets) % _FOLD_BYTES, np.uint8)
        blocks = np.concatenate([padding, octets]).reshape(-1, _FOLD_BYTES)
        contributions = _build_fold_table(level)[4:].take(blocks + _TABLE_OFFSETS)
        octets = np.bitwise_xor.reduce(contributions, axis=1).view(np.uint8)
        level += 1
    remainder = int(
        np.bitwise_xor.reduce(_build_fold_table(-1).take(octets + _TABLE_OFFSETS[:4]))
    )
    return remainder ^ (_UINT32_MASK >> 8 * len(data)) ^ _UINT32_MASK


def _masked_checksum(data: bytes) -> bytes:
    crc = crc32c(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & _UINT32_MASK)


@lru_cache(maxsize=8192)
def _encode_header(length: int) -> bytes:
    return _LENGTH.pack(length) + _masked_checksum(_LENGTH.pack(length))


def frame(payload: bytes) -> bytes:
    """Encode a payload as a single TFRecord."""
    return _encode_header(len(payload)) + payload + _masked_checksum(payload)


def _read_next_record(
    stream: BinaryIO, remaining_bytes: int
) -> tuple[str, bytes | None]:
    if remaining_bytes < _HEADER_BYTES:
        return "truncated", None
    header = stream.read(_HEADER_BYTES)
    (length,) = _LENGTH.unpack_from(header)
    if header != _encode_header(length):
        return "bad_checksum", None
    if remaining_bytes < FRAME_OVERHEAD_BYTES + length:
        return "truncated", None
    payload = stream.read(length)
    if stream.read(_CHECKSUM.size) != _masked_checksum(payload):
        return "bad_checksum", None
    return OK, payload


def read_records(stream: BinaryIO, size: int) -> Iterator[tuple[str, bytes | None]]:
    """Yield ``(status, payload)`` per record in ``size`` bytes, stopping after the first error."""
    while size:
        status, payload = _read_next_record(stream, size)
        yield status, payload
        if status != OK:
            return
        size -= FRAME_OVERHEAD_BYTES + len(payload)

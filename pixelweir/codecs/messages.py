"""Encode and decode ``Example`` protobuf messages that map feature names to integer lists."""

from collections.abc import Iterator, Mapping

import numpy as np

# Field numbers, outermost message first: Example, Features, map entry, Feature, Int64List.
_FEATURES_FIELD = 1
_MAP_ENTRY_FIELD = 1
_NAME, _FEATURE = 1, 2
_INT64_LIST_FIELD = 3
_VALUES_FIELD = 1

# Wire types, and the byte sizes of the fixed-width ones.
_VARINT = 0
_DELIMITED = 2
_GROUP_START = 3
_GROUP_END = 4
_FIXED_WIRE_SIZES = {1: 8, 5: 4}

_CONTINUATION_BIT = 0x80
_MAX_VARINT_BYTES = 10


class MalformedMessage(ValueError):
    """Raised when the bytes are not a valid protobuf message."""


def _encode_field(field_number: int, content: bytes) -> bytes:
    header = [field_number << 3 | _DELIMITED]
    length = len(content)
    while length >= _CONTINUATION_BIT:
        header.append(length % _CONTINUATION_BIT | _CONTINUATION_BIT)
        length >>= 7
    return bytes([*header, length]) + content


def encode(features: Mapping[str, bytes]) -> bytes:
    """Encode a minimal message with one packed list per feature. Each input byte is one value."""
    entries = b""
    for name, values in features.items():
        # For values >= 128, the first varint byte is the value itself and the second is always 1.
        byte_pairs = np.frombuffer(values, np.uint8).astype("<u2")
        keep_mask = ((byte_pairs & _CONTINUATION_BIT) << 1 | 1).view(bool)
        packed = np.compress(keep_mask, (byte_pairs | 0x100).view(np.uint8)).tobytes()
        feature = _encode_field(_INT64_LIST_FIELD, _encode_field(_VALUES_FIELD, packed))
        entries += _encode_field(
            _MAP_ENTRY_FIELD,
            _encode_field(_NAME, name.encode()) + _encode_field(_FEATURE, feature),
        )
    return _encode_field(_FEATURES_FIELD, entries)


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, octet in enumerate(message[start : start + _MAX_VARINT_BYTES]):
        value |= octet % _CONTINUATION_BIT << 7 * index
        if octet < _CONTINUATION_BIT:
            return value, start + index + 1
    raise MalformedMessage("an integer does not end")


def _iter_fields(
    message: bytes, target_field: int, wire_types=(_DELIMITED,)
) -> Iterator[bytes]:
    """Yield the bytes of each occurrence of a field. Skipped fields and groups must be complete."""
    stop, open_groups = 0, []
    while stop < len(message):
        tag, start = _read_varint(message, stop)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            _, stop = _read_varint(message, start)
        elif wire_type == _DELIMITED:
            length, start = _read_varint(message, start)
            stop = start + length
        elif wire_type in _FIXED_WIRE_SIZES:
            stop = start + _FIXED_WIRE_SIZES[wire_type]
        elif wire_type == _GROUP_START:
            stop = start
            open_groups.append(field_number)
        elif (
            wire_type == _GROUP_END
            and open_groups
            and open_groups.pop() == field_number
        ):
            stop = start
        else:
            raise MalformedMessage(f"wire type {wire_type} is not possible here")
        if not 0 < field_number < 2**29 or stop > len(message):
            raise MalformedMessage("a field is cut off or has no valid number")
        if field_number == target_field and wire_type in wire_types and not open_groups:
            yield message[start:stop]
    if open_groups:
        raise MalformedMessage("a group does not end")


def _decode_packed_varints(packed: bytes) -> np.ndarray:
    """Decode all varints with vectorized operations, working backwards from their last bytes."""
    octets = np.frombuffer(b"\0" + packed, np.uint8)
    positions = np.flatnonzero(octets < _CONTINUATION_BIT)[1:]
    values = octets.take(positions).astype(np.uint16)
    has_more = np.uint8(1)
    for length in range(1, _MAX_VARINT_BYTES + 1):
        positions -= 1
        prev_octets = octets.take(positions, mode="clip")
        has_more = has_more & prev_octets >> 7
        if not has_more.any():
            return values
        if length == 2:
            values = values.astype(np.int64)
        values = values << 7 * has_more | (prev_octets - _CONTINUATION_BIT) * has_more
    raise MalformedMessage("an integer does not end")


def decode(payload: bytes) -> dict[str, np.ndarray]:
    """Decode each feature's packed or unpacked integer list. Duplicate names keep the last entry."""
    values_by_name = {}
    for features in _iter_fields(payload, _FEATURES_FIELD):
        for entry in _iter_fields(features, _MAP_ENTRY_FIELD):
            *_, name = b"", *_iter_fields(entry, _NAME)
            chunks = [
                chunk
                for feature in _iter_fields(entry, _FEATURE)
                for int64_list in _iter_fields(feature, _INT64_LIST_FIELD)
                for chunk in _iter_fields(
                    int64_list, _VALUES_FIELD, (_VARINT, _DELIMITED)
                )
            ]
            if any(chunk and chunk[-1] >= _CONTINUATION_BIT for chunk in chunks):
                raise MalformedMessage("a packed list is cut off")
            values_by_name[name.decode(errors="replace")] = _decode_packed_varints(
                b"".join(chunks)
            )
    return values_by_name

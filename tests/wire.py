"""Unoptimized reference encoders and decoders for the binary formats, independent of the library."""

import io
import pickle
import struct
import warnings

import numpy as np


def _compute_crc_table_entry(value):
    for _ in range(8):
        value = value >> 1 ^ (0x82F63B78 if value & 1 else 0)
    return value


_CRC_TABLE = [_compute_crc_table_entry(value) for value in range(256)]


def crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc = crc >> 8 ^ _CRC_TABLE[(crc ^ byte) & 0xFF]
    return crc ^ 0xFFFFFFFF


def masked_crc32c(data):
    crc = crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def record(payload):
    length = struct.pack("<Q", len(payload))
    return length + masked_crc32c(length) + payload + masked_crc32c(payload)


def read_records(data):
    """Return the TFRecord payloads read before the first error, and the file status."""
    payloads = []
    if data is None:
        return payloads, "missing"
    while data:
        if len(data) < 12:
            return payloads, "truncated"
        if data[8:12] != masked_crc32c(data[:8]):
            return payloads, "bad_checksum"
        payload_end = 12 + int.from_bytes(data[:8], "little")
        if len(data) < payload_end + 4:
            return payloads, "truncated"
        if data[payload_end : payload_end + 4] != masked_crc32c(data[12:payload_end]):
            return payloads, "bad_checksum"
        payloads.append(data[12:payload_end])
        data = data[payload_end + 4 :]
    return payloads, "ok"


def varint(value):
    value = int(value) % 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + varint(value >> 7)
    )


def field(field_number, data):
    return varint(field_number * 8 + 2) + varint(len(data)) + data


def entry(name, values, packed=True):
    if packed:
        int64_list = field(1, b"".join(map(varint, values)))
    else:
        int64_list = b"".join(b"\x08" + varint(value) for value in values)
    return field(1, field(1, name.encode()) + field(2, field(3, int64_list)))


def message(image, label):
    return field(1, entry("image", image) + entry("label", label))


def _read_exact(stream, size):
    data = stream.read(min(size, 2**31))
    if len(data) != size:
        raise ValueError("cut off")
    return data


def _read_varint(stream):
    value = 0
    for shift in range(0, 70, 7):
        (byte,) = _read_exact(stream, 1)
        value |= (byte & 127) << shift
        if byte < 128:
            return value
    raise ValueError("endless integer")


def _read_fields(data, field_number, value_type=bytes):
    fields = _parse_fields(io.BytesIO(data), len(data))
    return [
        value
        for number, value in fields
        if number == field_number and isinstance(value, value_type)
    ]


def _parse_fields(stream, size, group_number=None):
    fields = []
    while group_number or stream.tell() < size:
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if (field_number, wire_type) == (group_number, 4):
            break
        if not 0 < field_number < 2**29 or wire_type not in (0, 1, 2, 3, 5):
            raise ValueError("bad tag")
        if wire_type == 3:
            _parse_fields(stream, size, field_number)
        elif wire_type in (1, 5):
            _read_exact(stream, 8 if wire_type == 1 else 4)
        else:
            value = _read_varint(stream)
            fields.append(
                (field_number, _read_exact(stream, value) if wire_type == 2 else value)
            )
    return fields


def _read_integers(int64_list):
    values = []
    for field_value in _read_fields(int64_list, 1, (int, bytes)):
        data = varint(field_value) if isinstance(field_value, int) else field_value
        stream = io.BytesIO(data)
        while stream.tell() < len(data):
            values.append((_read_varint(stream) + 2**63) % 2**64 - 2**63)
    return values


def read_message(payload):
    """Parse a tf.train.Example into int64 lists keyed by feature name, or return None if malformed."""
    values_by_name = {}
    try:
        for features in _read_fields(payload, 1):
            for map_entry in _read_fields(features, 1):
                name = ([b""] + _read_fields(map_entry, 1))[-1].decode(errors="replace")
                values_by_name[name] = []
                for feature in _read_fields(map_entry, 2):
                    for int64_list in _read_fields(feature, 3):
                        values_by_name[name] += _read_integers(int64_list)
    except ValueError:
        return None
    return values_by_name


def _encode_legacy_pickle_value(value):
    if isinstance(value, dict):
        items = (
            _encode_legacy_pickle_value(part) for pair in value.items() for part in pair
        )
        return b"}(" + b"".join(items) + b"u"
    if isinstance(value, list | tuple):
        return (
            b"("
            + b"".join(map(_encode_legacy_pickle_value, value))
            + (b"l" if type(value) is list else b"t")
        )
    if isinstance(value, str | bytes):
        data = value.encode("latin1") if isinstance(value, str) else value
        return b"T" + struct.pack("<I", len(data)) + data
    if isinstance(value, np.dtype):
        state = (3, value.str[0], None, None, None, -1, -1, 0)
        constructor_opcodes = (
            b"cnumpy\ndtype\n"
            + _encode_legacy_pickle_value((value.str[1:], 0, 1))
            + b"R"
        )
        return constructor_opcodes + _encode_legacy_pickle_value(state) + b"b"
    if isinstance(value, np.ndarray):
        is_fortran = np.isfortran(value)
        state = (
            1,
            value.shape,
            value.dtype,
            is_fortran,
            value.tobytes("F" if is_fortran else "C"),
        )
        constructor_opcodes = b"cnumpy.core.multiarray\n_reconstruct\ncnumpy\nndarray\nK\x00\x85U\x01b\x87R"
        return constructor_opcodes + _encode_legacy_pickle_value(state) + b"b"
    return pickle.dumps(value, 2)[2:-1]


def encode_legacy_pickle(value):
    """Serialize a value in the pickle format written by Python 2 and legacy NumPy."""
    return b"\x80\x02" + _encode_legacy_pickle_value(value) + b"."


class _RestrictedUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        allowed_globals = (
            "numpy.core.multiarray._reconstruct",
            "numpy.ndarray",
            "numpy.dtype",
        )
        if f"{module}.{name}" not in allowed_globals:
            raise pickle.UnpicklingError(name)
        return super().find_class(module, name)


def read_pickle(data):
    with warnings.catch_warnings(action="ignore"):
        try:
            return _RestrictedUnpickler(io.BytesIO(data), encoding="latin1").load()
        except (EOFError, pickle.UnpicklingError):
            return None

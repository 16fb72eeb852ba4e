import io
import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelweir.codecs import framing, messages, pickles, pixel_text, vectors
from tests import by_hand, wire
from tests.awkward_tables import line, make_image

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def test_crc32c_matches_standard_check_value():
    assert framing.crc32c(b"123456789") == 0xE3069283
    assert framing.frame(b"123456789")[-4:] == (0xC78AB0E5).to_bytes(4, "little")


@pytest.mark.parametrize(
    "size", [0, 1, 3, 4, 5, 127, 128, 129, 4095, 4096, 4097, 140_000]
)
def test_crc32c_matches_reference_at_folding_boundaries(size):
    content = np.random.default_rng(size).bytes(size)
    assert framing.crc32c(content) == wire.crc32c(content)


def test_detects_truncation_and_bit_flips_in_record_file():
    valid_file = b"".join(map(framing.frame, [b"first", b"", b"third"]))
    # Simulate corruption: truncate the file at every offset, and flip one bit in each byte.
    corrupt_files = [valid_file[:n] for n in range(len(valid_file) + 1)]
    corrupt_files += [
        valid_file[:n] + bytes([valid_file[n] ^ 64]) + valid_file[n + 1 :]
        for n in range(len(valid_file))
    ]
    for content in corrupt_files:
        payloads, status = wire.read_records(content)
        expected_errors = [] if status == "ok" else [(status, None)]
        actual = framing.read_records(io.BytesIO(content), len(content))
        assert (
            list(actual) == [("ok", payload) for payload in payloads] + expected_errors
        )


def test_oversized_length_prefix_is_reported_as_truncated():
    length = (2**63).to_bytes(8, "little")
    content = length + wire.masked_crc32c(length) + b"short"
    assert list(framing.read_records(io.BytesIO(content), len(content))) == [
        ("truncated", None)
    ]


def decode_or_none(payload):
    try:
        return {
            name: values.tolist() for name, values in messages.decode(payload).items()
        }
    except messages.MalformedMessage:
        return None


@deterministic_settings
@given(st.binary(max_size=400), st.binary(max_size=100))
def test_messages_use_minimal_encoding(image, label):
    assert messages.encode({"image": image, "label": label}) == wire.message(
        image, label
    )


@deterministic_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.booleans())
def test_decodes_packed_and_unpacked_int64_values(values, packed):
    assert decode_or_none(wire.field(1, wire.entry("image", values, packed))) == {
        "image": values
    }


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 43), st.integers(0, 255)), max_size=3))
def test_corrupt_message_decoding_matches_reference(mutations):
    # Simulate corruption by overwriting a few bytes of a small message.
    payload = bytearray(wire.message([1, 300, -1], [0, 1]))
    for index, value in mutations:
        payload[index] = value
    assert decode_or_none(bytes(payload)) == wire.read_message(bytes(payload))


def test_messages_match_protobuf_library():
    descriptors = pytest.importorskip("google.protobuf.descriptor_pb2")
    factory = pytest.importorskip("google.protobuf.message_factory")
    optional, repeated = 1, 3
    message_fields = {
        "Integers": [
            {"name": "value", "number": 1, "type": "TYPE_INT64", "label": repeated}
        ],
        "Feature": [
            {
                "name": "integers",
                "number": 3,
                "type_name": "Integers",
                "label": optional,
            }
        ],
        "Entry": [
            {"name": "key", "number": 1, "type": "TYPE_STRING", "label": optional},
            {"name": "value", "number": 2, "type_name": "Feature", "label": optional},
        ],
        "Features": [
            {"name": "entry", "number": 1, "type_name": "Entry", "label": repeated}
        ],
        "Example": [
            {
                "name": "features",
                "number": 1,
                "type_name": "Features",
                "label": optional,
            }
        ],
    }
    types = [{"name": name, "field": fields} for name, fields in message_fields.items()]
    schema = descriptors.FileDescriptorProto(
        name="example", syntax="proto3", message_type=types
    )
    features = {"image": make_image(1).tolist(), "label": [0, 1, 0]}
    entries = [
        {"key": name, "value": {"integers": {"value": v}}}
        for name, v in features.items()
    ]
    message = factory.GetMessages([schema])["Example"](features={"entry": entries})
    assert (
        messages.encode({k: bytes(v) for k, v in features.items()})
        == message.SerializeToString()
    )
    assert decode_or_none(message.SerializeToString()) == features
    # Prepend unknown group 5, containing nested group 6 and a field 1 that would be malformed at top level.
    with_unknown_group = b"\x2b\x33\x34\x0a\x01\xff\x2c" + message.SerializeToString()
    assert type(message).FromString(with_unknown_group).features == message.features
    assert decode_or_none(with_unknown_group) == features
    assert (
        decode_or_none(b"\x2b")
        is decode_or_none(b"\x2c")
        is decode_or_none(b"\x2b\x34")
        is None
    )


def test_pickle_with_disallowed_global_is_not_executed(tmp_path):
    # Simulate a malicious pickle that would create a directory if executed.
    marker_dir = tmp_path / "trap"
    assert pickles.load(b"cos\nmkdir\n(V" + bytes(marker_dir) + b"\ntR.") is None
    assert not marker_dir.exists()


def test_rejects_object_dtype_arrays():
    # Simulate a malicious pickle that references only allowlisted globals.
    content = wire.encode_legacy_pickle([np.arange(4)]).replace(b"i8", b"O8")
    assert pickles.load(content) is not None
    assert pickles.load_vectors(content) is None


@pytest.mark.parametrize(
    "claim", [b"]r\xff\xff\xff\x7f", b"\x96" + (2**40).to_bytes(8, "little")]
)
def test_rejects_pickle_requesting_huge_allocation(claim):
    # Simulate malicious pickles: a memo index in the billions, and a declared length of one terabyte.
    assert pickles.load(b"\x80\x02" + claim + b".") is None


def test_rejects_array_with_buffer_too_small_for_shape():
    # Simulate corruption: the declared dtype is twice as wide as the stored values.
    assert (
        pickles.load(
            wire.encode_legacy_pickle({"data": make_image(1)}).replace(b"u1", b"u2", 1)
        )
        is None
    )


def test_written_blocks_load_with_restricted_and_standard_unpicklers():
    matrix = np.array([make_image(1), make_image(2)])
    block = pickle.dumps(list(map(pickles.PortableArray, matrix)))
    np.testing.assert_array_equal(pickles.load_vectors(block), matrix)
    np.testing.assert_array_equal(pickle.loads(block), matrix)


@pytest.mark.parametrize("protocol", [4, 5])
def test_loading_numpy2_arrays_requires_opt_in(protocol):
    block = pickle.dumps([make_image(1), np.arange(3.0)], protocol)
    assert pickles.load_vectors(block) is None
    np.testing.assert_equal(
        pickles.load_vectors(block, numpy2=True), [make_image(1), np.arange(3.0)]
    )
    assert pickles.load(pickle.dumps([np.float64(1)], protocol), numpy2=True) is None


def test_pickle_blocks_require_complete_java_array_of_byte_arrays(spark):
    def java_serialize(value):
        return spark._jvm.org.apache.spark.util.Utils.serialize(value)

    arrays = spark.sparkContext._gateway.new_array(spark._jvm.byte, 2, 0)
    arrays[0], arrays[1] = b"one", b"two"
    assert list(pickles.iter_pickle_blocks(java_serialize(arrays))) == [b"one", b"two"]
    assert list(pickles.iter_pickle_blocks(java_serialize(arrays)[:-5])) == [
        b"one",
        None,
    ]
    assert list(
        pickles.iter_pickle_blocks(java_serialize(spark._jvm.java.util.Date()))
    ) == [None]


def test_pixel_lines_round_trip():
    pixels = np.array([make_image(1), np.arange(3072) % 256], np.uint8)
    lines = pixel_text.format_lines(vectors.packed_rows(pixels)).decode()
    assert lines == "".join(f"{line(row)}\n" for row in pixels)
    parsed = pixel_text.parse_lines(pa.array(lines.splitlines()))
    np.testing.assert_array_equal(vectors.as_matrix(parsed.field("image")), pixels)


@deterministic_settings
@given(st.text("0123456789+- \t\r\n.,e", max_size=6), st.sampled_from([0, 100, 3071]))
def test_field_parsing_matches_reference(field, position):
    text = ",".join(field if index == position else "7" for index in range(3072))
    values = by_hand.parse_line(text, by_hand.INTEGER, int)
    (parsed,) = pixel_text.parse_lines(pa.array([text])).to_pylist()
    assert parsed["image"] == (
        bytes(values) if by_hand.is_valid_image(values) else None
    )
    assert (parsed["status"] == "not_integer") == (values is None)


@pytest.mark.parametrize(
    "column", [[[1, 2], [3]], [[1, 2], None], [[1, None]], [b"abc", b"d"]]
)
def test_as_matrix_rejects_ragged_or_null_vectors(column):
    with pytest.raises(ValueError):
        vectors.as_matrix(pa.array(column), 2)


@pytest.mark.parametrize(
    "column", [[[1, 2], [3, 4], [5, 6]], [b"\1\2", b"\3\4", b"\5\6"]]
)
def test_as_matrix_respects_slice_bounds(column):
    assert vectors.as_matrix(pa.array(column)[1:2], 2).tolist() == [[3, 4]]


@deterministic_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 7))
def test_rebatching_and_grouping_ignore_batch_boundaries(input_sizes, batch_size):
    keys = np.arange(sum(input_sizes)) // batch_size
    split_points = np.cumsum(input_sizes, dtype=int)
    batches = [pa.record_batch({"key": part}) for part in np.split(keys, split_points)]
    expected = [
        keys[start : start + batch_size].tolist()
        for start in range(0, len(keys), batch_size)
    ]
    assert [
        batch["key"].to_pylist() for batch in vectors.rebatch(batches, batch_size)
    ] == expected
    groups = [
        pa.concat_batches(list(group))
        for _, group in vectors.group_sorted_batches(batches, ["key"])
    ]
    assert [group["key"].to_pylist() for group in groups] == expected

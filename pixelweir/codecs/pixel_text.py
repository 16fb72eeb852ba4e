"""Format and parse images as lines of comma-separated integers, one Arrow batch at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelweir.codecs.vectors import as_matrix, pack_valid_images
from pixelweir.domain import IMAGE_SIZE, MAX_PIXEL, OK

_INTEGER_PATTERN = r"[ \t\r]*[+-]?[0-9]+[ \t\r]*"
_INTEGER_LINE_PATTERN = rf"\A{_INTEGER_PATTERN}(?:,{_INTEGER_PATTERN})*\z"

# Lookup table from pixel value to its digits and trailing comma, right-aligned in four bytes.
_PIXEL_TEXT_TABLE = np.frombuffer(
    b"".join(b"%3d," % value for value in range(MAX_PIXEL + 1)), np.uint32
)


def format_lines(images: pa.Array) -> bytes:
    """Format each image as a newline-terminated CSV line."""
    chars = _PIXEL_TEXT_TABLE.take(as_matrix(images)).view(np.uint8)
    chars[:, -1] = ord("\n")
    return chars.tobytes().translate(None, b" ")


def parse_lines(lines: pa.Array) -> pa.Array:
    """Parse each line into a struct of ``status`` and packed ``image`` (null unless ok)."""
    lines = lines.cast(pa.large_binary())
    is_integer_line = pc.match_substring_regex(lines, _INTEGER_LINE_PATTERN).fill_null(
        False
    )
    # Integers that overflow 64 bits saturate at the maximum, so they still fail the range check.
    parsable_lines = pc.if_else(is_integer_line, lines, b"0").to_pylist()
    vectors = [np.fromstring(line, np.int64, sep=",") for line in parsable_lines]
    images = pack_valid_images(vectors)
    error_masks = {
        "missing": lines.is_null(),
        "not_integer": pc.invert(is_integer_line),
        "bad_width": np.fromiter(map(len, vectors), np.int64) != IMAGE_SIZE,
        "out_of_range": images.is_null(),
    }
    status = np.select(
        list(map(np.asarray, error_masks.values())), list(error_masks), OK
    )
    return pa.record_batch({"status": status, "image": images}).to_struct_array()

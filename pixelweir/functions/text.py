"""Column functions for parsing and formatting export lines, prediction logs and metric tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    concat,
    concat_ws,
    format_string,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    split,
    substring_index,
    timestamp_add,
    to_json,
    unix_micros,
    when,
)

from pixelweir.codecs import pixel_text
from pixelweir.functions import ColumnOrName, as_col

# CSV field patterns. Possessive quantifiers let lines of any length match without recursion.
_PADDING_PATTERN = r"[ \t\r]*+"
_INTEGER_PATTERN = rf"{_PADDING_PATTERN}[+-]?+[0-9]++{_PADDING_PATTERN}"
_NUMBER_PATTERN = rf"{_PADDING_PATTERN}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PADDING_PATTERN}"

# A prediction line has an ISO timestamp with optional microseconds and two 1-2 digit class indices.
_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{6})?"
)
_PREDICTION_LINE_PATTERN = (
    rf"\A{_TIMESTAMP_PATTERN} Label: \d\d?, Prediction: \d\d?\r?\z"
)

# Prefix that multi-device training runs add to their metric tags.
_TOWER_PREFIX_PATTERN = "tower_[0-9]*/"

_MICROS_PER_SECOND = 1_000_000


def field_count(line: ColumnOrName) -> Column:
    """Count the fields in a line as the number of commas plus one."""
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1


def vector_width(line: ColumnOrName) -> Column:
    """Count the fields in a line, treating an empty line as a zero-length vector."""
    return when(as_col(line) == "", 0).otherwise(field_count(line))


def is_numeric_line(line: ColumnOrName) -> Column:
    """Check whether every field is a decimal number. Literals such as ``nan`` are rejected."""
    # Fast path: digit-only fields are by far the most common, so a simpler pattern consumes them.
    return as_col(line).rlike(
        rf"\A(?:[0-9]++,)*+{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+\z"
    )


def parse_numbers(line: ColumnOrName) -> Column:
    """Parse a line as ``array<double>``: empty for an empty line, null if a field is non-numeric."""
    numbers = split(line, ",").try_cast("array<double>")
    return when(as_col(line) == "", array()).when(is_numeric_line(line), numbers)


def parse_integer(field: ColumnOrName) -> Column:
    """Parse an optionally padded field as an int, or null if invalid. ``7.0`` is rejected."""
    return when(
        as_col(field).rlike(rf"\A{_INTEGER_PATTERN}\z"), as_col(field).try_cast("int")
    )


def parse_image(line: ColumnOrName) -> Column:
    """Parse a line of pixels into a struct of ``status`` and packed ``image`` (null unless ok).

    Splitting and casting in the JVM allocates an object for each of the 3,072 fields and is
    several times slower than this Arrow UDF.
    """
    return arrow_udf(pixel_text.parse_lines, "struct<status: string, image: binary>")(
        line
    )


def to_csv_line(vector: ColumnOrName) -> Column:
    """Format an integer array as a CSV line without allocating a string per element."""
    return btrim(to_json(vector), lit("[]"))


def to_label_line(target: ColumnOrName) -> Column:
    """Format a 0/1 target vector as comma-separated ``0.0`` and ``1.0`` values."""
    return concat(replace(to_csv_line(target), lit(","), lit(".0,")), lit(".0"))


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as ISO 8601 in UTC regardless of the session time zone, omitting zero microseconds."""
    micros = unix_micros(timestamp)
    subsecond_micros = pmod(micros, _MICROS_PER_SECOND)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("MICROSECOND", micros - subsecond_micros, epoch).cast(
        "string"
    )
    fraction_str = when(
        subsecond_micros != 0, lpad(subsecond_micros.cast("string"), 6, "0")
    )
    return concat_ws(".", replace(datetime_str, lit(" "), lit("T")), fraction_str)


def to_prediction_line(
    timestamp: ColumnOrName, label: ColumnOrName, prediction: ColumnOrName
) -> Column:
    """``<time> Label: <label>, Prediction: <prediction>``."""
    return format_string(
        "%s Label: %d, Prediction: %d",
        format_utc_timestamp(timestamp),
        label,
        prediction,
    )


def parse_prediction_time(line: ColumnOrName) -> Column:
    """Parse a prediction line's timestamp as UTC, or null if any part of the line is malformed."""
    timestamp = concat(substring_index(line, " ", 1), lit("Z")).try_cast("timestamp")
    return when(as_col(line).rlike(_PREDICTION_LINE_PATTERN), timestamp)


def parse_prediction_classes(line: ColumnOrName) -> dict[str, Column]:
    """Extract the ``label`` and ``prediction`` columns from a well-formed prediction line."""
    line_prefixes = {"label": substring_index(line, ",", 1), "prediction": line}
    return {
        name: substring_index(prefix, " ", -1).try_cast("int")
        for name, prefix in line_prefixes.items()
    }


def clean_tag(tag: ColumnOrName) -> Column:
    """Strip the per-device ``tower_N/`` prefixes from a metric tag."""
    return regexp_replace(tag, _TOWER_PREFIX_PATTERN, "")

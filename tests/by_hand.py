"""Plain-Python reference implementation that reads the input tables row by row to verify jobs."""

import re
from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests import wire

INTEGER = re.compile(r"[+-]?[0-9]+")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


@cache
def rows_of(data_dir, table):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return [SimpleNamespace(**row) for row in arrow_table.to_pylist()]


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, column) for column in columns)].append(row)
    return groups


def with_fields(row, **fields):
    return SimpleNamespace(**vars(row) | fields)


def is_valid_image(image):
    return (
        image is not None
        and len(image) == 3072
        and all(
            value is not None and 0 <= value <= 255 and value == int(value)
            for value in image
        )
    )


def is_valid_label(vector):
    return (
        vector is not None
        and len(vector) == 100
        and all(value is not None and 0 <= value <= 1 for value in vector)
    )


def has_sound_labels(row):
    return row.fine_label in range(100) and row.coarse_label in range(20)


def pixel_check(image):
    return sum(position * int(value) for position, value in enumerate(image, 1))


def _make_labelled_example(image, vector, **keys):
    target = [int(value) for value in vector]
    image = [int(value) for value in image]
    return SimpleNamespace(
        **keys, image=image, target=target, label=int(np.argmax(target))
    )


@cache
def sound_images(data_dir):
    rows = [row for row in rows_of(data_dir, "examples") if is_valid_image(row.image)]
    return sorted(rows, key=lambda row: row.example_id)


def sound_examples(data_dir, *splits):
    rows = filter(has_sound_labels, sound_images(data_dir))
    return [row for row in rows if not splits or row.split in splits]


def parse_raw_file(content):
    """Parse a raw file into its status, images, coarse labels and fine labels."""
    entries = wire.read_pickle(content)
    if not isinstance(entries, dict):
        return "unreadable", None, None, None
    data, *labels = (
        entries.get(key) for key in ("data", "coarse_labels", "fine_labels")
    )
    is_int_list = [
        type(values) is list and all(type(v) is int for v in values)
        for values in labels
    ]
    if (
        not isinstance(data, np.ndarray)
        or data.dtype != np.uint8
        or not all(is_int_list)
    ):
        return "missing_key", None, None, None
    data = data.reshape(len(data), np.prod(data.shape[1:]))
    if data.shape[1] != 3072:
        return "bad_width", data, *labels
    return (
        "ok" if len(data) == len(labels[0]) == len(labels[1]) else "uneven",
        data,
        *labels,
    )


def assign_shards(examples, num_shards=10):
    """Add ``ordinal``, ``shard`` and ``line_no`` per split, ordered by file ID and position."""
    sharded_rows = []
    for group in group_rows(examples, "split").values():
        line_counts = defaultdict(int)
        for ordinal, row in enumerate(
            sorted(group, key=lambda row: (row.file_id, row.place))
        ):
            shard = num_shards * ordinal // len(group)
            sharded_rows.append(
                with_fields(
                    row, ordinal=ordinal, shard=shard, line_no=line_counts[shard]
                )
            )
            line_counts[shard] += 1
    return sharded_rows


@cache
def raw_examples(data_dir):
    examples = []
    for file in rows_of(data_dir, "raw_files"):
        status, *columns = parse_raw_file(file.content)
        for position, (image, coarse, fine) in enumerate(
            zip(*columns) if status == "ok" else []
        ):
            labels = {"coarse_label": coarse, "fine_label": fine}
            examples.append(
                with_fields(file, place=position, image=image.tolist(), **labels)
            )
    return assign_shards(filter(has_sound_labels, examples))


def parse_line(line, pattern, convert):
    fields = [] if line is None else [field.strip(" \t\r") for field in line.split(",")]
    return (
        [convert(field) for field in fields]
        if all(map(pattern.fullmatch, fields))
        else None
    )


def _pair_by_position(split, shard_id, images, labels):
    return [
        _make_labelled_example(
            image, labels[position], split=split, shard_id=shard_id, place=position
        )
        for position, image in images.items()
        if len(images) == len(labels)
        and is_valid_image(image)
        and is_valid_label(labels.get(position))
    ]


@cache
def csv_pairs(data_dir):
    pairs = []
    for shard_key, lines in group_rows(
        rows_of(data_dir, "csv_lines"), "split", "shard_id"
    ).items():
        files = group_rows(lines, "folder")
        images = {
            row.line_no: parse_line(row.line, INTEGER, int) for row in files["images",]
        }
        labels = {
            row.line_no: parse_line(row.line, NUMBER, float)
            for row in files["fineLabels",]
        }
        pairs += _pair_by_position(*shard_key, images, labels)
    return pairs


def pickle_shards(data_dir):
    """Yield each shard's key, block count, unreadable block count, images and labels."""
    for shard_key, blocks in group_rows(
        rows_of(data_dir, "pickle_blocks"), "split", "shard_id"
    ).items():
        files, num_unreadable = defaultdict(list), 0
        for block in sorted(blocks, key=lambda block: block.block_no):
            items = wire.read_pickle(block.payload)
            if type(items) is list and all(
                type(v) is np.ndarray and v.ndim == 1 for v in items
            ):
                files[block.folder] += [vector.tolist() for vector in items]
            else:
                num_unreadable += 1
        yield shard_key, len(blocks), num_unreadable, files["images"], files["labels"]


@cache
def pickle_pairs(data_dir):
    return [
        pair
        for shard_key, _, num_unreadable, images, labels in pickle_shards(data_dir)
        for pair in _pair_by_position(
            *shard_key, dict(enumerate(images)), dict(enumerate(labels))
        )
        if not num_unreadable
    ]


@cache
def records(data_dir):
    """Return every record with its ``payload``, ``status``, ``image`` and label ``vector``."""
    rows = []
    for file in rows_of(data_dir, "record_files"):
        for position, payload in enumerate(wire.read_records(file.content)[0]):
            features = wire.read_message(payload)
            status, image, vector = "malformed", None, None
            if features is not None:
                image = features.get("image", [])
                vector = features.get("label", [])
                status = "ok" if is_valid_label(vector) else "bad_label"
                status = status if is_valid_image(image) else "bad_image"
            decoded = {"status": status, "image": image, "vector": vector}
            rows.append(with_fields(file, place=position, payload=payload, **decoded))
    return rows


def sound_records(data_dir):
    return [
        _make_labelled_example(
            row.image, row.vector, file_id=row.file_id, place=row.place, split=row.split
        )
        for row in records(data_dir)
        if row.status == "ok"
    ]

"""Small input tables covering edge cases. All data, including the corrupt rows, is synthetic."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests import wire

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
BYTES = pa.binary()
TIME = pa.timestamp("us", "UTC")
FLOATS = pa.list_(pa.float32())
NAN, INF = float("nan"), float("inf")

EDGE_CASE_SPLITS = ["", "..", "_hid/den", "Train", "test ", "prüf+ung %41", "007"]

# Shortly before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)


def make_image(seed):
    """Generate an image of uniform blocks, which cause ties in pooling, with some noise."""
    rng = np.random.default_rng(seed)
    image = rng.integers(0, 256, (3, 4, 4), np.uint8).repeat(8, 1).repeat(8, 2).ravel()
    image[rng.integers(0, 3072, 40)] = rng.integers(0, 256, 40)
    return image


def hot(*classes, width=100):
    return [float(k in classes) for k in range(width)]


def line(values):
    return ",".join(map(str, values))


def _make_table(rows, **column_types):
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def examples():
    splits = ["train"] * 215 + ["test"] * 24 + EDGE_CASE_SPLITS
    rows = [
        (split, make_image(n % 200).tolist(), n % 7, n * 3 % 35)
        for n, split in enumerate(splits)
    ]
    valid_image = make_image(0).tolist()
    images = [
        None,
        [],
        valid_image[1:],
        valid_image * 3,
        [None] * 3072,
        [0] * 3072,
        [255] * 3072,
    ]
    images += [
        [-1, None] + valid_image[2:],
        valid_image[1:] + [256],
        [-(2**31)] + valid_image[1:],
        valid_image[1:] + [None],
    ]
    rows += [("train", image, 1, 5) for image in images]
    labels = [
        (None, 1),
        (1, None),
        (-1, 1),
        (20, 1),
        (1, -1),
        (1, 100),
        (19, 99),
        (18, 99),
    ]
    rows += [
        ("test", valid_image, coarse, fine)
        for coarse, fine in [*labels, (-(2**31), 2**31 - 1)]
    ]
    ids = [-(2**63), 2**63 - 1] + [n * 7919 % 1009 - 300 for n in range(len(rows) - 2)]
    rows = [(ids[n], *row, START + timedelta(minutes=n)) for n, row in enumerate(rows)]
    return _make_table(
        rows,
        example_id=LONG,
        split=TEXT,
        image=pa.list_(INT),
        coarse_label=INT,
        fine_label=INT,
        added_at=TIME,
    )


def make_raw_file(seed, count, **overrides):
    images = np.array([make_image(seed * 100 + n) for n in range(count)], np.uint8)
    entries = {
        "note": "café",
        "data": images.reshape(count, 3072),
        "coarse_labels": [(seed + n) % 20 for n in range(count)],
        "fine_labels": [(seed * 7 + n) % 100 for n in range(count)],
    }
    return wire.encode_legacy_pickle(
        {k: v for k, v in (entries | overrides).items() if v is not None}
    )


def raw_files():
    two_images = np.array([make_image(1), make_image(2)])
    contents = [
        make_raw_file(1, 23),
        make_raw_file(2, 3),
        make_raw_file(2, 3),
        make_raw_file(3, 0),
        make_raw_file(4, 2, data=two_images.reshape(2, 3, 32, 32)),
        make_raw_file(5, 2, data=np.asfortranarray(two_images)),
        make_raw_file(
            6, 4, fine_labels=[-1, 99, 100, 2**70], coarse_labels=[0, 19, 0, 0]
        ),
        make_raw_file(7, 2, data=two_images[:, :3000].copy()),
        make_raw_file(8, 2, data=two_images.astype(np.float64)),
        make_raw_file(9, 2, fine_labels=[1]),
        make_raw_file(10, 2, coarse_labels=None),
        make_raw_file(11, 2, fine_labels=[1.0, 2.0]),
        make_raw_file(12, 2, made=date(2024, 1, 1)),
        make_raw_file(13, 2)[:-1],
        wire.encode_legacy_pickle([1, 2]),
        b"",
        None,
    ]
    rows = [("train", content) for content in contents] + [
        ("test", make_raw_file(20, 4))
    ]
    rows += [
        (split, make_raw_file(30 + n, 1)) for n, split in enumerate(EDGE_CASE_SPLITS)
    ]
    rows = [(n * 37 % 101 - 50, *row) for n, row in enumerate(rows)]
    return _make_table(rows, file_id=LONG, split=TEXT, content=BYTES)


def _edge_case_image_lines():
    tail = line(make_image(9)[1:])
    first_fields = [" +007\t", "-0", "1.0", "256", "-1", "9" * 30]
    first_fields += ["", " ", "٣", "1 2", "\x0b3", "0x1f", "\n5"]
    suffixed_lines = [
        f"5,{tail}{suffix}" for suffix in ("\r", ",", "\n", f",{tail}" * 20)
    ]
    return (
        [f"{field},{tail}" for field in first_fields]
        + suffixed_lines
        + [tail, "", " ", None, "nan"]
    )


def _edge_case_label_lines():
    tail = line(hot(50)[1:])
    first_fields = ["1", "1e0", "+1.", ".5", "-0.0", "0.1E+1", "1.01", "-1e-3", "1e999"]
    first_fields += ["nan", "1d", "", "."]
    other_lines = [
        line([0.01] * 100),
        line(hot()),
        tail,
        "",
        None,
        f" 0 ,{tail}\r",
        f"0,{tail}\n",
    ]
    return [f"{field},{tail}" for field in first_fields] + other_lines


def csv_lines():
    def image_lines(seed, count):
        return [line(make_image(seed + n)) for n in range(count)]

    def label_lines(count, width=100):
        return [line(hot(n * 3 % width, width=width)) for n in range(count)]

    edge_images = _edge_case_image_lines()
    edge_labels = _edge_case_label_lines()
    shards = [
        ("train", 2**40, image_lines(0, 30), label_lines(30), label_lines(30, 20)),
        ("train", -3, edge_images, label_lines(len(edge_images)), []),
        ("train", 0, image_lines(40, len(edge_labels)), edge_labels, edge_labels),
        ("train", 7, image_lines(70, 4), label_lines(3), label_lines(4, 20)),
        ("train", 8, image_lines(80, 2), [], []),
        ("test", 7, image_lines(90, 5), label_lines(5), label_lines(5, 20)),
        ("test", 8, [], label_lines(2), [None]),
    ]
    shards += [
        (split, 1, image_lines(n, 1), label_lines(1), [])
        for n, split in enumerate(EDGE_CASE_SPLITS)
    ]
    rows = [
        (shard_id, split, folder, line_no, text)
        for split, shard_id, *files in shards
        for folder, texts in zip(["images", "fineLabels", "coarseLabels"], files)
        for line_no, text in enumerate(texts)
    ]
    rows += [
        (9, "test", "images", n, text) for n, text in zip([2, 5], image_lines(3, 2))
    ]
    rows += [
        (9, "test", "fineLabels", n, text) for n, text in zip([5, 600], label_lines(2))
    ]
    return _make_table(
        rows[::-1], shard_id=LONG, split=TEXT, folder=TEXT, line_no=LONG, line=TEXT
    )


def labeled_lines():
    valid_image = line(make_image(3))
    labels = ["7", " +07\t", "-0", "99", "100", "-1", "7.0", "", "1,2", "9" * 30, "3|4"]
    texts = [f"{label}|{valid_image}" for label in labels] + [
        valid_image,
        "|",
        "||",
        "",
        None,
        f"7|{valid_image}|",
    ]
    texts += [f"5|{image}" for image in _edge_case_image_lines()]
    rows = [(n % 2, "train", n, text) for n, text in enumerate(texts)]
    return _make_table(rows, shard_id=LONG, split=TEXT, line_no=LONG, line=TEXT)


def pickle_blocks():
    def to_blocks(vectors, size):
        return [
            wire.encode_legacy_pickle(vectors[n : n + size])
            for n in range(0, len(vectors), size)
        ]

    images = [make_image(n) for n in range(25)]
    labels = [np.array(hot(n * 4)) for n in range(25)]
    edge_images = [images[0][1:], images[1].astype(">i4"), images[2] + 0.5]
    edge_images += [images[3].astype("i2") - 300]
    edge_labels = [
        np.full(100, 0.01),
        np.full(100, NAN),
        np.zeros(20),
        np.array(hot(3, 9), "f4"),
    ]
    shards = [
        (
            "train",
            2**40,
            [wire.encode_legacy_pickle([]), *to_blocks(images, 4)],
            to_blocks(labels, 7),
        ),
        (
            "train",
            -1,
            to_blocks(edge_images + images[:4], 3),
            to_blocks(labels[:4] + edge_labels, 8),
        ),
        ("train", 2, to_blocks(images[:5], 2), to_blocks(labels[:4], 2)),
        ("train", 3, [*to_blocks(images[:2], 2), None], to_blocks(labels[:2], 2)),
        (
            "train",
            4,
            to_blocks([images[0], date(2024, 1, 1)], 2),
            [to_blocks(labels, 2)[0][:-9]],
        ),
        (
            "train",
            5,
            to_blocks([images[0].reshape(3, 1024)], 1),
            [wire.encode_legacy_pickle([hot(1)])],
        ),
        ("test", 2, to_blocks(images[:3], 1), to_blocks(labels[:3], 3)),
        ("test", 3, to_blocks(images[:2], 2), []),
        ("", 3, to_blocks(images[:1], 1), to_blocks(labels[:1], 1)),
    ]
    rows = [
        (shard_id, split, folder, 3 * index + 1, payload)
        for split, shard_id, *files in shards
        for folder, payloads in zip(["images", "labels"], files)
        for index, payload in enumerate(payloads)
    ]
    return _make_table(
        rows[::-1], shard_id=LONG, split=TEXT, folder=TEXT, block_no=LONG, payload=BYTES
    )


def record_files():
    def make_records(seed, count):
        return b"".join(
            wire.record(wire.message(make_image(seed + n), hot(n)))
            for n in range(count)
        )

    def flip_bit(content, index):
        corrupted = bytearray(content)
        corrupted[index] ^= 4
        return bytes(corrupted)

    image = wire.entry("image", make_image(1))
    label = wire.entry("label", hot(8))
    payloads = [
        wire.field(1, label + wire.entry("extra", [-5, 2**40]) + image),
        wire.field(1, wire.entry("image", make_image(2), packed=False))
        + wire.field(1, label),
        wire.field(1, image),
        wire.message(make_image(3), hot(4, 2)),
        wire.message(make_image(3), hot()),
        wire.message(make_image(3), [2] * 100),
        wire.message([-1, *make_image(4)[1:]], hot(1)),
        wire.message(make_image(4)[1:], hot(1)),
        wire.field(1, image + label)[:-1],
        b"\xff\xff",
        b"",
    ]
    two_records = make_records(5, 2)
    contents = [
        make_records(10, 27),
        b"".join(map(wire.record, payloads)),
        two_records,
        two_records,
        None,
        b"",
    ]
    contents += [two_records[:-1], two_records + b"\0" * 5, two_records + b"\0" * 30]
    contents += [flip_bit(two_records, index) for index in (1, 9, -9, -1)]
    rows = [("train", content) for content in contents] + [
        ("test", make_records(50, 3))
    ]
    rows += [(split, make_records(n, 1)) for n, split in enumerate(EDGE_CASE_SPLITS)]
    rows = [(n * 37 % 101 - 50, *row) for n, row in enumerate(rows)]
    return _make_table(rows, file_id=LONG, split=TEXT, content=BYTES)


def tensors(seed, conv1_width, conv2_width, local3_width, local4_width, classes=100):
    """Generate random float32 weights and biases."""
    rng = np.random.default_rng(seed)
    shapes = {
        "conv1": (5, 5, 3, conv1_width),
        "conv2": (5, 5, conv1_width, conv2_width),
        "local3": (64 * conv2_width, local3_width),
        "local4": (local3_width, local4_width),
        "softmax_linear": (local4_width, classes),
    }
    params = {}
    for layer, shape in shapes.items():
        gain = {"conv1": 40, "local3": 0.1}.get(layer, 1.5)
        params[f"{layer}/weights"] = rng.normal(
            0, gain / np.sqrt(np.prod(shape[:-1])), shape
        )
        params[f"{layer}/biases"] = rng.normal(0.05, 0.1, shape[-1])
    params["conv1/biases"][1] = -1000
    return {name: values.astype(np.float32) for name, values in params.items()}


def checkpoints():
    widths = {"slim": (7, 6, 180, 9), "full": (11, 3, 8, 12)}
    rows = []
    for model, step in [
        ("slim", 9),
        ("slim", 20),
        ("slim", 100),
        ("full", 5),
        ("full", 6),
    ]:
        for name, tensor in tensors(step, *widths[model]).items():
            for chunk, start in enumerate(range(0, tensor.size, 65536)):
                values = tensor.ravel()[start : start + 65536]
                moments = (
                    (values[::-1] / 8, values**2 + 1e-4)
                    if model == "slim"
                    else ([], [])
                )
                if (step, chunk) != (100, 1) and (step, name) != (6, "local4/biases"):
                    rows.append(
                        (model, step, name, chunk, tensor.shape, values, *moments)
                    )
    return _make_table(
        rows[::-1],
        model=TEXT,
        step=LONG,
        tensor=TEXT,
        chunk=INT,
        shape=pa.list_(INT),
        vals=FLOATS,
        adam_m=FLOATS,
        adam_v=FLOATS,
    )


def logit_rows():
    rng = np.random.default_rng(0)
    vectors = [
        (hot(n % 5), rng.normal(size=100) + 4 * np.array(hot(n % 3))) for n in range(90)
    ]
    tail = [0.5] * 99
    edge_logits = [
        [0.0] * 100,
        [-0.0] + [0.0] * 99,
        [1000 + n % 3 for n in range(100)],
        [-1000.0] * 100,
    ]
    edge_logits += [[3e38, -3e38] + tail[1:], None, [], tail]
    edge_logits += [[invalid] + tail for invalid in (None, NAN, INF, -INF)]
    vectors += [(hot(1), logits) for logits in edge_logits]
    labels = [hot(4, 2), hot(), [0.01] * 100, None, tail]
    labels += [[invalid] + tail for invalid in (None, NAN, 2, -1)]
    vectors += [(label, vectors[0][1]) for label in labels]
    ids = [*examples()["example_id"].to_pylist()[205:250:3], None, 5555]
    rows = [
        (3 * n, min(n % 5, 2), n % 7 * 50, ids[n % len(ids)], label, logits)
        + (START + timedelta(seconds=n // 40, microseconds=n % 4 * 50),)
        for n, (label, logits) in enumerate(vectors)
    ]
    rows.append(
        (-1, 9, 0, 5555, hot(3), hot(3), datetime(1969, 12, 31, 23, 59, 59, 5, UTC))
    )
    return _make_table(
        rows + rows[::4] + rows[:1] * 40,
        score_id=LONG,
        run_id=LONG,
        step=LONG,
        example_id=LONG,
        label_vec=FLOATS,
        logits=FLOATS,
        scored_at=TIME,
    )


def prediction_lines():
    def format_time(minutes):
        return (
            START + timedelta(minutes=minutes, microseconds=minutes % 3)
        ).isoformat()[:-6]

    texts = [
        f"{format_time(n * 2)} Label: {n * 3 % 40}, Prediction: {n * n % 40}"
        for n in range(120)
    ]
    timestamps = [
        "2024-02-29T23:59:59",
        "2023-02-29T00:00:00",
        "2024-13-01T00:00:00",
        format_time(1)[:-3],
    ]
    timestamps += [
        "2024-03-01T24:00:00",
        "2024-03-01T00:00:60",
        "0000-01-01T00:00:00",
        f" {format_time(0)}",
    ]
    texts += [f"{timestamp} Label: 99, Prediction: 99" for timestamp in timestamps]
    suffixes = ["07", "7\r", "7\r\r", "7\n", "7 ", "100", "-1", "٣", "", f"7{texts[0]}"]
    texts += [
        f"{format_time(0)} Label: 7, Prediction: {suffix}" for suffix in suffixes
    ] + [None, "", texts[0].lower()]
    rows = [(min(n % 4, 2), n % 3, n, text) for n, text in enumerate(texts + texts[:5])]
    rows += [(77, 0, 0, None)] + rows[::3] + rows[:1] * 60
    return _make_table(rows, run_id=LONG, shard_id=LONG, line_no=LONG, line=TEXT)


def run_metrics():
    tags = ["loss", "tower_0/loss", "tower_0/tower_12/loss", "tower_/a/b"]
    tags += ["Tower_0/a", "towtower_1/er_2/a"]
    values = [0.5, -2.0, None, 3.25, NAN, 1e300, INF, 0.0, -INF, 7.0, 1.5]
    rows = [
        (
            min(n % 5, 2),
            n % 7 * 10,
            tags[n % 6],
            values[n % 11],
            START + timedelta(seconds=n % 2),
        )
        for n in range(400)
    ]
    rows += [(8, 1, "never", None, START), (8, 3, "broken", NAN, START)] + rows[::5]
    return _make_table(
        rows, run_id=LONG, step=LONG, tag=TEXT, value=pa.float64(), written_at=TIME
    )


BUILDERS = [
    examples,
    raw_files,
    csv_lines,
    labeled_lines,
    pickle_blocks,
    record_files,
    checkpoints,
    logit_rows,
    prediction_lines,
    run_metrics,
]


def write(folder, only=None):
    """Write all tables to a directory. If ``only`` is given, unlisted tables are written empty."""
    for builder in BUILDERS:
        table = (
            builder()
            if only is None or builder.__name__ in only
            else builder().slice(0, 0)
        )
        pq.write_table(table, folder / f"{builder.__name__}.parquet", row_group_size=40)
    return str(folder)

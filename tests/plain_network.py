"""The network written straight from its formulas, in double precision and without shortcuts."""

from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

LAYERS = ["conv1", "conv2", "local3", "local4", "softmax_linear"]
DECAYED = ["local3/weights", "local4/weights"]
ALPHA = 0.001 / 9


@cache
def saved_states(data_dir, model):
    """Each complete checkpoint as weights ``w``, moments ``m`` and ``v``, and ``step``."""
    rows = (
        pq.read_table(f"{data_dir}/checkpoints.parquet")
        .to_pandas()
        .sort_values("chunk")
    )
    states = []
    for step, of_step in rows[rows.model == model].groupby("step"):
        parts = defaultdict(dict)
        for name, chunks in of_step.groupby("tensor"):
            for part, column in {"w": "vals", "m": "adam_m", "v": "adam_v"}.items():
                values = np.concatenate(chunks[column].tolist())
                shape = chunks["shape"].iloc[0]
                if len(values) == np.prod(shape):
                    parts[part][name] = values.astype(np.float64).reshape(shape)
        if len(parts["w"]) == 10:
            states.append(SimpleNamespace(step=step, **parts))
    return states


def latest(data_dir, model="slim"):
    return saved_states(data_dir, model)[-1]


def _taps(side):
    for dy, dx in np.ndindex(5, 5):
        yield (dy, dx), np.s_[:, dy : dy + side, dx : dx + side]


def _pad(x):
    return np.pad(x, [(0, 0), (2, 2), (2, 2), (0, 0)])


def convolve(x, filters):
    padded = _pad(x)
    return sum(
        np.tensordot(padded[shift], filters[tap], 1) for tap, shift in _taps(x.shape[1])
    )


def _convolve_back(x, filters, gradient):
    padded = _pad(x)
    to_x = _pad(np.zeros_like(x))
    to_filters = np.zeros_like(filters)
    for tap, shift in _taps(x.shape[1]):
        to_x[shift] += np.tensordot(gradient, filters[tap].T, 1)
        to_filters[tap] = np.tensordot(padded[shift], gradient, [(0, 1, 2), (0, 1, 2)])
    return to_x[:, 2:-2, 2:-2], to_filters


def _windows(x):
    side = x.shape[1]
    padded = np.pad(x, [(0, 0), (0, 1), (0, 1), (0, 0)], constant_values=-np.inf)
    shifts = [
        np.s_[:, dy : dy + side : 2, dx : dx + side : 2] for dy, dx in np.ndindex(3, 3)
    ]
    return np.stack([padded[shift] for shift in shifts]), shifts, padded.shape


def pool(x):
    return _windows(x)[0].max(axis=0)


def pool_back(x, gradient):
    windows, shifts, shape = _windows(x)
    winner = windows.argmax(axis=0)
    to_x = np.zeros(shape)
    for index, shift in enumerate(shifts):
        to_x[shift] += gradient * (winner == index)
    return to_x[:, :-1, :-1]


def _nearby(x):
    padded = np.pad(x, [(0, 0), (0, 0), (0, 0), (4, 4)])
    return sum(padded[..., shift : shift + x.shape[-1]] for shift in range(9))


def normalize(x):
    return x / (1 + ALPHA * _nearby(x * x)) ** 0.75


def _normalize_back(x, gradient):
    base = 1 + ALPHA * _nearby(x * x)
    return gradient * base**-0.75 - 1.5 * ALPHA * x * _nearby(
        gradient * x * base**-1.75
    )


def forward(w, images):
    """Every stage's output, with images on the first axis."""
    out = {"input": np.array(images).reshape(-1, 32, 32, 3) / 255}
    out["responses"] = convolve(out["input"], w["conv1/weights"])
    out["conv1"] = np.maximum(out["responses"] + w["conv1/biases"], 0)
    out["pool1"] = pool(out["conv1"])
    out["norm1"] = normalize(out["pool1"])
    out["conv2"] = np.maximum(
        convolve(out["norm1"], w["conv2/weights"]) + w["conv2/biases"], 0
    )
    out["norm2"] = normalize(out["conv2"])
    out["pool2"] = pool(out["norm2"])
    out["flat"] = out["pool2"].reshape(len(images), -1)
    out["local3"] = np.maximum(
        out["flat"] @ w["local3/weights"] + w["local3/biases"], 0
    )
    out["local4"] = np.maximum(
        out["local3"] @ w["local4/weights"] + w["local4/biases"], 0
    )
    out["softmax_linear"] = (
        out["local4"] @ w["softmax_linear/weights"] + w["softmax_linear/biases"]
    )
    return out


def scored(w, images, targets):
    out = forward(w, images)
    logits = out["softmax_linear"]
    log_p = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    prediction = logits.argmax(axis=1)
    return SimpleNamespace(
        out=out,
        logits=logits,
        p=np.exp(log_p),
        prediction=prediction,
        correct=prediction == np.argmax(targets, axis=1),
        loss=-(np.array(targets) * log_p).sum(axis=1),
    )


def batch_of(examples):
    """The images and one-hot fine labels of table rows."""
    targets = [[float(k == row.fine_label) for k in range(100)] for row in examples]
    return [row.image for row in examples], targets


def penalty(w):
    return sum(0.004 * (w[name] ** 2).sum() / 2 for name in DECAYED)


def gradient(w, images, targets):
    result = scored(w, images, targets)
    y = np.array(targets)
    out, g = result.out, {}
    flow = (result.p * y.sum(axis=1, keepdims=True) - y) / len(y)
    for layer, below in [
        ("softmax_linear", "local4"),
        ("local4", "local3"),
        ("local3", "flat"),
    ]:
        flow = flow if layer == "softmax_linear" else flow * (out[layer] > 0)
        g[f"{layer}/weights"], g[f"{layer}/biases"] = out[below].T @ flow, flow.sum(
            axis=0
        )
        flow = flow @ w[f"{layer}/weights"].T
    flow = pool_back(out["norm2"], flow.reshape(out["pool2"].shape))
    flow = _normalize_back(out["conv2"], flow) * (out["conv2"] > 0)
    g["conv2/biases"] = flow.sum(axis=(0, 1, 2))
    flow, g["conv2/weights"] = _convolve_back(out["norm1"], w["conv2/weights"], flow)
    flow = pool_back(out["conv1"], _normalize_back(out["pool1"], flow)) * (
        out["conv1"] > 0
    )
    g["conv1/biases"] = flow.sum(axis=(0, 1, 2))
    _, g["conv1/weights"] = _convolve_back(out["input"], w["conv1/weights"], flow)
    return g | {name: g[name] + 0.004 * w[name] for name in DECAYED}


def updated(state, examples, rate=1e-4):
    g = gradient(state.w, *batch_of(examples))
    t = state.step + 1
    m = {name: 0.9 * state.m[name] + 0.1 * g[name] for name in g}
    v = {name: 0.999 * state.v[name] + 0.001 * g[name] ** 2 for name in g}
    rate *= np.sqrt(1 - 0.999**t) / (1 - 0.9**t)
    w = {name: state.w[name] - rate * m[name] / (np.sqrt(v[name]) + 1e-8) for name in g}
    return SimpleNamespace(w=w, m=m, v=v, step=t)


def by_value(*tensor_sets):
    for name in tensor_sets[0]:
        columns = (tensors[name].ravel().tolist() for tensors in tensor_sets)
        for index, values in enumerate(zip(*columns)):
            yield name, index, *values


def weights_of(state):
    return [(*row, state.step) for row in by_value(state.w)]

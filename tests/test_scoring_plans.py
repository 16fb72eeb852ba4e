"""Compare the plans that run a saved network against the reference implementation."""

import math
from functools import cache

import numpy as np
import pytest

from pixelweir.plans import features, inference, models, run_logs
from pixelweir.sources.checkpoints import CheckpointStore
from tests import by_hand
from tests import plain_network as plain
from tests.compare import assert_rows, rows


@cache
def everything_scored(data_dir):
    images = by_hand.sound_images(data_dir)
    return images, plain.forward_pass(
        plain.load_latest_state(data_dir).w, *plain.to_batch(images)
    )


def build_expected_scores(data_dir, state, *splits):
    examples = by_hand.sound_examples(data_dir, *splits)
    result = plain.forward_pass(state.w, *plain.to_batch(examples))
    return [
        by_hand.with_fields(row, prediction=prediction, correct=correct, loss=loss)
        for row, prediction, correct, loss in zip(
            examples, result.prediction.tolist(), result.correct.tolist(), result.loss
        )
    ]


def mean(values):
    values = list(values)
    return float(np.mean(values)) if values else None


def iter_channel_rows(images, *feature_maps):
    for n, row in enumerate(images):
        for channel in range(feature_maps[0].shape[-1]):
            yield row.example_id, channel, *(
                values[n, ..., channel].ravel() for values in feature_maps
            )


def position_weighted_sum(values):
    return values @ np.arange(1.0, len(values) + 1)


def test_conv_features(spark, data_dir):
    images, result = everything_scored(data_dir)
    expected = [
        (
            *key,
            raw.min(),
            raw.max(),
            position_weighted_sum(abs(raw)),
            activations.sum(),
            (activations > 0).sum(),
        )
        for *key, raw, activations in iter_channel_rows(
            images, result.out["responses"], result.out["conv1"]
        )
    ]
    assert_rows(features.conv_features(spark, data_dir), expected)


def test_response_norm_features(spark, data_dir):
    images, result = everything_scored(data_dir)
    expected = [
        (*key, pooled.sum(), normed.max(), position_weighted_sum(normed), normed.sum())
        for *key, pooled, normed in iter_channel_rows(
            images, result.out["pool1"], result.out["norm1"]
        )
    ]
    assert_rows(features.response_norm_features(spark, data_dir), expected)


def test_second_block_features(spark, awkward_dir):
    images = by_hand.sound_images(awkward_dir)
    outputs = plain.forward(
        plain.load_latest_state(awkward_dir, "full").w, [row.image for row in images]
    )
    expected = [
        (
            *key,
            activations.sum(),
            normed.sum(),
            pooled.sum(),
            pooled.max(),
            position_weighted_sum(pooled),
        )
        for *key, activations, normed, pooled in iter_channel_rows(
            images, outputs["conv2"], outputs["norm2"], outputs["pool2"]
        )
    ]
    assert_rows(features.second_block_features(spark, awkward_dir), expected)


def test_dense_features(spark, data_dir, output):
    images, result = everything_scored(data_dir)
    expected = [
        (*key, value[0])
        for *key, value in iter_channel_rows(images, result.out["local4"])
    ]
    assert_rows(features.dense_features(spark, data_dir, output), expected)
    stored_df = (
        spark.read.parquet(f"{output}/features").select("model", "step").distinct()
    )
    assert rows(stored_df) == [("slim", plain.load_latest_state(data_dir).step)]
    invalid_count = len(by_hand.rows_of(data_dir, "examples")) - len(images)
    assert spark.read.parquet(f"{output}/quarantine").count() == invalid_count


def test_network_logits(spark, data_dir):
    images, result = everything_scored(data_dir)
    expected = [
        (
            row.example_id,
            k,
            result.logits[n, k],
            result.p[n, k],
            k == result.prediction[n],
        )
        for n, row in enumerate(images)
        for k in range(100)
    ]
    assert_rows(features.network_logits(spark, data_dir), expected)


def test_activation_histogram(spark, data_dir, output):
    expected = []
    for layer in plain.LAYERS:
        values = everything_scored(data_dir)[1].out[layer].ravel()
        low, span = values.min(), np.ptp(values)
        counts = np.bincount(
            np.minimum(29, np.floor(30 * (values - low) / span)).astype(int)
        )
        for k in np.flatnonzero(counts):
            expected.append(
                (layer, k, low + k * span / 30, low + (k + 1) * span / 30, counts[k])
            )
    assert_rows(features.activation_histogram(spark, data_dir, output), expected)
    step_counts_df = spark.read.parquet(f"{output}/histograms").groupBy("step").count()
    assert rows(step_counts_df) == [
        (plain.load_latest_state(data_dir).step, len(expected))
    ]


def test_activation_sparsity(spark, data_dir, output):
    images, result = everything_scored(data_dir)
    expected = []
    for split in {row.split for row in images}:
        for layer in plain.LAYERS:
            is_zero = result.out[layer][[row.split == split for row in images]] == 0
            expected.append(
                (
                    split,
                    f"{layer}/sparsity",
                    is_zero.size,
                    is_zero.sum(),
                    is_zero.mean(),
                )
            )
    assert_rows(features.activation_sparsity(spark, data_dir, output), expected)
    assert spark.read.parquet(f"{output}/metrics").count() == len(expected)


def test_channel_activity(spark, data_dir):
    images, result = everything_scored(data_dir)
    expected = []
    for layer in plain.LAYERS[:-1]:
        for channel in range(result.out[layer].shape[-1]):
            values = result.out[layer][..., channel].reshape(len(images), -1)
            active_count = (values > 0).any(axis=1).sum()
            stats = ((values == 0).mean(), values.mean(), values.max())
            expected.append((layer, channel, *stats, active_count, active_count == 0))
    assert_rows(features.channel_activity(spark, data_dir), expected)


def test_activation_quantiles_have_rank_error_within_one_percent(spark, data_dir):
    estimates = rows(features.approx_activation_quantiles(spark, data_dir))
    assert len(estimates) == 25
    for layer, percentile, n_values, estimate in estimates:
        values = everything_scored(data_dir)[1].out[layer]
        assert n_values == values.size
        assert (values < estimate - 1e-9).mean() <= (percentile + 1) / 100
        assert (values <= estimate + 1e-9).mean() >= (percentile - 1) / 100


def test_loss_quantiles_have_rank_error_within_half_percent(spark, data_dir):
    run_id_by_score_id = {
        row.score_id: row.run_id for row in by_hand.rows_of(data_dir, "logit_rows")
    }
    scores = rows(run_logs.score_logit_rows(spark, data_dir))
    actual = rows(run_logs.approx_loss_quantiles(spark, data_dir))
    assert {row[0] for row in actual} == {run_id_by_score_id[row[0]] for row in scores}
    for run_id, n, mean_loss, *estimates in actual:
        losses = sorted(
            row[-1] for row in scores if run_id_by_score_id[row[0]] == run_id
        )
        assert (n, mean_loss) == (len(losses), pytest.approx(mean(losses)))
        for q, estimate in zip([0.5, 0.9, 0.99], estimates):
            low, high = np.clip(
                [math.floor((q - 0.005) * n), math.ceil((q + 0.005) * n) + 1], 1, n
            )
            assert losses[low - 1] <= estimate <= losses[high - 1]


def test_class_accuracy(spark, data_dir):
    scored = build_expected_scores(data_dir, plain.load_latest_state(data_dir))
    expected = []
    for k in range(100):
        class_rows = [row for row in scored if row.fine_label == k]
        correct_flags = [row.correct for row in scored if row.prediction == k]
        metrics = (
            mean(row.correct for row in class_rows),
            mean(row.loss for row in class_rows),
        )
        counts = (len(class_rows), len(correct_flags), sum(correct_flags))
        expected.append((k, *counts, *metrics, mean(correct_flags)))
    assert_rows(inference.class_accuracy(spark, data_dir), expected)


def test_inference_batch_accuracy(spark, data_dir):
    scored = build_expected_scores(data_dir, plain.load_latest_state(data_dir))
    expected = []
    for (split,), group in by_hand.group_rows(scored, "split").items():
        for start in range(0, len(group), 100):
            batch = group[start : start + 100]
            metrics = (
                mean(row.correct for row in batch),
                mean(row.loss for row in batch),
            )
            expected.append((split, start // 100, len(batch), *metrics))
    assert_rows(inference.inference_batch_accuracy(spark, data_dir), expected)


def test_total_loss(spark, awkward_dir):
    state = plain.load_latest_state(awkward_dir)
    penalty, expected = plain.penalty(state.w), []
    for (split,), scored in by_hand.group_rows(
        build_expected_scores(awkward_dir, state), "split"
    ).items():
        loss = mean(row.loss for row in scored)
        expected.append((split, len(scored), loss, penalty, loss + penalty))
    assert_rows(inference.total_loss(spark, awkward_dir), expected)


def test_checkpoint_sweep(spark, data_dir):
    expected = []
    for state in plain.saved_states(data_dir, "slim"):
        scored = build_expected_scores(data_dir, state, "test")
        correct_flags = [row.correct for row in scored]
        loss = mean(row.loss for row in scored)
        expected.append(
            (
                state.step,
                len(correct_flags),
                sum(correct_flags),
                mean(correct_flags),
                loss,
            )
        )
    best = max(expected, key=lambda row: (row[2], row[0]))
    assert_rows(
        inference.checkpoint_sweep(spark, data_dir), [(*r, r is best) for r in expected]
    )


def test_model_comparison(spark, data_dir):
    full_scores = build_expected_scores(
        data_dir, plain.load_latest_state(data_dir, "full"), "test"
    )
    slim_scores = build_expected_scores(
        data_dir, plain.load_latest_state(data_dir, "slim"), "test"
    )
    expected = []
    for label in {row.fine_label for row in full_scores}:
        pairs = [
            pair
            for pair in zip(full_scores, slim_scores)
            if pair[0].fine_label == label
        ]
        outcomes = [(a.correct, b.correct) for a, b in pairs]
        counts = [outcomes.count((a, b)) for a in (True, False) for b in (True, False)]
        agreement_count = sum(a.prediction == b.prediction for a, b in pairs)
        expected.append((label, len(pairs), *counts, agreement_count))
    assert_rows(inference.model_comparison(spark, data_dir), expected)


def test_sampled_accuracy_is_exact_for_small_splits(spark, awkward_dir):
    scored = build_expected_scores(
        awkward_dir, plain.load_latest_state(awkward_dir, "full")
    )
    expected = [
        (split, len(group), len(group), mean(row.correct for row in group))
        for (split,), group in by_hand.group_rows(scored, "split").items()
    ]
    assert_rows(inference.sampled_accuracy(spark, awkward_dir), expected)
    sizes_df = inference.sampled_accuracy(spark, awkward_dir, size=30).drop("estimate")
    assert_rows(sizes_df, [(split, n, min(n, 30)) for split, n, *_ in expected])


def test_sampled_accuracy_approximates_full_split_accuracy(spark, sample_dir):
    exact, sampled = (
        inference.sampled_accuracy(spark, sample_dir, size)
        .filter("split = 'train'")
        .first()
        for size in (10_000, 250)
    )
    assert exact.n_sampled == exact.n_examples > sampled.n_sampled == 250
    assert sampled.estimate == pytest.approx(exact.estimate, abs=0.1)


@pytest.mark.parametrize(
    ("plan", "read", "key"),
    [
        (inference.infer_from_csv, by_hand.csv_pairs, ["split", "shard_id", "place"]),
        (
            inference.infer_from_pickle,
            by_hand.pickle_pairs,
            ["split", "shard_id", "place"],
        ),
        (
            inference.infer_from_records,
            by_hand.sound_records,
            ["file_id", "place", "split"],
        ),
    ],
    ids=["csv", "pickle", "records"],
)
def test_inference_on_exports(spark, awkward_dir, output, plan, read, key):
    pairs = read(awkward_dir)
    weights = plain.load_latest_state(awkward_dir, "full").w
    logits = plain.forward(weights, [pair.image for pair in pairs])["softmax_linear"]
    expected = [
        (*(getattr(pair, name) for name in key), pair.label, prediction)
        + (f"Label: {pair.label}, Prediction: {prediction}",)
        for pair, prediction in zip(pairs, logits.argmax(axis=1))
    ]
    assert_rows(plan(spark, awkward_dir, output=output), expected)
    written_lines = [
        text.split(" ", 1)[1] for (text,) in rows(spark.read.text(f"{output}/lines"))
    ]
    assert sorted(written_lines) == sorted(row[-1] for row in expected)
    batch_accuracy_df = spark.read.parquet(f"{output}/batch_accuracy")
    assert rows(batch_accuracy_df.groupBy().sum("size")) == [(len(pairs),)]
    assert spark.read.parquet(f"{output}/quarantine").count() > 0


def test_infer_restart(spark, data_dir, output):
    images, result = everything_scored(data_dir)
    step = plain.load_latest_state(data_dir).step
    expected = []
    for row, prediction, confidence in zip(
        images, result.prediction, result.p.max(axis=1)
    ):
        label_and_correct = (row.fine_label, row.fine_label == prediction)
        label_fields = (
            label_and_correct if row.fine_label in range(100) else (None, None)
        )
        expected.append((row.example_id, step, prediction, confidence, *label_fields))
    assert_rows(inference.infer_restart(spark, data_dir, output), expected)


def test_weights_init(spark, awkward_dir, output):
    sigmas = dict(zip(plain.LAYERS, [0.05, 0.05, 0.04, 0.04, 1 / 256]))
    biases = dict(zip(plain.LAYERS, [0, 0.1, 0.1, 0.1, 0]))
    actual = rows(models.weights_init(spark, awkward_dir, output))
    assert len(actual) == 20
    for model, tensor_name, n, n_chunks, mean_value, stddev, max_value in actual:
        layer, param_type = tensor_name.split("/")
        assert n == plain.load_latest_state(awkward_dir, model).w[tensor_name].size
        assert n_chunks == math.ceil(n / 65536)
        if param_type == "biases":
            assert (mean_value, stddev, max_value) == pytest.approx(
                (biases[layer], 0, biases[layer])
            )
            continue
        tolerance = 5 * sigmas[layer] / math.sqrt(n)
        assert max_value <= 2 * sigmas[layer] + 1e-6
        assert (mean_value, stddev) == pytest.approx(
            (0, 0.879626 * sigmas[layer]), abs=tolerance
        )
    state = CheckpointStore(spark, output, "slim").restore()
    assert state.step == 0 and len(state.moments) == 10
    assert not any(moments.any() for moments in state.moments.values())

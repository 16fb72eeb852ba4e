import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from pixelweir.network import architecture, layers, measurements, spectral
from pixelweir.network.adam import TrainingState
from pixelweir.network.model import MICROBATCH_SIZE, STAGES, Network, to_feature_maps
from pixelweir.operators import training
from tests import plain_network as plain
from tests.awkward_tables import hot, make_image, tensors

PIXELS = np.array([make_image(n) for n in range(4)])
TARGETS = np.array([hot(3), hot(0), hot(5, 9), hot()])


def make_feature_map(values, size):
    return np.array(values, float).reshape(size, size, 1, -1)


def make_small_network(conv1_channels=11):
    return Network(tensors(1, conv1_channels, 6, 9, 7)).astype(np.float64)


def test_convolution_does_not_flip_filters():
    filters = np.pad(np.arange(1.0, 10).reshape(3, 3), 1)[..., None, None]
    image = make_feature_map(range(1, 10), 3)
    expected = [94, 154, 106, 186, 285, 186, 106, 154, 94]
    assert_allclose(layers.convolve_patches(image, filters)[0].ravel(), expected)
    spectrum = spectral.filter_spectrum(filters, 3)
    assert_allclose(spectral.convolve(image, spectrum)[0].ravel(), expected)


def test_max_pool_pads_bottom_and_right_and_ignores_padding():
    assert layers.max_pool(make_feature_map(range(1, 17), 4))[0].ravel().tolist() == [
        11,
        12,
        15,
        16,
    ]
    assert layers.max_pool(-make_feature_map(range(1, 17), 4))[0].ravel().tolist() == [
        -1,
        -3,
        -9,
        -11,
    ]


def test_max_pool_routes_gradient_to_first_tied_maximum():
    rng = np.random.default_rng(0)
    maps = rng.integers(0, 3, (5, 8, 8, 2)).astype(float)
    gradient = rng.random((5, 4, 4, 2))
    _, backward = layers.max_pool(maps.transpose(1, 2, 0, 3))
    actual = backward(gradient.transpose(1, 2, 0, 3)).transpose(2, 0, 1, 3)
    assert_allclose(actual, plain.max_pool_backward(maps, gradient))


def test_normalization_window_is_clipped_at_channel_boundaries():
    expected = [6.992877, 11.842761, 17.764141, 23.685521, 29.606901, 35.676213]
    assert_allclose(
        layers.normalize(make_feature_map(range(10, 70, 10), 1))[0].ravel(), expected
    )


def test_cross_entropy_handles_large_and_equal_logits():
    large_logits_loss = layers.cross_entropy(
        np.array([[1000.0, 1001, 1002]]), np.array([[0, 0, 1]])
    )
    assert_allclose(large_logits_loss, 0.407606, rtol=1e-6)
    assert_allclose(
        layers.cross_entropy(np.zeros((4, 100)), TARGETS), np.log(100) * TARGETS.sum(1)
    )


def test_to_feature_maps_supports_only_hwc_and_chw_layouts():
    pixels = np.arange(3072)[None]
    assert to_feature_maps(pixels, "hwc")[1, 2, 0].tolist() == [102, 103, 104]
    assert to_feature_maps(pixels, "chw")[1, 2, 0].tolist() == [34, 1058, 2082]
    with pytest.raises(ValueError, match="layout"):
        to_feature_maps(pixels, "whc")


@pytest.mark.parametrize("first", [3, 11, 70])
def test_forward_and_backward_passes_match_reference(first):
    network = make_small_network(first)
    trace = network.forward(PIXELS)
    expected = plain.forward(network.tensors, PIXELS)
    for stage in [*plain.LAYERS, "pool1", "norm1", "norm2", "pool2", "flat"]:
        batch_first = np.moveaxis(trace.output(stage), -2, 0)
        assert_allclose(batch_first, expected[stage], atol=1e-10, err_msg=stage)
    expected = plain.gradient(network.tensors, PIXELS, TARGETS)
    for name, gradient_sum in trace.gradients(TARGETS).items():
        decay = architecture.WEIGHT_DECAY.get(name, 0) * network.tensors[name]
        assert_allclose(
            gradient_sum / len(PIXELS) + decay, expected[name], atol=1e-10, err_msg=name
        )


@pytest.mark.parametrize("name", architecture.TENSOR_NAMES)
def test_gradients_match_finite_differences(name):
    network = make_small_network()
    direction = np.random.default_rng(2).normal(size=network.tensors[name].shape)

    def compute_loss(epsilon):
        perturbed = Network(
            network.tensors | {name: network.tensors[name] + epsilon * direction}
        )
        return layers.cross_entropy(perturbed.forward(PIXELS).logits, TARGETS).sum()

    derivative = (network.forward(PIXELS).gradients(TARGETS)[name] * direction).sum()
    assert derivative != 0
    assert (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7 == pytest.approx(
        derivative, rel=1e-4
    )


def test_full_network_matches_reference_in_float32():
    network = Network(architecture.init_tensors(architecture.FULL_WIDTHS, seed=0))
    assert network.parameters == 9_516_516
    logits = network.forward(PIXELS).logits
    assert logits.dtype == np.float32
    assert_allclose(
        logits, plain.forward(network.tensors, PIXELS)["softmax_linear"], atol=1e-5
    )
    assert len(pickle.dumps(network)) < 4.01 * network.parameters


@pytest.mark.parametrize(
    ("gradient", "fall"), [(0.5, 9.999994e-05), (1e-7, 2.402531e-05)]
)
def test_first_adam_step_applies_expected_update(gradient, fall):
    before = TrainingState(make_small_network())
    gradient_sums = {
        name: np.full_like(w, 3 * gradient)
        for name, w in before.network.tensors.items()
    }
    after = before.updated(gradient_sums, examples=3, rate=1e-4)
    weight_delta = (
        before.network.tensors["conv1/weights"] - after.network.tensors["conv1/weights"]
    )
    assert_allclose(weight_delta, fall, rtol=1e-6)
    assert (before.step, after.step) == (0, 1)


def test_initial_weights_depend_only_on_seed():
    baseline, same_seed, other_seed = (
        architecture.init_tensors(architecture.SLIM_WIDTHS, s) for s in (1, 1, 2)
    )
    assert_array_equal(baseline["local3/weights"], same_seed["local3/weights"])
    assert not np.array_equal(baseline["local3/weights"], other_seed["local3/weights"])
    flat_weights = baseline["local3/weights"].ravel()
    assert abs(np.corrcoef(flat_weights[:8000], flat_weights[65536:73536])[0, 1]) < 0.05


def test_rejects_network_over_parameter_limit():
    with pytest.raises(ValueError, match="limit"):
        architecture.check_parameter_count(architecture.MAX_PARAMETERS + 1)


def test_histogram_bucket_counts_match_activations():
    trace = make_small_network().forward(PIXELS)
    counts = measurements.activation_counts(trace)
    for layer, _, low, high, n in measurements.histogram_rows(counts):
        assert n == ((low <= trace.output(layer)) & (trace.output(layer) < high)).sum()
    assert (
        measurements.compute_sparsities(counts)["conv2/sparsity"]
        == (trace.output("conv2") == 0).mean()
    )


def test_weight_penalty_avoids_full_tensor_copies():
    weights = architecture.init_tensors(architecture.FULL_WIDTHS, seed=0)
    tracemalloc.start()
    penalty = architecture.weight_penalty(weights)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < weights["local3/weights"].nbytes / 10
    expected = plain.penalty(Network(weights).astype(np.float64).tensors)
    assert penalty == pytest.approx(expected, rel=1e-12)


def test_training_step_computes_normalization_factors_once(monkeypatch):
    network = make_small_network(70)
    trace = network.forward(PIXELS)
    expected = TrainingState(network).updated(
        trace.gradients(TARGETS), len(PIXELS), rate=1e-4
    )

    input_sizes = []
    original_damping = layers._damping
    monkeypatch.setattr(
        layers, "_damping", lambda x: input_sizes.append(x.size) or original_damping(x)
    )
    batch = pa.record_batch({"image": PIXELS.tolist(), "target": TARGETS.tolist()})
    sums = training._train_partition(
        TrainingState(network), iter([batch]), training.LocalTrainingConfig()
    )
    assert sum(input_sizes) == trace.output("norm1").size + trace.output("norm2").size
    for name, tensor in expected.network.tensors.items():
        assert_array_equal(sums[name], len(PIXELS) * tensor, err_msg=name)


def test_logits_match_reference_across_microbatches():
    network = make_small_network()
    pixels = np.array([make_image(n) for n in range(2 * MICROBATCH_SIZE + 1)])
    expected = plain.forward(network.tensors, pixels)["softmax_linear"]
    assert_allclose(network.logits(pixels), expected, atol=1e-10)


def test_logits_apply_dense_layer_once_across_microbatches(monkeypatch):
    batch_sizes = []

    def dense_spy(inputs, weights):
        batch_sizes.append(len(inputs))
        return layers.dense(inputs, weights)

    monkeypatch.setitem(STAGES, "local3/responses", (dense_spy, "local3/weights"))
    make_small_network().logits(np.tile(PIXELS, (MICROBATCH_SIZE, 1)))
    assert batch_sizes == [len(PIXELS) * MICROBATCH_SIZE]

"""Test that gradients are correct for blocks of any size, even though the blocks share work buffers."""

import tracemalloc

import numpy as np
import pytest

from wickline.models import network

LAYER_SIZES = [5, 20, 13, 10, 1]


def block(points):
    rng = np.random.default_rng(points)
    columns = (
        rng.normal(size=(points, 6)),
        np.arange(points) % 3,
        rng.integers(1, 4, points),
    )
    return network._TrainingBlock(
        np.column_stack(columns).astype(np.float32), LAYER_SIZES, [0, 1]
    )


def compute_losses(weights, points):
    activations = points.x[:, : LAYER_SIZES[0]]
    for layer_index, layer in enumerate(
        network._unflatten_weights(weights, LAYER_SIZES)
    ):
        activations = (
            np.maximum(activations, 0) if layer_index else activations
        ) @ layer[:, :-1] + layer[:, -1:]
    return (points.shares * (activations[:, :, 0] - points.y) ** 2).sum(axis=1) / 2


def test_gradients_match_finite_differences_across_blocks():
    weights = network.TrainingConfig().first_state(LAYER_SIZES, 2)[0]
    backprop = network._Backpropagation(
        network._unflatten_weights(weights, LAYER_SIZES), 40
    )
    for training_block in map(block, (40, 1, 17)):
        weights *= 1.1
        perturbations = np.eye(weights.shape[1]) * 1e-7
        numerical_grads = [
            (
                compute_losses(weights + delta, training_block)
                - compute_losses(weights - delta, training_block)
            )
            / 2e-7
            for delta in perturbations
        ]
        assert training_block.gradient(
            backprop
        ) / network.GRADIENT_SCALE == pytest.approx(
            np.transpose(numerical_grads), abs=1e-4
        )


def test_gradient_pass_allocates_less_than_one_layer_of_activations():
    weights = network.TrainingConfig().first_state(LAYER_SIZES, 2)[0]
    training_block = block(2000)
    backprop = network._Backpropagation(
        network._unflatten_weights(weights, LAYER_SIZES), 2000
    )
    tracemalloc.start()
    training_block.gradient(backprop)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(weights) * 2000 * LAYER_SIZES[1] * weights.itemsize

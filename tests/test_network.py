"""The arithmetic inside tasks, against finite differences and the textbook formulas."""

from __future__ import annotations

import numpy as np
import pytest
from launchcurve.learning.network import Network, vector_size


def random_network(num_layers: int = 2, hidden_units: int = 4) -> Network:
    rng = np.random.default_rng(0)
    network = Network(
        rng.normal(0, 0.5, vector_size(num_layers, hidden_units)),
        num_layers,
        hidden_units,
    )
    for layer in network.hidden:
        layer["bn_var"][:] = rng.uniform(0.5, 2, hidden_units)
    return network


def random_batch(films: int = 12) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    return rng.normal(size=(films, 16)), rng.normal(size=films)


def slope(network: Network, loss, direction: np.ndarray, step: float = 1e-7) -> float:
    moved = [
        Network(network.vector + sign * step * direction, *network.dimensions)
        for sign in (1, -1)
    ]
    return (loss(moved[0]) - loss(moved[1])) / (2 * step)


def test_frozen_gradient_moves_only_weights_and_biases():
    network, (inputs, labels) = random_network(), random_batch()
    gradient = network.zeros_like()
    network.frozen_gradient(inputs, labels, gradient)

    slopes = [
        slope(
            network, lambda moved: np.sum((moved.predict(inputs) - labels) ** 2), unit
        )
        for unit in np.eye(len(network.vector))
    ]
    for found, expected in zip(
        gradient.layers, Network(np.array(slopes), *network.dimensions).layers
    ):
        for name, values in found.items():
            np.testing.assert_allclose(
                values, 0 if name.startswith("bn_") else expected[name], atol=1e-5
            )

"""NumPy forward pass and gradient computation, run within a task on one batch of films.

A network has ``num_layers`` hidden layers (linear, batch normalisation, ReLU) and one linear
output. All parameters are stored in one flat vector, so that Spark can serialize, sum and store a
network as a single array. The individual tensors are views into that vector.
"""

from __future__ import annotations

import math

import numpy as np

from launchcurve.schemas import FEATURES, HIDDEN_TENSORS

# Standard batch normalisation constants: epsilon is added to the variance, and momentum weights the latest batch.
NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1

# Films per forward pass, small enough for the activations to fit in a CPU core's cache.
PREDICT_BATCH_SIZE = 512


def tensor_layout(
    num_layers: int, hidden_units: int
) -> list[tuple[int, str, tuple[int, ...]]]:
    """Return the layer number, name and shape of every tensor, in parameter vector order."""
    tensors = []
    for layer in range(1, num_layers + 1):
        tensors.append(
            (
                layer,
                "weight",
                (hidden_units, len(FEATURES) if layer == 1 else hidden_units),
            )
        )
        tensors += [(layer, name, (hidden_units,)) for name in HIDDEN_TENSORS[1:]]
    return [
        *tensors,
        (num_layers + 1, "weight", (1, hidden_units)),
        (num_layers + 1, "bias", (1,)),
    ]


def vector_size(num_layers: int, hidden_units: int) -> int:
    return sum(
        math.prod(shape) for _, _, shape in tensor_layout(num_layers, hidden_units)
    )


class Network:
    """Named tensor views into a flat parameter vector, or a stack of them. Computation uses the vector's dtype."""

    def __init__(self, vector: np.ndarray, num_layers: int, hidden_units: int):
        self.vector = vector
        self.dimensions = (num_layers, hidden_units)
        self.layers: list[dict[str, np.ndarray]] = [{} for _ in range(num_layers + 1)]
        start = 0
        for layer, name, shape in tensor_layout(*self.dimensions):
            end = start + math.prod(shape)
            self.layers[layer - 1][name] = vector[..., start:end].reshape(
                *vector.shape[:-1], *shape
            )
            start = end
        *self.hidden, self.output = self.layers

    def zeros_like(self) -> Network:
        return Network(np.zeros_like(self.vector), *self.dimensions)

    def tensors(self) -> list[dict]:
        """Return the network's tensors as rows of the weights table."""
        return [
            {
                "layer": layer_number,
                "tensor": name,
                "shape": list(values.shape),
                "vals": values.astype(np.float32).ravel(),
            }
            for layer_number, layer in enumerate(self.layers, 1)
            for name, values in layer.items()
        ]

    def initialise(self, mean_label: float, rng: np.random.Generator) -> None:
        """Initialise the weights uniformly within +/- 1/sqrt(fan-in).

        The output bias starts at the mean label, so no epochs are spent learning that offset.
        """
        self.vector[:] = 0
        for layer in (*self.hidden, self.output):
            bound = layer["weight"].shape[1] ** -0.5
            layer["weight"][:] = rng.uniform(-bound, bound, layer["weight"].shape)
        for layer in self.hidden:
            layer["bn_weight"][:] = layer["bn_var"][:] = 1
        self.output["bias"][:] = mean_label

    def calibrate(self, inputs: np.ndarray) -> None:
        """Recompute and store each layer's batch normalisation statistics from ``inputs``, with dropout disabled."""
        for layer in self.hidden:
            pre_activation = inputs @ layer["weight"].T
            mean = pre_activation.mean(axis=0)
            pre_activation -= mean
            layer["bn_mean"][:], layer["bn_var"][:] = mean + layer["bias"], np.square(
                pre_activation
            ).mean(axis=0)
            pre_activation *= _batch_norm_scale(layer)
            pre_activation += layer["bn_bias"]
            inputs = np.maximum(pre_activation, 0, out=pre_activation)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Run inference using the stored batch normalisation statistics, with dropout disabled."""
        outputs = np.empty(len(inputs))
        for start in range(0, len(inputs), PREDICT_BATCH_SIZE):
            batch_slice = slice(start, start + PREDICT_BATCH_SIZE)
            outputs[batch_slice] = self._read_out(
                self._activations(inputs[batch_slice])[-1]
            )
        return outputs

    def frozen_gradient(
        self, inputs: np.ndarray, labels: np.ndarray, gradient: Network
    ) -> float:
        """Return the sum of squared errors of ``predict`` and accumulate its gradient into ``gradient``.

        Batch normalisation is frozen, so only the linear weights and biases receive gradients.
        """
        activations = self._activations(inputs)
        errors = self._read_out(activations[-1]) - labels
        delta = 2 * errors[:, None]
        layers, layer_grads = self.layers, gradient.layers
        for depth in reversed(range(len(layers))):
            layer_grads[depth]["weight"] += delta.T @ activations[depth]
            layer_grads[depth]["bias"] += delta.sum(axis=0)
            if depth:
                delta = (
                    (delta @ layers[depth]["weight"])
                    * (activations[depth] > 0)
                    * _batch_norm_scale(layers[depth - 1])
                )
        return float(errors @ errors)

    def _activations(self, inputs: np.ndarray) -> list[np.ndarray]:
        activations = [inputs.astype(self.vector.dtype, copy=False)]
        for layer in self.hidden:
            pre_activation = activations[-1] @ layer["weight"].T
            scale = _batch_norm_scale(layer)
            pre_activation *= scale
            pre_activation += (layer["bias"] - layer["bn_mean"]) * scale + layer[
                "bn_bias"
            ]
            activations.append(np.maximum(pre_activation, 0, out=pre_activation))
        return activations

    def _read_out(self, activation: np.ndarray) -> np.ndarray:
        return activation @ self.output["weight"][0] + self.output["bias"]


def _batch_norm_scale(layer: dict[str, np.ndarray]) -> np.ndarray:
    return layer["bn_weight"] / np.sqrt(layer["bn_var"] + NORM_EPSILON)

"""A two-layer neural network for binary classification, calibrated by temperature scaling.

Guo et al., "On calibration of modern neural networks", 2017.
"""

from typing import NamedTuple

import numpy as np

# Every nth example of each class is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5

_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_TEMPERATURES = np.geomspace(0.1, 10, 201)

# Clip standardised features to this magnitude so that a single outlier cannot dominate the prediction.
_MAX_ABS_INPUT = 6


class Network(NamedTuple):
    """Model parameters: feature mean and scale, the weights and biases of both layers, and the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Standardise and clip the features."""
        return ((features - self.mean) / self.scale).clip(
            -_MAX_ABS_INPUT, _MAX_ABS_INPUT
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of label 1."""
        return _forward(self.layers, self.inputs(features))[1] / self.temperature

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features))


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden: int,
    steps: int,
    seed: int,
    feature_weights: np.ndarray | float = 1.0,
) -> Network:
    """Train the network with Adam, then fit the temperature on a holdout set.

    Features are scaled to the standard deviations in ``feature_weights``, so weight decay penalizes the use
    of low-weight features more. If either class has no examples, the model always predicts the
    Laplace-smoothed fraction of label 1.
    """
    num_features = features.shape[1]
    positives = labels.sum()
    negatives = len(labels) - positives
    rng = np.random.default_rng(seed)
    prior = np.log([(positives + 1) / (negatives + 1)])
    layers = [
        rng.normal(0, num_features**-0.5, (num_features, hidden)),
        np.zeros(hidden),
        np.zeros(hidden),
        prior,
    ]
    if not positives or not negatives:
        return Network(np.zeros(num_features), np.ones(num_features), layers)

    scale = (features.std(axis=0, dtype=float) + 1e-6) / feature_weights
    network = Network(features.mean(axis=0, dtype=float), scale, layers)
    is_holdout = (
        np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        % _CALIBRATION_STRIDE
        == 0
    )
    _descend(
        layers, network.inputs(features[~is_holdout]), labels[~is_holdout], steps, rng
    )
    if not is_holdout.any():
        return network
    return network._replace(
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes log loss by grid search.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive it to zero.
    """
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return activations, activations @ output_weights + output_bias


def _descend(
    layers: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    hidden_weights, _, output_weights, _ = layers
    moments = [np.zeros((2, *layer.shape)) for layer in layers]
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        activations, logits = _forward(layers, inputs[batch])
        logit_grad = (_sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_grad = np.outer(logit_grad, output_weights) * (activations > 0)
        gradients = (
            inputs[batch].T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            logit_grad @ activations + _WEIGHT_DECAY * output_weights,
            logit_grad.sum(keepdims=True),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, (first_moment, second_moment), gradient in zip(
            layers, moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

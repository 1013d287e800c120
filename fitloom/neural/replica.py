"""Per-task mini-batch computation: forward pass, loss and backpropagation."""

import numpy as np

from fitloom.neural import convolutional
from fitloom.neural.architectures import Architecture, LossName, Tensors


def forward(
    architecture: Architecture, tensors: Tensors, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's embedding (the last layer's input) and outputs, using stored statistics and no dropout."""
    x = architecture.input.arrange(features, tensors["out_bias"].dtype)
    for block in range(architecture.layout.blocks if architecture.layout else 0):
        x = convolutional.forward(
            architecture.layout, block, tensors, x, training=False
        ).output
    *_, embedding, outputs = _dense_forward(architecture, tensors, _flatten(x))
    return embedding.T, outputs.T


class Replica:
    """A task-local copy of a network being trained.

    Stacked `weights` represent several dense networks trained on the same batches, with one metrics column each.
    """

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.architecture = architecture
        self.gradient = np.zeros_like(weights)
        self._tensors, self._gradients = architecture.views(
            weights
        ), architecture.views(self.gradient)

    def assess(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the batch metrics: row count, total loss and number of correct predictions."""
        return _compute_loss_and_gradient(
            self.architecture.loss,
            forward(self.architecture, self._tensors, features)[1].T,
            labels,
        )[0]

    def learn(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the `assess` metrics in training mode and store the gradient of the mean loss in `gradient`."""
        x = self.architecture.input.arrange(features, self.gradient.dtype)
        if self.architecture.layout:
            return self._learn_convolutional(x, labels, rng)
        return self._learn_dense(_flatten(x), labels)[0]

    def _learn_dense(
        self, x: np.ndarray, labels: np.ndarray, mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the batch metrics and the gradient with respect to the first layer's pre-activations.

        The dropout `mask` is applied to the last layer's input.
        """
        architecture = self.architecture
        names = self.architecture.dense_names
        *inputs, outputs = _dense_forward(architecture, self._tensors, x, mask)
        metrics, grad = _compute_loss_and_gradient(architecture.loss, outputs, labels)
        # Flush tiny gradients to zero to avoid subnormal floats, which are very slow to process.
        grad = np.where(np.abs(grad) < 1e-10, 0, grad / len(labels)).astype(x.dtype)
        if _has_output_relu(architecture):
            grad = _relu_backward(grad, outputs, architecture.slope)
        for layer, name in reversed(list(enumerate(names))):
            np.matmul(grad, inputs[layer].mT, out=self._gradients[f"{name}_weight"])
            grad.sum(axis=-1, out=self._gradients[f"{name}_bias"])
            if layer:
                grad = _input_gradient(self._tensors[f"{name}_weight"], grad)
                grad = _apply_dropout(grad, mask if name == "out" else None)
                grad = _relu_backward(grad, inputs[layer], architecture.slope)
        return metrics, grad

    def _learn_convolutional(
        self, x: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        layout, block_cache = self.architecture.layout, []
        for block in range(layout.blocks):
            activations = convolutional.forward(
                layout, block, self._tensors, x, training=True
            )
            mask = _make_dropout_mask(
                activations.output.shape,
                layout.dropout * (block == min(1, layout.blocks - 1)),
                rng,
            )
            block_cache.append((activations, mask))
            x = _apply_dropout(activations.output, mask)
        head_mask = _make_dropout_mask(
            (layout.head_units, len(labels)),
            layout.head_dropout * bool(layout.head_units),
            rng,
        )
        metrics, grad = self._learn_dense(_flatten(x), labels, head_mask)
        first_dense_weight = self._tensors[f"{self.architecture.dense_names[0]}_weight"]
        grad = (
            (first_dense_weight.T @ grad).reshape(x.swapaxes(0, 1).shape).swapaxes(0, 1)
        )
        for block, (activations, mask) in reversed(list(enumerate(block_cache))):
            dy = _apply_dropout(np.ascontiguousarray(grad), mask)
            grad = convolutional.backward(
                layout, block, self._tensors, activations, dy, self._gradients
            )
        return metrics


def _dense_forward(
    architecture: Architecture,
    tensors: Tensors,
    x: np.ndarray,
    mask: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Return each dense layer's input followed by the final outputs, all shaped (features, batch)."""
    inputs = []
    for name in architecture.dense_names:
        inputs.append(_apply_dropout(x, mask) if name == "out" else x)
        x = tensors[f"{name}_weight"] @ inputs[-1]
        x += tensors[f"{name}_bias"][..., None]
        if name != "out" or _has_output_relu(architecture):
            # np.maximum is several times slower with a scalar operand than with an array.
            np.maximum(
                x,
                (
                    architecture.slope * x
                    if architecture.slope
                    else np.zeros(x.shape, x.dtype)
                ),
                out=x,
            )
    return [*inputs, x]


def _input_gradient(weight: np.ndarray, grad: np.ndarray) -> np.ndarray:
    """Return the gradient with respect to a dense layer's input.

    For a single unit this is an outer product, where broadcasting is much faster than matmul.
    """
    return weight.mT * grad if weight.shape[-2] == 1 else weight.mT @ grad


def _relu_backward(
    grad: np.ndarray, activations: np.ndarray, negative_slope: float
) -> np.ndarray:
    """Backpropagate through a ReLU or leaky ReLU.

    For a plain ReLU, multiplying by a mask is equivalent to `np.where` and avoids branch mispredictions.
    """
    return (
        np.where(activations > 0, grad, negative_slope * grad)
        if negative_slope
        else grad * (activations > 0)
    )


def _apply_dropout(x: np.ndarray, mask: np.ndarray | None) -> np.ndarray:
    return x if mask is None else x * mask


def _has_output_relu(architecture: Architecture) -> bool:
    return bool(architecture.slope) and architecture.loss == "squared_error"


def _flatten(x: np.ndarray) -> np.ndarray:
    """Reshape to (features, batch), flattening feature maps in (channel, y, x) order."""
    return x if x.ndim == 2 else x.swapaxes(0, 1).reshape(-1, x.shape[-1])


def _make_dropout_mask(
    shape: tuple[int, ...], rate: float, rng: np.random.Generator
) -> np.ndarray | None:
    """Return an inverted dropout mask, or None if `rate` is 0."""
    return (
        (rng.random(shape, np.float32) >= rate) * np.float32(1 / (1 - rate))
        if rate
        else None
    )


def _compute_loss_and_gradient(
    loss_name: LossName, outputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch metrics and the gradient of each row's loss with respect to its outputs."""
    outputs = outputs.astype(np.float64)
    if loss_name == "cross_entropy":
        shifted = outputs - outputs.max(axis=-2, keepdims=True)
        log_probs = shifted - np.log(np.exp(shifted).sum(axis=-2, keepdims=True))
        # A label that matches no class counts as incorrect and contributes no gradient.
        one_hot = np.arange(outputs.shape[-2])[:, None] == labels
        losses = np.negative(log_probs[..., one_hot], order="C")
        is_correct = outputs.argmax(axis=-2) == labels
        grad = np.exp(log_probs) * one_hot.any(axis=0) - one_hot
    elif loss_name == "binary_cross_entropy":
        losses = np.logaddexp(0, outputs) - labels * outputs
        is_correct = (outputs > 0) == labels
        grad = (1 + np.tanh(outputs / 2)) / 2 - labels
    else:
        losses = (outputs - labels) ** 2
        is_correct = np.zeros(outputs.shape)
        grad = 2 * (outputs - labels)
    stack_shape = outputs.shape[:-2]
    metrics = np.empty((3, *stack_shape))
    metrics[0], metrics[1], metrics[2] = (
        len(labels),
        losses.reshape(*stack_shape, -1).sum(-1),
        is_correct.reshape(*stack_shape, -1).sum(-1),
    )
    return metrics, grad

"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

Arrays are laid out as (step, direction, feature, window), so one matrix multiplication covers both directions
and all windows of a batch, and each gate is a contiguous slice.
"""

import numpy as np

from blotter.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights randomly. The first three arrays stack update gate, reset gate and candidate state rows."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        # Each direction contributes to the per-step attention score and the per-step logit.
        "heads": rng.normal(0, hidden_size**-0.5, (2, 2, hidden_size)),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Compute ``logits`` for a batch of windows from ``inputs`` of shape (step, feature, window)."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, for_training: bool = False
    ):
        n_steps, _, n_windows = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._trace = []
        state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
        heads = np.empty((n_steps, 2, 2, n_windows), inputs.dtype)
        for step in range(n_steps):
            input_proj = weights["input"] @ self._inputs[step]
            hidden_proj = weights["recurrent"] @ state
            input_proj += weights["bias"]
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = _tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            prev_state = state
            state = candidate + update * (state - candidate)
            np.matmul(weights["heads"], state, out=heads[step])
            if for_training:
                self._trace.append(
                    (
                        prev_state,
                        update,
                        reset,
                        hidden_proj[:, -hidden_size:],
                        candidate,
                        state,
                    )
                )

        scores, self._values = (heads[:, 0] + heads[::-1, 1]).swapaxes(0, 1)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` through time and return the loss gradients for the weights and inputs."""
        weights = self._weights
        d_weights = {name: np.zeros_like(values) for name, values in weights.items()}
        d_weights["offset"] += d_logits.sum()
        d_values = self._attention * d_logits
        d_heads = np.stack([d_values * (self._values - self._pooled), d_values], axis=1)
        d_heads = np.stack([d_heads, d_heads[::-1]], axis=1)

        d_inputs = np.empty_like(self._inputs)
        d_state = 0.0
        for step, (
            prev_state,
            update,
            reset,
            hidden_proj,
            candidate,
            state,
        ) in reversed(list(enumerate(self._trace))):
            d_state = d_state + weights["heads"].mT @ d_heads[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )

            d_weights["heads"] += d_heads[step] @ state.mT
            d_weights["input"] += d_input_proj @ self._inputs[step].mT
            d_weights["recurrent"] += d_hidden_proj @ prev_state.mT
            d_weights["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_inputs[step] = weights["input"].mT @ d_input_proj
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update, changing each weight by at most roughly ``learning_rate``."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )


def _tanh(x: np.ndarray) -> np.ndarray:
    """Compute tanh via sigmoid, which is several times faster than ``np.tanh`` on most processors."""
    return 2 * sigmoid(2 * x) - 1

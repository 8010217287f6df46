"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The cell follows Cho et al. (EMNLP 2014) and the pooling follows Yang et al. (NAACL 2016). Arrays
are laid out as ``[step, feature, window]``, so every operation is vectorized over a batch of windows.
The two directions are stacked on a separate axis and computed together.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * x) + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Randomly initialise the weights. Gate rows are ordered reset, update, candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Forward pass that computes ``logits`` for a batch of windows. ``mask[step, window]`` is false for padding."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self.weights, self.inputs = weights, inputs
        num_steps, _, num_windows = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        state = np.zeros((2, hidden_size, num_windows), inputs.dtype)
        self.states = np.empty((num_steps, 2 * hidden_size, num_windows), inputs.dtype)
        self.trace = []
        for step in range(num_steps):
            positions = [step, num_steps - 1 - step]
            input_proj = weights["input"] @ inputs[positions] + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
            )
            # Zero the update gate on padding so that the hidden state passes through unchanged.
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:] * mask[positions, None].astype(inputs.dtype)
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :]
                + reset * hidden_proj[:, 2 * hidden_size :]
            )
            self.trace.append(
                (
                    positions,
                    state,
                    hidden_proj[:, 2 * hidden_size :],
                    reset,
                    update,
                    candidate,
                )
            )
            state = state + update * (candidate - state)
            (
                self.states[positions[0], :hidden_size],
                self.states[positions[1], hidden_size:],
            ) = state

        attention_scores = np.where(mask, weights["attention"] @ self.states, -1e9)
        self.attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.votes = weights["output"] @ self.states
        self.logits = (self.attention * self.votes).sum(axis=0) + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self.weights
        hidden_size = self.weights["recurrent"].shape[2]
        grad_step_logits = self.attention * grad_logits
        grad_attention_scores = grad_step_logits * (
            self.votes - self.logits + weights["output_bias"]
        )
        grad_weights = {name: np.zeros_like(values) for name, values in weights.items()}
        grad_weights["output_bias"] += grad_logits.sum()
        grad_weights["output"] += np.einsum("shw,sw->h", self.states, grad_step_logits)
        grad_weights["attention"] += np.einsum(
            "shw,sw->h", self.states, grad_attention_scores
        )
        grad_states = weights["output"][:, None] * grad_step_logits[:, None]
        grad_states += weights["attention"][:, None] * grad_attention_scores[:, None]

        grad_inputs = np.zeros_like(self.inputs)
        grad_state = 0
        for positions, prev_state, hidden_proj, reset, update, candidate in reversed(
            self.trace
        ):
            grad_state = grad_state + np.stack(
                [
                    grad_states[positions[0], :hidden_size],
                    grad_states[positions[1], hidden_size:],
                ]
            )
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate], axis=1
            )
            grad_hidden_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grad_weights["input"] += grad_input_proj @ self.inputs[positions].mT
            grad_weights["recurrent"] += grad_hidden_proj @ prev_state.mT
            grad_weights["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
            for position, grad in zip(
                positions, weights["input"].mT @ grad_input_proj, strict=True
            ):
                grad_inputs[position] += grad
            grad_state = (
                grad_state * (1 - update) + weights["recurrent"].mT @ grad_hidden_proj
            )
        return grad_weights, grad_inputs


class Adam:
    """Adam optimiser (Kingma and Ba, ICLR 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, (first_moment, second_moment) in self.moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.01 * (gradients[name] ** 2 - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )

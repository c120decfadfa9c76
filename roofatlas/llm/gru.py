"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (step, window, feature). Internally the layout is (step, direction, unit, window), so that both
directions advance in a single matrix multiplication and each gate is a contiguous block.
"""

from typing import NamedTuple

import numpy as np

_MASKED_LOGIT = -1e4


class Network(NamedTuple):
    """The model parameters. Gate rows are ordered update, reset, candidate."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, n_features: int, n_units: int, rng: np.random.Generator
    ) -> "Network":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        gate_bias = np.zeros((2, 3 * n_units, 1), np.float32)
        # Bias the update gate toward the current word, which gives individual words a short path to the output.
        gate_bias[:, :n_units] = -1
        gate_params = (
            init_weights(2, 3 * n_units, n_features),
            init_weights(2, 3 * n_units, n_units) / 2,
            gate_bias,
        )
        # Initialize attention from the output weights, so it initially favors states that increase the output.
        output = 3 * init_weights(2 * n_units)
        return cls(*gate_params, output.copy(), output, np.zeros(1, np.float32))


class ForwardPass(NamedTuple):
    """The logit of each window and the activations cached for backpropagation."""

    logits: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    network: Network, inputs: np.ndarray, mask: np.ndarray, for_training: bool = False
) -> ForwardPass:
    """Run the forward pass. `mask` has shape (step, window) and is false for padding, which attention ignores."""
    n_steps, n_windows, _ = inputs.shape
    n = network.from_state.shape[2]
    state = np.zeros((2, n, n_windows), inputs.dtype)
    steps = []
    states = np.empty((n_steps, 2 * n, n_windows), inputs.dtype)
    for step in range(n_steps):
        input_proj = (
            network.from_input @ inputs[[step, -1 - step]].mT + network.gate_bias
        )
        state_proj = network.from_state @ state
        gates = sigmoid(input_proj[:, : 2 * n] + state_proj[:, : 2 * n])
        candidate = np.tanh(
            input_proj[:, 2 * n :] + gates[:, n:] * state_proj[:, 2 * n :]
        )
        if for_training:
            steps.append((state, gates, candidate, state_proj[:, 2 * n :]))
        state = candidate + gates[:, :n] * (state - candidate)
        states[step, :n], states[-1 - step, n:] = state

    attn_scores = np.where(mask, network.attention @ states, _MASKED_LOGIT)
    attn_weights = np.exp(attn_scores - attn_scores.max(0))
    attn_weights /= attn_weights.sum(0)
    values = network.output @ states
    return ForwardPass(
        (attn_weights * values).sum(0) + network.output_bias,
        attn_weights,
        values,
        states,
        steps,
    )


def backward(
    network: Network, inputs: np.ndarray, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Network, np.ndarray]:
    """Backpropagate `d_logits` and return the gradients with respect to the parameters and the inputs."""
    n = network.from_state.shape[2]
    d_values = cache.weights * d_logits
    d_attn_scores = d_values * (cache.values - cache.logits + network.output_bias)
    d_states = (
        network.output[:, None] * d_values[:, None]
        + network.attention[:, None] * d_attn_scores[:, None]
    )
    d_from_input, d_from_state, d_gate_bias = (
        np.zeros_like(param) for param in network[:3]
    )
    d_inputs, d_state = np.zeros_like(inputs), 0
    for step, (prev_state, gates, candidate, state_proj) in reversed(
        list(enumerate(cache.steps))
    ):
        d_state = d_state + np.stack([d_states[step, :n], d_states[-1 - step, n:]])
        d_candidate = d_state * (1 - gates[:, :n]) * (1 - candidate**2)
        d_gates = (
            np.concatenate(
                [d_state * (prev_state - candidate), d_candidate * state_proj], 1
            )
            * gates
            * (1 - gates)
        )
        d_input_proj = np.concatenate([d_gates, d_candidate], 1)
        d_state_proj = np.concatenate([d_gates, d_candidate * gates[:, n:]], 1)
        d_from_input += d_input_proj @ inputs[[step, -1 - step]]
        d_from_state += d_state_proj @ prev_state.mT
        d_gate_bias += d_input_proj.sum(2, keepdims=True)
        for position, d_input in zip(
            (step, -1 - step), d_input_proj.mT @ network.from_input
        ):
            d_inputs[position] += d_input
        d_state = d_state * gates[:, :n] + network.from_state.mT @ d_state_proj
    d_attention, d_output = (
        np.einsum("suw,sw->u", cache.states, grad) for grad in (d_attn_scores, d_values)
    )
    d_output_bias = d_logits.sum(keepdims=True)
    return (
        Network(
            d_from_input,
            d_from_state,
            d_gate_bias,
            d_attention,
            d_output,
            d_output_bias,
        ),
        d_inputs,
    )

"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a text.

Gates and candidates use the softsign activation, which NumPy computes four times as fast as tanh.
Byte windows are batched as matrix columns, so each time step is one matrix multiplication. Each
window starts from the final hidden states of its neighbours, so context spans the whole text.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from threadlens.llm.arrays import expand_segments

# Pads a window past the end of its text. Its input weights stay 0, so the reverse direction reaches
# the text's last byte with its initial hidden state unchanged.
PADDING = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))
WINDOW_BYTES = 64
WINDOW_BATCH_SIZE = 2048
_INITIAL_STATE = np.zeros((2, 1, 1), np.float32)


class Windows(NamedTuple):
    """Texts split into fixed-width windows, one per row of ``symbols``.

    ``text`` is the text index; ``before`` and ``after`` count that text's windows on either side.
    """

    symbols: np.ndarray
    text: np.ndarray
    before: np.ndarray
    after: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Self:
        """Split concatenated texts into padded windows."""
        sizes = np.diff(offsets)
        counts = -(-sizes // WINDOW_BYTES)
        text_ids, positions = expand_segments(counts)
        symbols = np.full((len(text_ids), WINDOW_BYTES), PADDING, np.int16)
        symbols[
            np.arange(WINDOW_BYTES)
            < (sizes[text_ids] - positions * WINDOW_BYTES)[:, None]
        ] = data
        return cls(symbols, text_ids, positions, counts[text_ids] - positions - 1)


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


@dataclass(frozen=True)
class ByteGru:
    """GRU weights, indexed by direction and then by update gate, reset gate and candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> Self:
        """Create a network with randomly initialized weights."""
        inputs = rng.normal(0, 0.5, (2, 3, PADDING + 1, hidden_size))
        inputs[:, :, PADDING] = 0
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        weights = inputs, recurrent, outputs, np.zeros((num_classes, 1))
        return cls(*(weight.astype(np.float32) for weight in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable arrays, in the order of :meth:`gradients`."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def entering_states(
        self, windows: Windows, stride: int, tolerance: float
    ) -> np.ndarray:
        """Compute each window's initial hidden state in both directions.

        To avoid processing a long text sequentially, parallel scans start from a zero state at
        every ``stride``-th window. Each scan continues past the start of the next, overwriting the
        stored states until they match its own within ``tolerance``.
        """
        shape = 2, len(windows.text), self.inputs.shape[-1]
        states = np.full(shape, np.nan, self.inputs.dtype)
        directions = (windows.before, windows.after, 1), (
            windows.after,
            windows.before,
            -1,
        )
        for direction, (preceding, remaining, step) in enumerate(directions):
            initial_states, active = states[direction], np.flatnonzero(
                preceding % stride == 0
            )
            initial_states[active] = 0
            while len(active := active[remaining[active] > 0]):
                final_states = np.concatenate(
                    [
                        self._run(
                            direction,
                            windows.symbols[batch].T[::step],
                            initial_states[batch],
                        )[-1]
                        for batch in np.array_split(
                            active, len(active) // WINDOW_BATCH_SIZE + 1
                        )
                    ]
                )
                unconverged = ~(
                    np.abs(final_states - initial_states[active + step]).max(axis=1)
                    <= tolerance
                )
                active = active[unconverged] + step
                initial_states[active] = final_states[unconverged]
        return states

    def probabilities(
        self, windows: np.ndarray, initial_states: np.ndarray = _INITIAL_STATE
    ) -> np.ndarray:
        """Return class probabilities, indexed by class, position and window."""
        states = [
            self._run(direction, windows[order], initial_states[direction])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._classify(states).reshape(-1, *windows.shape)

    def gradients(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        loss_weights: np.ndarray,
        initial_states: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute gradients of the position-weighted cross-entropy loss, given each window's label.

        Backpropagation is truncated at window boundaries, treating the initial states as constants.
        """
        caches: tuple[list[_StepCache], ...] = ([], [])
        states = [
            self._run(
                direction, windows[order], initial_states[direction], caches[direction]
            )[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        grad_logits = self._classify(states)
        grad_logits[np.tile(labels, len(windows)), np.arange(windows.size)] -= 1
        grad_logits *= loss_weights.ravel()

        input_grads = []
        recurrent_grads = []
        output_grads = []
        for direction, order in enumerate(_DIRECTIONS):
            grad_states = (grad_logits.T @ self.outputs[direction]).reshape(
                states[direction].shape
            )
            grad_input, grad_recurrent = self._unroll(
                direction, windows[order], caches[direction], grad_states[order]
            )
            input_grads.append(grad_input)
            recurrent_grads.append(grad_recurrent)
            output_grads.append(
                grad_logits @ states[direction].reshape(windows.size, -1)
            )
        return [
            *map(np.stack, (input_grads, recurrent_grads, output_grads)),
            grad_logits.sum(axis=1, keepdims=True),
        ]

    def _run(
        self,
        direction: int,
        windows: np.ndarray,
        initial_states: np.ndarray,
        cache: list[_StepCache] | None = None,
    ) -> np.ndarray:
        """Run the GRU in one direction and return the hidden state after each position."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.empty((*windows.shape, inputs.shape[-1]), inputs.dtype)
        state = np.zeros_like(states[0]) + initial_states
        for symbols, next_state in zip(windows, states):
            input_proj = inputs.take(symbols, axis=1)
            hidden_proj = state @ recurrent
            gates = _softsign(input_proj[:2] + hidden_proj[:2])
            gates *= 0.5
            gates += 0.5
            candidate = _softsign(input_proj[2] + gates[1] * hidden_proj[2])
            if cache is not None:
                cache.append(_StepCache(state, gates, hidden_proj[2], candidate))
            state = np.add(state, gates[0] * (candidate - state), out=next_state)
        return states

    def _classify(self, states: list[np.ndarray]) -> np.ndarray:
        forward, backward = (
            hidden.reshape(-1, hidden.shape[-1]).T for hidden in states
        )
        logits = self.outputs[0] @ forward + self.outputs[1] @ backward + self.bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)

    def _unroll(
        self,
        direction: int,
        windows: np.ndarray,
        cache: list[_StepCache],
        grad_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to get one direction's input and recurrent gradients."""
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
        input_proj_grads = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_recurrent = np.zeros_like(recurrent_transposed)
        grad_hidden = np.zeros_like(grad_states[0])
        for t, step in reversed(list(enumerate(cache))):
            grad_hidden = grad_hidden + grad_states[t]
            update, reset = step.gates
            grad_input_proj = input_proj_grads[:, t]
            grad_input_proj[2] = (
                grad_hidden * update * (1 - np.abs(step.candidate)) ** 2
            )
            grad_input_proj[1] = grad_input_proj[2] * step.recalled
            grad_input_proj[0] = grad_hidden * (step.candidate - step.before)
            grad_input_proj[:2] *= 0.5 * (1 - np.abs(2 * step.gates - 1)) ** 2
            grad_hidden_proj = grad_input_proj.copy()
            grad_hidden_proj[2] *= reset
            grad_recurrent += step.before.T @ grad_hidden_proj
            grad_hidden = grad_hidden * (1 - update) + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)

        unit_grads = input_proj_grads.reshape(3, windows.size, -1).transpose(0, 2, 1)
        symbols = windows.ravel().astype(np.intp)
        symbol_grads = [
            [np.bincount(symbols, unit, PADDING + 1) for unit in gate]
            for gate in unit_grads
        ]
        grad_input = np.array(symbol_grads, grad_states.dtype).transpose(0, 2, 1)
        grad_input[:, PADDING] = 0
        return grad_input, grad_recurrent


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return ``width`` bytes from each start offset as matrix columns, padded from each end on."""
    indices = starts + np.arange(width)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(PADDING))


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)

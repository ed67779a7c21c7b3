"""A small causal self-attention network in NumPy, with forward and backward passes.

A single head attends over a window of token embeddings, with a learned relative position bias. A hidden layer
combines each position's embedding with its context vector to produce a logit per next-token class. Embeddings and
queries pass through tanh, which bounds the attention scores, so the softmax needs no max subtraction.

The layers are small enough to be memory-bound rather than compute-bound. Windows are therefore processed in blocks
that fit in the CPU cache, and each input's embedding and query are precomputed in lookup tables. Logits are in
base 2.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

# Clip logits to this magnitude so their exponentials stay within float32 range.
_MAX_LOGIT = 60
_CACHE_LINE_BYTES = 64
_WINDOWS_PER_BLOCK, _WINDOWS_PER_GROUP = 24, 4


class Weights(NamedTuple):
    embeddings: np.ndarray
    query: np.ndarray
    distance: np.ndarray
    own: np.ndarray
    value: np.ndarray
    output: np.ndarray


@dataclass(frozen=True)
class Network:
    """Network dimensions. Parameters are stored in a flat vector so they are easy to update and average."""

    inputs: int = 2048
    classes: int = 32
    window: int = 32
    width: int = 16
    hidden: int = 32

    @cached_property
    def _layout(self) -> Weights:
        """Indices of each weight array within the flat parameter vector."""
        shapes = Weights(
            embeddings=(self.inputs, self.width),
            query=(self.width, self.width),
            distance=(self.window,),
            own=(self.width, self.hidden),
            value=(self.width, self.hidden),
            output=(self.hidden, self.classes),
        )
        spans = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return Weights(
            *(np.arange(*span).reshape(shape) for span, shape in zip(spans, shapes))
        )

    def weights(self, parameters: np.ndarray) -> Weights:
        """Return named views into a flat parameter vector."""
        return Weights(
            *(
                parameters[idx.item(0) : idx.item(-1) + 1].reshape(idx.shape)
                for idx in self._layout
            )
        )

    def initial_parameters(self, seed: int = 0) -> np.ndarray:
        """Return small random weights, with the output layer zeroed so the untrained network favours no class."""
        size = sum(idx.size for idx in self._layout)
        parameters = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        self.weights(parameters).output[:] = 0
        self.weights(parameters).distance[:] = -np.log1p(np.arange(self.window))
        return parameters


def _empty_aligned(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so SIMD accesses don't cross cache line boundaries."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def _blocks(windows: np.ndarray, dtype: type | np.dtype = np.intp) -> np.ndarray:
    """Batch windows into one row per block, zero-padding the last block."""
    blocks = np.zeros(
        (-(-len(windows) // _WINDOWS_PER_BLOCK), _WINDOWS_PER_BLOCK * windows.shape[1]),
        dtype,
    )
    blocks.reshape(-1, windows.shape[1])[: len(windows)] = windows
    return blocks


def _fastest_power() -> tuple[np.ufunc, float]:
    """Return an exponential ufunc and the input scale for computing powers of 2. Often only ``exp`` uses SIMD."""
    cpu_target = (
        opt_func_info("^exp2$").get("exp2", {}).get("ff", {}).get("current", "baseline")
    )
    return (
        (np.exp, math.log(2)) if cpu_target.startswith("baseline") else (np.exp2, 1.0)
    )


def _tanh_derivative(output: np.ndarray, scale: float = 1) -> np.ndarray:
    """Given ``output = scale * tanh(x)``, overwrite it with ``scale**2 * tanh'(x)``."""
    return np.subtract(scale**2, np.square(output, output), output)


def _weight_gradients(
    inputs: np.ndarray, d_outputs: np.ndarray, out: np.ndarray
) -> None:
    """Write a layer's weight gradients to ``out``, one matrix for each of ``len(out)`` equal groups of positions."""
    np.matmul(
        inputs.reshape(len(out), -1, out.shape[1]).mT,
        d_outputs.reshape(len(out), -1, out.shape[2]),
        out,
    )


def _add_sequentially(total: np.ndarray, rows: np.ndarray) -> None:
    """Add rows to ``total`` in order so rounding is independent of block boundaries. Overwrites the first row."""
    rows[0] += total
    np.add.reduce(rows, out=total)


class _Rows:
    """A block's buffer with one row per position, exposed as a 2-D view (``all``) and a 3-D view (``by_window``)."""

    def __init__(
        self,
        dtype: np.dtype,
        num_positions: int,
        width: int,
        reuse: "_Rows | None" = None,
    ):
        shape = _WINDOWS_PER_BLOCK, num_positions, width
        self.by_window = (
            reuse.by_window
            if reuse and reuse.by_window.shape == shape
            else _empty_aligned(dtype, *shape)
        )
        self.all, self.transposed = self.by_window.reshape(-1, width), self.by_window.mT
        self._ones = np.ones(width, dtype)
        self._two_ones = np.ones((2, width), dtype)

    def look_up(self, table: np.ndarray, indices: np.ndarray) -> np.ndarray:
        # ``take`` buffers its output in the default mode; other modes write to it directly.
        return table.take(indices, 0, self.all, "clip")

    def totals(self, out: np.ndarray) -> np.ndarray:
        """Compute row sums. For short rows, a dot product is several times faster than ``sum``."""
        return self.all.dot(self._ones, out)

    def fill(self, pairs: np.ndarray) -> np.ndarray:
        """Fill each row with its pair's sum. A two-column matmul uses BLAS, unlike one column or broadcasting."""
        return np.matmul(pairs, self._two_ones, self.all)


class ForwardLayers:
    """Blockwise forward pass that computes outputs from position ``first`` of each window onward.

    Buffers are reused across blocks, and attention is causally masked. ``class_probs`` holds each class's
    probability given the previous token, which is multiplied by the network's boosts (``2 ** logits``).
    """

    def __init__(
        self, network: Network, class_probs: np.ndarray, dtype: np.dtype, first: int = 0
    ):
        self._network = network
        self._first = first
        self._class_chances = class_probs.astype(dtype, copy=False)
        self._power, self._to_exponent = _fastest_power()
        window = network.window
        width = network.width
        hidden_size = network.hidden
        num_classes = network.classes
        new_array = partial(_empty_aligned, dtype)
        new_rows = partial(_Rows, dtype, window - first)
        # Relative distance from each query position back to each key position; negative for future positions.
        distances = np.subtract.outer(np.arange(first, window), np.arange(window))
        self._distances = distances.clip(0)
        self._is_seen = distances >= 0

        self._embedding_of, self._query_of = new_array(2, network.inputs, width)
        self._own, self._value, self._output = *new_array(
            2, width, hidden_size
        ), new_array(hidden_size, num_classes)
        self._embedded = _Rows(dtype, window, width)
        self._keys = new_array(_WINDOWS_PER_BLOCK, width, window)
        self._queries = new_rows(width)
        self._context = new_rows(width)
        self._totals = new_rows(width)
        self._biases = new_rows(window)
        self._attention = new_rows(window)
        self._hidden = new_rows(hidden_size)
        self._boosts = new_rows(num_classes)
        self._chances = new_rows(num_classes)
        self._from_context = new_rows(hidden_size, self._boosts)
        # Scratch space for one scalar per position, paired with a column of zeros for ``_Rows.fill``.
        self._pairs = np.zeros((2, len(self._hidden.all)), dtype).T
        self._numbers = self._pairs[:, 0]

    def load(self, parameters: np.ndarray) -> None:
        """Load a parameter vector and precompute the lookup tables and position biases."""
        weights = self._weights = self._network.weights(parameters)
        np.tanh(weights.embeddings, self._embedding_of)
        np.tanh(
            np.matmul(self._embedding_of, weights.query, self._query_of), self._query_of
        )
        self._query_of *= self._to_exponent
        self._biases.by_window[:] = (
            np.exp2(weights.distance).take(self._distances) * self._is_seen
        )
        self._own[:], self._value[:], self._output[:] = (
            weights.own,
            weights.value,
            weights.output * self._to_exponent,
        )
        self._may_overflow = np.abs(weights.output).sum(axis=0).max() > _MAX_LOGIT

    def lifts(
        self, inputs: np.ndarray, prev_tokens: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the factor by which the network scales the target class's probability at each output position."""
        span = np.s_[:, self._first :]
        query_ids = _blocks(inputs[span])
        prev_ids = _blocks(prev_tokens[span])
        target_idx = self._cells(targets[span])
        target_boosts, normalizers = np.empty(
            (2, *target_idx.shape), self._numbers.dtype
        )
        for block, input_ids in enumerate(_blocks(inputs)):
            self._forward(input_ids, query_ids[block]).take(
                target_idx[block], None, target_boosts[block], "clip"
            )
            self._weigh_classes(prev_ids[block], normalizers[block])
        return (target_boosts / normalizers).reshape(
            -1, self._network.window - self._first
        )[: len(inputs)]

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each position's target class in its block's flattened boosts."""
        return _blocks(targets) + np.arange(
            0, self._boosts.all.size, self._network.classes
        )

    def _forward(self, input_ids: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
        embedded = self._embedded
        attention = self._attention
        context = self._context
        hidden = self._hidden
        embedded.look_up(self._embedding_of, input_ids)
        self._keys[:] = embedded.transposed
        self._queries.look_up(self._query_of, query_ids)
        np.matmul(self._queries.by_window, self._keys, attention.by_window)
        self._power(attention.all, attention.all)
        attention.all *= self._biases.all
        np.matmul(attention.by_window, embedded.by_window, context.by_window)
        attention.totals(self._numbers)
        context.all /= self._totals.fill(self._pairs)
        np.matmul(embedded.by_window[:, self._first :], self._own, hidden.by_window)
        hidden.all += np.matmul(context.all, self._value, self._from_context.all)
        logits = np.matmul(
            np.tanh(hidden.all, hidden.all), self._output, self._boosts.all
        )
        if self._may_overflow:
            logits.clip(
                -_MAX_LOGIT * self._to_exponent,
                _MAX_LOGIT * self._to_exponent,
                out=logits,
            )
        return self._power(logits, logits)

    def _weigh_classes(self, prev_ids: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Multiply the boosts by the class probabilities in place and return the softmax denominators."""
        self._boosts.all *= self._chances.look_up(self._class_chances, prev_ids)
        return self._boosts.totals(out)


class TrainableLayers(ForwardLayers):
    """Layers with a blockwise backward pass that overwrites buffers once they are no longer needed."""

    def __init__(self, network: Network, class_probs: np.ndarray, dtype: np.dtype):
        super().__init__(network, class_probs, dtype)
        new_rows = partial(_Rows, dtype, network.window)
        self._d_attended = new_rows(network.width)
        self._d_own = new_rows(network.width)
        self._d_embedded = new_rows(network.width, self._totals)
        self._d_hidden = new_rows(network.hidden, self._chances)
        self._d_scores, self._d_totals = new_rows(
            network.window, self._chances
        ), new_rows(network.window, self._hidden)
        # Scatter-add processes one element at a time, so a complex view adds two floats per step.
        self._cell_type = (
            dtype if network.width % 2 else np.result_type(dtype, np.complex64)
        )
        self._cells_of = np.arange(
            self._embedding_of.view(self._cell_type).size
        ).reshape(network.inputs, -1)

    def gradient(
        self,
        inputs: np.ndarray,
        prev_tokens: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> np.ndarray:
        """Return the parameter gradient of the cross-entropy loss, in bits, over the positions in ``loss_mask``."""
        weights = self._weights
        dtype = self._numbers.dtype
        scratch = self._numbers
        dense = (
            weights.query / self._to_exponent,
            weights.own,
            weights.value,
            weights.output,
        )
        query_t, own_t, value_t, output_t = (matrix.T.copy() for matrix in dense)
        blocks = (
            _blocks(inputs),
            _blocks(prev_tokens),
            self._cells(targets),
            _blocks(loss_mask, dtype),
        )
        gradient = np.zeros(sum(weight.size for weight in weights), dtype)
        grads = self._network.weights(gradient)
        d_biases = np.zeros(self._distances.shape, dtype)
        d_table, updates = (
            grad.view(self._cell_type).ravel()
            for grad in (grads.embeddings, self._d_embedded.all)
        )
        # One row per group of windows, holding that group's gradients for all dense weights.
        num_groups = _WINDOWS_PER_BLOCK // math.gcd(len(inputs), _WINDOWS_PER_GROUP)
        *splits, size = accumulate(matrix.size for matrix in dense)
        group_grads = _empty_aligned(dtype, num_groups, size)
        d_dense = np.zeros(size, dtype)
        d_query, *d_layer = (
            grad.reshape(-1, *w.shape)
            for grad, w in zip(np.hsplit(group_grads, splits), dense)
        )

        for input_ids, prev_ids, target_idx, mask in zip(*blocks):
            d_logits = self._forward(input_ids, input_ids)
            np.divide(mask, self._weigh_classes(prev_ids, scratch), scratch)
            d_logits *= self._chances.fill(self._pairs)
            np.subtract.at(d_logits.ravel(), target_idx, mask)
            self._back_through_hidden((own_t, value_t, output_t), d_layer)
            self._back_through_attention(query_t, d_query)
            np.add.at(d_table, self._cells_of.take(input_ids, 0).ravel(), updates)
            _add_sequentially(d_biases, self._d_scores.by_window)
            _add_sequentially(d_dense, group_grads)

        for grad, total in zip(
            (grads.query, grads.own, grads.value, grads.output),
            np.split(d_dense, splits),
        ):
            grad[:] = total.reshape(grad.shape)
        grads.query[:] /= self._to_exponent
        grads.distance[:] = (
            np.bincount(self._distances.ravel(), d_biases.ravel()) * self._to_exponent
        )
        return gradient

    def _back_through_hidden(
        self, weights_t: Sequence[np.ndarray], out: Sequence[np.ndarray]
    ) -> None:
        """Compute gradients for the ``own``, ``value`` and ``output`` weights and the hidden layer's inputs."""
        (own_t, value_t, output_t), (d_own, d_value, d_output) = weights_t, out
        hidden = self._hidden.all
        d_logits = self._boosts.all
        _weight_gradients(hidden, d_logits, d_output)
        d_hidden = np.matmul(d_logits, output_t, self._d_hidden.all)
        d_hidden *= _tanh_derivative(hidden)
        np.matmul(d_hidden, own_t, self._d_own.all)
        np.matmul(d_hidden, value_t, self._d_attended.all)
        _weight_gradients(self._embedded.all, d_hidden, d_own)
        _weight_gradients(self._context.all, d_hidden, d_value)

    def _back_through_attention(self, query_t: np.ndarray, out: np.ndarray) -> None:
        """Compute gradients for the query weights and embeddings. Scores and queries are prescaled for ``_power``."""
        embedded = self._embedded
        queries = self._queries
        attention = self._attention
        scratch = self._context
        d_attended = self._d_attended
        d_embedded = self._d_embedded
        d_scores = self._d_scores
        d_attended.all /= self._totals.all
        np.matmul(attention.transposed, d_attended.by_window, d_embedded.by_window)
        d_attended.all *= math.log(2) / self._to_exponent
        scratch.all *= d_attended.all
        scratch.totals(self._numbers)
        np.matmul(d_attended.by_window, self._keys, d_scores.by_window)
        d_scores.all -= self._d_totals.fill(self._pairs)
        d_scores.all *= attention.all
        d_embedded.by_window += np.matmul(
            d_scores.transposed, queries.by_window, scratch.by_window
        )
        np.matmul(d_scores.by_window, embedded.by_window, scratch.by_window)
        scratch.all *= _tanh_derivative(queries.all, self._to_exponent)
        _weight_gradients(embedded.all, scratch.all, out)
        d_embedded.all += np.matmul(scratch.all, query_t, queries.all)
        d_embedded.all += self._d_own.all
        d_embedded.all *= _tanh_derivative(embedded.all)

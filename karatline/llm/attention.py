"""A small causal self-attention language model with backpropagation, implemented in NumPy.

The model has one single-head layer: each token attends to itself and the preceding tokens with a
learned relative position bias, followed by a residual connection and tanh. With a single head, the
key projection merges into the query projection, and the output projection into the value projection.
The next symbol is predicted by a two-level hierarchical softmax, over frequency classes and then within
the class (Mikolov et al., 2011). Both levels use the corpus symbol frequencies as priors.

The input vocabulary can be larger than the output vocabulary: callers use the extra embeddings for
bigrams of a symbol and its predecessor.

The model is kept small because every token in the corpus goes through a forward and a backward pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from karatline.llm.arrays import lengths_to_offsets, concat_ranges

# End-of-text symbol, also used as left padding before the start of a text.
END = 0

# These bounds prevent overflow in exp, so softmax can skip the usual max subtraction.
_MAX_ATTENTION_SCORE = 20.0
_MAX_LOGIT = 40.0


@dataclass(frozen=True)
class ContextWindows:
    """Sliding input windows, one per row: the previous window's last `overlap` symbols, then `stride` new ones.

    Only the new positions are scored, so each token is scored once, with more than `overlap` tokens
    of context. Windows never cross text boundaries. Targets past the end of a text are padded with -1.
    """

    inputs: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(
        cls,
        symbols: np.ndarray,
        offsets: np.ndarray,
        stride: int,
        overlap: int,
        inputs: np.ndarray | None = None,
    ) -> tuple[Self, np.ndarray]:
        """Split concatenated texts into windows and return them with each text's window offsets.

        If given, `inputs` replaces `symbols` as the context seen by later positions.
        """
        lengths = np.diff(offsets)
        window_offsets = lengths_to_offsets(lengths // stride + 1)
        positions = concat_ranges(window_offsets[:-1] * stride, lengths)
        input_ids = np.full((window_offsets[-1], stride), END, np.int16)
        targets = np.full((window_offsets[-1], stride), -1, np.int16)
        input_ids.reshape(-1)[1:][positions] = symbols if inputs is None else inputs
        targets.reshape(-1)[positions] = symbols
        targets.reshape(-1)[window_offsets[:-1] * stride + lengths] = END
        left_context = np.roll(input_ids[:, stride - overlap :], 1, axis=0)
        left_context[window_offsets[:-1]] = END
        return cls(np.hstack([left_context, input_ids]), targets), window_offsets

    def __len__(self) -> int:
        return len(self.inputs)

    def __getitem__(self, rows: slice | np.ndarray) -> Self:
        return type(self)(self.inputs[rows], self.targets[rows])


class _Parameters(NamedTuple):
    """Named views into a flat weight or gradient vector."""

    embeddings: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distance_bias: np.ndarray
    class_vectors: np.ndarray
    symbol_vectors: np.ndarray


class _Activations(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    hidden: np.ndarray


class AttentionNetwork:
    """The model architecture for symbols with the given positive `frequencies`. Weights are passed as a flat vector.

    IDs for the `extra_inputs` follow the symbol IDs. They have embeddings but are never predicted.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        width: int,
        stride: int,
        overlap: int,
        classes: int,
        extra_inputs: int = 0,
    ) -> None:
        self.width = width
        self.stride = stride
        self.overlap = overlap
        sqrt_freqs = np.sqrt(frequencies)
        buckets = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum() * classes
        ).astype(np.intp)
        self._class_of = np.unique(buckets, return_inverse=True)[1].astype(np.uint8)
        self._members = lengths_to_offsets(np.bincount(self._class_of))
        class_totals = np.bincount(self._class_of, frequencies)
        self._class_priors = (class_totals / class_totals.sum()).astype(np.float32)
        self._symbol_priors = (frequencies / class_totals[self._class_of]).astype(
            np.float32
        )
        self._distances = np.arange(overlap, overlap + stride)[:, None] - np.arange(
            overlap + stride
        )
        input_shape = (len(frequencies) + extra_inputs, width)
        output_shape = (len(frequencies), width)
        proj_shape = (width, width)
        self._shapes = [
            input_shape,
            proj_shape,
            proj_shape,
            (overlap + stride,),
            (len(class_totals), width),
            output_shape,
        ]
        self._bounds = np.cumsum([np.prod(shape) for shape in self._shapes]).tolist()

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random initial weights whose predictions approximate the unigram distribution."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, self._bounds[-1])
            .astype(np.float32)
        )
        self._parameters(weights).distance_bias[:] = -np.log1p(
            np.arange(self.overlap + self.stride)
        )
        return weights

    def bounded(self, weights: np.ndarray) -> np.ndarray:
        return np.clip(
            weights, -_MAX_LOGIT / self.width, _MAX_LOGIT / self.width, out=weights
        )

    def log_probabilities(
        self, weights: np.ndarray, windows: ContextWindows
    ) -> np.ndarray:
        """Return the natural log probability of each target, or zero at padded positions."""
        params = self._parameters(weights)
        positions, targets = self._by_class(windows)
        hidden = self._forward(params, windows.inputs).hidden.take(positions, axis=0)
        log_probs = np.zeros(len(positions), np.float32)
        for rows, vectors, priors, labels in self._softmaxes(params, targets):
            logits = vectors @ hidden[rows].T
            exp_logits = np.exp(logits, out=logits)
            log_probs[rows] += np.log(
                exp_logits.take(_flat_indices(labels))
                * priors.take(labels)
                / (priors @ exp_logits)
            )
        result = np.zeros(windows.targets.shape, np.float32)
        result.reshape(-1)[positions] = log_probs
        return result

    def gradient(self, weights: np.ndarray, windows: ContextWindows) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the targets."""
        gradient = np.zeros_like(weights)
        params = self._parameters(weights)
        grads = self._parameters(gradient)
        activations, (positions, targets) = self._forward(
            params, windows.inputs
        ), self._by_class(windows)
        hidden = activations.hidden.take(positions, axis=0)
        grad_hidden = np.zeros((len(positions) + 1, self.width), weights.dtype)
        for (rows, vectors, priors, labels), grad_vectors in zip(
            self._softmaxes(params, targets), self._outputs(grads)
        ):
            grad_logits = vectors @ hidden[rows].T
            grad_logits *= 1 / (priors @ np.exp(grad_logits, out=grad_logits))
            grad_logits *= priors[:, None]
            grad_logits.reshape(-1)[_flat_indices(labels)] -= 1
            np.matmul(grad_logits, hidden[rows], out=grad_vectors)
            grad_hidden[rows] += grad_logits.T @ vectors
        source_rows = np.full(len(activations.hidden), len(positions))
        source_rows[positions] = np.arange(len(positions))
        self._backward(
            params,
            grads,
            activations,
            windows.inputs,
            grad_hidden.take(source_rows, axis=0),
        )
        return gradient / len(positions)

    def _parameters(self, flat: np.ndarray) -> _Parameters:
        return _Parameters(
            *(
                part.reshape(shape)
                for part, shape in zip(np.split(flat, self._bounds), self._shapes)
            )
        )

    def _forward(self, params: _Parameters, inputs: np.ndarray) -> _Activations:
        embedded = params.embeddings.take(inputs, axis=0)
        current = embedded[:, self.overlap :].reshape(-1, self.width)
        queries = (current @ params.query).reshape(-1, self.stride, self.width)
        keys = np.ascontiguousarray(embedded.swapaxes(1, 2))
        attention = queries @ keys
        np.exp(
            np.clip(
                attention, -_MAX_ATTENTION_SCORE, _MAX_ATTENTION_SCORE, out=attention
            ),
            out=attention,
        )
        # Causal mask: future positions get zero weight.
        attention *= np.where(
            self._distances >= 0, np.exp(params.distance_bias)[self._distances], 0
        )
        rows = attention.reshape(len(current), -1)
        rows *= (1 / _row_sums(rows))[:, None]
        context = (attention @ embedded).reshape(-1, self.width)
        hidden = context @ params.value
        hidden += current
        return _Activations(
            embedded,
            keys,
            current,
            queries,
            attention,
            context,
            np.tanh(hidden, out=hidden),
        )

    def _backward(
        self,
        params: _Parameters,
        grads: _Parameters,
        activations: _Activations,
        inputs: np.ndarray,
        grad_hidden: np.ndarray,
    ) -> None:
        """Backpropagate `grad_hidden` through the attention and embedding layers, writing into `grads`."""
        grad_hidden *= 1 - activations.hidden**2
        grads.value[:] = activations.gathered.T @ grad_hidden
        grad_context = grad_hidden @ params.value.T
        expected_grad = _row_sums(grad_context * activations.gathered).reshape(
            -1, self.stride, 1
        )
        grad_context = grad_context.reshape(activations.queries.shape)
        grad_scores = grad_context @ activations.keys
        grad_scores -= expected_grad
        grad_scores *= activations.attention
        np.add.at(grads.distance_bias, self._distances, grad_scores.sum(axis=0))
        grad_queries = (grad_scores @ activations.embedded).reshape(-1, self.width)
        grads.query[:] = activations.current.T @ grad_queries
        grad_embedded = activations.attention.swapaxes(1, 2) @ grad_context
        grad_embedded += grad_scores.swapaxes(1, 2) @ activations.queries
        grad_embedded[:, self.overlap :] += (
            grad_hidden + grad_queries @ params.query.T
        ).reshape(activations.queries.shape)
        _scatter_add_rows(
            grads.embeddings,
            inputs.ravel().astype(np.intp),
            grad_embedded.reshape(-1, self.width),
        )

    def _by_class(self, windows: ContextWindows) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat positions and values of the non-padding targets, sorted by class."""
        targets = windows.targets.ravel()
        positions = np.flatnonzero(targets >= 0)
        positions = positions[
            np.argsort(self._class_of.take(targets[positions]), kind="stable")
        ]
        return positions, targets[positions].astype(np.intp)

    def _outputs(self, params: _Parameters) -> list[np.ndarray]:
        bounds = self._members.tolist()
        return [
            params.class_vectors,
            *(
                params.symbol_vectors[start:end]
                for start, end in zip(bounds, bounds[1:])
            ),
        ]

    def _softmaxes(self, params: _Parameters, targets: np.ndarray) -> Iterator[tuple]:
        """Yield (rows, output vectors, priors, labels) for the class softmax, then each within-class softmax."""
        classes, (class_vectors, *member_vectors) = self._class_of.take(targets).astype(
            np.intp
        ), self._outputs(params)
        yield slice(len(targets)), class_vectors, self._class_priors, classes
        row_offsets = np.searchsorted(classes, np.arange(len(self._members))).tolist()
        for class_id, (vectors, start) in enumerate(
            zip(member_vectors, self._members.tolist())
        ):
            class_rows = slice(row_offsets[class_id], row_offsets[class_id + 1])
            yield class_rows, vectors, self._symbol_priors[
                start : start + len(vectors)
            ], targets[class_rows] - start


def _flat_indices(rows: np.ndarray) -> np.ndarray:
    """Return the flat index of element `(rows[i], i)` for each column `i` of a matrix."""
    return rows * len(rows) + np.arange(len(rows))


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Scatter-add even-width `rows` into `table`, using a complex view to process two columns per pass."""
    complex_dtype = np.result_type(table.dtype, np.complex64)
    for sums, values in zip(table.view(complex_dtype).T, rows.view(complex_dtype).T):
        np.add.at(sums, indices, values)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, which is several times faster than `sum` for short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015)."""

    def __init__(self, size: int, learning_rate: float) -> None:
        self._mean, self._square = np.zeros((2, size), np.float32)
        self._rate, self._steps = learning_rate, 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the step to subtract from the weights."""
        self._steps += 1
        # The small offset keeps the moving averages of unused weights from decaying into slow subnormal floats.
        gradient = gradient + np.float32(1e-15)
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        return step_size * self._mean / (np.sqrt(self._square) + 1e-8)

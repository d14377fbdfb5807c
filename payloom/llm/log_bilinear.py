"""Log-bilinear trigram language model trained with noise-contrastive estimation (NCE).

The two context embeddings are projected by position-specific matrices and summed into a predicted embedding. A
target's logit is the dot product of its embedding with the prediction, plus its bias. Training only discriminates true
targets from a few unigram noise samples, so it needs no normalisation (Mnih and Teh, "A Fast and Simple Algorithm for
Training Neural Probabilistic Language Models", 2012). Scoring normalises exactly, using a hierarchical softmax.
"""

import heapq
import math
from itertools import pairwise

import numpy as np

from payloom.llm.hashing import mark_run_starts

_NOISE_SAMPLES = 8
# Number of examples that share noise samples, so their logits can be computed in one matrix multiplication.
_GROUP_SIZE = 32
_BATCH_SIZE = 4096
_LEARNING_RATE = 0.15
# Vocabularies up to this size are small enough for a full softmax.
_SMALL_VOCAB_THRESHOLD = 1024
_NUM_CLASSES = 128
_SCORE_BATCH_SIZE = 1 << 16


class LogBilinear:
    """Model parameters, stored as views of one flat array so that models can be averaged.

    Each bias is the target's unigram log-probability plus a learned offset, so an untrained model equals the unigram
    model. Examples are arrays of shape (3, n) whose rows are the second-last token, the last token and the target.
    """

    def __init__(
        self,
        n_contexts: int,
        unigram: np.ndarray,
        dimensions: int,
        parameters: np.ndarray | None = None,
    ):
        self.n_contexts = n_contexts
        self.unigram = unigram
        self.dimensions = dimensions
        if parameters is None:
            contexts = np.random.default_rng(0).normal(0, 0.1, n_contexts * dimensions)
            positions = np.tile(np.eye(dimensions).ravel(), 2)
            parameters = np.concatenate(
                [contexts, positions, np.zeros(len(unigram) * (dimensions + 1))]
            )
        self.parameters = parameters.astype(np.float32, copy=False)

    def with_parameters(self, parameters: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of ``parameters``."""
        return LogBilinear(
            self.n_contexts,
            self.unigram,
            self.dimensions,
            parameters.astype(np.float32),
        )

    def parts(
        self, flat: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split ``flat`` into views of the context embeddings, position matrices, target embeddings and bias offsets."""
        d = self.dimensions
        contexts, positions, targets, bias_offsets = np.split(
            flat, np.cumsum([self.n_contexts * d, 2 * d * d, len(self.unigram) * d])
        )
        return (
            contexts.reshape(-1, d),
            positions.reshape(2, d, d),
            targets.reshape(-1, d),
            bias_offsets,
        )

    def summed(
        self, context_rows: np.ndarray, target_rows: np.ndarray
    ) -> "LogBilinear":
        """Build a model with one token per column of the index arrays by summing the two rows each column refers to."""
        d = self.dimensions
        n_contexts = context_rows.shape[1]
        unigram = self.unigram[target_rows[0]]
        flat = np.empty(n_contexts * d + 2 * d * d + len(unigram) * (d + 1), np.float32)
        model = LogBilinear(n_contexts, unigram, d, flat)
        row_indices = (context_rows, None, target_rows, target_rows)
        for sums, values, rows in zip(
            model.parts(flat), self.parts(self.parameters), row_indices, strict=True
        ):
            sums[:] = values if rows is None else values.take(rows[0], axis=0)
            if rows is not None:
                sums += values.take(rows[1], axis=0)
        return model


def init_log_bilinear(
    unigram: np.ndarray, n_shared: int, dimensions: int
) -> LogBilinear:
    """Create a model with one row per token, then ``n_shared`` shared rows. Only shared context rows are randomised."""
    n_rows = len(unigram) + n_shared
    parameters = np.zeros(n_rows * (2 * dimensions + 1) + 2 * dimensions**2, np.float32)
    model = LogBilinear(n_rows, np.pad(unigram, (0, n_shared)), dimensions, parameters)
    contexts, positions, _, _ = model.parts(model.parameters)
    contexts[len(unigram) :] = np.random.default_rng(0).normal(
        0, 0.1, (n_shared, dimensions)
    )
    positions[:] = np.eye(dimensions)
    return model


class Trainer:
    """Trains a model in place with sparse AdaGrad, updating only the rows that each batch references.

    A token's parameters are the sum of its own row and the shared row given by ``shared_rows``, so a rare token
    benefits from updates to every token with the same shared row.
    """

    def __init__(self, model: LogBilinear, shared_rows: np.ndarray, seed: int):
        self.model, self._shared = model, shared_rows
        self._squares = np.ones_like(model.parameters)
        self._random = np.random.default_rng(seed)
        self._cumulative = np.cumsum(model.unigram)
        self._slots = np.zeros(model.n_contexts, np.int32)

    def learn(self, examples: np.ndarray) -> None:
        """Train for one epoch on shuffled ``examples``, padding the last group with repeated examples."""
        n_examples = examples.shape[1]
        order = np.resize(
            self._random.permutation(n_examples), n_examples + -n_examples % _GROUP_SIZE
        )
        draws = np.sort(
            self._random.uniform(
                0, self._cumulative[-1], len(order) // _GROUP_SIZE * _NOISE_SAMPLES
            )
        )
        noise = self._random.permutation(
            np.searchsorted(self._cumulative, draws)
        ).reshape(-1, _NOISE_SAMPLES)
        for start in range(0, len(order), _BATCH_SIZE):
            batch = examples.take(order[start : start + _BATCH_SIZE], axis=1)
            self._step(
                batch,
                noise[start // _GROUP_SIZE : (start + _BATCH_SIZE) // _GROUP_SIZE],
            )

    def _step(self, batch: np.ndarray, noise: np.ndarray) -> None:
        contexts, context_idx = self._distinct(batch[:2].ravel())
        targets, target_idx = self._distinct(np.append(batch[2], noise))
        true_idx, noise_idx = np.split(target_idx, [batch.shape[1]])
        submodel = self.model.summed(
            *(np.stack([rows, self._shared[rows]]) for rows in (contexts, targets))
        )
        gradient = compute_nce_gradient(
            submodel,
            np.append(context_idx, true_idx).reshape(3, -1),
            noise_idx.reshape(noise.shape),
        )
        parts = (
            self.model.parts(self.model.parameters),
            self.model.parts(self._squares),
            submodel.parts(gradient),
        )
        for params, accumulator, grads, rows in zip(
            *parts, (contexts, None, targets, targets), strict=True
        ):
            _apply_adagrad_step(
                params, accumulator, np.arange(2) if rows is None else rows, grads
            )
            if rows is not None:
                shared_rows, shared_idx = self._distinct(self._shared[rows])
                shared_grads = np.zeros(
                    (len(shared_rows), *grads.shape[1:]), np.float32
                )
                _scatter_add_rows(shared_grads, shared_idx, grads)
                _apply_adagrad_step(params, accumulator, shared_rows, shared_grads)

    def _distinct(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique values of ``rows`` and their inverse indices, without sorting."""
        indices = np.arange(len(rows), dtype=np.int32)
        self._slots[rows] = indices
        unique_rows = rows[self._slots.take(rows) == indices]
        self._slots[unique_rows] = indices[: len(unique_rows)]
        return unique_rows, self._slots.take(rows)


def _apply_adagrad_step(
    params: np.ndarray, accumulator: np.ndarray, rows: np.ndarray, gradient: np.ndarray
) -> None:
    """Apply one in-place AdaGrad update to ``rows``, which must be unique."""
    accumulator[rows] = sum_squares = (
        accumulator.take(rows, axis=0) + gradient * gradient
    )
    params[rows] = params.take(rows, axis=0) + _LEARNING_RATE * gradient / np.sqrt(
        sum_squares
    )


def compute_nce_gradient(
    model: LogBilinear, examples: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the NCE log-likelihood, contrasting each target with its group's row of ``noise``.

    The noise follows the unigram distribution, so its log-probability cancels the unigram term in the biases.
    """
    contexts, positions, targets, bias_offsets = model.parts(model.parameters)
    context_vectors = contexts.take(examples[:2], axis=0)
    predictions = context_vectors[0] @ positions[0] + context_vectors[1] @ positions[1]
    grouped = predictions.reshape(len(noise), -1, model.dimensions)
    true_vectors = targets.take(examples[2], axis=0)
    noise_vectors = targets.take(noise, axis=0)

    def prob_true(logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + noise.shape[1] * np.exp(-np.maximum(logits, -50)))

    grad_true = 1 - prob_true(
        np.einsum("ed,ed->e", predictions, true_vectors) + bias_offsets[examples[2]]
    )
    grad_noise = -prob_true(
        noise_vectors @ grouped.transpose(0, 2, 1) + bias_offsets[noise][:, :, None]
    )
    grad_predictions = grad_true[:, None] * true_vectors + (
        grad_noise.transpose(0, 2, 1) @ noise_vectors
    ).reshape(predictions.shape)

    gradient = np.zeros_like(model.parameters)
    grad_contexts, grad_positions, grad_targets, grad_bias_offsets = model.parts(
        gradient
    )
    grad_positions[:] = context_vectors.transpose(0, 2, 1) @ grad_predictions
    _scatter_add_rows(
        grad_contexts, examples[:2], grad_predictions @ positions.transpose(0, 2, 1)
    )
    _scatter_add_rows(grad_targets, examples[2], grad_true[:, None] * predictions)
    _scatter_add_rows(grad_targets, noise, grad_noise @ grouped)
    np.add.at(grad_bias_offsets, examples[2], grad_true)
    np.add.at(grad_bias_offsets, noise.ravel(), grad_noise.sum(axis=2).ravel())
    return gradient


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``rows`` of ``matrix`` in place, using flat indices because ``np.add.at`` is only fast in 1-D."""
    flat_indices = np.arange(matrix.size).reshape(matrix.shape).take(rows, axis=0)
    np.add.at(matrix.ravel(), flat_indices.ravel(), values.ravel())


class Scorer:
    """Computes exactly normalised log-probabilities with a hierarchical softmax, avoiding a sum over the vocabulary.

    Each probability factorises as P(class) * P(group | class) * P(target | group) (Goodman, "Classes for Fast Maximum
    Entropy Training", 2001). Classes cluster targets by embedding, and groups split a class by frequency. Both are
    scored using the weighted mean of their members, so the product approximates a full softmax. For small
    vocabularies it is exactly a full softmax.
    """

    def __init__(self, model: LogBilinear):
        contexts, positions, targets, bias_offsets = model.parts(model.parameters)
        self._contexts = contexts.copy()
        self._positions = positions.copy()
        if len(targets) <= _SMALL_VOCAB_THRESHOLD:
            classes = [[np.arange(len(targets))]]
        else:
            classes = [
                _group_by_frequency(members, model.unigram)
                for members in _cluster_vectors(targets, model.unigram)
            ]
        groups = [group for class_groups in classes for group in class_groups]
        order = np.concatenate(groups)
        self._places = np.argsort(order).astype(np.int32)

        # Each level, from targets up to classes, stores its node vectors (bias appended) and its softmax boundaries.
        self._levels = []
        vectors, probs = (
            np.column_stack([targets, bias_offsets])[order],
            model.unigram[order],
        )
        for parents in (groups, classes, [classes]):
            bounds = np.cumsum([0, *map(len, parents)])
            parent_probs = np.add.reduceat(probs, bounds[:-1])
            weights = probs / np.repeat(parent_probs, np.diff(bounds))
            means = np.array(
                [
                    weights[start:end] @ vectors[start:end]
                    for start, end in pairwise(bounds)
                ],
                np.float32,
            )
            vectors[:, -1] += np.log(weights)
            self._levels.append((vectors, bounds))
            vectors, probs = means, parent_probs

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        order = np.argsort(self._places[examples[2]])
        batches = [
            slice(start, start + _BATCH_SIZE)
            for start in range(0, len(order), _BATCH_SIZE)
        ]
        predictions = np.ones((len(order), self._contexts.shape[1] + 1), np.float32)
        for batch in batches:
            second_last, last = (
                self._contexts.take(examples[:2].take(order[batch], axis=1), axis=0)
                @ self._positions
            )
            predictions[batch, :-1] = second_last + last
        node_ids = self._places[examples[2][order]]
        log_probs = np.zeros(len(order))
        for vectors, node_bounds in self._levels:
            example_bounds = np.searchsorted(node_ids, node_bounds)
            for batch in batches:
                log_probs[batch] += np.einsum(
                    "ed,ed->e",
                    predictions[batch],
                    vectors.take(node_ids[batch], axis=0),
                )
            log_probs -= _compute_log_normalizers(
                predictions, example_bounds, vectors, node_bounds
            )
            node_ids = np.repeat(
                np.arange(len(node_bounds) - 1), np.diff(example_bounds)
            )
        log_probs[order] = log_probs.copy()
        return log_probs


def _compute_log_normalizers(
    predictions: np.ndarray,
    example_bounds: np.ndarray,
    vectors: np.ndarray,
    node_bounds: np.ndarray,
) -> np.ndarray:
    """Compute each log softmax denominator. The bounds split ``predictions`` and ``vectors`` by parent node."""
    sums = np.empty(len(predictions), predictions.dtype)
    active = np.flatnonzero(np.diff(example_bounds))
    ones = np.ones(np.diff(node_bounds).max(), predictions.dtype)
    segments = np.column_stack(
        [
            example_bounds[active],
            example_bounds[active + 1],
            node_bounds[active],
            node_bounds[active + 1],
        ]
    )
    with np.errstate(all="ignore"):
        for start, end, node_start, node_end in segments.tolist():
            batch_size = max(_SCORE_BATCH_SIZE // (node_end - node_start), 1)
            for batch_start in range(start, end, batch_size):
                batch = slice(batch_start, min(batch_start + batch_size, end))
                logits = vectors[node_start:node_end].dot(predictions[batch].T)
                sums[batch] = ones[: node_end - node_start].dot(
                    np.exp(logits, out=logits)
                )
        log_normalizers = np.log(sums)
    if predictions.dtype == np.float32 and not np.isfinite(log_normalizers).all():
        return _compute_log_normalizers(
            predictions.astype(np.float64), example_bounds, vectors, node_bounds
        )
    return log_normalizers


def _cluster_vectors(vectors: np.ndarray, probs: np.ndarray) -> list[np.ndarray]:
    """Cluster rows by repeatedly bisecting the cluster with the most weighted scatter along its principal axis."""

    def make_heap_entry(members: np.ndarray) -> tuple:
        deviations = vectors.take(members, axis=0)
        weights = probs[members].astype(np.float32)
        deviations -= weights @ deviations / weights.sum()
        deviations *= np.sqrt(weights)[:, None]
        eigenvalues, eigenvectors = np.linalg.eigh(deviations.T @ deviations)
        split_mask = deviations @ eigenvectors[:, -1] > 0
        return (
            -eigenvalues[-1] if split_mask.any() and not split_mask.all() else 0,
            members[0],
            members,
            split_mask,
        )

    heap = [make_heap_entry(np.arange(len(vectors)))]
    while len(heap) < _NUM_CLASSES and heap[0][0] < 0:
        _, _, members, split_mask = heapq.heappop(heap)
        for subcluster in (members[split_mask], members[~split_mask]):
            heapq.heappush(heap, make_heap_entry(subcluster))
    return [members for _, _, members, _ in heap]


def _group_by_frequency(members: np.ndarray, probs: np.ndarray) -> list[np.ndarray]:
    """Split ``members`` into groups with equal sums of sqrt(probability), which minimises the expected group size."""
    members = members[np.argsort(-probs[members], kind="stable")]
    cumulative_sqrt = np.cumsum(np.sqrt(probs[members] / probs[members].sum()))
    group_ids = np.ceil(
        cumulative_sqrt / cumulative_sqrt[-1] * math.ceil(cumulative_sqrt[-1] / 2)
    )
    return np.split(members, np.flatnonzero(mark_run_starts(group_ids))[1:])

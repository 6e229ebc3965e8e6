"""NumPy training and inference for a hashed maximum-entropy model over token slots.

A slot is ``BRANCHING_FACTOR * class + member``, and its probability is P(class) * P(member | class).
Both factors are softmaxes over sums of rows from one weight table. The rows are selected by hashing
the preceding slots into a bigram, a trigram and two skip-gram features.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from macroloom.llm.arrays import Ragged, positions_in_rows

BRANCHING_FACTOR = 32
N_SLOTS = BRANCHING_FACTOR * BRANCHING_FACTOR

# The context positions that each feature uses, as lags from the current token.
_FEATURE_LAGS = ((1,), (1, 2), (2,), (3,))
_MAX_LAG = max(map(max, _FEATURE_LAGS))
_PADDING_SLOT = N_SLOTS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ONES = np.ones(BRANCHING_FACTOR, np.float32)
_BATCH_SIZE = 2048
_HASH_BATCH_TOKENS = 4 * _BATCH_SIZE
_ROW_DTYPE = f"V{4 * BRANCHING_FACTOR}"
_BATCH_INDICES = np.arange(_BATCH_SIZE, dtype=np.int16)
_N_LANES = BRANCHING_FACTOR // 2
_LANES = np.tile(np.arange(_N_LANES), _BATCH_SIZE)
# A row's step size decays with the square root of its visit count plus this prior.
_PRIOR_VISITS = 16
# Logits are clipped to keep exponentials finite in float32.
_MAX_LOGIT = 40


@dataclass(frozen=True)
class SlotModel:
    """Model parameters. ``biases`` row 0 is for classes, and row ``c + 1`` for members of ``c``."""

    biases: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def of_frequencies(cls, masses: np.ndarray, hash_bits: int) -> "SlotModel":
        """Create a unigram model, whose maximum-entropy biases are the log frequencies."""
        member_masses = masses.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR)
        mass_table = np.vstack([member_masses.sum(axis=1), member_masses])
        biases = np.log(mass_table / mass_table.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        n_rows = 1 << hash_bits
        return cls(
            biases,
            np.zeros((n_rows, BRANCHING_FACTOR), np.float32),
            np.zeros(n_rows, np.float32),
        )

    def log10_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the log10 probability of each slot in the texts, given the preceding slots."""
        model = replace(self, weights=_cache_aligned_copy(self.weights))
        probs = [np.ones(0)]
        buffer = _allocate_batch_buffer()
        for feature_rows, softmax_ids, targets in self._batches(texts):
            exp_logits = model._odds(feature_rows, softmax_ids, buffer)
            probs.append(
                exp_logits.take(targets) / (exp_logits @ _ONES).astype(np.float64)
            )
        log_probs = np.log10(np.concatenate(probs))
        return log_probs[::2] + log_probs[1::2]

    def trained_on(self, texts: Ragged, learning_rate: float) -> "SlotModel":
        """Return a new model after one epoch of minibatch gradient ascent on the log-likelihood."""
        # An unpickled array has its own dtype instance, for which np.add.at has no fast path.
        weights = _cache_aligned_copy(self.weights)
        visits = self.visits.view(np.float32).copy()
        model = SlotModel(self.biases, weights, visits)
        buffer = _allocate_batch_buffer()
        update_buffer = _allocate_batch_buffer()
        last_writer = np.empty(len(weights), np.int16)
        for feature_rows, softmax_ids, targets in model._batches(texts):
            scaled_gradient = model._odds(feature_rows, softmax_ids, buffer)
            normalizers = scaled_gradient @ _ONES
            # This gives the gradient times -normalizers. The step sizes cancel that factor.
            scaled_gradient.ravel()[targets] -= normalizers
            np.add.at(visits, feature_rows.ravel(), np.float32(1))
            step_sizes = (
                -learning_rate
                / normalizers
                / np.sqrt(visits.take(feature_rows) + _PRIOR_VISITS)
            )
            updates = update_buffer[: len(softmax_ids)]
            # Reverse the batch so that floating-point sums accumulate in text order.
            for row_indices, row_step_sizes in zip(
                feature_rows[:, ::-1].copy(), step_sizes[:, ::-1], strict=True
            ):
                np.einsum(
                    "c,cw->cw", row_step_sizes, scaled_gradient[::-1], out=updates
                )
                _scatter_add_rows(
                    weights,
                    row_indices,
                    updates,
                    buffer[: len(softmax_ids)],
                    last_writer,
                )
        return model

    def _batches(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield minibatches of weight rows per feature, softmax ids and flat target indices.

        Each token contributes two predictions: its class, and its member within that class.
        """
        slots = np.concatenate([np.zeros(_MAX_LAG, texts.values.dtype), texts.values])
        positions = np.minimum(positions_in_rows(texts.offsets), _MAX_LAG).astype(
            np.int8
        )
        shift = np.uint64(65 - len(self.weights).bit_length())
        row_offsets = np.arange(2 * _HASH_BATCH_TOKENS) % _BATCH_SIZE * BRANCHING_FACTOR
        for start in range(0, len(positions), _HASH_BATCH_TOKENS):
            chunk_positions = positions[start : start + _HASH_BATCH_TOKENS]
            window = slots[start : start + len(chunk_positions) + _MAX_LAG].astype(
                np.int32
            )
            classes = window[_MAX_LAG:] // BRANCHING_FACTOR
            members = window[_MAX_LAG:] & (BRANCHING_FACTOR - 1)
            softmax_ids = np.column_stack(
                [np.zeros(len(chunk_positions), np.int64), classes + 1]
            ).ravel()
            targets = (
                np.column_stack([classes, members]).ravel()
                + row_offsets[: len(softmax_ids)]
            )
            keys = (
                _encode_contexts(window, chunk_positions) * (BRANCHING_FACTOR + 1)
            ).repeat(2, axis=1) + softmax_ids
            hashes = keys.view(np.uint64)
            hashes *= _HASH_MULTIPLIER
            hashes >>= shift
            for batch_start in range(0, len(softmax_ids), _BATCH_SIZE):
                batch = slice(batch_start, batch_start + _BATCH_SIZE)
                yield hashes[:, batch].view(np.int64), softmax_ids[batch], targets[
                    batch
                ]

    def _odds(
        self, feature_rows: np.ndarray, softmax_ids: np.ndarray, buffer: np.ndarray
    ) -> np.ndarray:
        logits = self.biases.take(softmax_ids, axis=0)
        for row_indices in feature_rows:
            logits += self.weights.take(
                row_indices, axis=0, out=buffer[: len(row_indices)], mode="clip"
            )
        return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _cache_aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a cache-aligned copy, so that each row spans two cache lines instead of three."""
    padded = np.empty(table.size + BRANCHING_FACTOR, np.float32)
    start = -padded.ctypes.data // padded.itemsize % BRANCHING_FACTOR
    aligned = padded[start : start + table.size].reshape(table.shape)
    aligned[:] = table
    return aligned


def _allocate_batch_buffer() -> np.ndarray:
    return _cache_aligned_copy(np.zeros((_BATCH_SIZE, BRANCHING_FACTOR), np.float32))


def _scatter_add_rows(
    table: np.ndarray,
    row_indices: np.ndarray,
    updates: np.ndarray,
    buffer: np.ndarray,
    last_writer: np.ndarray,
) -> None:
    """Add ``updates`` to the given rows of ``table`` in place, in reverse order.

    ``np.add.at`` works element by element, so one update per row is written in bulk and only the
    duplicate indices fall back to it. ``buffer`` has the shape of ``updates``, and ``last_writer``
    has the length of ``table``. Both are overwritten.
    """
    table.take(row_indices, axis=0, out=buffer, mode="clip")
    buffer += updates
    table.view(_ROW_DTYPE).put(row_indices, buffer.view(_ROW_DTYPE))
    update_indices = _BATCH_INDICES[: len(row_indices)]
    last_writer.put(row_indices, update_indices)
    overwritten = np.flatnonzero(last_writer.take(row_indices) != update_indices)[::-1]
    # Adding two weights as one complex number halves the cost of the scatter-add.
    flat_indices = (row_indices.take(overwritten) * _N_LANES).repeat(_N_LANES)
    flat_indices += _LANES[: len(flat_indices)]
    remaining_updates = updates.take(overwritten, axis=0).view(np.complex64)
    np.add.at(table.view(np.complex64).ravel(), flat_indices, remaining_updates.ravel())


def _encode_contexts(window: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a context id per feature and token. ``window`` also includes the preceding slots."""
    contexts = np.zeros((len(_FEATURE_LAGS), len(positions)), np.int32)
    for feature, lags in enumerate(_FEATURE_LAGS):
        for lag in lags:
            slot = np.where(
                positions < lag, _PADDING_SLOT, window[_MAX_LAG - lag : -lag]
            )
            contexts[feature] = contexts[feature] * (N_SLOTS + 1) + slot
        contexts[feature] = contexts[feature] * len(_FEATURE_LAGS) + feature
    return contexts

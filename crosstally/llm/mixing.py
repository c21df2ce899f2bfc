"""Vectorised bit-level logistic context mixing (Mahoney 2005).

A *gram* is a byte and the five preceding bytes, packed into one integer. Arrays have one row per gram and one column
per bit of its last byte. All predictions are log odds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crosstally.llm.logistic import sigmoid
from crosstally.llm.words import scramble

# Context length of each predictor, in bytes.
ORDERS = (1, 2, 3, 4, 5)

# Up to this order, there are few enough contexts for every shard to count all of them.
SHORT_ORDER = 2

# Grams and their occurrence counts.
GramCounts = tuple[np.ndarray, np.ndarray]

# The mixer selects a weight set by bit position and by the confidence levels of the two longest contexts.
_LEVELS = 8
_GATES = 8 * _LEVELS * _LEVELS

# The refiner stores one correction per bit prefix and integer log-odds bin, up to this magnitude.
_REFINER_RANGE = 12
_REFINER_CELLS = 256 * 2 * _REFINER_RANGE

PARAMETERS = len(ORDERS) * _GATES + _REFINER_CELLS

_PSEUDO_COUNT = 0.2
_SLOTS_PER_GRAM = 24
_GRAMS_PER_UPDATE = 512
_LEARNING_RATE = 0.05

# The final mixer updates every _ADAPT_BYTES of a document. An initial gradient magnitude damps its first steps.
_ADAPT_BYTES = 256
_ADAPT_RATE = 0.2
_ADAPT_DAMPING = 400.0

# Batch sizes chosen to keep the arrays in the CPU cache.
_GRAM_BATCH_SIZE = 4096
_DOCUMENT_BATCH_SIZE = 16

_SHIFTS = np.arange(7, -1, -1)
_BITS = np.arange(256)[:, None] >> _SHIFTS & 1
_SIGNS = (2 * _BITS - 1).astype(np.float32)
# For each bit of a byte, the preceding bits with a leading sentinel 1.
_BIT_PREFIXES = np.arange(256, 512)[:, None] >> (_SHIFTS + 1)


class BitCounts:
    """Context predictors backed by a hash table of zero and one counts per context, sized to fit the input.

    Orders up to `SHORT_ORDER` are counted from ``short``, and higher orders from ``long`` if it is given.
    """

    def __init__(self, short: GramCounts, long: GramCounts | None = None) -> None:
        num_grams = len(short[0]) + (len(long[0]) if long else 0)
        self._counts = np.zeros((1 << (_SLOTS_PER_GRAM * num_grams).bit_length(), 2))
        for order in ORDERS if long else ORDERS[:SHORT_ORDER]:
            grams, occurrences = short if order <= SHORT_ORDER else long
            indices = 2 * self._slots(grams, order) + _BITS[grams & 255]
            np.add.at(
                self._counts.ravel(),
                indices.ravel(),
                np.repeat(occurrences.astype(float), 8),
            )

    def predict(
        self, grams: np.ndarray, order: int, leave_out: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bit's log odds and confidence level for one order. ``leave_out`` excludes the bit's own count."""
        zeros, ones = self._counts.take(self._slots(grams, order), axis=0).transpose(
            2, 0, 1
        )
        if leave_out:
            zeros = zeros - (1 - _BITS[grams & 255])
            ones = ones - _BITS[grams & 255]
        levels = np.minimum(np.log2(zeros + ones + 1), _LEVELS - 1).astype(np.intp)
        return np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)), levels

    def fallback(self) -> np.ndarray:
        """Return the lowest-order log odds of the second byte's bits, for every byte pair."""
        pairs = np.arange(256 * 256)
        return (
            self.predict(pairs, ORDERS[0])[0].astype(np.float32) * _SIGNS[pairs & 255]
        )

    def _slots(self, grams: np.ndarray, order: int) -> np.ndarray:
        context_hashes = scramble((grams >> 8) % 256**order * 8 + order).view(np.int64)
        return (context_hashes[:, None] + _BIT_PREFIXES[grams & 255]) & (
            len(self._counts) - 1
        )


@dataclass(frozen=True)
class Mixer:
    """A gated mixture of the predictors, refined by an adaptive probability map."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        return cls(
            np.repeat(
                np.float32([1 / len(ORDERS), 0]), [len(ORDERS) * _GATES, _REFINER_CELLS]
            )
        )

    @classmethod
    def learn(cls, gram_counts: GramCounts, bit_counts: BitCounts) -> Mixer:
        """Train a mixer with one pass of online gradient descent (AdaGrad) over the grams in hash order.

        Uses leave-one-out predictions, since long contexts would otherwise appear perfectly accurate.
        """
        mixer = cls.untrained()
        grad_sq_sum = np.ones(PARAMETERS)
        order = np.argsort(scramble(gram_counts[0]))
        for start in range(0, len(order), _GRAMS_PER_UPDATE):
            grams, occurrences = (
                values[order[start : start + _GRAMS_PER_UPDATE]]
                for values in gram_counts
            )
            inputs, gates, mixed, cells, refined = mixer._mix(
                grams, bit_counts, leave_out=True
            )
            errors = [
                (_BITS[grams & 255] - sigmoid(log_odds)) * occurrences[:, None]
                for log_odds in (mixed, refined)
            ]
            weight_grads = [
                np.bincount(gates.ravel(), (errors[0] * x).ravel(), _GATES)
                for x in inputs
            ]
            gradient = np.concatenate(
                [
                    *weight_grads,
                    np.bincount(cells.ravel(), errors[1].ravel(), _REFINER_CELLS),
                ]
            )
            grad_sq_sum += gradient**2
            mixer.parameters[:] += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return mixer

    def predict(self, grams: np.ndarray, bit_counts: BitCounts) -> np.ndarray:
        """Return the log odds that the refined mixture assigns to the observed bits."""
        batches = np.array_split(grams, len(grams) // _GRAM_BATCH_SIZE + 1)
        return np.concatenate(
            [
                self._mix(batch, bit_counts)[-1] * _SIGNS[batch & 255]
                for batch in batches
            ]
        )

    def _mix(
        self, grams: np.ndarray, bit_counts: BitCounts, leave_out: bool = False
    ) -> tuple:
        """Return each bit's inputs, gate index, mixed log odds, refiner cell index and refined log odds."""
        inputs, levels = zip(
            *(bit_counts.predict(grams, order, leave_out) for order in ORDERS)
        )
        weights, corrections = np.split(self.parameters, [len(ORDERS) * _GATES])
        gates = (levels[-2] * _LEVELS + levels[-1]) * 8 + _SHIFTS
        mixed = sum(
            gate_weights[gates] * x
            for gate_weights, x in zip(weights.reshape(-1, _GATES), inputs)
        )
        bins = np.clip(mixed + _REFINER_RANGE, 0, 2 * _REFINER_RANGE - 1).astype(
            np.intp
        )
        cells = bins * 256 + _BIT_PREFIXES[grams & 255]
        return inputs, gates, mixed, cells, mixed + corrections[cells]


def compute_code_lengths(
    log_odds: np.ndarray, fallback: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the arithmetic code length of each document, in bits.

    ``lengths`` holds the document sizes in bytes, and ``indices`` maps each byte to its row of predictions.

    A final mixer combines the model's ``log_odds`` with the ``fallback``. It starts each document with all weight on
    the model and adapts online as the document is coded. No state is shared between documents.
    """
    # An extra row of zero log odds pads the ends of documents. It costs one bit per bit and has zero gradient.
    predictions = np.zeros((2, len(log_odds) + 1, 8), np.float32)
    predictions[0, :-1], predictions[1, :-1] = log_odds, fallback
    order = np.argsort(lengths)
    starts = np.cumsum(lengths) - lengths
    code_lengths = np.zeros(len(lengths))
    for batch_start in range(0, len(order), _DOCUMENT_BATCH_SIZE):
        batch = order[batch_start : batch_start + _DOCUMENT_BATCH_SIZE]
        code_lengths[batch] = _compute_batch_code_lengths(
            predictions, indices, starts[batch], lengths[batch]
        )
    return code_lengths


def _compute_batch_code_lengths(
    predictions: np.ndarray,
    indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute code lengths for documents sorted by ascending length, updating their weights after each chunk."""
    weights = np.repeat(np.float32([[1], [0]]), len(lengths), axis=1)
    grad_sq_sum = np.full_like(weights, _ADAPT_DAMPING**2)
    nats = np.zeros(len(lengths))
    for position in range(0, lengths[-1], _ADAPT_BYTES):
        active = slice(np.searchsorted(lengths, position, "right"), None)
        offsets = position + np.arange(_ADAPT_BYTES)
        rows = np.where(
            offsets < lengths[active, None],
            indices.take(starts[active, None] + offsets, mode="clip"),
            -1,
        )
        inputs = predictions.take(rows, axis=1).reshape(2, len(rows), -1)
        inverse_odds = np.exp(
            np.minimum(-(weights[:, active, None] * inputs).sum(0), 60)
        )
        inverse_probs = inverse_odds + 1
        nats[active] += np.log(inverse_probs).sum(1)
        gradient = (inputs * (inverse_odds / inverse_probs)).sum(2)
        grad_sq_sum[:, active] += gradient**2
        weights[:, active] += _ADAPT_RATE * gradient / np.sqrt(grad_sq_sum[:, active])
    return np.maximum(nats / np.log(2) - 8 * (-lengths % _ADAPT_BYTES), 0)

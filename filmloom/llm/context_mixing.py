"""A bitwise context-mixing text model in the PAQ family (Mahoney, 2005).

Each byte is predicted one bit at a time. For each of its eight bits:

1. one predictor per context order looks up the counts of 0s and 1s that followed its hashed context;
2. two logistic mixers combine these predictions, each using a weight set selected by a gate: one gates on the
   partial byte, the other on the observation counts of the longest contexts;
3. an adaptive probability map (APM) calibrates their mean against the outcomes of similar past predictions;
4. a final mixer combines the three outputs and continues to adapt while scoring a document.

Training is online: text is predicted before it is added to the counts, so the mixers only train on
out-of-sample predictions. Steps 1 to 3 depend only on the last few bytes and are computed once per distinct
n-gram in a block. Each task's learned state is an additive vector, so per-task models are merged by summing.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from filmloom.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
    sigmoid,
)
from filmloom.llm.texts import Texts

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
BOUNDARY = 0xFF
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
# Partial-byte context for each byte value and bit position: a leading 1 followed by the preceding bits.
PARTIAL_BYTES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.intp)

# Predictor and gated mixer hyperparameters. An evidence level is the log2 of a count.
COUNT_PRIOR = 0.2
GATES, SETS_PER_GATE, EVIDENCE_LEVELS = 2, 256, 12
LEARNING_RATE = 0.05
# The APM has an identity prior worth ``MAP_PRIOR`` observations. Its counts decay by ``MAP_MEMORY`` per block.
MAX_LOGIT = 12.0
MAP_POINTS = 25
MAP_PRIOR = 50.0
MAP_MEMORY = 0.7
MAP_IDENTITY = sigmoid(np.linspace(-MAX_LOGIT, MAX_LOGIT, MAP_POINTS))
# The final mixer is reset for each text and takes one gradient step every ``FINAL_STEP_BYTES`` bytes.
FINAL_WEIGHTS = np.array([0.25, 0.25, 0.5], np.float32)
FINAL_RATE = 0.0003
FINAL_MAX_STEP = 0.05
FINAL_STEP_BYTES = 256
DECISION_ONE_HOT = np.eye(8, dtype=np.float32)[:, None]
# Computed in float32 to match the predictions, so that a probability of 0.5 costs exactly one bit.
NATS_PER_BIT = float(np.log(np.float32(2)))

FIRST_BLOCK_BYTES = 256
BLOCK_GROWTH = 0.5
MAX_BLOCK_BYTES = 4 << 20
GRAMS_AT_ONCE, TEXTS_AT_ONCE = 2048, 48
# Slots have no check bits, so a table's load factor is the probability of an undetected hash collision.
SLOTS_PER_CONTEXT = 8


@dataclass(frozen=True)
class Layout:
    """Context orders (lengths in bytes) and log2 hash table sizes, either shared or specified per order."""

    orders: tuple[int, ...] = (0, 1, 2, 3, 4)
    table_bits: int | tuple[int, ...] = 22

    def __post_init__(self):
        if len(self.orders) < 2 or list(self.orders) != sorted(
            set(self.orders) & set(range(8))
        ):
            raise ValueError("orders must be two or more ascending lengths from 0 to 7")

    @cached_property
    def table_bounds(self) -> np.ndarray:
        """Slot offsets of the hash tables. Low orders have few possible contexts, so their table sizes are capped."""
        return lengths_to_offsets(
            1 << np.minimum(self.table_bits, 8 + 10 * np.array(self.orders))
        )

    def grown_for(self, context_counts: Iterable[int]) -> "Layout":
        """Return a copy with each table grown as needed to fit its number of distinct bit-level contexts."""
        required_bits = [
            (SLOTS_PER_CONTEXT * count - 1).bit_length() for count in context_counts
        ]
        return Layout(
            self.orders, tuple(np.maximum(self.table_bits, required_bits).tolist())
        )

    def at_most(self, table_bits: int) -> "Layout":
        """Return a copy with each table's log2 size capped at ``table_bits``."""
        return Layout(
            self.orders,
            tuple(
                np.minimum(self.table_bits, [table_bits] * len(self.orders)).tolist()
            ),
        )

    @cached_property
    def _shapes(self) -> list[tuple[int, ...]]:
        n_slots = int(self.table_bounds[-1])
        gate_shape = (GATES, SETS_PER_GATE)
        return [
            (n_slots, 2),
            (*gate_shape, len(self.orders)),
            (*gate_shape, 1),
            (2, 256, MAP_POINTS),
        ]

    @property
    def size(self) -> int:
        """The length of the state vector."""
        return int(sum(map(np.prod, self._shapes)))

    def parts(self, state: np.ndarray) -> list[np.ndarray]:
        """Split the state vector into views: bit counts, usage-weighted mixer weights, usage counts and APM counts."""
        offsets = lengths_to_offsets(
            np.array([np.prod(shape) for shape in self._shapes])
        )
        return [
            state[start:stop].reshape(shape)
            for start, stop, shape in zip(offsets, offsets[1:], self._shapes)
        ]

    def grams(self, texts: Texts) -> np.ndarray:
        """Pack each byte and end-of-text marker with its longest context into a uint64 n-gram, oldest byte lowest."""
        max_order = self.orders[-1]
        lengths = texts.sizes + 1
        padded = np.insert(texts.codes, np.repeat(texts.bounds, max_order), BOUNDARY)
        padded = np.append(padded, np.zeros(8, np.uint8))
        windows = np.ndarray(len(padded) - 8 - max_order, "<u8", padded, strides=(1,))
        # Only the first boundary byte between two texts is a prediction target.
        padding_starts = texts.bounds[:-1] + max_order * np.arange(len(texts)) + lengths
        is_target = np.ones(len(windows), bool)
        is_target[concat_ranges(padding_starts, np.full(len(texts), max_order - 1))] = (
            False
        )
        ngrams = windows[is_target]
        ngrams &= np.uint64(2 ** (8 * max_order + 8) - 1)
        return ngrams

    def symbols(self, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams >> np.uint64(8 * self.orders[-1])).astype(np.intp)

    def slots(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the hash table slots for the eight predicted bits of each n-gram, with one row per context order."""
        partial_bytes = PARTIAL_BYTES[self.symbols(ngrams)]
        slots = []
        for order, start, stop in zip(
            self.orders, self.table_bounds, self.table_bounds[1:]
        ):
            context = ngrams >> np.uint64(8 * (self.orders[-1] - order)) & np.uint64(
                2 ** (8 * order) - 1
            )
            hashes = mix64(context, order).view(np.int64)[:, None] + partial_bytes
            slots.append(start + (hashes.ravel() & (stop - start - 1)))
        return np.array(slots)


class Model:
    """Predictors, mixers and an APM backed by a flat state vector."""

    def __init__(self, layout: Layout, state: np.ndarray):
        self.layout = layout
        self.counts, self.weighted, self.use, self.map_counts = layout.parts(state)
        prior_weights = np.arange(1, len(layout.orders) + 1, dtype=np.float32) ** 2
        self.weights = (self.weighted + prior_weights / prior_weights.sum()) / (
            self.use + 1
        )
        self._refresh_map()

    def _refresh_map(self) -> None:
        ones, totals = self.map_counts.astype(float)
        probability = np.clip(
            (ones + MAP_PRIOR * MAP_IDENTITY) / (totals + MAP_PRIOR),
            MAP_IDENTITY[0],
            MAP_IDENTITY[-1],
        )
        self.map_logits = (
            np.log(probability / (1 - probability)).astype(np.float32).ravel()
        )

    def _mix(
        self, ngrams: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Return the predictor logits (log-odds of a 1), selected weight set IDs and mixer logits for each bit."""
        counts = self.counts.take(self.layout.slots(ngrams), axis=0)
        zeros, ones = counts[..., 0], counts[..., 1]
        inputs = np.log(
            (ones + np.float32(COUNT_PRIOR)) / (zeros + np.float32(COUNT_PRIOR))
        )
        shorter_level, longest_level = np.minimum(
            np.frexp(zeros[-2:] + ones[-2:])[1], EVIDENCE_LEVELS - 1
        )
        evidence = (longest_level * EVIDENCE_LEVELS + shorter_level).astype(np.intp)
        weight_set_ids = [PARTIAL_BYTES[self.layout.symbols(ngrams)].ravel(), evidence]
        selected_weights = (
            weights.take(set_ids, axis=0)
            for weights, set_ids in zip(self.weights, weight_set_ids)
        )
        mixer_logits = (
            np.einsum("in,ni->n", inputs, weights) for weights in selected_weights
        )
        return (
            inputs,
            weight_set_ids,
            [np.clip(logits, -MAX_LOGIT, MAX_LOGIT) for logits in mixer_logits],
        )

    @staticmethod
    def _map_cells(
        weight_set_ids: list[np.ndarray], mixer_logits: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower APM cell index and the interpolation fraction towards the next cell for each prediction."""
        position = (sum(mixer_logits) / GATES + MAX_LOGIT) * np.float32(
            (MAP_POINTS - 1) / (2 * MAX_LOGIT)
        )
        lower = np.minimum(np.floor(position), MAP_POINTS - 2)
        return weight_set_ids[0] * MAP_POINTS + lower.astype(np.intp), position - lower

    def _margins(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the final mixer's three inputs for each n-gram and bit position, as log-odds of the observed bit."""
        _, weight_set_ids, mixer_logits = self._mix(ngrams)
        cell, fraction = self._map_cells(weight_set_ids, mixer_logits)
        apm_logits = (
            self.map_logits[cell] * (1 - fraction)
            + self.map_logits[cell + 1] * fraction
        )
        signs = BYTE_BITS[self.layout.symbols(ngrams)].astype(np.float32) * 2 - 1
        return (
            np.stack([*mixer_logits, apm_logits], axis=1).reshape(len(ngrams), 8, -1)
            * signs[..., None]
        )

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return each text's code length in bits, including its end marker. Texts are scored independently."""
        encoded = pa.array(self.layout.grams(texts)).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_ids = encoded.indices.to_numpy()
        # The last row stays zero and pads short texts. It costs one bit per prediction and contributes no gradient.
        margins = np.zeros((len(unique_ngrams) + 1, 8, len(FINAL_WEIGHTS)), np.float32)
        for start in range(0, len(unique_ngrams), GRAMS_AT_ONCE):
            margins[:-1][start : start + GRAMS_AT_ONCE] = self._margins(
                unique_ngrams[start : start + GRAMS_AT_ONCE]
            )
        lengths = texts.sizes + 1
        bits = np.zeros(len(texts))
        starts = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths)
        for batch_start in range(0, len(texts), TEXTS_AT_ONCE):
            batch = longest_first[batch_start : batch_start + TEXTS_AT_ONCE]
            bits[batch] = _score_adaptively(
                margins, ngram_ids, starts[batch], lengths[batch]
            )
        return bits


def _score_adaptively(
    margins: np.ndarray, ngram_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return code lengths in bits for a batch of texts sorted by descending length.

    Each chunk is scored before it is used to update the final mixer's weights.
    """
    weights = np.tile(FINAL_WEIGHTS[:, None], (len(starts), 1, 1))
    bits = np.zeros(len(starts))
    for offset in range(0, lengths[0], FINAL_STEP_BYTES):
        n_active = np.count_nonzero(lengths > offset)
        positions = np.arange(offset, offset + FINAL_STEP_BYTES)
        in_bounds = positions < lengths[:n_active, None]
        chunk_ids = np.where(
            in_bounds,
            ngram_ids.take(starts[:n_active, None] + positions, mode="clip"),
            len(margins) - 1,
        )
        inputs = margins.take(chunk_ids, axis=0).reshape(n_active, FINAL_STEP_BYTES, -1)
        # Replicating the weights for each bit position turns this into a much faster matrix multiplication.
        per_bit_weights = (DECISION_ONE_HOT * -weights[:n_active, None]).reshape(
            n_active, -1, 8
        )
        neg_logits = (inputs @ per_bit_weights).reshape(n_active, -1, 1)
        neg_logits[neg_logits > 60] = 60
        inverse_probs = 1 + np.exp(neg_logits, out=neg_logits)
        nats = np.log(inverse_probs).sum(axis=(1, 2), dtype=float)
        bits[:n_active] += nats / NATS_PER_BIT - 8 * (
            FINAL_STEP_BYTES - in_bounds.sum(axis=1)
        )
        gradient = inputs.reshape(n_active, -1, len(FINAL_WEIGHTS)).transpose(
            0, 2, 1
        ) @ (1 - 1 / inverse_probs)
        weights[:n_active] += np.clip(
            FINAL_RATE * gradient, -FINAL_MAX_STEP, FINAL_MAX_STEP
        )
    return bits


class OnlineLearner(Model):
    """A model trained from scratch on a stream of texts."""

    def __init__(self, layout: Layout):
        self._sums = np.zeros(layout.size, np.float32)
        self._bytes_seen = 0
        super().__init__(layout, self._sums)
        self._squared_gradients = np.ones_like(self.weights)

    def _adjust(self, ngrams: np.ndarray, repeats: np.ndarray) -> None:
        """Apply one AdaGrad step to the mixers and update the APM counts."""
        inputs, weight_set_ids, mixer_logits = self._mix(ngrams)
        bits = BYTE_BITS[self.layout.symbols(ngrams)].ravel()
        repeats = np.repeat(repeats, 8)
        for gate, (set_ids, logits) in enumerate(zip(weight_set_ids, mixer_logits)):
            sample_gradients = inputs * (repeats * (bits - sigmoid(logits)))
            gradient = np.array(
                [np.bincount(set_ids, row, SETS_PER_GATE) for row in sample_gradients]
            ).T
            self._squared_gradients[gate] += gradient**2
            self.weights[gate] += (
                LEARNING_RATE * gradient / np.sqrt(self._squared_gradients[gate])
            )
            self.use[gate, :, 0] += np.bincount(set_ids, repeats, SETS_PER_GATE)
        cell, fraction = self._map_cells(weight_set_ids, mixer_logits)
        for counts, increments in zip(self.map_counts, (repeats * bits, repeats)):
            counts += np.bincount(
                cell + (fraction > 0.5), increments, counts.size
            ).reshape(counts.shape)

    def _learn_block(self, block: np.ndarray) -> None:
        block.sort()
        run_starts = np.flatnonzero(run_start_mask(block))
        permutation = np.argsort(mix64(block[run_starts], self._bytes_seen))
        ngrams = block[run_starts][permutation]
        repeats = np.diff(run_starts, append=len(block))[permutation].astype(np.float32)
        batches = [
            slice(start, start + GRAMS_AT_ONCE)
            for start in range(0, len(ngrams), GRAMS_AT_ONCE)
        ]
        self.map_counts *= MAP_MEMORY
        for batch in batches:
            self._adjust(ngrams[batch], repeats[batch])
        self._refresh_map()
        for batch in batches:
            bits = BYTE_BITS[self.layout.symbols(ngrams[batch])].ravel()
            increments = np.repeat(repeats[batch], 8)
            for slots in self.layout.slots(ngrams[batch]):
                np.add.at(self.counts.reshape(-1), 2 * slots + bits, increments)
        self._bytes_seen += len(block)

    def learn(self, texts: Texts) -> None:
        """Train on the texts in blocks, predicting before updating. Block size grows with the number of bytes seen."""
        ngrams = self.layout.grams(texts)
        while len(ngrams):
            block_size = min(
                MAX_BLOCK_BYTES,
                max(FIRST_BLOCK_BYTES, int(BLOCK_GROWTH * self._bytes_seen)),
            )
            block_size = len(ngrams) if len(ngrams) < 1.5 * block_size else block_size
            self._learn_block(ngrams[:block_size])
            ngrams = ngrams[block_size:]

    def load(self) -> float:
        """Return the load factor of the highest-order hash table."""
        zeros, ones = self.counts[self.layout.table_bounds[-2] :].T
        return np.count_nonzero(np.logical_or(zeros, ones)) / len(ones)

    def forget_counts(self) -> None:
        """Reset the count tables, keeping the mixers and the APM."""
        self.counts[:], self._bytes_seen = 0, 0

    def sums(self) -> np.ndarray:
        """Return the state vector. Summing it across learners gives a usage-weighted average of each weight set."""
        self.weighted[:] = self.weights * self.use
        return self._sums

"""Logistic mixer that combines several predictions of a bit into one probability.

The first layer applies gated weights to the corpus tables' logits. The second layer, updated online
as a text is processed, combines them with the match model's prediction from repeats within the
text. A final stage calibrates the result.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from auditloom.llm.bit_predictors import (
    N_MATCHES,
    NIBBLES,
    ODDS_SCALE,
    Contexts,
    Prediction,
    MatchModel,
    match_votes,
)

# Packs a byte's eight float32 logits so they can be copied as a single element.
BYTE_LOGITS = np.dtype("V32")

# Bit offsets in a segment at which the second layer updates. Updates are more frequent at the
# start, when the layer has seen the least data.
_FIRST_UPDATES = (0, 512, 1_536, 3_584)
_BITS_PER_UPDATE = 2_048
_TABLE_RATE, _MAX_TABLE_STEP = 0.002, 0.2
_REPEAT_RATE, _MAX_REPEAT_STEP = 0.015, 1.0
_VOTES = match_votes(np.arange(N_MATCHES)).astype(np.float32).view(BYTE_LOGITS)

_NEWTON_STEPS = 30
_MAX_NEWTON_STEP = 0.5
_SETTLED_STEP = 0.002
# Each Newton step accumulates over chunks of bits small enough to fit in the CPU cache.
_BITS_PER_RUN = 1 << 13
# Strength of regularization toward the untrained parameters; only matters when data is sparse.
_PRIOR_PRECISION = 10.0

# Confidence is binned in half-logit increments up to a cap, separately for each bit position.
_LEVELS = 24
_LEVEL_OFFSETS = (np.arange(8, dtype=np.uint8) * _LEVELS).view(np.uint64)
_MAX_LOGIT = _LEVELS / 2 - 0.01
_STEPS_PER_LOGIT = 32
_MAX_STEPS = int(_MAX_LOGIT * _STEPS_PER_LOGIT)
# The lookup tables are edge-padded by this many entries so that logits rarely need clipping.
_PADDING_STEPS = 8_192


class Mixer(NamedTuple):
    """Parameters of the three mixing stages.

    ``weights`` is indexed by table, gate and bit, ``trust`` holds each source's initial mixing
    weight, and ``corrections`` holds the calibration factors.
    """

    weights: np.ndarray
    trust: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, contexts: Contexts) -> "Mixer":
        """Create a mixer that averages the tables in which a context was found."""
        n_known = np.arange(contexts.n_gates) // (NIBBLES + 1)
        weights = np.tile(
            1 / np.maximum(n_known, 1)[:, None], (contexts.n_orders, 1, 4)
        )
        mix_weights = [1.0] * contexts.n_orders + [0.4]
        return cls(*map(np.float32, (weights, mix_weights, np.ones(8 * _LEVELS))))

    def weighted(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Return one row of weighted logits per table."""
        logits = (self.weights / ODDS_SCALE).take(gates, axis=1).reshape(inputs.shape)
        return np.multiply(logits, inputs, out=logits)

    def byte_weights(self) -> np.ndarray:
        """Return eight packed bit weights for each table and :func:`arrange_by_byte` gate."""
        weights = self.weights / ODDS_SCALE
        nibbles = np.broadcast_arrays(
            weights[:, :: NIBBLES + 1, None], weights[:, None]
        )
        return (
            np.concatenate(nibbles, axis=3).reshape(len(weights), -1).view(BYTE_LOGITS)
        )

    def sources(
        self, inputs: np.ndarray, gates: np.ndarray, votes: np.ndarray
    ) -> np.ndarray:
        """Return one row of weighted logits per table, followed by the match model's votes."""
        return np.vstack([self.weighted(inputs, gates), votes])

    def evidence(
        self, prediction: Prediction, votes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Fit the stages sequentially to a batch of bytes, weighted by occurrence ``counts``.

        Return the normal equations of the fitted parameters. These can be summed across batches
        and solved with :meth:`fitted`.
        """
        _, inputs, gates = prediction
        counts = counts.astype(np.float64).repeat(8)
        weights, mix_weights, corrections = self._by_group()
        groups = np.arange(len(weights)).reshape(-1, 4)[gates].ravel()
        gate_eqs = _build_group_equations(
            weights, inputs / np.float32(ODDS_SCALE), groups, counts
        )
        gated_mixer = self._replace(weights=_solve(gate_eqs, self.weights.shape))
        sources = gated_mixer.sources(inputs, gates, votes)
        mix_eqs = _build_normal_equations(mix_weights[0], sources, counts)
        logits = (_solve(mix_eqs, mix_weights.shape) @ sources).clip(
            -_MAX_LOGIT, _MAX_LOGIT
        )
        calibration_eqs = _build_group_equations(
            corrections, logits, _quantize_logits(logits[0]), counts
        )
        return np.concatenate([gate_eqs, mix_eqs, calibration_eqs], axis=None)

    def fitted(self, equations: np.ndarray) -> "Mixer":
        """Solve summed :meth:`evidence` for a new mixer, weighting each batch by its precision."""
        stages = []
        for params, (n_groups, width) in zip(self, map(np.shape, self._by_group())):
            stage_eqs, equations = np.split(equations, [n_groups * width * (width + 1)])
            stages.append(
                _solve(stage_eqs.reshape(n_groups, width, width + 1), params.shape)
            )
        return Mixer(*stages)

    def _by_group(self) -> tuple[np.ndarray, ...]:
        """Return each stage's parameters, with one row per group applied jointly to a bit."""
        weights = self.weights.reshape(len(self.weights), -1).T
        return weights, self.trust[None], self.corrections[:, None]


class SegmentBatch(NamedTuple):
    """The next segment of each unfinished text, in descending order of text length.

    ``inputs`` and ``gates`` use the :func:`arrange_by_byte` layout, and ``rows`` maps each window
    to its row in those arrays.
    """

    inputs: np.ndarray
    gates: np.ndarray
    windows: list[np.ndarray]
    rows: list[np.ndarray]


class Coder:
    """Computes code lengths with a fitted mixer, looking up each bit's error and cost by logit.

    Logits are quantized symmetrically around zero, so the probabilities of a bit and its
    complement still sum to one.
    """

    def __init__(self, mixer: Mixer):
        self._mixer = mixer
        self._weights = mixer.byte_weights()
        n_tables = len(mixer.weights)
        # Mixing weights are scaled to quantization steps, so mixing yields lookup table offsets.
        self._rates = _STEPS_PER_LOGIT * np.float32(
            [_TABLE_RATE] * n_tables + [_REPEAT_RATE]
        )
        limits = [_MAX_TABLE_STEP] * n_tables + [_MAX_REPEAT_STEP]
        self._limits = _STEPS_PER_LOGIT * np.float32(limits)
        logits = (
            np.arange(-_MAX_STEPS, _MAX_STEPS + 1, dtype=np.float32) / _STEPS_PER_LOGIT
        )
        bit_logits = logits.repeat(8)
        calibrated = bit_logits * mixer.corrections.take(_quantize_logits(bit_logits))
        costs = (np.logaddexp(0, -calibrated) / math.log(2)).reshape(-1, 8).T
        # Both tables store the full range of quantized logits contiguously for each bit position.
        self._missed, self._costs = (
            np.pad(table, ((0, 0), (_PADDING_STEPS, _PADDING_STEPS)), "edge").ravel()
            for table in (np.tile(_missed(logits), (8, 1)), costs)
        )
        self._firsts = (
            np.arange(_BITS_PER_UPDATE) % 8 * (len(self._costs) // 8) + _PADDING_STEPS
        )
        self._largest = np.append(
            np.abs(mixer.weights).max(axis=(1, 2)) * 128 / ODDS_SCALE, 1
        )

    def bits(self, segments: Iterable[Prediction]) -> float:
        """Return a text's code length, updating the mixing weights by online gradient descent."""
        batches = (
            SegmentBatch(
                *arrange_by_byte(seg), [seg.windows], [np.arange(len(seg.windows))]
            )
            for seg in segments
        )
        return float(self.bits_of_each(1, batches)[0])

    def bits_of_each(self, n_texts: int, batches: Iterable[SegmentBatch]) -> np.ndarray:
        """Compute :meth:`bits` for several texts at once, using far fewer NumPy calls."""
        mix_weights = np.tile(_STEPS_PER_LOGIT * self._mixer.trust, (n_texts, 1))
        match_models = [MatchModel() for _ in range(n_texts)]
        totals = np.zeros(n_texts)
        for batch in batches:
            totals[: len(batch.rows)] += self._read(batch, match_models, mix_weights)
        return totals

    def _read(
        self,
        batch: SegmentBatch,
        match_models: list[MatchModel],
        mix_weights: np.ndarray,
    ) -> list[float]:
        """Return each segment's code length, updating its row of ``mix_weights`` in place."""
        lengths = [len(windows) for windows in batch.windows]
        # Padding only follows the end of a text, so it is safe: its cost is excluded and that
        # text's mixing weights are no longer needed.
        rows = np.zeros((n_active := len(lengths), lengths[0]), np.intp)
        matches = np.zeros(rows.shape, np.int8)
        for text_idx, length in enumerate(lengths):
            rows[text_idx, :length] = batch.rows[text_idx]
            matches[text_idx, :length] = match_models[text_idx].matches(
                batch.windows[text_idx]
            )
        costs = np.empty((n_active, 8 * lengths[0]), np.float32)
        for block in _iter_update_blocks(costs.shape[1]):
            while 8 * lengths[n_active - 1] <= block.start:
                n_active -= 1
            selection = slice(n_active), slice(block.start // 8, block.stop // 8)
            sources = self._sources(batch, rows[selection].copy(), matches[selection])
            costs[:n_active, block] = self._mix(sources, mix_weights[:n_active])
        return [
            float(bit_costs[: 8 * length].sum())
            for bit_costs, length in zip(costs, lengths)
        ]

    def _sources(
        self, batch: SegmentBatch, rows: np.ndarray, matches: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`Mixer.sources` for one block of every text."""
        sources = np.empty((len(self._weights) + 1, *rows.shape), BYTE_LOGITS)
        inputs = (
            batch.inputs.take(rows, axis=0, mode="clip")
            .transpose(2, 0, 1)
            .copy()
            .view(np.int8)
        )
        gates = batch.gates.take(rows).astype(np.intp)
        logits = sources.view(np.float32)
        # Process one table at a time so its logits fit in the CPU cache.
        for table_idx, weights in enumerate(self._weights):
            weights.take(gates, out=sources[table_idx], mode="clip")
            logits[table_idx] *= inputs[table_idx].astype(np.float32)
        _VOTES.take(matches, out=sources[-1], mode="clip")
        return logits.swapaxes(0, 1)

    def _mix(self, sources: np.ndarray, mix_weights: np.ndarray) -> np.ndarray:
        """Compute per-bit costs for one block of every text, then update ``mix_weights``."""
        logits = (mix_weights[:, None] @ sources)[:, 0]
        n_bits = sources.shape[2]
        logits += _MAX_STEPS + 0.5
        if (np.abs(mix_weights) @ self._largest).max() > _PADDING_STEPS:
            logits = logits.clip(0, 2 * _MAX_STEPS)
        indices = logits.astype(np.intp)
        indices += self._firsts[:n_bits]
        gradients = (sources @ self._missed.take(indices, mode="clip")[..., None])[
            ..., 0
        ]
        mix_weights += np.minimum(
            np.maximum(self._rates * gradients, -self._limits), self._limits
        )
        return self._costs.take(indices, mode="clip")


def arrange_by_byte(prediction: Prediction) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte's eight log odds into one int64 per table and combine its two nibble gates."""
    _, inputs, gates = prediction
    byte_gates = gates[::2].astype(np.uint16) * (len(inputs) + 1) + gates[1::2]
    return inputs.view(np.int64).T.copy(), byte_gates


def _build_group_equations(
    priors: np.ndarray, inputs: np.ndarray, groups: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Build the normal equations of a separate regression for each group of bits."""
    order = groups.astype(np.uint16).argsort(kind="stable")
    offsets = np.bincount(groups, minlength=len(priors)).cumsum()[:-1]
    grouped = (
        np.split(arr.take(order, axis=-1), offsets, axis=-1) for arr in (inputs, counts)
    )
    return np.stack(list(map(_build_normal_equations, priors, *grouped)))


def _build_normal_equations(
    prior: np.ndarray, inputs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a count-weighted logistic regression and return its normal equations as ``[A | b]``."""
    slices = starmap(
        slice, pairwise((*range(0, len(counts), _BITS_PER_RUN), len(counts)))
    )
    chunks = [
        (np.ascontiguousarray(inputs[:, sl], np.float64), counts[sl]) for sl in slices
    ]
    # Start Newton's method at zero log odds, where curvature is highest and steps are small.
    coefs = np.zeros(len(prior))
    ridge = _PRIOR_PRECISION * np.eye(len(prior))
    for _ in range(_NEWTON_STEPS):
        hessian = ridge.copy()
        gradient = ridge @ (prior - coefs)
        for chunk, weights in chunks:
            error_probs = _missed(coefs @ chunk)
            residuals = weights * error_probs
            hessian += (chunk * (residuals * (1 - error_probs))) @ chunk.T
            gradient += chunk @ residuals
        step = np.linalg.solve(hessian, gradient)
        step_size = np.abs(step).max()
        coefs += step / max(step_size / _MAX_NEWTON_STEP, 1)
        if step_size < _SETTLED_STEP:
            break
    return np.column_stack([hessian, hessian @ coefs])


def _solve(equations: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Solve a stage's per-group equations and return its parameters in the mixer's layout."""
    solution = np.linalg.solve(equations[..., :-1], equations[..., -1:])
    return np.ascontiguousarray(solution.T, np.float32).reshape(shape)


def _iter_update_blocks(n_bits: int) -> Iterator[slice]:
    """Iterate over the slices of a segment's bits between consecutive weight updates."""
    warmup_starts = (start for start in _FIRST_UPDATES if start < n_bits)
    starts = sorted({*warmup_starts, *range(0, n_bits, _BITS_PER_UPDATE)})
    return starmap(slice, pairwise((*starts, n_bits)))


def _quantize_logits(logits: np.ndarray) -> np.ndarray:
    # Eight levels fit in a uint64, so a single addition applies all the bit position offsets.
    return (np.abs((2 * logits).astype(np.int8)).view(np.uint64) + _LEVEL_OFFSETS).view(
        np.uint8
    )


def _missed(logits: np.ndarray) -> np.ndarray:
    """Return the probability assigned to the complement of the observed bit."""
    return 0.5 - 0.5 * np.tanh(0.5 * logits)

"""Logistic mixing of several bit predictors, with weights learned online.

Based on Mahoney, "Adaptive weighing of context models for lossless data compression" (2005). A gate
selects one of several weight vectors for each byte. An adaptive probability map (APM), indexed by
tree node and quantised log-odds, then corrects the residual error of the mixture.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from carbonloom.llm.arrays import gather, concat_ranges
from carbonloom.llm.bit_predictors import (
    N_GATES,
    N_NODES,
    ContextEncoder,
    confidence_bucket,
    log_odds,
)
from carbonloom.llm.context_tables import ContextTable

_MAP_STEPS = 16
_N_CELLS = N_NODES * _MAP_STEPS
_MAX_LOG_ODDS = 15.0
_OPINION_UNIT, _CONFIDENCE_BITS = 2.0**-9, 0b111
# Strength of the prior on the initial values, in units of curvature and of bytes per gate.
_PRIOR_CURVATURE = 30.0
_PRIOR_BYTES = 100.0
_FIRST_STEP_BYTES, _LONGEST_STEP_BYTES = 128, 2048
_MAX_STEP_SIZE = 0.25
_BATCH_BYTES = 1 << 15


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def _map_cell_indices(nodes: np.ndarray, logits: np.ndarray) -> np.ndarray:
    return nodes * _MAP_STEPS + np.clip(
        logits + _MAP_STEPS / 2, 0, _MAP_STEPS - 1
    ).astype(np.int32)


def _quantise_predictions(counts: np.ndarray) -> np.ndarray:
    quantised_logits = (
        np.rint(log_odds(*counts.T) / _OPINION_UNIT).astype(np.int16)
        & ~_CONFIDENCE_BITS
    )
    return quantised_logits | confidence_bucket(counts[:, 0] + counts[:, 1])


class Mixer:
    """Gated mixing weights and an APM, trained with online Newton steps.

    All state is stored as sums in one array: each curvature, and each parameter times its curvature.
    Adding the states of mixers trained on different data gives their precision-weighted mean.
    """

    def __init__(self, n_inputs: int) -> None:
        sizes = [N_GATES, N_GATES * n_inputs, N_GATES * n_inputs**2, _N_CELLS, _N_CELLS]
        self.state = np.zeros(sum(sizes))
        views = np.split(self.state, np.cumsum(sizes)[:-1])
        self._seen = views[0]
        self._map_pull = views[3]
        self._map_curvature = views[4]
        self._pull = views[1].reshape(N_GATES, n_inputs)
        self._curvature = views[2].reshape(N_GATES, n_inputs, n_inputs)
        self._prior = _PRIOR_CURVATURE * np.eye(n_inputs)

    def weights(self) -> np.ndarray:
        """Return one weight vector per gate. Before training, the weights average the predictors."""
        rhs = self._pull + self._prior.mean(axis=1)
        return np.linalg.solve(self._curvature + self._prior, rhs[..., None])[..., 0]

    def corrections(self) -> np.ndarray:
        return self._map_pull / (self._map_curvature + _PRIOR_CURVATURE)

    def step_directions(self) -> np.ndarray:
        """Return the damped inverse of the mean per-byte curvature (Hessian) for each gate."""
        mean_curvature = self._curvature / np.maximum(self._seen, 1)[:, None, None]
        return np.linalg.inv(mean_curvature + self._prior / _PRIOR_BYTES)

    def learn(
        self,
        table: ContextTable,
        windows: np.ndarray,
        frequencies: np.ndarray,
        rare_table: ContextTable | None = None,
    ) -> None:
        """Run one update step on a batch of training windows, weighted by their `frequencies`.

        The counts in `table` and `rare_table` already include these decisions, so each decision is
        subtracted from its own counts (leave-one-out). Otherwise the label would leak and the
        longest context would always appear correct.
        """
        contexts = table.contexts
        longest_first, _, nodes, bits, _ = decisions = contexts.decisions(windows)
        counts = table.look_up(decisions, rare_table) - np.column_stack(
            [1 - bits, bits]
        )
        inputs = log_odds(*counts.T)
        context_counts = counts[-1, : len(windows)].sum(axis=1)
        gates = decisions.spread(
            contexts.first_gates(windows)[longest_first]
            + confidence_bucket(context_counts)
        )
        frequencies = decisions.spread(frequencies[longest_first])

        logits = np.einsum("ij,ij->i", inputs, self.weights()[gates])
        mixed_probs = _sigmoid(logits)
        curvature = frequencies * mixed_probs * (1 - mixed_probs)
        weighted_targets = curvature * logits + frequencies * (bits - mixed_probs)
        for gate in range(N_GATES):
            rows = np.flatnonzero(gates == gate)
            self._seen[gate] += frequencies[rows[rows < len(windows)]].sum()
            self._pull[gate] += weighted_targets[rows] @ inputs[rows]
            self._curvature[gate] += inputs[rows].T * curvature[rows] @ inputs[rows]

        cells = _map_cell_indices(nodes, logits)
        corrections = self.corrections()[cells]
        refined_probs = _sigmoid(logits + corrections)
        # Floor the curvature at the squared error so confident mispredictions don't overshoot.
        curvature = frequencies * np.maximum(
            refined_probs * (1 - refined_probs), (bits - refined_probs) ** 2
        )
        np.add.at(self._map_curvature, cells, curvature)
        np.add.at(
            self._map_pull,
            cells,
            curvature * corrections + frequencies * (bits - refined_probs),
        )


@dataclass(frozen=True)
class MixingModel:
    """The initial state for scoring each text: per-context predictions and trained mixer parameters.

    Scoring is memory-bound, so each prediction is a 16-bit fixed-point number whose low bits hold
    the confidence bucket of its slot. `opinions` holds the predictions for frequent contexts. The
    counts of any remaining contexts stay distributed in the `rare` DataFrame.
    """

    opinions: ContextTable
    weights: np.ndarray
    step_directions: np.ndarray
    corrections: np.ndarray
    rare: DataFrame | None = None

    @classmethod
    def of(
        cls, table: ContextTable, mixer: Mixer, rare_df: DataFrame | None = None
    ) -> MixingModel:
        return cls(
            opinions=table.converted(_quantise_predictions),
            weights=mixer.weights().astype(np.float32),
            step_directions=mixer.step_directions(),
            corrections=mixer.corrections().astype(np.float32),
            rare=rare_df,
        )

    @property
    def contexts(self) -> ContextEncoder:
        return self.opinions.contexts

    def code_lengths(
        self,
        windows: np.ndarray,
        offsets: np.ndarray,
        rare_table: ContextTable | None = None,
    ) -> np.ndarray:
        """Return each text's code length in bits. `rare_table` holds the texts' `rare` context counts.

        Each text has its own copy of the weights, updated after each chunk from that chunk alone, so
        no prediction uses information from the byte being predicted or from any other text.
        """
        if self.rare is not None and rare_table is None:
            raise ValueError(
                "This model has rare contexts, which score_documents looks up"
            )
        rare_table = rare_table and rare_table.converted(_quantise_predictions)
        lengths = np.diff(offsets)
        weights = np.repeat(self.weights.T[:, None], len(lengths), axis=1)
        gate_counts = np.zeros((len(lengths), N_GATES))
        total_bits = np.zeros(len(lengths))
        position = 0
        while len(active := np.flatnonzero(lengths > position)):
            chunk_size = min(position + _FIRST_STEP_BYTES, _LONGEST_STEP_BYTES)
            n_bytes = np.minimum(lengths[active] - position, chunk_size).sum()
            for text_indices in np.array_split(active, -(-n_bytes // _BATCH_BYTES)):
                chunk_lengths = np.minimum(lengths[text_indices] - position, chunk_size)
                chunk = gather(
                    windows,
                    concat_ranges(offsets[text_indices] + position, chunk_lengths),
                )
                chunk_bits, gradients, chunk_gate_counts = self._read(
                    chunk, chunk_lengths, weights[:, text_indices], rare_table
                )
                total_bits[text_indices] += chunk_bits
                gate_counts[text_indices] += chunk_gate_counts
                updates = np.einsum("gij,jtg->itg", self.step_directions, gradients)
                updates /= _PRIOR_BYTES + gate_counts[text_indices]
                weights[:, text_indices] += np.clip(
                    updates, -_MAX_STEP_SIZE, _MAX_STEP_SIZE
                )
            position += chunk_size
        return total_bits

    def _read(
        self,
        windows: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
        rare_table: ContextTable | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score one chunk per text, returning code lengths and per-gate gradients and byte counts."""
        n_gates = len(lengths) * N_GATES
        decisions = self.contexts.decisions(windows)
        predictions = self.opinions.look_up(decisions, rare_table)
        gates = np.repeat(np.arange(0, n_gates, N_GATES), lengths)
        gates = gather(
            gates + self.contexts.first_gates(windows), decisions.longest_first
        )
        gates += predictions[-1, : len(windows)] & _CONFIDENCE_BITS

        inputs = np.multiply(predictions, _OPINION_UNIT, dtype=np.float32)
        selected_weights = decisions.spread(
            np.array([gather(input_weights, gates) for input_weights in weights])
        )
        logits = np.einsum("ij,ij->j", inputs, selected_weights)
        logits += gather(self.corrections, _map_cell_indices(decisions.nodes, logits))
        signs = 2 * decisions.bits - 1
        likelihoods = _sigmoid(signs * logits)
        inputs *= signs * (1 - likelihoods)

        def sum_by_gate(per_byte_values: np.ndarray | None) -> np.ndarray:
            return np.bincount(gates, per_byte_values, n_gates).reshape(-1, N_GATES)

        chunk_bits = -sum_by_gate(decisions.fold(np.log(likelihoods))).sum(
            axis=1
        ) / np.log(2)
        return (
            chunk_bits,
            np.array(list(map(sum_by_gate, decisions.fold(inputs)))),
            sum_by_gate(None),
        )

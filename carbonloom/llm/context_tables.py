"""A hash table of predictor counts, sized to fit its contexts so that no two share a slot.

The hash function is bijective, and each context's full hash is stored as its check bits. A hash maps
to the slot of the context's first decision, and each slot stores the relative offsets of its child
slots for a 0 and a 1. Unseen contexts and decisions map to slot 0, which is always empty.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from itertools import pairwise

import numpy as np
import pyarrow as pa

from carbonloom.llm.arrays import (
    GOLDEN_RATIO_64,
    gather,
    lengths_to_offsets,
    find_run_starts,
    to_list_column,
)
from carbonloom.llm.bit_predictors import N_NODES, ContextEncoder, BinaryDecisions

_CONTEXT_BATCH_SIZE = 1 << 14
_MAX_HASH = np.uint64((1 << 64) - 1)


def _count_decisions(
    encoder: ContextEncoder,
    context_ids: np.ndarray,
    symbols: np.ndarray,
    pair_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 0/1 counts, child offsets and root mask for the slots of a batch of contexts."""
    decisions = encoder.decisions(symbols.astype(np.uint64) << np.uint64(56))
    slot_keys = (
        decisions.spread(context_ids[decisions.longest_first]) * N_NODES
        + decisions.nodes
    )
    slot_keys, slots = np.unique(slot_keys, return_inverse=True)
    edges = 2 * slots + decisions.bits.astype(np.int64)
    counts = np.bincount(
        edges,
        decisions.spread(pair_counts[decisions.longest_first]),
        2 * len(slot_keys),
    )
    child_offsets = np.zeros(len(counts), np.uint8)
    for (_, parent_level), (active, level) in pairwise(decisions.levels):
        child_offsets[edges[parent_level][active]] = (
            slots[level] - slots[parent_level][active]
        )
    return (
        counts.astype(np.float32).reshape(-1, 2),
        child_offsets,
        slot_keys % N_NODES == 0,
    )


class ContextTable:
    """The 0/1 counts of each decision, built from (`context`, `symbol`, `count`) rows.

    `pairs` must include every symbol of each context it contains. Duplicate pairs are counted once.
    """

    def __init__(
        self, encoder: ContextEncoder, pairs: pa.Table | pa.RecordBatch
    ) -> None:
        self.contexts = encoder
        keys, symbols, counts = (
            pairs[name].to_numpy() for name in ("context", "symbol", "count")
        )
        keys = keys.view(np.uint64)
        hashes, first_rows, context_ids = np.unique(
            keys * GOLDEN_RATIO_64, return_index=True, return_inverse=True
        )
        _, unique_rows = np.unique(context_ids * 256 + symbols, return_index=True)

        parts = [
            (np.zeros((1, 2), np.float32), np.zeros(2, np.uint8), np.zeros(1, bool))
        ]
        for indices in np.split(
            unique_rows,
            find_run_starts(context_ids[unique_rows] // _CONTEXT_BATCH_SIZE),
        )[1:]:
            parts.append(
                _count_decisions(
                    encoder, context_ids[indices], symbols[indices], counts[indices]
                )
            )
        self._values, self._steps, is_root = map(np.concatenate, zip(*parts))
        self._roots = np.append(np.flatnonzero(is_root), 0)

        bucket_bits = len(hashes).bit_length() + 1
        self._absent = len(hashes)
        self._shift = np.uint64(64 - bucket_bits)
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=1 << bucket_bits
        )
        self._buckets = lengths_to_offsets(bucket_sizes).astype(np.int32)
        self._hashes = np.append(hashes, _MAX_HASH)

        # Link each context to its next lower-order suffix so most bytes need only one hash lookup.
        keys = keys[first_rows]
        self._shorter = np.full(len(self._hashes), self._absent, np.int32)
        for lower_order, order in pairwise(encoder.orders):
            indices = np.flatnonzero(keys >> np.uint64(8 * order) == 1)
            self._shorter[indices] = self._find(
                keys[indices] >> np.uint64(8 * (order - lower_order))
            )

    def converted(self, convert: Callable[[np.ndarray], np.ndarray]) -> ContextTable:
        """Return a copy with `convert` applied to the values. It must map an empty slot to 0."""
        table = copy(self)
        table._values = convert(self._values)
        return table

    def _find(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys * GOLDEN_RATIO_64
        positions = gather(
            self._buckets, (hashes >> self._shift).view(np.int64)
        ).astype(np.int64)
        stored_hashes = gather(self._hashes, positions)
        pending = np.flatnonzero(stored_hashes < hashes)
        while len(pending):
            positions[pending] += 1
            stored_hashes[pending] = gather(self._hashes, positions[pending])
            pending = pending[stored_hashes[pending] < hashes[pending]]
        positions[stored_hashes != hashes] = self._absent
        return positions

    def _places(self, windows: np.ndarray) -> np.ndarray:
        """Return the table positions of each window's contexts, with one row per order."""
        orders = self.contexts.orders
        get_keys = self.contexts.keys
        positions = np.empty((len(orders), len(windows)), np.int64)
        positions[-1] = self._find(get_keys(windows, orders[-1]))
        for row in reversed(range(len(orders) - 1)):
            positions[row] = gather(self._shorter, positions[row + 1])
            misses = np.flatnonzero(positions[row + 1] == self._absent)
            positions[row, misses] = self._find(get_keys(windows[misses], orders[row]))
        return positions

    def missing(self, windows: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the distinct contexts in each row of windows that are not in this table.

        Assumes the table holds the frequent contexts. The suffixes of a frequent context are at
        least as frequent, so they need no lookup.
        """
        misses = np.arange(len(windows))
        keys = []
        rows = []
        for order in reversed(self.contexts.orders):
            lookup_keys = self.contexts.keys(gather(windows, misses), order)
            absent = np.flatnonzero(self._find(lookup_keys) == self._absent)
            misses = misses[absent]
            keys.append(lookup_keys[absent].view(np.int64))
            rows.append(np.searchsorted(offsets, misses, "right") - 1)
        keys, key_ids = np.unique(np.concatenate(keys), return_inverse=True)
        row_key_pairs = np.unique(np.concatenate(rows) * len(keys) + key_ids)
        rows, key_ids = np.divmod(row_key_pairs, max(len(keys), 1))
        return to_list_column(
            keys[key_ids], np.searchsorted(rows, np.arange(len(offsets)))
        )

    def look_up(
        self, decisions: BinaryDecisions, fallback: ContextTable | None = None
    ) -> np.ndarray:
        """Return each decision's value, one row per order, using `fallback` for `missing` contexts."""
        positions = self._places(decisions.windows)
        bits = decisions.bits.astype(np.int64)
        slots = np.empty((len(positions), len(bits)), np.int64)
        slots[:, : positions.shape[1]] = gather(self._roots, positions)
        for (_, parent_level), (active, level) in pairwise(decisions.levels):
            parents = slots[:, parent_level][:, active]
            edges = parents + bits[parent_level][active]
            edges += parents
            child_offsets = gather(self._steps, edges)
            np.add(parents, child_offsets, out=slots[:, level])
            np.copyto(slots[:, level], 0, where=child_offsets == 0)
        values = self._values.take(slots, axis=0, mode="clip")

        if fallback and len(misses := np.flatnonzero(positions[-1] == self._absent)):
            fallback_decisions = self.contexts.decisions(decisions.windows[misses])
            levels = zip(fallback_decisions.levels, decisions.levels)
            decision_indices = [
                level.start + misses[active] for (active, _), (_, level) in levels
            ]
            values[:, np.concatenate(decision_indices)] += fallback.look_up(
                fallback_decisions
            )
        return values

"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd

from carbonloom.llm.arrays import offsets_to_row_indices, find_run_starts
from carbonloom.llm.texts import TextBatch


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces of a tiktoken rank file, adding all single bytes so any text can be segmented."""
    with open(path, "rb") as rank_file:
        pieces = [
            base64.b64decode(line.split()[0]) for line in rank_file if line.strip()
        ]
    return sorted({*filter(None, pieces), *(bytes([byte]) for byte in range(256))})


class PieceTrie:
    """A prefix tree with vectorised traversal from many text positions. The root is node 0."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self.n_pieces = len(pieces)
        self.piece_at = np.full(len(children) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))
        self._branches = pd.Index(list(children), dtype=np.int64)

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or 0 if there is no such transition."""
        return self._branches.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """A graph with a node per byte boundary of each word and an edge per piece occurrence.

    Edges are sorted by position within the word, then by length. Edges with the same position and
    length belong to different words, so each such group is processed in one vectorised operation.
    """

    def __init__(self, words: TextBatch, trie: PieceTrie) -> None:
        word_indices = offsets_to_row_indices(words.offsets)
        starts = np.arange(len(words.data))
        positions = starts - words.offsets[word_indices]
        remaining_bytes = words.offsets[word_indices + 1] - starts
        nodes, edges = np.zeros_like(starts), []
        for length in count(1):
            nodes = trie.step(nodes, words.data[starts + (length - 1)])
            pieces = trie.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            edges.append(
                (starts[matched], np.full(len(matched), length), pieces[matched])
            )
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
            if not len(active):
                break
            starts, nodes = starts[active], nodes[active]

        starts, lengths, pieces = map(np.concatenate, zip(*edges))
        order = np.argsort(positions.astype(np.uint16)[starts], kind="stable")
        starts, lengths = starts[order], lengths[order]
        self.pieces = pieces[order]
        self.words = word_indices[starts]
        self._tails = starts + self.words
        self._heads = self._tails + lengths
        group_offsets = [
            *find_run_starts(positions[starts] << 16 | lengths).tolist(),
            len(order),
        ]
        self._slabs = list(map(slice, group_offsets, group_offsets[1:]))
        self._first_nodes = words.offsets[:-1] + np.arange(len(words))
        self._last_nodes = words.offsets[1:] + np.arange(len(words))

    def _sums(
        self, weights: np.ndarray, weight_indices: np.ndarray, backward: bool = False
    ) -> np.ndarray:
        """Sum path weights from the word start to each node, or from each node to the end if `backward`.

        Edge `e` has weight `weights[weight_indices[e]]`, which is a scalar or a vector.
        """
        sums = np.zeros((self._last_nodes[-1] + 1, *weights.shape[1:]))
        sums[self._last_nodes if backward else self._first_nodes] = 1
        sources, targets = (
            (self._heads, self._tails) if backward else (self._tails, self._heads)
        )
        for group in reversed(self._slabs) if backward else self._slabs:
            incoming = sums.take(sources[group], axis=0) * weights.take(
                weight_indices[group], axis=0
            )
            sums[targets[group]] = sums.take(targets[group], axis=0) + incoming
        return sums

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, per column of `probabilities`."""
        return np.log(self._sums(probabilities, self.pieces)[self._last_nodes])

    def edge_posteriors(
        self, probabilities: np.ndarray, weight_indices: np.ndarray
    ) -> np.ndarray:
        """Return each edge's posterior, where edge `e` has weight `probabilities[weight_indices[e]]`."""
        forward = self._sums(probabilities, weight_indices)
        backward = self._sums(probabilities, weight_indices, True)
        joint_probs = (
            forward[self._tails] * probabilities[weight_indices] * backward[self._heads]
        )
        return joint_probs / forward[self._last_nodes][self.words]

"""Groups of similar shingle sets, stored as their union plus a shingle-by-member bitmap."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from carbonloom.llm.tasks import Batches, Columns

TOKEN_GROUP_SCHEMA = (
    "group long, content struct<members: binary, union: binary, bits: binary>"
)
LINK_SCHEMA = "node long, leader long, n_links long"

_SHINGLES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class TokenGroup:
    """A group of distinct shingle sets, each with a node id, a copy count and a size."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, members: Sequence[Mapping]) -> TokenGroup:
        shingle_sets = [
            np.frombuffer(member["shingles"], np.int64) for member in members
        ]
        union, row_indices = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        bits = np.zeros((len(union), -(-len(members) // 8)), np.uint8)
        for member_index, member_rows in enumerate(
            np.split(row_indices, np.cumsum(sizes[:-1]))
        ):
            bits[member_rows, member_index // 8] |= 0x80 >> member_index % 8
        nodes, copies = np.array(
            [(member["node"], member["copies"]) for member in members]
        ).T
        return cls(nodes, copies, sizes, union, bits)

    @classmethod
    def load(cls, content: Mapping[str, bytes]) -> TokenGroup:
        members = np.frombuffer(content["members"], np.int64).reshape(3, -1)
        union = np.frombuffer(content["union"], np.int64)
        bits = np.frombuffer(content["bits"], np.uint8).reshape(len(union), -1)
        return cls(*members, union, bits)

    def stored(self) -> dict[str, bytes]:
        members = np.stack([self.nodes, self.copies, self.sizes])
        arrays = {"members": members, "union": self.union, "bits": self.bits}
        return {name: array.tobytes() for name, array in arrays.items()}

    def _membership(self, row_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the selected bitmap rows in chunks, unpacked to 0/1 shingle-by-member matrices."""
        for start in range(0, len(row_indices), _SHINGLES_PER_BATCH):
            packed = self.bits[row_indices[start : start + _SHINGLES_PER_BATCH]]
            yield np.unpackbits(packed, axis=1, count=len(self.nodes))

    def similar_to(self, other: TokenGroup, min_percent: int) -> np.ndarray:
        """Return a boolean matrix marking which members of `other` each member is similar to.

        A member's overlap with the union of `other` is an upper bound on its overlap with any one
        member of `other`. Exact overlaps are computed only where that bound meets the threshold.
        """
        _, self_rows, other_rows = np.intersect1d(
            self.union, other.union, True, return_indices=True
        )
        max_overlaps = sum(
            chunk.sum(axis=0, dtype=np.int64) for chunk in self._membership(self_rows)
        )
        min_union_sizes = np.maximum(self.sizes, other.sizes.min())
        candidates = np.flatnonzero(100 * max_overlaps >= min_percent * min_union_sizes)
        is_similar = np.zeros((len(self.nodes), len(other.nodes)), bool)
        if len(candidates):
            overlaps = sum(
                np.matmul(
                    self_bits[:, candidates].T, other_bits, dtype=np.float32
                ).astype(np.int64)
                for self_bits, other_bits in zip(
                    self._membership(self_rows), other._membership(other_rows)
                )
            )
            union_sizes = self.sizes[candidates, None] + other.sizes - overlaps
            is_similar[candidates] = 100 * overlaps >= min_percent * union_sizes
        return is_similar


def build_groups(batches: Batches) -> Iterator[Columns]:
    """Build a `TOKEN_GROUP_SCHEMA` row from each `group` and its list of `members`."""
    for batch in batches:
        contents = [
            TokenGroup.of(members.as_py()).stored() for members in batch["members"]
        ]
        yield {"group": batch["group"], "content": contents}


def _compute_links(left: TokenGroup, right: TokenGroup, min_percent: int) -> np.ndarray:
    """Return `LINK_SCHEMA` rows: each linked member, its local component's lowest node, its degree.

    This preserves the connected components of the similar pairs in at most one row per member.
    """
    adjacency = left.similar_to(right, min_percent)
    if left is right:
        np.fill_diagonal(adjacency, False)
    left_labels, previous_labels = left.nodes, None
    while not np.array_equal(left_labels, previous_labels):
        propagated = np.where(adjacency, left_labels[:, None], right.nodes).min(axis=0)
        right_labels = np.minimum(right.nodes, propagated)
        propagated = np.where(adjacency, right_labels, left_labels[:, None]).min(axis=1)
        left_labels, previous_labels = np.minimum(left_labels, propagated), left_labels
    links = np.concatenate(
        [
            np.column_stack([left.nodes, left_labels, adjacency @ right.copies]),
            np.column_stack([right.nodes, right_labels, left.copies @ adjacency]),
        ]
    )
    links = links[: len(left.nodes)] if left is right else links
    return links[links[:, 2] > 0]


def open_groups(batches: Batches, min_percent: int) -> Iterator[Columns]:
    """Yield `LINK_SCHEMA` rows between `left` and `right`, or within `left` if `right` is null."""
    for batch in batches:
        links = []
        for left_content, right_content in zip(batch["left"], batch["right"]):
            left = TokenGroup.load(left_content.as_py())
            right = (
                TokenGroup.load(right_content.as_py())
                if right_content.is_valid
                else left
            )
            links.append(_compute_links(left, right, min_percent))
        yield dict(zip(("node", "leader", "n_links"), np.concatenate(links).T))

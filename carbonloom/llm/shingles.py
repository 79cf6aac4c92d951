"""Build shingle sets from texts, and prefix-filter sketches for Jaccard similarity joins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from carbonloom.llm.arrays import lengths_to_offsets, find_run_starts, to_list_column
from carbonloom.llm.tasks import Columns
from carbonloom.llm.texts import TextBatch, hash_ngrams

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, sketch array<long>, min_shared int"
)
SHINGLES_SCHEMA = "shingles binary"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over `width`-word shingles, with a match threshold of `min_percent`.

    Similarity is the intersection size divided by the union size. Texts are split on ASCII
    whitespace, A-Z is lowercased, and shingles are compared by their 64-bit hashes. A text with
    fewer than `width` words yields one shingle, and a text with no words yields none.
    """

    width: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "width must be positive, and min_percent between 1 and 100"
            )

    def sets(self, texts: TextBatch) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = texts.lowered().words()
        hashes = words.hashes()
        offsets = words.offsets.tolist()
        ngram_hashes = hash_ngrams(hashes, self.width)

        def get_distinct_shingles(start: int, end: int) -> np.ndarray:
            if end - start < self.width:
                return hash_ngrams(hashes[start:end], max(end - start, 1)).view(
                    np.int64
                )
            sorted_hashes = np.sort(
                ngram_hashes[start : end - self.width + 1].view(np.int64)
            )
            return sorted_hashes[find_run_starts(sorted_hashes)]

        return list(map(get_distinct_shingles, offsets, offsets[1:]))

    def min_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles each set must share with any similar set."""
        return -(-self.min_percent * sizes // 100)

    def _sketch_sizes(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sketch's length and how many of the lowest shared shingles it must hold."""
        max_unmatched = sizes - self.min_overlap(sizes)
        lengths = np.minimum(sizes, 2 * (max_unmatched + 1))
        return lengths, lengths - max_unmatched

    def describe_sketches(self, texts: TextBatch) -> Columns:
        """Compute the `SKETCH_SCHEMA` columns. A sketch is a prefix of the sorted shingle set.

        The prefix length grows with the set size, so at least `min_shared` of its shingles are
        guaranteed to appear in the sketch of every similar set, even the smallest possible one.
        """
        shingle_sets = self.sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        lengths, _ = self._sketch_sizes(sizes)
        sketches = np.concatenate(
            [shingles[:length] for shingles, length in zip(shingle_sets, lengths)]
        )
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "sketch": to_list_column(sketches, lengths_to_offsets(lengths)),
            "min_shared": self._sketch_sizes(self.min_overlap(sizes))[1],
        }

    def describe_shingles(self, texts: TextBatch) -> Columns:
        return {"shingles": [shingles.tobytes() for shingles in self.sets(texts)]}

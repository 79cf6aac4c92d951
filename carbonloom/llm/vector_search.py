"""Exact nearest-neighbour search by inner product, as a block matrix join on int8 codes.

Queries and candidates are hash-partitioned into blocks, and each pair of query and candidate blocks
forms a tile. The product of their int8 codes approximates each inner product within a bound derived
from the quantisation errors. Only pairs whose upper bound reaches the query's k-th best lower bound
are rescored from the original vectors, so pruning never drops a true neighbour. Each tile emits a
sorted top-k list per query, and the lists are combined by heap merges with bounded fan-in.

The bounds cannot prune duplicate vectors. However, ties go to the smaller id, so only the first k
copies of a vector in a block can appear in any top k, and the rest are dropped from the block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from carbonloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_list_column,
)
from carbonloom.llm.tasks import Batches, Columns, map_batches
from carbonloom.sources.scratch import ScratchSpace, materialise

BLOCK_VALUES = 1 << 18

_LISTS_PER_HEAP = 256
_VALUES_PER_BATCH = 1 << 20
# Inner products of int8 codes are exact in float32 for this many dimensions.
_EXACT_DIMENSIONS = 1024
_ROUNDING_MARGIN = 1e-9
_BLOCK_SCHEMA = "block long, content struct<keys binary, vectors binary, codes binary, measures binary>"
_TOP_K_SCHEMA = "query long, query_id long, own double, part long, scores array<double>, ids array<long>"


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return row-wise inner products, summed in order so equal vectors tie in every tile."""
    n_dims = min(left.shape[1], right.shape[1])
    products = np.multiply(left[:, :n_dims], right[:, :n_dims], dtype=np.float64)
    return np.cumsum(products, axis=1)[:, -1]


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast to float32 if no value changes, since each block is shuffled to many tiles."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def _first_k_duplicate_indices(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the rows with the `k` smallest ids for each distinct vector."""
    row_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    _, group_indices, counts = np.unique(
        row_bytes, return_inverse=True, return_counts=True
    )
    return np.lexsort((ids, group_indices))[concat_ranges(0, counts) < k]


@dataclass(frozen=True)
class VectorBlock:
    """A block of quantised vectors, each equal to `scale * (code + residual)`.

    `norms` holds the L2 norms of the codes, and `errors` bounds those of the residuals.
    """

    rows: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(
        cls, row_ids: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> VectorBlock:
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled)
        norms = np.linalg.norm(codes, axis=1)
        errors = np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_MARGIN * norms
        return cls(
            row_ids, ids, vectors, codes.astype(np.int8), max_abs / 127, norms, errors
        )

    @classmethod
    def load(cls, content: Mapping[str, bytes]) -> VectorBlock:
        row_ids, ids = np.frombuffer(content["keys"], np.int64).reshape(2, -1)
        codes = np.frombuffer(content["codes"], np.int8).reshape(len(ids), -1)
        dtype = f"f{len(content['vectors']) // codes.size}"
        vectors = np.frombuffer(content["vectors"], dtype).reshape(codes.shape)
        return cls(
            row_ids,
            ids,
            vectors,
            codes,
            *np.frombuffer(content["measures"]).reshape(3, -1),
        )

    def stored(self) -> dict[str, bytes]:
        return {
            "keys": np.stack([self.rows, self.ids]).tobytes(),
            "vectors": _downcast_if_lossless(self.vectors).tobytes(),
            "codes": self.codes.tobytes(),
            "measures": np.stack([self.scales, self.norms, self.errors]).tobytes(),
        }

    def __getitem__(self, index: slice | np.ndarray) -> VectorBlock:
        return VectorBlock(*(values[index] for values in vars(self).values()))

    def bounds(self, candidates: VectorBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all inner products, in units of each query's scale."""
        n_dims = min(self.codes.shape[1], candidates.codes.shape[1])
        products = np.float64(0)
        for start in range(0, n_dims, _EXACT_DIMENSIONS):
            dims = slice(start, min(start + _EXACT_DIMENSIONS, n_dims))
            query_codes, candidate_codes = (
                block.codes[:, dims].astype(np.float32) for block in (self, candidates)
            )
            products = products + query_codes @ candidate_codes.T
        max_error = np.outer(self.norms, candidates.errors)
        max_error += np.outer(self.errors, candidates.norms + candidates.errors)
        return (products - max_error) * candidates.scales, (
            products + max_error
        ) * candidates.scales

    def nearest(self, candidates: VectorBlock, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact scores and ids of each vector's top `k`. Needs at least k candidates."""
        lower, upper = self.bounds(candidates)
        query_indices, candidate_indices = np.nonzero(
            upper >= np.partition(lower, -k, axis=1)[:, -k, None]
        )
        n_chunks = 1 + len(query_indices) * self.vectors.shape[1] // _VALUES_PER_BATCH
        chunks = zip(
            np.array_split(query_indices, n_chunks),
            np.array_split(candidate_indices, n_chunks),
        )
        scores = np.concatenate(
            [
                _inner_products(self.vectors[a], candidates.vectors[b]).copy()
                for a, b in chunks
            ]
        )
        ids = candidates.ids[candidate_indices]
        query_starts = np.searchsorted(query_indices, np.arange(len(self.ids)))
        top_k = np.lexsort((ids, -scores, query_indices))[
            query_starts[:, None] + np.arange(k)
        ]
        return scores[top_k], ids[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector_col = col("embedding").cast("array<double>").alias("vector")
    return (
        vectors.select(col("vec_id").cast("long").alias("id"), vector_col)
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
        .withColumn("row", monotonically_increasing_id())
    )


def _quantise_blocks(batches: Batches, k: int | None) -> Iterator[Columns]:
    for batch in batches:
        for block_id, members in zip(batch["block"].to_pylist(), batch["members"]):
            row_ids, ids, embeddings = members.values.flatten()
            lengths = embeddings.value_lengths().to_numpy()
            vectors = np.zeros((len(embeddings), lengths.max()))
            indices = offsets_to_row_indices(
                lengths_to_offsets(lengths)
            ), concat_ranges(0, lengths)
            vectors[indices] = embeddings.flatten().to_numpy()
            block = VectorBlock.quantise(row_ids.to_numpy(), ids.to_numpy(), vectors)
            if k is not None:
                block = block[_first_k_duplicate_indices(block.ids, vectors, k)]
            yield {"block": [block_id], "content": [block.stored()]}


def _build_quantised_blocks(
    vectors: DataFrame, block_values: int, scratch: ScratchSpace, k: int | None = None
) -> tuple[DataFrame, int]:
    """Partition the valid vectors into quantised blocks. Return them and the number of block ids.

    Pass `k` for candidates, so that each block keeps at most `k` copies of any vector.
    """
    valid_df = scratch.table(_filter_valid_vectors(vectors))
    n_values = valid_df.selectExpr("count(*) * nvl(max(size(vector)), 0)").first()[0]
    n_blocks = max(1, -(-n_values // block_values))
    block_id = pmod(xxhash64("row"), lit(n_blocks)).alias("block")
    members = collect_list(struct("row", "id", "vector")).alias("members")
    quantise = partial(_quantise_blocks, k=k)
    return (
        map_batches(valid_df.groupBy(block_id).agg(members), quantise, _BLOCK_SCHEMA),
        n_blocks,
    )


def _search_tiles(batches: Batches, k: int) -> Iterator[Columns]:
    for batch in batches:
        for part, left, right in zip(
            batch["part"].to_pylist(), batch["left"], batch["right"]
        ):
            queries = VectorBlock.load(left.as_py())
            candidates = VectorBlock.load(right.as_py())
            chunk_size = max(1, _VALUES_PER_BATCH // len(candidates.ids))
            for start in range(0, len(queries.ids), chunk_size):
                query_chunk = queries[start : start + chunk_size]
                scores, ids = query_chunk.nearest(
                    candidates, min(k, len(candidates.ids))
                )
                offsets = np.arange(len(ids) + 1) * ids.shape[1]
                yield {
                    "query": query_chunk.rows,
                    "query_id": query_chunk.ids,
                    "own": _inner_products(query_chunk.vectors, query_chunk.vectors),
                    "part": np.full(len(ids), part),
                    "scores": to_list_column(scores.ravel(), offsets),
                    "ids": to_list_column(ids.ravel(), offsets),
                }


def _merge_by_heap(top_k_lists: pa.ListScalar, k: int) -> list[tuple[float, int]]:
    sorted_runs = (zip(part["scores"], part["ids"]) for part in top_k_lists.as_py())
    return list(islice(heapq.merge(*sorted_runs, key=lambda hit: (-hit[0], hit[1])), k))


def _merge_top_k_batches(batches: Batches, k: int) -> Iterator[Columns]:
    for batch in batches:
        scores, ids = zip(
            *(zip(*_merge_by_heap(top_k_lists, k)) for top_k_lists in batch["lists"])
        )
        yield {
            **dict(zip(batch.column_names, batch.columns)),
            "scores": scores,
            "ids": ids,
        }


def _merge_top_k_per_query(top_k_df: DataFrame, n_parts: int, k: int) -> DataFrame:
    """Tree-reduce the top-k lists from one per query and part to one per query."""
    while n_parts > 1:
        n_parts = -(-n_parts // _LISTS_PER_HEAP)
        part = (col("part") % n_parts).alias("part")
        grouped_df = top_k_df.groupBy("query", "query_id", "own", part).agg(
            collect_list(struct("scores", "ids")).alias("lists")
        )
        top_k_df = map_batches(
            grouped_df, partial(_merge_top_k_batches, k=k), _TOP_K_SCHEMA
        )
    return top_k_df


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the `k` nearest candidates per `query_id`, with 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product in double precision, and ties go to the smaller `vec_id`. A query's self-match,
    identified by id and score, is excluded; duplicate rows count as separate rows on either side.
    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite value. Shorter vectors are zero-padded. Each block holds about `block_values`
    values, which affects only performance.
    """
    # Fetch one extra neighbour, since the results may include the query's self-match.
    search_k = k + 1
    with ScratchSpace(queries.sparkSession) as scratch:
        query_blocks, n_query_blocks = _build_quantised_blocks(
            queries, block_values, scratch
        )
        candidate_blocks, n_candidate_blocks = _build_quantised_blocks(
            candidates, block_values, scratch, search_k
        )
        query_blocks = query_blocks.selectExpr(
            "block",
            f"explode(sequence(0L, {n_candidate_blocks - 1})) AS part",
            "content AS left",
        )
        candidate_blocks = candidate_blocks.selectExpr(
            f"explode(sequence(0L, {n_query_blocks - 1})) AS block",
            "block AS part",
            "content AS right",
        )
        tiles = query_blocks.hint("merge").join(candidate_blocks, ["block", "part"])
        top_k_df = map_batches(tiles, partial(_search_tiles, k=search_k), _TOP_K_SCHEMA)
        top_k_df = materialise(
            _merge_top_k_per_query(top_k_df, n_candidate_blocks, search_k)
        )

    self_match_pos = "array_position(zip_with(scores, ids, (s, i) -> s = own AND i = query_id), true)"
    return (
        top_k_df.selectExpr(
            "query_id", "arrays_zip(scores, ids) AS found", f"{self_match_pos} AS own"
        )
        .selectExpr("query_id", "posexplode(filter(found, (x, at) -> at + 1 != own))")
        .filter(col("pos") < k)
        .selectExpr(
            "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
        )
    )

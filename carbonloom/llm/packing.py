"""Best-fit packing of documents into training sequences, in bulk-synchronous rounds.

Only documents longer than a sequence are split, as in Ding et al., "Fewer truncations improve
language modeling" (2024). Each piece longer than half a sequence opens a new sequence. The
remaining pieces are assigned in rounds:

1. Open as many empty sequences as the lower bound for the unassigned pieces requires.
2. Range-partition and sort the unassigned pieces together with the gaps (the free capacity of each
   open sequence), by descending size.
3. Sweep the sorted entries with a stack: each gap is pushed, and each piece pops the top gap, which
   is the smallest free gap that fits it. Pieces competing for a gap are resolved by rank. A running
   sum gives each row's stack height, and rows are paired within each height, so no task has to hold
   the stack in memory.
4. Subtract the assigned lengths from the matched gaps.

The number of unassigned pieces decreases geometrically, and the rounds process only lengths and
row ids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from carbonloom.llm.tokens import ID_BYTES
from carbonloom.operators.frames import (
    create_literal_df,
    get_passthrough_columns,
    quoted,
    union_by_name,
)
from carbonloom.sources.scratch import ScratchSpace, materialise

SEQUENCE_CAPACITY = 2048

_SLOTS_PER_PIECE = 4


def split_into_pieces(
    tokenised_df: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Split each document's `ids` into one row per `piece`, with its `start`, `length` and `ids`.

    Every piece except a document's first has exactly `capacity` ids. Documents with null or empty
    `ids` produce no rows.
    """
    passthrough_cols = map(
        quoted,
        get_passthrough_columns(
            tokenised_df, None, ["piece", "start", "length", "ids"]
        ),
    )
    docs_df = tokenised_df.select(
        struct(*passthrough_cols).alias("row"),
        "ids",
        expr(f"length(ids) DIV {ID_BYTES}").alias("n_ids"),
    )
    return (
        docs_df.filter("n_ids > 0")
        .selectExpr(
            "*",
            f"posexplode(sequence((n_ids - 1) % {capacity} + 1, n_ids, {capacity}))",
        )
        .withColumns({"length": least("col", lit(capacity)), "piece": col("pos")})
        .withColumn("start", expr("col - length"))
        .selectExpr(
            "row.*",
            "piece",
            "start",
            "length",
            f"substring(ids, start * {ID_BYTES} + 1, length * {ID_BYTES}) AS ids",
        )
    )


def _suffix_sums(counts: np.ndarray) -> np.ndarray:
    """Return, for each size, the sum of the counts at that size and all larger sizes."""
    return np.cumsum(counts[::-1])[::-1]


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of unassigned pieces and of gaps, indexed by size."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state_df: DataFrame, capacity: int) -> _SizeHistogram:
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_piece, size, count in (
            state_df.groupBy("is_piece", "size").count().collect()
        ):
            counts[0 if is_piece else 1, size] = count
        return cls(*counts)

    @property
    def lengths(self) -> list[int]:
        return np.flatnonzero(self.pieces).tolist()

    def sequences_needed(self) -> int:
        """Return a lower bound on the number of new sequences required.

        Pieces of at least a given length fit only into gaps of at least that length. Any excess
        over those gaps, in tokens or in piece count, must go into new sequences.
        """
        sizes = np.arange(len(self.gaps))
        capacity = len(self.gaps) - 1
        pieces = _suffix_sums(self.pieces)
        gaps = _suffix_sums(self.gaps)
        excess_tokens = _suffix_sums((self.pieces - self.gaps) * sizes)
        lower_bound = 0
        for min_len in self.lengths:
            # A gap holds at most size // min_len pieces of at least this length.
            excess_pieces = pieces[min_len] - gaps[min_len::min_len].sum()
            lower_bound = max(
                lower_bound,
                -(-excess_tokens[min_len] // capacity),
                -(-excess_pieces // (capacity // min_len)),
            )
        return int(lower_bound)


def _build_sweep_entries(
    state_df: DataFrame, histogram: _SizeHistogram, n_opened: int
) -> DataFrame:
    """Build the sweep input, replicating each gap once per longest piece it fits, up to a cap."""
    min_length = histogram.lengths[0]
    max_length = histogram.lengths[-1]
    n_large_gaps = int(histogram.gaps[max_length:].sum()) + n_opened
    max_slots = _SLOTS_PER_PIECE * -(-int(histogram.pieces.sum()) // n_large_gaps)
    n_slots_expr = (
        f"if(is_piece, 1, greatest(1, least(size DIV {max_length}, {max_slots})))"
    )
    usable_df = state_df.filter(col("size") >= min_length)
    return usable_df.selectExpr(
        "is_piece", "size", f"explode(array_repeat(id, int({n_slots_expr}))) AS id"
    )


def _rank_entries(entries_df: DataFrame) -> DataFrame:
    """Range-partition the entries and add an increasing `rank`, consecutive within a partition."""
    sort_keys = (desc("size"), "is_piece", "id")
    return (
        entries_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": spark_partition_id(), "rank": monotonically_increasing_id()}
        )
    )


def _with_stack_heights(ranked_df: DataFrame) -> DataFrame:
    """Add the stack `height` at which each gap is pushed or each piece pops.

    The running sum is computed across partitions from runs of entries with the same size and type.
    There are at most two runs per size, plus one per partition.
    """
    run_keys = ["range", "size", "is_piece"]
    runs = (
        ranked_df.groupBy(*run_keys)
        .agg(F.min("rank").alias("first"), F.count("*").alias("n"))
        .collect()
    )
    run_starts, height = [], 0
    for *key, first_rank, count in sorted(runs, key=lambda row: row["first"]):
        run_starts.append((*key, first_rank, height))
        height += -count if key[-1] else count
    schema = "range int, size int, is_piece boolean, first long, before long"
    height = expr("if(is_piece, before - (rank - first), before + (rank - first) + 1)")
    run_starts = broadcast(
        create_literal_df(ranked_df.sparkSession, run_starts, schema)
    )
    return ranked_df.join(run_starts, run_keys).withColumn("height", height)


def _match_pieces_to_gaps(ranked_df: DataFrame) -> DataFrame:
    """Return the unmatched pieces and each gap's remaining size, with matched ids in `took`."""
    height_window = Window.partitionBy("height").orderBy("rank")
    next_piece = lead(when(col("is_piece"), struct("id", "size"))).over(height_window)
    return (
        _with_stack_heights(ranked_df)
        .withColumns(
            {
                "taken": next_piece,
                "after_gap": ~lag("is_piece", 1, True).over(height_window),
            }
        )
        .filter("NOT (is_piece AND after_gap)")
        .withColumn("taken", when(~col("is_piece"), col("taken")))
        .groupBy("is_piece", "id", "size")
        .agg(collect_list("taken.id").alias("took"), F.sum("taken.size").alias("used"))
        .selectExpr("is_piece", "id", "int(size - nvl(used, 0)) AS size", "took")
    )


def _assign_sequence_ids(
    items_df: DataFrame, capacity: int, scratch: ScratchSpace
) -> DataFrame:
    """Map each item's `id` to a `sequence_id`, packing the items by `length`."""
    spark = items_df.sparkSession
    [next_id] = items_df.selectExpr("nvl(max(id), 0) + 1").first()
    is_long = 2 * col("length") > capacity
    size = when(is_long, capacity - col("length")).otherwise(col("length")).cast("int")
    state_df = items_df.select((~is_long).alias("is_piece"), "id", size.alias("size"))
    assignment_dfs = [items_df.filter(is_long).selectExpr("id", "id AS sequence_id")]

    while (histogram := _SizeHistogram.of(state_df, capacity)).lengths:
        n_opened = histogram.sequences_needed()
        opened_df = spark.range(next_id, next_id + n_opened)
        opened_df = opened_df.selectExpr(
            "false AS is_piece", "id", f"{capacity} AS size"
        )
        next_id += n_opened

        ranked_df = scratch.table(
            _rank_entries(
                _build_sweep_entries(
                    union_by_name([state_df, opened_df]), histogram, n_opened
                )
            )
        )
        state_df = scratch.table(_match_pieces_to_gaps(ranked_df))
        scratch.release(ranked_df)
        assignment_dfs.append(
            state_df.selectExpr("explode(took) AS id", "id AS sequence_id")
        )
    return union_by_name(assignment_dfs)


def pack_best_fit(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset` within that sequence.

    Pieces are laid out contiguously from offset 0, and sequence ids are arbitrary. Duplicate rows
    are packed like any other row. Rows whose length is null or outside 1 to `capacity` get nulls in
    both columns. Rounds continue until every piece is assigned, and a new sequence is opened only
    when the unassigned pieces cannot all fit into the open ones.
    """
    passthrough_cols = map(
        quoted, get_passthrough_columns(pieces_df, None, ["sequence_id", "offset"])
    )
    wrapped_df = pieces_df.select(struct(*passthrough_cols).alias("row"))
    indexed_df = materialise(wrapped_df.withColumn("id", monotonically_increasing_id()))
    items_df = indexed_df.select("id", "row.length").filter(
        col("length").between(1, capacity)
    )
    with ScratchSpace(pieces_df.sparkSession) as scratch:
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            desc("length"), "id"
        )
        offset = (F.sum("length").over(sequence_window) - col("length")).alias("offset")
        assigned_df = _assign_sequence_ids(items_df, capacity, scratch).join(
            items_df, "id"
        )
        placements_df = materialise(assigned_df.select("id", "sequence_id", offset))
    return indexed_df.join(placements_df, "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the `ids` of the pieces in each `sequence_id` and list their start `offsets`.

    The offsets let an attention mask separate the documents within a sequence.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.offset AS offsets",
        )
    )

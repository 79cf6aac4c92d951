"""Write a corpus as binary token shards, pre-shuffled into training order.

The token ids of all documents are concatenated into one stream and split into fixed-length
sequences. A keyed permutation assigns each sequence a global slot, and each shard stores a range of
slots at a fixed stride, with no header. A trainer therefore gets a global shuffle by reading the
files sequentially, and needs only a slot number to resume.

The corpus is tokenised twice: once to count the tokens in each partition, which determines every
sequence's number, and once to route the sequences to their shards. As a result, the tokens are
shuffled once and stored once, and the texts are never shuffled.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from carbonloom.llm.arrays import to_binary_column
from carbonloom.llm.feistel import FeistelPermutation
from carbonloom.llm.tasks import Batches, Columns, map_batches, iter_text_blocks
from carbonloom.llm.tokens import DocumentEncoder
from carbonloom.sources.filesystem import FileSystem

MANIFEST = "manifest.json"

_FRAGMENT_SCHEMA = "slot long, position long, ids binary"
_INDEX_SCHEMA = "slot long, sequence long, shard string, byte_offset long, n_tokens long, crc32 long"


def _open_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and a path within it."""
    if not re.match(r"[a-z][a-z0-9]*:/", uri):
        return pyarrow.fs.LocalFileSystem(), uri
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
    )


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any sequence, saved alongside the shards as their manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    pad_id: int
    key: str

    @classmethod
    def read(cls, folder: str) -> ShardLayout:
        filesystem, root = _open_filesystem(folder)
        with filesystem.open_input_file(f"{root}/{MANIFEST}") as manifest:
            return cls(**json.loads(manifest.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's number in the token stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def shard_bytes(self, shard_id: int) -> int:
        remaining = self.n_sequences - shard_id * self.sequences_per_shard
        return min(remaining, self.sequences_per_shard) * self.stride

    @staticmethod
    def shard_name(shard_id: int) -> str:
        return f"shard-{shard_id:08d}.bin"


class _PartitionRange(NamedTuple):
    """The range of the token stream produced by one input partition, and its checksum."""

    start: int
    end: int
    checksum: int


def _measure(batches: Batches, encoder: Broadcast) -> Iterator[Columns]:
    n_tokens = checksum = 0
    for texts, _ in iter_text_blocks(batches):
        ids, _ = encoder.value.encode(texts)
        n_tokens = n_tokens + len(ids)
        checksum = zlib.crc32(ids, checksum)
    yield {
        "part": [TaskContext.get().partitionId()],
        "n_tokens": [n_tokens],
        "crc32": [checksum],
    }


def _compute_partition_ranges(
    texts_df: DataFrame, encoder: Broadcast
) -> dict[int, _PartitionRange]:
    schema = "part int, n_tokens long, crc32 long"
    partition_stats = sorted(
        map_batches(texts_df, partial(_measure, encoder=encoder), schema).collect()
    )
    ends = accumulate(row.n_tokens for row in partition_stats)
    return {
        row.part: _PartitionRange(end - row.n_tokens, end, row.crc32)
        for row, end in zip(partition_stats, ends)
    }


def _split_into_fragments(
    batches: Batches,
    encoder: Broadcast,
    stretches: Mapping[int, _PartitionRange],
    layout: ShardLayout,
) -> Iterator[Columns]:
    """Split a partition's ids at sequence boundaries, adding each slot and stream position."""
    partition_range = stretches.get(
        TaskContext.get().partitionId(), _PartitionRange(0, 0, 0)
    )
    position = partition_range.start
    checksum = 0
    sequence_length = layout.sequence_length
    for texts, _ in iter_text_blocks(batches):
        ids, _ = encoder.value.encode(texts)
        start = position
        position = position + len(ids)
        checksum = zlib.crc32(ids, checksum)
        if position > partition_range.end:
            break
        sequence_numbers = np.arange(
            start // sequence_length, (position - 1) // sequence_length + 1
        )
        fragment_starts = np.maximum(sequence_numbers * sequence_length, start)
        yield {
            "slot": layout.permutation.apply(sequence_numbers),
            "position": fragment_starts,
            "ids": to_binary_column(
                ids.astype(layout.dtype), np.append(fragment_starts, position) - start
            ),
        }
    if (position, checksum) != (partition_range.end, partition_range.checksum):
        raise RuntimeError(
            "The documents changed between two reads; save them as a table first"
        )


def _write(batches: Batches, folder: str, layout: ShardLayout) -> Iterator[Columns]:
    """Stream sorted fragments into shards, publishing each atomically so task retries are safe."""
    filesystem, root = _open_filesystem(folder)
    padding = np.full(layout.sequence_length, layout.pad_id, layout.dtype).tobytes()
    fragments = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard_id, shard_fragments in groupby(
        fragments, lambda row: row[0] // layout.sequences_per_shard
    ):
        shard_name = layout.shard_name(shard_id)
        index_rows = []
        temp_path = f"{root}/_{shard_name}.{uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as stream:
            for slot, slot_fragments in groupby(shard_fragments, itemgetter(0)):
                _, positions, ids = zip(*slot_fragments)
                token_bytes = b"".join(ids)
                record = token_bytes + padding[len(token_bytes) :]
                sequence_number = positions[0] // layout.sequence_length
                n_tokens = layout.sequence_length * len(token_bytes) // layout.stride
                index_rows.append(
                    (
                        slot,
                        sequence_number,
                        shard_name,
                        stream.tell(),
                        n_tokens,
                        zlib.crc32(record),
                    )
                )
                stream.write(record)
        filesystem.move(temp_path, f"{root}/{shard_name}")
        yield dict(
            zip(
                (column.split()[0] for column in _INDEX_SCHEMA.split(",")),
                zip(*index_rows),
            )
        )


def write_shards(
    docs_df: DataFrame,
    folder: str,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    encoder: DocumentEncoder | None = None,
) -> DataFrame:
    """Write the shards to a new `folder`, accessible to all executors, and return their index.

    The index is saved in the same folder and has one row per `slot`: its `sequence` number in the
    stream, `shard`, `byte_offset`, `n_tokens` and the `crc32` of its bytes. Token ids are stored in
    two bytes if they fit, otherwise four. The manifest is written last and marks the output as
    complete.

    The stream is ordered by input partition, then by `doc_id`, so the same input and `key` produce
    byte-identical shards. Every row is written, including duplicates; a null text contributes only
    the EOS id. The last sequence is padded with the EOS id, and an empty corpus produces no shards.
    """
    spark = docs_df.sparkSession
    encoder = encoder or DocumentEncoder.from_file()
    filesystem = FileSystem(spark, folder)
    folder = filesystem.create_folder(folder)

    texts_df = docs_df.sortWithinPartitions("doc_id", xxhash64("text"))
    texts_df = texts_df.select(col("text").cast("string"))
    broadcast_encoder = encoder.broadcast(spark)
    partition_ranges = _compute_partition_ranges(texts_df, broadcast_encoder)
    layout = ShardLayout(
        n_tokens=max(
            (token_range.end for token_range in partition_ranges.values()), default=0
        ),
        sequence_length=sequence_length,
        sequences_per_shard=sequences_per_shard,
        dtype="<u2" if encoder.largest_id < 1 << 16 else "<u4",
        pad_id=encoder.end_id,
        key=key,
    )

    # Slots are dense, so whole shards can be range-partitioned evenly without sampling.
    n_partitions = max(
        1, min(layout.n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    partition_id = expr(
        f"int(slot DIV {sequences_per_shard} * {n_partitions} DIV {layout.n_shards})"
    )
    split_fn = partial(
        _split_into_fragments,
        encoder=broadcast_encoder,
        stretches=partition_ranges,
        layout=layout,
    )
    fragments_df = map_batches(texts_df, split_fn, _FRAGMENT_SCHEMA).repartitionById(
        n_partitions, partition_id
    )
    fragments_df = fragments_df.sortWithinPartitions("slot", "position")
    index_df = map_batches(
        fragments_df, partial(_write, folder=folder, layout=layout), _INDEX_SCHEMA
    )
    index_df.write.parquet(f"{folder}/index")
    filesystem.create_text(f"{folder}/{MANIFEST}", json.dumps(asdict(layout), indent=2))
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(
    folder: str, first_slot: int = 0, step: int = 1
) -> Iterator[np.ndarray]:
    """Yield every `step`-th sequence in training order, starting at `first_slot`, without Spark.

    With n trainers, rank r reads its share using `first_slot=r` and `step=n`. Raises `OSError` if
    a shard's size does not match the manifest, since continuing would misalign every later slot.
    """
    if first_slot < 0 or step < 1:
        raise ValueError("first_slot must not be negative, and step must be positive")
    layout, (filesystem, root) = ShardLayout.read(folder), _open_filesystem(folder)
    requested_slots = range(first_slot, layout.n_sequences, step)
    for shard_id, slots in groupby(
        requested_slots, lambda slot: slot // layout.sequences_per_shard
    ):
        shard_name = layout.shard_name(shard_id)
        expected_size = layout.shard_bytes(shard_id)
        with filesystem.open_input_file(f"{root}/{shard_name}") as stream:
            if stream.size() != expected_size:
                raise OSError(
                    f"{shard_name} has {stream.size()} bytes and not {expected_size}"
                )
            for slot in slots:
                offset = slot % layout.sequences_per_shard * layout.stride
                yield np.frombuffer(stream.read_at(layout.stride, offset), layout.dtype)

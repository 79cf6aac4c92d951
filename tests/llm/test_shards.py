from __future__ import annotations

import zlib
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pytest
from pyspark.errors import PythonException

from carbonloom.llm import queries
from carbonloom.llm.feistel import FeistelPermutation
from carbonloom.llm.shards import MANIFEST, ShardLayout, read_sequences, write_shards
from tests.llm.support import (
    corpus,
    encode_with_reference_tokenizer,
    make_edge_case_records,
    read_sample_table,
    with_conflicting_columns,
)


def read_token_stream(folder) -> list[int]:
    """Return the token IDs in their pre-shuffle order, with padding removed."""
    layout = ShardLayout.read(str(folder))
    slots = layout.permutation.apply(np.arange(layout.n_sequences))
    return (
        np.stack(list(read_sequences(str(folder))))[slots]
        .ravel()[: layout.n_tokens]
        .tolist()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.apply(indices)
    assert np.array_equal(np.sort(slots), indices)
    assert np.array_equal(permutation.invert(slots), indices)
    with pytest.raises(ValueError):
        permutation.apply(np.array([size]))


def test_permutation_is_uncorrelated_across_adjacent_indices_and_keys():
    indices = np.arange(10**12, 10**12 + 20_000)
    slots_a, slots_b = (
        FeistelPermutation(3 * 10**12, key).apply(indices) for key in ("a", "b")
    )
    correlations = np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_shards_contain_every_token_of_every_document(spark, corpus_dir, tmp_path):
    index_df = queries.training_shards(spark, corpus_dir, str(tmp_path / "with space"))
    texts = read_sample_table(corpus_dir).sort_by("doc_id")["text"].to_pylist()
    expected = list(chain.from_iterable(encode_with_reference_tokenizer(texts)))
    assert read_token_stream(tmp_path / "with space") == expected
    assert index_df.groupBy().sum("n_tokens").first()[0] == len(expected)


def test_edge_case_rows_from_multiple_partitions_are_written_at_fixed_stride(
    spark, tmp_path
):
    docs_df = with_conflicting_columns(
        corpus(spark, make_edge_case_records(2000))
    ).repartition(5, "text")
    output_dir = tmp_path / "first"
    rerun_dir = tmp_path / "again"
    options = {"sequence_length": 64, "sequences_per_shard": 10}
    index_rows = (
        write_shards(docs_df, str(output_dir), **options).orderBy("slot").collect()
    )

    stream = "".join(map(chr, read_token_stream(output_dir)))
    for ids in sorted(
        encode_with_reference_tokenizer(
            text for _, text in make_edge_case_records(2000)
        ),
        key=len,
        reverse=True,
    ):
        before, matched, after = stream.partition("".join(map(chr, ids)))
        assert matched
        stream = before + after
    assert stream == ""

    for slot, row in enumerate(index_rows):
        assert (row.slot, row.byte_offset) == (slot, slot % 10 * 128)
        assert (
            zlib.crc32((output_dir / row.shard).read_bytes()[row.byte_offset :][:128])
            == row.crc32
        )
    for slot in (13, 20, len(index_rows)):
        resumed_checksums = map(
            zlib.crc32, read_sequences(str(output_dir), first_slot=slot)
        )
        assert list(resumed_checksums) == [row.crc32 for row in index_rows[slot:]]

    assert (
        write_shards(docs_df, str(rerun_dir), **options).orderBy("slot").collect()
        == index_rows
    )
    with pytest.raises(FileExistsError):
        write_shards(docs_df, str(output_dir))


def test_nondeterministic_input_fails_without_writing_manifest(spark, tmp_path):
    def randomise_text(batches):
        return (pdf.assign(text=uuid4().hex) for pdf in batches)

    docs_df = (
        spark.range(3)
        .toDF("doc_id")
        .mapInPandas(randomise_text, "doc_id long, text string")
    )
    with pytest.raises(PythonException, match="changed between two reads"):
        write_shards(docs_df, str(tmp_path))
    assert not Path(tmp_path, MANIFEST).exists()


def test_empty_corpus_writes_manifest_and_no_shards(spark, tmp_path):
    assert write_shards(corpus(spark, []), str(tmp_path)).isEmpty()
    assert list(read_sequences(str(tmp_path))) == []


def test_reader_supports_strided_reads_and_detects_truncated_shard(spark, tmp_path):
    output_dir = tmp_path / "shards"
    docs_df = corpus(spark, [(n, f"text number {n} " * 9) for n in range(20)])
    write_shards(docs_df, str(output_dir), sequence_length=8, sequences_per_shard=5)
    all_sequences = np.stack(list(read_sequences(str(output_dir))))
    for first_slot, step in [(0, 3), (2, 3), (11, 7)]:
        strided_sequences = list(read_sequences(str(output_dir), first_slot, step))
        assert np.array_equal(strided_sequences, all_sequences[first_slot::step])
    with pytest.raises(ValueError, match="first_slot"):
        next(read_sequences(str(output_dir), -1))

    # Simulate corruption by truncating the shard by exactly one sequence.
    shard_path = output_dir / "shard-00000001.bin"
    shard_path.write_bytes(shard_path.read_bytes()[:-16])
    with pytest.raises(OSError, match="64 bytes and not 80"):
        list(read_sequences(str(output_dir)))

"""Small test corpora. All text is synthetic, including the edge cases and malformed samples."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from threading import Timer

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from carbonloom.llm.crosschecks import read_crosscheck_statement
from carbonloom.llm.tasks import resolve_tokenizer_path
from carbonloom.llm.texts import TextBatch
from carbonloom.llm.tokens import TOKENIZER
from carbonloom.operators.frames import create_literal_df
from tests.support import assert_rows_equal, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "th er in st ble ing ou an sh wh ed ly".split(),
    "south": "ci ón ad os ñe que mi ra ll ez ta bo".split(),
    "east": "ung sch ei ch ä keit be ge pf tz ü ver".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO",
    "12 + 34 = 46",
    "a\0b a\0b\0 \x1c \x85",
    "É é İ K ﬁ 𠮷😀 é",
    "no  break   space　\n\nWord  \nend  ",
    "▁ marked▁▁space ▁",
    "it's  <|endoftext|> 'll <s> <unk>.,x. y,",
    "same\nsame\n\nsame \r\nsame",
    "x" * 5000,
    "漢字" * 700,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row id key group groups node host lines content template words anchors matches size "
    "word_length centre language rate count value _0 _hash dotted.name"
).split()


@cache
def _build_vocabulary(language: str) -> list[str]:
    rng = random.Random(language)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(3000)
    ]


def generate_text(seed: object, n_words: int = 120, language: str = "north") -> str:
    """Generate seeded random text with twelve words per sentence and three sentences per line."""
    words = random.Random(str(seed)).choices(_build_vocabulary(language), k=n_words)
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def lower_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def as_texts(texts: Iterable[str | None]) -> TextBatch:
    return TextBatch.from_arrow(pa.array(list(texts), pa.string()))


def corpus(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Create documents from (doc_id, text, lang, source) records, padding missing fields with null."""
    return create_literal_df(
        spark, [(*record, None, None, None)[:5] for record in records], DOCUMENTS_SCHEMA
    )


def make_edge_case_records(n_long_words: int = 60_000) -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, an id with two texts and a null id."""
    records = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text("long", n_long_words)], start=1000)
    )
    return [
        *records,
        *[(2000, generate_text("twice"))] * 2,
        (2000, generate_text("other")),
        (None, generate_text("no id")),
    ]


def with_conflicting_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, *extra_cols]),
    )


def preserves_conflicting_columns(result: DataFrame) -> bool:
    """Return whether the columns added by `with_conflicting_columns` are unchanged."""
    distinct_rows = (
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    return distinct_rows == [tuple(CONFLICTING_COLUMN_NAMES)]


@contextmanager
def finishing_within(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Fail if the block exceeds the timeout, cancelling Spark jobs so the test does not hang."""
    timer = Timer(seconds, spark.sparkContext.cancelAllJobs)
    timer.start()
    try:
        yield
        assert timer.is_alive(), f"took over {seconds} s"
    finally:
        timer.cancel()


def read_sample_table(data_dir: str, name: str = "documents") -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def write_with_edge_case_texts(data_dir: str, folder: Path) -> str:
    """Write the documents in `data_dir` plus the edge-case texts to `folder`, and return its path."""
    sample = read_sample_table(data_dir)
    edge_case_rows = [
        {"doc_id": 10**6 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    table = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    pq.write_table(table, folder / "documents.parquet")
    return str(folder)


def assert_matches_reference_sql(
    result: DataFrame, name: str, **tables: pa.Table
) -> None:
    """Assert that the leading columns of `result` match the named DuckDB query's columns and rows."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        cursor = connection.execute(read_crosscheck_statement(name))
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert result.columns[: len(columns)] == columns
    assert_rows_equal(result.select(*columns), expected)


def encode_with_reference_tokenizer(texts: Iterable[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def count_sequences(packed: DataFrame, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within `capacity`."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)

"""Turn a raw corpus into packed training sequences in five stages.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the columns of `documents`. `run` checkpoints each stage's result as Parquet in the
shared directory, so losing an executor only recomputes part of the current stage.

Null and empty texts are dropped in the first stage, and duplicate rows in the fourth. A null `lang`
or `source` forms its own group, and a null `doc_id` ranks last in tie-breaks. Long texts are not
truncated. Extra columns pass through the first four stages unchanged, and an empty corpus produces
no rows.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from carbonloom.llm.boilerplate import strip_boilerplate
from carbonloom.llm.jaccard_join import drop_near_duplicates
from carbonloom.llm.language import train_language_model
from carbonloom.llm.packing import split_into_pieces, pack_best_fit
from carbonloom.llm.quality import QualityRules
from carbonloom.llm.shingles import JaccardSimilarity
from carbonloom.llm.tokens import tokenise
from carbonloom.session import build_session
from carbonloom.sources.inputs import read_table
from carbonloom.sources.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and outliers within each language and source."""
    return QualityRules().filter(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the languages in the `lang` column."""
    return train_language_model(docs).filter(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop any documents left blank."""
    stripped = strip_boilerplate(docs, site="source", with_counts=False)
    return stripped.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle Jaccard similarity >= 80%)."""
    return drop_near_duplicates(docs, JaccardSimilarity(width=5, min_percent=80))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 2048-token sequence."""
    return pack_best_fit(split_into_pieces(tokenise(docs, keep=["doc_id"])))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    with ScratchSpace(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.result_of(partial(stage, spark, docs, sf_dir))
            scratch.release(*previous_checkpoints)
            previous_checkpoints = [docs]
        return scratch.keep(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)

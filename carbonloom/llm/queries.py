"""Queries that run the corpus operators on a data directory's `documents` and `embeddings`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from carbonloom.llm.boilerplate import strip_boilerplate
from carbonloom.llm.context_mixing import score_documents
from carbonloom.llm.jaccard_join import find_similarity_components
from carbonloom.llm.language import train_language_model
from carbonloom.llm.licences import scan_licences
from carbonloom.llm.packing import split_into_pieces, pack_best_fit
from carbonloom.llm.quality import QualityRules
from carbonloom.llm.sentence_pieces import encode_pieces
from carbonloom.llm.shards import write_shards
from carbonloom.llm.shingles import JaccardSimilarity
from carbonloom.llm.tokens import ID_BYTES, tokenise
from carbonloom.llm.vector_search import nearest_neighbours
from carbonloom.sources.inputs import read_table
from carbonloom.sources.scratch import new_scratch_path


def _in_fold(fold: int, n_folds: int) -> Column:
    """Flag documents whose `doc_id` hashes to the given fold. A null id belongs to no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return (
        QualityRules()
        .assess(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "distance",
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with at least 90% Jaccard similarity on 3-word shingles."""
    docs_df = read_table(spark, data_dir, "documents")
    return find_similarity_components(
        docs_df, JaccardSimilarity(width=3, min_percent=90)
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that repeat across many pages of the same source."""
    docs_df = read_table(spark, data_dir, "documents")
    return strip_boilerplate(docs_df.select("doc_id", "source", "text"), site="source")


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their locations."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    ).drop("matches")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(2, 4), "text", "lang"
    )
    return train_language_model(docs_df.filter("NOT held_out")).predict(
        docs_df, keep=["doc_id", "held_out"]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    pieces_df = split_into_pieces(
        tokenise(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    )
    return pack_best_fit(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's SentencePiece ids, source spans and decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    return encode_pieces(docs_df, keep=["doc_id"], round_trip=True).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "xxhash64(starts, ends) AS spans_hash",
    )


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as shuffled binary token shards and return the sequence index."""
    docs_df = read_table(spark, data_dir, "documents")
    return write_shards(docs_df, output or new_scratch_path(spark, "shards"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out 10% of the documents from training."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(0, 10), "text"
    )
    return score_documents(
        docs_df, docs_df.filter("NOT held_out"), keep=["doc_id", "held_out"]
    )

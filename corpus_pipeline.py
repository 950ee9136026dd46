"""Five-stage pipeline that converts raw documents into the token ids of a training mix.

Each stage takes the session, the previous stage's output, and the table directory. All but the last
return the same columns as their input. In every stage, empty input produces empty output and extra
columns pass through unchanged. Each text is processed in full regardless of length, so a task may
need up to 50 times the text's size in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.llm import jaccard, mixing, pieces, quality, queries, repeats
from lowrank.llm.frames import (
    WORD_PATTERN,
    pack_passthrough_columns,
    restore_columns_with_text,
)
from lowrank.session import make_unique_path
from lowrank.sources.tables import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base quality rule or the thresholds for their language and source.

    Null and empty texts are dropped. A null language or source is treated as a regular value, thresholds
    are inclusive, and duplicate rows are evaluated independently.
    """
    return quality.filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard similarity of 0.8 on five-word shingles, keeping the lowest id per cluster.

    Null ids sort last, and only one row is kept when ids tie. Texts without words never match.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages, update ``n_chars``, and drop documents with no words left.

    This drops null and empty texts, as well as duplicate rows at least one passage long. Ids are ignored.
    """
    remaining = repeats.remove_repeats(docs, queries.PASSAGE_BYTES).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return remaining.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, using the input word count as the budget. Each draw yields one row.

    Rows are ordered by shard and shuffled within each shard. Texts without words are never sampled, a null
    source counts as its own source, and duplicate rows are treated as separate documents.
    """
    rows = docs.select(
        "doc_id", "source", "text", pack_passthrough_columns(docs, "text").alias("rest")
    )
    mixed = mixing.mix_sources(rows, queries.alternating_weights).documents
    return mixed.select(restore_columns_with_text(docs, F.col("rest"), F.col("text")))


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, verified by a round-trip decode.

    Returns one row per input row. Null or empty texts have no ids. Output columns overwrite any of the same name.
    """
    return pieces.encode_pieces(docs, queries.tokenizer_file(queries.PIECE_MODEL))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory and reading it back."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), make_unique_path(spark, name))
    return docs

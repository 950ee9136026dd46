"""Convert a text corpus to a sparse matrix of TF-IDF weights."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, coalesce_batches, to_numpy
from lowrank.operators.frames import index_range
from lowrank.operators.matrix import BATCH_BYTES, RowMatrix
from lowrank.operators.sparse import SparseBlock, block_bytes, checkpoint_blocks
from lowrank.session import tuned


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a corpus of ``n_documents`` documents.

    ``terms`` has the columns ``feature``, ``term`` and ``n_documents``, sorted by term in code point order.
    """

    terms: pa.Table
    n_documents: int

    @property
    def idf(self) -> np.ndarray:
        return np.log(self.n_documents / self.terms["n_documents"].to_numpy())


def extract_terms(text: Column) -> Column:
    """Tokenize text into runs of Unicode letters, lower-cased and joined by spaces. Null gives an empty string."""
    return F.lower(F.concat_ws(" ", F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)))


def build_vocabulary(
    df: DataFrame, min_share: float = 0.001, column: str = "text"
) -> Vocabulary:
    """Build a vocabulary of the terms that occur in at least ``min_share`` of the documents.

    Null and duplicate texts count as documents. Term counts are aggregated map-side before the shuffle.
    Regardless of corpus size, the vocabulary size is bounded by the average number of distinct terms
    per document divided by ``min_share``.
    """
    n_documents = df.count()
    terms_df = df.select(
        F.explode(F.array_distinct(F.split(extract_terms(F.col(column)), " "))).alias(
            "term"
        )
    )
    doc_freq_df = (
        terms_df.filter(F.col("term") != "")
        .groupBy("term")
        .agg(F.count("*").alias("n_documents"))
    )
    frequent_df = doc_freq_df.filter(
        F.col("n_documents") >= math.ceil(Fraction(str(min_share)) * n_documents)
    )
    terms = frequent_df.toArrow().sort_by("term")
    return Vocabulary(
        terms.add_column(0, "feature", pa.array(index_range(len(terms)))), n_documents
    )


def tf_idf_matrix(
    df: DataFrame, vocabulary: Vocabulary, id_column: str, column: str = "text"
) -> RowMatrix:
    """Build one row per document of term counts times ``idf``, L2-normalized unless the row is all zeros.

    No shuffle is needed. Zero weights are stored explicitly, so a row has a cell for each of its vocabulary terms.
    """
    terms = vocabulary.terms["term"].combine_chunks()
    idf = vocabulary.idf

    def to_blocks(batches: Batches) -> Iterator[SparseBlock]:
        for batch in coalesce_batches(batches, block_bytes(len(terms))):
            tokens = pc.split_pattern(batch["terms"], " ")
            term_ids = to_numpy(pc.index_in(tokens.flatten(), terms).fill_null(-1))
            cells, counts = np.unique_counts(
                (to_numpy(tokens.value_parent_indices()) * len(terms) + term_ids)[
                    term_ids >= 0
                ]
            )
            rows, features = np.divmod(cells, len(terms))
            weights = counts * idf[features]
            norms = np.sqrt(np.bincount(rows, weights**2))[rows]
            lengths = np.bincount(rows, minlength=len(batch)).astype(np.int32)
            yield SparseBlock(
                len(terms),
                to_numpy(batch["id"]),
                lengths,
                features,
                weights / np.where(norms, norms, 1),
            )

    tokenized_df = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        extract_terms(F.col(column)).alias("terms"),
    )
    with tuned(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    ):
        return checkpoint_blocks(tokenized_df, len(terms), to_blocks)

"""Dimensionality reduction for raw text documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lowrank.errors import RankError, TooFewRowsError
from lowrank.functions.kernels import to_arrow
from lowrank.functions.vectors import spread
from lowrank.linalg.em import fit_matrix
from lowrank.linalg.model import FitSettings
from lowrank.linalg.moments import CachedSweepMatrix
from lowrank.operators.terms import build_vocabulary, tf_idf_matrix
from lowrank.sources.records import save_model
from lowrank.sources.storage import build_output_paths
from lowrank.sources.tables import write_table


def reduce_texts(
    docs: DataFrame,
    output: str,
    settings: FitSettings = FitSettings(),
    min_doc_fraction: float = 0.001,
) -> DataFrame:
    """Fit a model to the TF-IDF matrix of ``docs`` (non-null ``doc_id``, ``text``) and reduce every document.

    Features are the terms that occur in at least ``min_doc_fraction`` of the documents. The matrix stays sparse,
    and only term counts are shuffled. Writes ``_model``, ``_terms`` (each feature's term, document frequency and
    components) and ``_reduced`` (``doc_id``, ``n_terms`` and coordinates). Returns the ``_reduced`` table.
    """
    spark = docs.sparkSession
    paths = build_output_paths(spark, output, "model", "terms", "reduced")
    vocabulary = build_vocabulary(docs, min_doc_fraction)
    if vocabulary.n_documents < 2:
        raise TooFewRowsError(
            f"a fit needs at least 2 documents, found {vocabulary.n_documents}"
        )
    if len(vocabulary.terms) < settings.dim:
        raise RankError(
            f"{len(vocabulary.terms)} terms cannot span the {settings.dim} dimensions asked for"
        )
    with tf_idf_matrix(docs, vocabulary, "doc_id").cached() as matrix:
        model = fit_matrix(CachedSweepMatrix(matrix), settings)
        save_model(spark, model, paths.model)
        terms = spark.createDataFrame(
            vocabulary.terms.append_column("row", to_arrow(model.components))
        )
        write_table(
            terms.select(
                *vocabulary.terms.column_names, *spread("row", "c", model.dim)
            ),
            paths.terms,
        )
        reduced = matrix.transform(
            lambda block: {
                "doc_id": block.row_ids,
                "n_terms": block.lengths,
                "row": block.times(model.components),
            },
            "doc_id bigint, n_terms int, row array<double>",
        )
        return write_table(
            reduced.select("doc_id", "n_terms", *spread("row", "c", model.dim)),
            paths.reduced,
        )

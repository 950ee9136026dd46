"""Read and write Parquet tables, including the input tables of the built-in plans.

Schemas are declared rather than inferred. This saves a Spark job per read and pins the column types,
including the timezone-naive UTC timestamps, regardless of the session config.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

LINE_TABLE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "matrix_lines": LINE_TABLE_SCHEMA,
    "arff_lines": LINE_TABLE_SCHEMA,
    "observations": (
        "obs_id bigint, specimen_id bigint, site_id bigint, measured_at timestamp_ntz, "
        "received_at timestamp_ntz, label binary, features array<double>"
    ),
    "wide_profiles": "profile_id bigint, site_id bigint, label binary, levels array<float>",
    "sparse_rows": "row_id bigint, site_id bigint",
    "sparse_entries": "row_id bigint, feature int, value double",
    "batch_sums": (
        "batch_id bigint, site_id bigint, n_rows bigint, totals array<double>, products array<array<double>>"
    ),
    "site_models": (
        "model_id bigint, site_id bigint, valid_from timestamp_ntz, means array<double>, "
        "components array<array<double>>, noise_variance double"
    ),
    "withdrawals": "withdrawal_id bigint, specimen_id bigint, requested_at timestamp_ntz",
    "documents": "doc_id bigint, text string",
    "class_codes": "class_name string, code int",
    "sites": "site_id bigint, site_name string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": (
        "l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double, "
        "l_discount double, l_tax double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, so downstream steps do not recompute it."""
    df.write.parquet(path)
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

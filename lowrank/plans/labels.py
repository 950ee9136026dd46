"""Query plans for decoding, encoding and listing the observations' class labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowrank.operators import labels
from lowrank.sources.tables import read_table


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each observation's label to text, with a status of ``ok``, ``absent`` or ``invalid``."""
    return labels.decode_labels(read_table(spark, data_dir, "observations")).select(
        "obs_id", "label_text", "status"
    )


DECODE_LABELS_SQL = """
SELECT obs_id, try(decode(label)) AS label_text,
       CASE WHEN label IS NULL THEN 'absent' WHEN label_text IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM observations"""


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each observation's class code, returning null for labels not in ``class_codes``."""
    observations, classes = (
        read_table(spark, data_dir, name) for name in ("observations", "class_codes")
    )
    return labels.encode_labels(observations, classes).select("obs_id", "code")


ENCODE_LABELS_SQL = "SELECT obs_id, code FROM observations LEFT JOIN class_codes ON label = encode(class_name)"


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labels ranked by first occurrence, flagging those present in ``class_codes``."""
    observations, classes = (
        read_table(spark, data_dir, name) for name in ("observations", "class_codes")
    )
    return labels.distinct_labels(observations, classes, order_by="obs_id")


DISTINCT_LABELS_SQL = """
SELECT label_text, min(obs_id) AS first_id, (row_number() OVER (ORDER BY min(obs_id)) - 1)::INT AS first_order,
       count(*) AS n_rows, label_text IN (SELECT class_name FROM class_codes) AS listed
FROM (SELECT obs_id, try(decode(label)) AS label_text FROM observations)
WHERE label_text IS NOT NULL GROUP BY label_text"""

"""Decode class labels from bytes, encode them using a class list, and list the distinct labels."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.operators.joins import join_lookup
from lowrank.operators.ranking import with_row_number
from lowrank.session import materialize

# Class lists up to this length are inlined as a map literal; longer ones use a join.
MAX_LITERAL_CLASSES = 64

Classes = Sequence[str] | DataFrame


def label_text(column: str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid. No characters are replaced or trimmed."""
    return F.try_validate_utf8(F.col(column).cast("string"))


def decode_labels(df: DataFrame, column: str = "label") -> DataFrame:
    """Add ``label_text`` and a ``status`` of ``ok``, ``absent`` or ``invalid``."""
    status = (
        F.when(F.isnull(column), "absent")
        .when(F.isnull("label_text"), "invalid")
        .otherwise("ok")
    )
    return df.withColumn("label_text", label_text(column)).withColumn("status", status)


def code_lookup(codes: dict[str, int], label: Column) -> Column:
    """Look up a label's code by exact byte match, returning null if it is not found."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(codes)), "map<string,int>"), label.cast("string")
    )


def class_codes_by_name(classes: Sequence[str]) -> dict[str, int]:
    codes = {name: index for index, name in enumerate(classes)}
    if len(codes) < len(classes):
        raise ValueError("the class list names a class twice")
    return codes


def encode_labels(
    df: DataFrame, classes: Classes, column: str = "label", output: str = "code"
) -> DataFrame:
    """Add each label's code, from an ordered list of names or a ``class_name, code`` table.

    Codes do not depend on alphabetical order or label frequency. Null and unknown labels are
    encoded as null rather than assigned a separate code.
    """
    if isinstance(classes, DataFrame):
        codes = dict(classes.select("class_name", "code").take(MAX_LITERAL_CLASSES + 1))
    else:
        codes = class_codes_by_name(classes)
    if len(codes) <= MAX_LITERAL_CLASSES:
        return df.withColumn(output, code_lookup(codes, F.col(column)))
    if not isinstance(classes, DataFrame):
        classes = df.sparkSession.createDataFrame(
            list(codes.items()), "class_name string, code int"
        )
    lookup = classes.select(
        F.col("class_name").cast("binary").alias("_label"), F.col("code").alias(output)
    )
    return join_lookup(
        df.withColumn("_label", F.col(column).cast("binary")),
        lookup,
        ["_label"],
        "left",
    ).drop("_label")


def distinct_labels(
    df: DataFrame, classes: DataFrame, order_by: str, column: str = "label"
) -> DataFrame:
    """Return each distinct valid UTF-8 label with its ``first_id``, ``first_order``, ``n_rows`` and ``listed`` flag."""
    labels = df.groupBy(column).agg(
        F.min(order_by).alias("first_id"), F.count("*").alias("n_rows")
    )
    labels = labels.select(
        label_text(column).alias("label_text"), "first_id", "n_rows"
    ).dropna(subset="label_text")
    ranked = with_row_number(materialize(labels), [], "first_id", "first_order")
    return ranked.join(
        classes, F.col("label_text") == F.col("class_name"), "left"
    ).select(
        "label_text",
        "first_id",
        F.col("first_order").cast("int"),
        "n_rows",
        F.col("class_name").isNotNull().alias("listed"),
    )

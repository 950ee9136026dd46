"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.session import materialize, tuned

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_passthrough_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns of ``df`` except ``excluded`` into a struct named ``carried`` to avoid name collisions."""
    names = [name for name in df.columns if name.lower() not in excluded]
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in names)
    ).alias("carried")


def restore_columns_with_text(
    docs: DataFrame, passthrough: Column, text: Column
) -> list[Column]:
    """Rebuild the columns of ``docs`` in their original order from ``text`` and the ``passthrough`` struct."""
    return [
        (text if name.lower() == "text" else passthrough[name]).alias(name)
        for name in docs.columns
    ]


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up the shuffle files used to compute it.

    Spark reads the cleanup setting when a DataFrame is created, not when it runs, hence the ``select("*")``.
    """
    with tuned(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        return materialize(df.select("*"))

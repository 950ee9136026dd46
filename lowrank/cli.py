"""Command-line interface: ``python -m lowrank [COMMAND]`` or ``spark-submit submit.py [COMMAND]``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from lowrank.errors import LowRankError
from lowrank.jobs import (
    archive,
    arff,
    documents,
    resumable,
    sparse,
    tables,
    text,
    withdrawals,
)
from lowrank.linalg.model import FitSettings
from lowrank.operators.rows import complete_rows
from lowrank.operators.sparse import SparseMatrix
from lowrank.session import session_builder
from lowrank.sources.arff_files import read_arff
from lowrank.sources.storage import require_absent
from lowrank.sources.tables import write_table

Arguments = argparse.Namespace

OPTIONS = {
    "fit": {
        "--dim": {
            "type": int,
            "default": FitSettings.dim,
            "help": "dimensions to keep (default: %(default)s)",
        },
        "--maxIters": {
            "type": int,
            "default": FitSettings.max_iter,
            "help": "most steps (default: %(default)s)",
        },
        "--tol": {
            "type": float,
            "default": FitSettings.tol,
            "help": "change to stop at (default: %(default)s)",
        },
        "--seed": {
            "type": int,
            "default": FitSettings.seed,
            "help": "seed of the start (default: %(default)s)",
        },
        "--posterior": {
            "choices": ("once", "per_row"),
            "default": FitSettings.posterior,
            "help": "per_row gives the maximum-likelihood scale (default: %(default)s)",
        },
    },
    "strict": {
        "--strict": {
            "action": "store_true",
            "help": "fail on a bad line instead of quarantining it",
        }
    },
    "single": {
        "--single-file": {
            "action": "store_true",
            "help": "write the reduced rows as one file, in one task",
        }
    },
    "components": {
        "--components": {"required": True, "help": "a components file or folder"}
    },
    "classes": {
        "--classes": {
            "nargs": "+",
            "required": True,
            "help": "the class labels, in the order of their codes",
        },
        "--class-column": {
            "default": "class",
            "help": "name of the class attribute (default: %(default)s)",
        },
    },
    "width": {
        "--width": {"type": int, "required": True, "help": "number of numeric columns"}
    },
    "layout": {
        "--width": {
            "type": int,
            "help": "take only files with this many numbers and then the class",
        }
    },
    "column": {
        "--column": {
            "default": "features",
            "help": "the column of vectors (default: %(default)s)",
        }
    },
    "keys": {
        "--keys": {
            "nargs": "+",
            "required": True,
            "help": "the columns that identify a group",
        }
    },
    "subject": {
        "--key": {"required": True, "help": "the column that names a row's subject"}
    },
    "withdrawal": {
        "--model": {
            "required": True,
            "help": "the OUTPUT of fit-revocable or of an earlier withdraw",
        },
        "--requests": {
            "required": True,
            "help": "Parquet table with the keys of the subjects to withdraw",
        },
    },
    "archive": {
        "--axes": {
            "type": int,
            "default": 8,
            "help": "coordinates per row (default: %(default)s)",
        },
        "--tolerance": {
            "type": float,
            "required": True,
            "help": "the greatest error that a cell may have",
        },
    },
    "rows": {
        "--rows": {
            "required": True,
            "help": "Parquet table with the row_id of every row",
        }
    },
}

COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], tuple[str, ...]]
] = {}


def register_command(name: str, *option_groups: str) -> Callable:
    """Register a command and the ``OPTIONS`` groups it accepts. The handler's docstring is used as help text."""

    def register(handler: Callable[[SparkSession, Arguments], None]) -> Callable:
        COMMANDS[name] = handler, option_groups
        return handler

    return register


def _settings(args: Arguments) -> FitSettings:
    return FitSettings(args.dim, args.maxIters, args.tol, args.seed, args.posterior)


@register_command("reduce", "fit", "strict", "single")
def _reduce(spark: SparkSession, args: Arguments) -> None:
    """Fit a text matrix; write OUTPUT_C and OUTPUT_reduced."""
    text.reduce_file(
        spark, args.input, args.output, _settings(args), args.strict, args.single_file
    )


@register_command("components", "fit", "strict")
def _components(spark: SparkSession, args: Arguments) -> None:
    """Fit a text matrix; write only its components, to the file OUTPUT."""
    text.fit_components_file(
        spark, args.input, args.output, _settings(args), args.strict
    )


@register_command("apply", "components", "strict", "single")
def _apply(spark: SparkSession, args: Arguments) -> None:
    """Reduce a text matrix with components that were written earlier."""
    text.apply_components(
        spark, args.input, args.components, args.output, args.strict, args.single_file
    )


@register_command("reduce-each", "fit", "strict")
def _reduce_each(spark: SparkSession, args: Arguments) -> None:
    """Fit and reduce every text file of a folder on its own."""
    text.reduce_each_file(spark, args.input, args.output, _settings(args), args.strict)


@register_command("validate")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """Write the lines that would break a fit to the table OUTPUT."""
    text.validate_matrix_files(spark, args.input, args.output).groupBy(
        "reason"
    ).count().orderBy("reason").show()


@register_command("arff-schemas")
def _arff_schemas(spark: SparkSession, args: Arguments) -> None:
    """Write each ARFF file's attributes to the table OUTPUT, reading only the header of a large file."""
    require_absent(spark, args.output)
    write_table(read_arff(spark, args.input).headers, args.output)


@register_command("arff-to-matrix", "classes")
def _arff_to_matrix(spark: SparkSession, args: Arguments) -> None:
    """Turn ARFF files into numeric text, with the class encoded."""
    arff.arff_to_matrix(
        read_arff(spark, args.input), args.output, args.classes, args.class_column
    ).show()


@register_command("arff-reduce", "classes", "layout", "fit")
def _arff_reduce(spark: SparkSession, args: Arguments) -> None:
    """Convert ARFF files and reduce their rows, with the class as a feature and one model per layout."""
    files = read_arff(spark, args.input)
    if args.width is None:
        arff.reduce_by_header(
            files, args.output, args.classes, args.class_column, _settings(args)
        )
    else:
        arff.arff_reduce(
            files,
            args.output,
            args.classes,
            args.width,
            args.class_column,
            _settings(args),
        )


@register_command("reduce-table", "width", "column", "fit")
def _reduce_table(spark: SparkSession, args: Arguments) -> None:
    """Reduce the vectors of a Parquet table, keeping its other columns."""
    tables.reduce_table(
        spark.read.parquet(args.input),
        args.output,
        args.width,
        _settings(args),
        args.column,
    )


@register_command("fit-groups", "keys", "width", "column", "fit")
def _fit_groups(spark: SparkSession, args: Arguments) -> None:
    """Fit one model per group of a Parquet table's complete rows."""
    rows = complete_rows(spark.read.parquet(args.input), args.width, args.column)
    tables.fit_groups(
        rows, args.output, args.keys, _settings(args), args.column, args.width
    )


@register_command("fit-resumable", "width", "column", "fit")
def _fit_resumable(spark: SparkSession, args: Arguments) -> None:
    """Fit a Parquet table's complete rows, going on from the last saved step."""
    rows = complete_rows(spark.read.parquet(args.input), args.width, args.column)
    resumable.fit_resumably(rows, args.output, args.width, _settings(args), args.column)


@register_command("reduce-sparse", "rows", "width", "fit")
def _reduce_sparse(spark: SparkSession, args: Arguments) -> None:
    """Reduce a sparse matrix, given as a Parquet table of row_id, feature and value."""
    matrix = SparseMatrix(
        spark.read.parquet(args.rows), spark.read.parquet(args.input), args.width
    )
    sparse.reduce_sparse(matrix, args.output, _settings(args))


@register_command("reduce-texts", "fit")
def _reduce_texts(spark: SparkSession, args: Arguments) -> None:
    """Reduce a Parquet table of doc_id and text by the TF-IDF weights of its terms."""
    documents.reduce_texts(spark.read.parquet(args.input), args.output, _settings(args))


@register_command("fit-revocable", "subject", "width", "column", "fit")
def _fit_revocable(spark: SparkSession, args: Arguments) -> None:
    """Fit a Parquet table's complete rows so that subjects can be withdrawn later."""
    rows = complete_rows(spark.read.parquet(args.input), args.width, args.column)
    withdrawals.fit_revocable(
        rows, args.output, args.width, args.key, _settings(args), args.column
    )


@register_command("withdraw", "withdrawal", "width", "column")
def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """Take subjects out of a revocable model. INPUT needs to hold only their rows."""
    rows = complete_rows(spark.read.parquet(args.input), args.width, args.column)
    withdrawals.withdraw(
        rows, spark.read.parquet(args.requests), args.model, args.output, args.column
    )


@register_command("archive", "archive", "width", "column")
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Compress the vectors of a Parquet table, with a guaranteed error per cell."""
    df = spark.read.parquet(args.input)
    archive.archive_table(
        df, args.output, args.width, args.axes, args.tolerance, args.column
    )


@register_command("restore", "column")
def _restore(spark: SparkSession, args: Arguments) -> None:
    """Write the rows of the archive with the prefix INPUT to the table OUTPUT."""
    write_table(archive.restore_table(spark, args.input, args.column), args.output)


def build_parser() -> argparse.ArgumentParser:
    description = "Probabilistic PCA on Spark. The default COMMAND is reduce."
    parser = argparse.ArgumentParser(prog="lowrank", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input",
            required=True,
            help="a file, folder or glob on any Spark file system",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="path or prefix of the results, which must be new",
        )
        for group in option_groups:
            for flag, definition in OPTIONS[group].items():
                subparser.add_argument(flag, **definition)
    return parser


def parse_args(argv: Sequence[str]) -> Arguments:
    use_default_command = (
        bool(argv) and argv[0].startswith("--") and argv[0] != "--help"
    )
    return build_parser().parse_args(["reduce", *argv] if use_default_command else argv)


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run a command in an existing session. Raises an exception on invalid input."""
    args = parse_args(argv)
    args.run(spark, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid input, print a one-line error and return exit status 1."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lowrank").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
    except (
        LowRankError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(f"lowrank: {error}", file=sys.stderr)
        return 1
    return 0

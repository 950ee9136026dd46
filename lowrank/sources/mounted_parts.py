"""Write large numbers of small text part files to a local or mounted (``file:``) file system.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum
it creates there, which takes far longer than writing a small file. Tasks therefore write these files
directly. Each task attempt uses its own directory and records the name in its regular output, so
Spark's commit protocol still determines which attempt is used.
"""

from __future__ import annotations

import os
import re
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from lowrank.functions.kernels import Batches
from lowrank.sources import storage

# The partition that lists the attempt directories, and the file name used in every other partition directory.
ATTEMPTS_DIR = "attempts"
PART_FILE = "part-00000.txt"

# Characters that Spark escapes as %XX in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

_COMPRESS_CONFIG_KEY = "mapreduce.output.fileoutputformat.compress"


def is_uncompressed_mount(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a ``file:`` file system and output compression is disabled."""
    compress = spark.conf.get(
        _COMPRESS_CONFIG_KEY, None
    ) or spark._jsc.hadoopConfiguration().get(_COMPRESS_CONFIG_KEY, "false")
    return (
        compress.strip().lower() != "true"
        and storage.mounted_path(spark, path) is not None
    )


def write_parts(root: str, passed_on: str, batches: Batches) -> Batches:
    """Append each ``text`` value to the file for its ``part``, in a new attempt directory under ``root``.

    Rows whose ``part`` equals ``passed_on`` are yielded instead of written. A final row holds the directory name.
    """
    attempt_id = uuid.uuid4().hex
    os.mkdir(f"{root}/{attempt_id}")
    for batch in filter(len, batches):
        lines = pc.binary_join_element_wise(
            batch["text"].cast(pa.string()).fill_null(""), "", "\n"
        )
        offsets = np.frombuffer(lines.buffers()[1], np.int32)
        content = lines.buffers()[2]
        runs = pc.run_end_encode(batch["part"].cast(pa.binary()))
        run_ends = runs.run_ends.to_pylist()
        for part, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            part_name = part.decode(errors="replace")
            if part_name == passed_on:
                yield _rows(batch["part"][start:end], batch["text"][start:end])
                continue
            part_dir = f"{root}/{attempt_id}/part={_escape_path_name(part_name)}"
            if not os.path.isdir(part_dir):
                os.mkdir(part_dir)
            with open(f"{part_dir}/{PART_FILE}", "ab") as file:
                file.write(content[offsets[start] : offsets[end]])
    yield _rows(pa.array([ATTEMPTS_DIR]), pa.array([attempt_id]))


def _rows(parts: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": parts.cast(pa.string()), "text": texts.cast(pa.string())}
    )


def _escape_path_name(name: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)

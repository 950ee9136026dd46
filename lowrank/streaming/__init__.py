"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a directory for its checkpoint and results, and returns a writer
on which the caller sets a trigger and calls ``start``. Results are keyed by micro-batch ID, so a batch
that Spark replays after a restart is not counted twice. No job uses a watermark: late rows are always
included, however late they arrive.
"""

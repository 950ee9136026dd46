"""End-to-end jobs that read input, quarantine invalid rows and write results.

A job's ``output`` is a path prefix: each result is written to ``<output>_<name>``. Jobs never overwrite
existing data, and check that their output paths do not exist before starting.
"""

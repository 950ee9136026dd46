"""Predefined analyses over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

``lowrank.sources.tables`` lists the tables. Plans that write files use a new path under the
session's shared directory. Where a result can be expressed in plain SQL, a ``*_SQL`` constant next
to the plan holds the DuckDB reference query, and the tests compare the two.
"""

"""Local dense linear algebra on the summary statistics that Spark computes.

Nothing here scales with the total row count: each function receives either one batch inside a task
or an aggregate whose size depends only on the width of the matrix.
"""

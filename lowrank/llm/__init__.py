"""Operators that prepare text for training language models. The rest of the library does not depend on them.

Each operator takes a DataFrame with the columns listed in its docstring and processes texts without
truncation. IDs are integers, and null text is treated as empty.

Operators that pass through extra input columns overwrite any that share a name with an output column.
Intermediate columns never collide with input columns.
"""

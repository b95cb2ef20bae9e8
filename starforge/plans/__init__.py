"""Sales warehouse jobs, composed from the operators.

Most modules expose two kinds of entry point. Functions that take a `Source`, a `Warehouse` or DataFrames are
called by a scheduler against a persistent warehouse. Functions that take `(spark, source_dir)` run the same job
standalone from the source tables, write only to scratch space, and return the result.

Each subpackage's `sql.py` contains equivalent DuckDB reference queries; the tests compare the two results.
"""

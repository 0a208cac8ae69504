"""Batch jobs and queries.

Each takes a SparkSession and ``source``, the location of its input tables, and returns a DataFrame. Jobs that write also
take ``target``, which defaults to a new directory under ``spark.checkpoint.dir``. A job modifies ``source`` only if
that is also its ``target``.

Each ``*_sql`` module is a reference implementation of its sibling module in DuckDB SQL. The tests compare the results
of the two.
"""

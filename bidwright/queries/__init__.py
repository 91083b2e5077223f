"""Predefined queries, each taking a SparkSession and a directory of input tables.

Each query runs its job from the raw tables, writes the job's output to scratch storage and returns
the result. Where the result can be expressed in plain SQL, a constant next to the query holds the
equivalent DuckDB SQL, and the tests compare the two.
"""

"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write data also accept an ``output`` path, which defaults to a new directory under the
shared scratch location. Each ``x_sql`` module holds plain DuckDB SQL reference implementations of
the queries in module ``x``, and the tests compare their results.
"""

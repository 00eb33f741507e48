"""Demand planning transformations. Each takes DataFrames and returns a DataFrame without writing final output.

Most are lazy. Operators that reuse an intermediate result materialize it in the shared folder first, so
calling them triggers Spark jobs. The caller should ``materialize`` any input shared by several operators,
typically the daily series.
"""

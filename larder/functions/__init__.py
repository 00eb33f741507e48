"""Column expressions for cell parsing, text, rounding, dates and the demand curve.

The helpers that nearly every query uses take a column name or SQL expression and are written in SQL. The
Column API would build the same expression with hundreds of calls into the JVM instead of one.
"""

"""Column expressions that use only Spark built-in functions.

Arguments are column names or SQL expressions. Functions ending in ``_sql`` return SQL strings, which
can be nested in other expressions and sent to the JVM in one call; the others return a ``Column``.
"""

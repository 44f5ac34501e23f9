"""Jobs: one function ``(spark, root)`` per published table or report, plus the full refresh.

``*_sql.py`` modules hold independent SQL statements (DuckDB dialect) of what
the jobs return; the test suite compares each job with its statement.
"""

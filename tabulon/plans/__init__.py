"""Ready-made jobs over a folder of tables: each is a function of (spark, data_dir).

Module constants ending in ``_SQL`` state the same result in plain SQL over views named
after the tables; the tests run them in DuckDB and compare.
"""

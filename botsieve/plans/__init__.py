"""Table-level jobs: each takes ``(spark, tables_dir)``, reads the Parquet tables
``<tables_dir>/<name>.parquet`` it needs, and returns a DataFrame.

Each job module also holds, as a top-level ``*_SQL`` constant, a DuckDB
statement over the same tables (views named after them) that states what the
job returns; the test suite compares the two.
"""

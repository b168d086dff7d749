"""Questionnaire jobs: each is a function of ``(spark, table_dir)`` that reads
the survey tables from ``table_dir`` and returns a DataFrame.

Where a job's result can be stated in SQL, the module carries that SQL as a
constant next to the job; the tests run it in DuckDB over the same Parquet
files and compare.
"""

"""tabwise: profiling, cleaning and classification of tabular data on Spark.

The library is organised by layer:

* ``tabwise.functions`` – column expressions shared by every operator
  (missing-value tests, type dispatch, the keyed split hash).
* ``tabwise.sources``   – readers: Parquet tables, CSV files and raw uploaded
  CSV lines.
* ``tabwise.operators`` – generic DataFrame operators: profiles, quality
  checks, cleaning estimators, outlier fences, encoders, scalers, metrics and
  model factories.
* ``tabwise.plans``     – composed workflows: the fitted preparation, model
  comparison and selection, batch scoring.
* ``tabwise.streaming`` – Structured Streaming jobs for arriving answers and
  uploads.
* ``tabwise.jobs``      – the questionnaire jobs, each a function of
  ``(spark, table_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"

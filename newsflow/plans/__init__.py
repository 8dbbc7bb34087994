"""Predefined queries. Each takes ``(spark, data_dir)``, reads input tables from ``data_dir`` and returns a DataFrame.

They wire the library's jobs and reports to a ``DataFolder``. Queries that write output use a scratch folder
and return the data read back from it. Streaming queries run until all available input is processed.
"""

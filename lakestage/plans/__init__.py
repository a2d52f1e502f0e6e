"""The jobs, each a function of DataFrames plus a ``run_*`` form taking
``(spark, tables_root)`` that reads the Parquet tables under that folder."""

"""The arrivals warehouse and its analyses.

Each module holds ``DataFrame -> DataFrame`` builders plus job functions of
``(spark, source_dir)`` that read the raw tables from a folder of
``<name>.parquet`` tables and return the result as a DataFrame.  Where a result
can be stated in SQL, a ``<job name>.sql`` file beside the module states it for
DuckDB over the same tables; the tests compare the two.
"""

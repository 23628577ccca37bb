"""starlight: a Spark-native toolkit that turns raw arrival records and their
lookup files into a checked star schema, plus the analyses built on it.

Layout
------
``sources``    readers and writers: Parquet, CSV, SAS datasets, the code-label catalog
``functions``  column expressions: missing-value tests, day-count and text dates
``operators``  generic ``DataFrame -> DataFrame`` building blocks (profiling,
               cleaning, dense keys, lookups, quality checks)
``plans``      the arrivals warehouse: cleaners, dimensions, fact, pipelines,
               analyses and checks, each runnable as a job over a table folder
``streaming``  Structured Streaming ingest of arrival files as they land
"""

__version__ = "0.1.0"

"""cellcast: Spark jobs that load, enrich, window, forecast and score daily traffic of radio cells.

The package is organised by role:

* ``sources``   – readers and writers: tables, raw exports, forecast result files, fetched web pages.
* ``functions`` – reusable column expressions (id cleaning, date parsing, weather classes, metrics).
* ``operators`` – DataFrame -> DataFrame building blocks (ingest, calendar, features, windows,
  forecasting, evaluation).
* ``plans``     – named jobs that read the input tables of a folder and compose operators.
* ``streaming`` – the incremental ingest as a Structured Streaming query.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

"""Spark-native sales ETL, warehouse and reporting for a bakery shop.

The package is organised by role:

* ``sources``   – readers and writers: Parquet tables, SQL dump text, workbook cells, JDBC, catalog tables.
* ``functions`` – column expressions shared by many jobs (status keys, calendar labels, money text).
* ``operators`` – DataFrame-to-DataFrame transformations: cleaning, keys, checks, reports, warehouse.
* ``plans``     – whole queries and jobs that read a data folder and return a DataFrame.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

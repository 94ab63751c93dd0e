"""flightmart: airline-operations warehousing and flight-delay analytics on Spark.

The package reads twelve operational tables (Parquet folders or JDBC), builds a
star schema of five dimensions and three facts with dense surrogate keys, and
runs a flight-delay analysis (features, summaries, distributions and a logistic
regression) on the warehouse, all as distributed DataFrame and MLlib jobs.

Subpackages:

- ``sources``: table readers with declared types, warehouse and message sinks.
- ``functions``: column expressions (delay features, string and number cleanup).
- ``operators``: DataFrame-to-DataFrame transforms, keys, reports and the model.
- ``plans``: end-to-end jobs (warehouse loads, delay analysis) and the query catalog.
- ``streaming``: incremental, restartable loads of bookings and the flight log.
"""

__version__ = "0.1.0"

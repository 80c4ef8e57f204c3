"""Spark-native preparation, modelling and scoring of CGM and insulin-pump logs.

The package turns raw device exports into fixed-length (context, horizon)
windows, splits them in time order, derives insulin-on-board, scaled and
principal-component features, fits and scores linear forecasters on
executors, and reports forecast error. Everything is expressed with the
DataFrame, SQL and Structured Streaming APIs so that it runs unchanged from a
laptop to a large cluster.

Sub-packages:

* ``sources``   - readers and writers (Parquet tables, pipe-delimited text, ``.npy`` files)
* ``functions`` - column expressions (device-time parsing, window arrays, error metrics)
* ``operators`` - DataFrame -> DataFrame building blocks and fitted transforms
* ``plans``     - whole jobs over a folder of tables, one function per job
* ``streaming`` - Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"

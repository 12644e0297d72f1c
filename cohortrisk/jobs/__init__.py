"""Job entry points. Each takes a SparkSession and the raw table folder, and returns a DataFrame.

Jobs that write output also take ``output_dir`` and write under ``<output_dir>/<job>``.
If it is omitted, they write to a new folder inside ``spark.checkpoint.dir``.

The files in ``sql`` are independent DuckDB reference implementations of the deterministic jobs.
The tests compare the results of the two.
"""

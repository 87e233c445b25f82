"""Built-in queries over a data folder that contains the service's tables as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write also take an
``output`` folder, by default a new one under ``spark.checkpoint.dir``, and return the written data.
"""

# Fixed timestamp for documents and messages, so that query results are reproducible.
REPORT_CLOCK = "2025-05-01T00:00:00"

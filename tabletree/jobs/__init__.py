"""Ready-made jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``), plus keyword parameters, and returns a
DataFrame.  Jobs that write (models, run rows, tables, checkpoints) write
below a fresh folder under the session's ``spark.checkpoint.dir`` unless a
``work_dir`` is passed.
"""

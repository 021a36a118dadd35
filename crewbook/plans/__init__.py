"""Named jobs: each reads a folder of tables and returns its result DataFrame.

Every job has the form ``job(spark, tables_dir, ...)``: ``tables_dir`` holds
one ``<table>.parquet`` per input table. Jobs that must store their output
(ingestion, admission, intake, exports) write under ``output_dir``, by default
a new folder under the session's ``spark.checkpoint.dir``, and return the
stored table read back.
"""

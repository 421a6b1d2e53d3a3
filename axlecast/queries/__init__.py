"""Entry points for all reports and jobs, each with the signature ``(spark, tables_dir)``.

``tables_dir`` is a snapshot directory with one ``<source>.parquet`` per source. For jobs that expect batch
directories or streams, the snapshot is replayed in that format and output goes to a scratch directory.
"""

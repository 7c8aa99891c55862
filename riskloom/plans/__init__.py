"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, root)``, where ``root`` holds the tables as ``<name>.parquet``
datasets, and returns a DataFrame.  Jobs that write (snapshots, bundles, staging files,
stream checkpoints) write under the session's checkpoint folder.
"""

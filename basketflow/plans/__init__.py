"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the input tables as ``<table>.parquet``. Jobs that write
(fact appends, mart stores, models, stream checkpoints) write under a fresh
folder inside the session's ``spark.checkpoint.dir``.
"""

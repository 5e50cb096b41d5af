"""Whole jobs: marketplace profiles and the queries a data team runs over a data folder.

Every public query function takes ``(spark, data_dir)`` where ``data_dir`` holds the line
tables as parquet (``erp_lines.parquet``, ``b2w_ledger.parquet``, ...), and returns a lazy
DataFrame.
"""

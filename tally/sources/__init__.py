"""Inputs: the parquet line tables and batch folders of CSV exports."""

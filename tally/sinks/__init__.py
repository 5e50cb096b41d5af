"""Outputs: reconciled rows written in month and verdict buckets, and the spreadsheet export."""

"""Spark types shared by every module."""

MONEY = "decimal(18,2)"
RATIO = "decimal(24,4)"

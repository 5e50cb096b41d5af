"""Table-level operators: ``DataFrame -> DataFrame`` steps of the reconciliation."""

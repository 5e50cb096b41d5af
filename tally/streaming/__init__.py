"""Incremental jobs on Structured Streaming: the ERP rollup, the B2W reconciliation and an
arrival monitor, kept current as export lines arrive."""

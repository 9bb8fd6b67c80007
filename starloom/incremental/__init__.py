"""Incremental table updates that avoid a full rebuild: appends, merges and history tracking."""

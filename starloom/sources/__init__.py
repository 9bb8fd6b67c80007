"""Readers and writers for Parquet folders, CSV deliveries, databases and the warehouse."""

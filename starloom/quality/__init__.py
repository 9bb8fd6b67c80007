"""Data quality checks for database-style constraints, and data profiling to inform modelling."""

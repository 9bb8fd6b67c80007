"""Transformations from raw sales to the star schema and data marts."""

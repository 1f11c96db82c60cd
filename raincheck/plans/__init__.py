"""Transformations from raw data to modelled tables. They take and return DataFrames and write no tables."""

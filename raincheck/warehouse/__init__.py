"""Warehouse storage: loading, incremental updates and data extraction."""

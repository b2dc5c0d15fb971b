"""Transformations from DataFrames to DataFrames, free of any knowledge about where tables are stored."""

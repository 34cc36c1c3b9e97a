"""Transformations from DataFrames of vectors to DataFrames of vectors."""

"""Readers and writers for Parquet inputs, text files, ranking folders and keyed tables."""

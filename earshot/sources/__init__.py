"""Readers and writers for Parquet inputs, CSV folders, raw file deliveries and incrementally loaded tables."""

"""Readers and writers for the text, CSV and Parquet formats the jobs exchange."""

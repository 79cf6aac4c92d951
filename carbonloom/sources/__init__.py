"""Readers and writers for input directories, CSV and JSON files, published datasets and JDBC."""

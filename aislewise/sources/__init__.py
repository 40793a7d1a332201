"""Readers and writers for Parquet tables, landing CSV files, relational stores, the warehouse and scratch space."""

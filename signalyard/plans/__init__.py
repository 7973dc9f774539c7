"""Predefined queries over a folder of Parquet tables.

Each query takes a SparkSession and the folder path. Queries that can be expressed in SQL have a
matching constant with the DuckDB reference query, and the tests compare the two results.
"""

"""Predefined analytical queries, with one module per business domain.

Each query takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.
Each module has an ``<area>_sql`` counterpart with equivalent DuckDB SQL used by the tests.
"""

"""Batch jobs. Each takes a SparkSession and the district's data directory and returns a DataFrame.

Each job's ``*_sql`` module is a reference implementation in plain DuckDB SQL, written for
clarity rather than speed. The tests compare the two results.
"""

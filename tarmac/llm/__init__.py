"""Operators for preparing language-model training data.

Each module holds one operator as a function on DataFrames, and a small job
``(spark, tables_dir) -> DataFrame`` that applies it to the usual tables.
"""

"""Operators for preparing language-model training data.

Each module holds one operator with its own parameters and, below it, the job
``(spark, tables_dir) -> DataFrame`` that applies it to its whole table.
"""

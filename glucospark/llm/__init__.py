"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and one job
``(spark, tables_folder) -> DataFrame`` that applies it to a whole table.
"""

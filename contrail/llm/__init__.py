"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface and a job
``(spark, tables_dir) -> DataFrame`` that applies it to a folder of tables.
Nothing outside this package imports it.
"""

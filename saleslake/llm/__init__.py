"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame; the function
taking ``(spark, tables_dir)`` in the same module applies it to the whole table.
"""

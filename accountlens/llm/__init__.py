"""Operators that prepare text, pages, conversations and vectors for training language models.

Each module holds one operator as functions of DataFrames, and the job of (spark, tables_dir) that
applies it to a whole table. Nothing else in the library imports this package.
"""

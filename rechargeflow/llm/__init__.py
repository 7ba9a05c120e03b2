"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and a thin
query function ``(spark, tables_folder)`` that applies it to the corpus tables.
Nothing outside this subpackage imports it.
"""

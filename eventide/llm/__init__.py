"""Preparing text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame of
its own columns, so columns that a table has besides never clash.  The
functions taking ``(spark, folder)`` apply an operator to the tables of a
folder (``documents``, ``labels``, ``benchmark``, ``embeddings``).
"""

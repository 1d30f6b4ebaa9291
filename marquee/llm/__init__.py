"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to a folder of tables. Every operator reads only the columns it
names, so further columns of its input never clash with its own.
"""

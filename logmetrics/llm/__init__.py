"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function on DataFrames, and a job
``job(spark, folder)`` that applies it to the tables of a folder. Nothing
else in the library depends on this subpackage.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function of DataFrames and a runnable job
``(spark, folder) -> DataFrame`` that applies it to the tables of a folder.
"""

"""Preparing text and vectors for language-model training, as Spark jobs.

Each module holds one operator over plain DataFrames. ``queries`` applies them to the tables of a
source folder. Nothing else in the library imports this package.
"""

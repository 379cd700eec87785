"""Preparing a large text corpus for training language models.

Each module holds one operator as functions from DataFrames to a DataFrame;
``queries`` applies them to the corpus tables of a folder. Nothing else in the
library imports this package.
"""

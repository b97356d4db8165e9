"""Preparation of language-model training data on Spark DataFrames.

Each module holds one operator with a general interface; ``queries`` applies them to the
tables of a data folder.
"""

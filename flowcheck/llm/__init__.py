"""Operators that prepare text corpora and embeddings for model training.

Each module holds one operator as functions over Spark DataFrames. ``queries`` applies
them, with production parameters, to the tables of one folder.
"""

"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or web pages):
it takes DataFrames and parameters and returns DataFrames.  ``queries``
applies every operator with standard parameters to a folder of tables.
"""

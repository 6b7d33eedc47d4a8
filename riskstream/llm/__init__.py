"""Operators that prepare text corpora for training language models.

Each operator reads an id column and a text column and returns its own columns, so
further columns of the input, whatever their names, neither clash nor matter. A null
text counts as an empty one unless the operator says otherwise.
"""

"""Operators that prepare text corpora for training language models.

Every module takes a DataFrame of documents (an id and a text) and returns a
DataFrame; ``documents`` reads the stored table. A null text counts as an
empty one throughout, and columns beside the id and the text never matter,
whatever their names.
"""

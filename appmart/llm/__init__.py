"""Operators that prepare text corpora for training language models.

Nothing else in the package imports this subpackage. The modules hold the
operators; ``queries`` applies them to the tables of a data folder.
"""

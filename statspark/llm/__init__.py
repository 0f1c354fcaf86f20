"""Operators that prepare text for training language models.

Each module holds one operator and its default parameters; ``jobs`` applies
them to the tables of a data folder.  Nothing outside this subpackage
imports it.
"""

"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a data folder.
"""

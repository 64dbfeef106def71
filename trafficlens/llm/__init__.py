"""Operators that prepare text collections for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to the landed tables.
Nothing else in the library imports this subpackage.
"""

"""Prepare text corpora for training language models.

Each operator is a module of DataFrame transformations. ``queries`` applies them to stored tables.
The rest of the library does not depend on this package.
"""

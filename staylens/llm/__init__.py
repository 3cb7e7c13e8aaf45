"""Operators that prepare text corpora for language-model training.

Each module holds one operator; :mod:`staylens.llm.jobs` applies them to the
corpus tables.  Nothing outside this package depends on it.
"""

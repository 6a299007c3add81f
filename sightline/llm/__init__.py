"""Corpus operators for language-model training data, one module per operator.

Nothing else in the library imports this package, so it can be left out.
"""

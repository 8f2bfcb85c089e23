"""Operators that prepare a text corpus for language model training.

This package is optional: nothing else in the library imports it.
"""

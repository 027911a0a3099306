"""Operators that prepare text for training language models.

The subpackage stands on its own: nothing else in the library imports it.
"""

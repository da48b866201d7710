"""Operators that turn a raw text corpus into training data for language models.

The subpackage is optional: it uses the library's general helpers, and nothing else in the library imports it.
"""

"""Operators that turn raw text into training data for language models.

The rest of the library does not depend on this subpackage. Each operator reads only the columns
listed in its docstring, so extra columns are safe regardless of their names.
"""

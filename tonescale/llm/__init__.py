"""Operators that turn crawled text into training data for language models.

`jobs` applies each operator to the tables in a data directory. The rest of the library does not depend on
this package.
"""

"""Operators for preparing language-model training data from a table of documents.

Every operator takes and returns DataFrames and works on whole texts. Nothing
else in the library imports this subpackage.
"""

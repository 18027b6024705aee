"""Operators that prepare text and vectors for language-model training, one module each.

All of them take and return DataFrames. Null text counts as empty text, repeated rows are
treated as rows of their own, an empty table gives an empty result, and input columns beyond
the named ones are ignored unless a docstring says that they are carried along.
"""

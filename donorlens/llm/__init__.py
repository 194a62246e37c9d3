"""Operators for preparing large text corpora for language-model training.

Every operator takes a DataFrame with (at least) an id and a text column,
ignores all other columns, and returns exactly the columns its docstring
names, so clashing names in the input cannot reach its result.
"""

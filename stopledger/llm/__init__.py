"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` (an integer) and ``text`` and returns one
output row per input row, including duplicates and rows with a null ``doc_id``. All other columns are passed through,
except that an added column overwrites an existing one of the same name. Null text is treated as an empty string, and
empty input produces empty output.
"""

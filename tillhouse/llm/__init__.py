"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` and a `text`
column. Both may contain duplicates or nulls. Null text is treated as empty, and empty input
produces an empty result. Nothing else in the library depends on this package.
"""

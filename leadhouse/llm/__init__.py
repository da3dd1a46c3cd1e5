"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with `doc_id` and `text` columns. Unless an operator documents otherwise, null text is
treated as empty, a null or duplicate `doc_id` passes through unchanged, duplicate rows each produce a result,
other columns are ignored regardless of their names, and an empty corpus produces an empty result.
"""

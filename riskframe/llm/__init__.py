"""Operators that turn raw text into training data for language models.

Document operators take a DataFrame with `doc_id` and `text` columns. Null text is treated as empty.
Columns added by an operator overwrite input columns of the same name.
"""
